SELECT row_id, dni, cp, funnel_q FROM dedupe_contact_answers
