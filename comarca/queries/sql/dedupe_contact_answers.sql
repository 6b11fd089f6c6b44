SELECT row_id, sessionid, dni, cp, funnel_q, phone_token, answered_at, notes FROM contact_log
QUALIFY row_number() OVER (PARTITION BY dni, cp, funnel_q ORDER BY row_id) = 1
