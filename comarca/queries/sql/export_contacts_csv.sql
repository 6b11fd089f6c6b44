SELECT row_id, nullif(sessionid, '') AS sessionid, nullif(dni, '') AS dni, nullif(cp, '') AS cp,
    nullif(funnel_q, '') AS funnel_q, nullif(phone_token, '') AS phone_token, answered_at,
    nullif(notes, '') AS notes, nullif(spare, '') AS spare
FROM contact_log
