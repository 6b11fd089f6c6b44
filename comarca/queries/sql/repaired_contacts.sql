-- The contact log with codes, ids and answers in one spelling each.
SELECT upper(trim(dni, {space})) AS dni,
    if(regexp_full_match(code, '[0-9]{4,5}(\.0+)?'), lpad(split_part(code, '.', 1), 5, '0'), NULL)
        AS cp,
    upper(answer[:1]) || lower(answer[2:]) AS funnel_q
FROM (SELECT dni, trim(cp, {space}) AS code, trim(funnel_q, {space}) AS answer FROM contact_log)
