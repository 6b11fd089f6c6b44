SELECT cp, total_dnis, coalesce(newcomers, 0) AS new_dnis, * EXCLUDE (cp, total_dnis, newcomers)
FROM persons_by_answer(all_contacts)
LEFT JOIN (
    SELECT cp, count(dni) AS newcomers
    FROM (SELECT cp, dni FROM ingest_contact_files EXCEPT SELECT cp, dni FROM contact_log)
    GROUP BY cp
) USING (cp)
