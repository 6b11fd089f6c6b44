SELECT timezone('UTC', answered_at)::DATE AS answer_date, funnel_q AS answer, count(*) AS log_rows,
    count(DISTINCT dni) AS dnis
FROM contact_log WHERE answered_at IS NOT NULL AND funnel_q IS NOT NULL GROUP BY ALL
