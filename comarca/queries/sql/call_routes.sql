-- Each call with its distinct answers in order.
SELECT session_id, first(dni ORDER BY turn) FILTER (dni IS NOT NULL) AS dni,
    first(cp ORDER BY turn) FILTER (cp IS NOT NULL) AS cp, count(*) AS log_rows,
    min(answered_at) AS started_at, max(answered_at) AS ended_at,
    coalesce(list(funnel_q ORDER BY turn) FILTER (funnel_q IS NOT NULL AND saying = 1), []) AS route
FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY answered_at, row_id) AS turn,
        row_number() OVER (PARTITION BY session_id, funnel_q ORDER BY answered_at, row_id) AS saying
    FROM contact_log JOIN clean_session_ids USING (row_id) WHERE session_id IS NOT NULL)
GROUP BY session_id
