WITH steps AS (
    SELECT route[:depth] AS taken, count(*) AS sessions,
        count(*) FILTER (depth = len(route)) AS stopped
    FROM (SELECT route, unnest(range(len(route) + 1)) AS depth FROM call_routes)
    GROUP BY ALL)
SELECT len(step.taken)::INTEGER AS depth, array_to_string(step.taken, '>') AS route, step.sessions,
    step.stopped, step.sessions / parent.sessions AS step_share
FROM steps step JOIN steps parent ON parent.taken = array_pop_back(step.taken)
WHERE len(step.taken) > 0
