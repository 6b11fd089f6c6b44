SELECT dni, min(answered_at) AS started_at, max(answered_at) AS ended_at, count(*) AS log_rows
FROM (
    SELECT *, count(*) FILTER (idle > 1800000000) OVER (PARTITION BY dni ORDER BY answered_at)
        AS visit
    FROM (
        SELECT dni, answered_at, epoch_us(answered_at)
            - lag(epoch_us(answered_at)) OVER (PARTITION BY dni ORDER BY answered_at) AS idle
        FROM contact_log WHERE dni IS NOT NULL AND answered_at IS NOT NULL))
GROUP BY dni, visit
