WITH codes AS (
    SELECT cp, 5 * (row_number() OVER (ORDER BY median(total_imputed), cp) - 1)
        // count(*) OVER () + 1 AS quintile
    FROM income_summary WHERE periodo = 2020 AND total_imputed IS NOT NULL GROUP BY cp
), known AS (
    SELECT *, count(DISTINCT [dni, cp]) OVER (PARTITION BY quintile) AS callers
    FROM contact_log JOIN codes USING (cp) WHERE dni IS NOT NULL)
SELECT quintile::INTEGER AS quintile, funnel_q AS answer, callers,
    count(DISTINCT [dni, cp]) AS answer_callers, answer_callers / callers AS share
FROM known WHERE funnel_q IS NOT NULL GROUP BY quintile, funnel_q, callers
