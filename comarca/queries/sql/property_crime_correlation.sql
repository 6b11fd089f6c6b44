WITH shares AS (
    SELECT answer, periodo, income, burglaries / sections AS rate, persons / callers AS share
    FROM area_year_panel
    JOIN (
        UNPIVOT join_totals_pivot ON COLUMNS(* EXCLUDE (cp, total_dnis))
        INTO NAME answer VALUE persons
    ) USING (cp)
    WHERE income IS NOT NULL AND burglaries IS NOT NULL AND chalet_share IS NOT NULL
        AND sections > 0
), residuals AS (
    SELECT *, share - income * regr_slope(share, income) OVER pool AS share_left,
        rate - income * regr_slope(rate, income) OVER pool AS rate_left
    FROM shares WINDOW pool AS (PARTITION BY answer, periodo))
SELECT answer, periodo, count(*) AS areas, nullif(corr(share, rate), 'NaN') AS pearson,
    if(areas < 4, NULL, nullif(corr(nullif(share_left, 'NaN'), nullif(rate_left, 'NaN')), 'NaN'))
        AS partial_pearson
FROM residuals GROUP BY answer, periodo
