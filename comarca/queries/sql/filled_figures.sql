-- The figures of 2019 and 2020 with both fills applied.
SELECT *, if(cp IS NULL, NULL, coalesce(group_filled, median(group_filled) OVER ())) AS filled
FROM (
    SELECT *, if(cp IS NULL, NULL,
        coalesce(amount, median(amount) OVER (PARTITION BY municipios, periodo))) AS group_filled
    FROM parsed_figures(input) WHERE periodo IN (2019, 2020))
