WITH incomes AS (
    SELECT false AS is_new, * FROM summarised_figures(first_figures)
    UNION ALL SELECT true, * FROM summarised_figures(upsert_income_revisions)
), crimes AS (
    SELECT false AS is_new, * FROM crime_table
    UNION ALL
    SELECT true, * EXCLUDE (source) FROM widened_cells(corrected_cells) WHERE source = 'landed'
), profiles AS (
    SELECT false AS is_new, * FROM contact_profile
    UNION ALL SELECT true, * EXCLUDE (new_dnis) FROM merge_contact_deliveries
), both_tables AS (
    SELECT i.*, trim(c.municipio, {space}) AS municipio, c.* EXCLUDE (is_new, municipio),
        p.* EXCLUDE (is_new) RENAME (cp AS contact_cp)
    FROM incomes i
    JOIN crimes c ON c.is_new = i.is_new AND trim(municipios, {space}) = trim(c.municipio, {space})
    LEFT JOIN profiles p ON p.is_new = i.is_new AND trim(p.cp, {space}) = i.cp
), distinct_rows AS (
    SELECT * EXCLUDE (is_new), max(is_new) AS is_new, count(*) AS sides FROM both_tables GROUP BY ALL)
SELECT * EXCLUDE (is_new, sides),
    CASE WHEN sides = 2 THEN 'kept' WHEN count(*) OVER same_key = 2 THEN 'updated'
        WHEN is_new THEN 'inserted' ELSE 'deleted' END AS outcome
FROM distinct_rows
WINDOW same_key AS (PARTITION BY municipios, cp, periodo, report_id, line_no, contact_cp)
QUALIFY is_new OR count(*) OVER same_key = 1
