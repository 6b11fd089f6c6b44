SELECT municipios, cp, periodo, before.total_imputed AS old_total,
    after.total_imputed AS new_total, revised_figures
FROM summarised_figures(upsert_income_revisions) after
LEFT JOIN summarised_figures(first_figures) before USING (municipios, cp, periodo)
JOIN (
    SELECT municipios, cp, periodo, count(revision_id) AS revised_figures
    FROM parsed_figures(upsert_income_revisions) GROUP BY ALL
) USING (municipios, cp, periodo)
