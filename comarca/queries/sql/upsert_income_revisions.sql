SELECT municipios, distritos, secciones, periodo,
    first(total ORDER BY revision_id NULLS LAST) AS total, max(revision_id) AS revision_id,
    CASE WHEN count(revision_id) = 0 THEN 'kept' WHEN count(row_id) = 0 THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM (SELECT * FROM first_figures UNION ALL BY NAME SELECT * FROM winning_revisions)
GROUP BY municipios, distritos, secciones, periodo
