SELECT municipios, distritos, secciones, periodo, revision_id, published_at, amount, revisions
FROM winning_revisions
JOIN (SELECT revision_id, amount FROM parsed_figures(winning_revisions)) USING (revision_id)
