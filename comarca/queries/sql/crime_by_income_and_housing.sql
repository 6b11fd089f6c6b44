SELECT periodo, coalesce(band, 'all') AS income_band, coalesce(home, 'all') AS dwelling,
    count(*) AS areas, sum(crimes)::BIGINT AS crimes, sum(sections)::BIGINT AS sections,
    sum(crimes) / sum(sections) AS pooled_rate
FROM (
    SELECT *, if(income > median(income) OVER (PARTITION BY periodo), 'high', 'low') AS band,
        CASE nullif(greatest(piso, chalet, adosado, estudio), 0)
            WHEN piso THEN 'Piso' WHEN chalet THEN 'Chalet' WHEN adosado THEN 'Adosado'
            WHEN estudio THEN 'Estudio' ELSE 'unknown' END AS home
    FROM area_year_panel LEFT JOIN contact_profile USING (cp)
    WHERE income IS NOT NULL AND crime_rate IS NOT NULL)
GROUP BY periodo, CUBE (band, home)
