SELECT income.*, trim(crime.municipio, {space}) AS municipio, crime.* EXCLUDE (municipio),
    profile.* RENAME (cp AS contact_cp)
FROM load_income_downloads income
JOIN load_crime_reports crime ON trim(municipios, {space}) = trim(crime.municipio, {space})
LEFT JOIN persons_by_answer(ingest_contact_files) profile ON trim(profile.cp, {space}) = income.cp
