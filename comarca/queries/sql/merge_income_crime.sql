SELECT income.*, trim(crime.municipio, {space}) AS municipio, crime.* EXCLUDE (municipio)
FROM income_summary income
JOIN crime_table crime ON trim(municipios, {space}) = trim(crime.municipio, {space})
