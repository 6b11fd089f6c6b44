SELECT municipios, income.cp, periodo, total_dnis, profile.cp AS contact_cp
FROM income_summary income
LEFT JOIN contact_profile profile ON trim(profile.cp, {space}) = income.cp
