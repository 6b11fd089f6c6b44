SELECT areas.*, profile.* RENAME (cp AS contact_cp)
FROM merge_income_crime areas
LEFT JOIN contact_profile profile ON trim(profile.cp, {space}) = areas.cp
