SELECT row_id, amount,
    if(regexp_full_match(total, ' *[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)? *'),
        try_cast(replace(replace(total, '.', ''), ',', '.') AS DOUBLE), NULL) AS amount_spanish,
    CASE WHEN total IS NULL THEN 'missing' WHEN regexp_full_match(total, '\.+') THEN 'placeholder'
        WHEN amount IS NOT NULL THEN 'number' ELSE 'junk' END AS status
FROM parsed_income
