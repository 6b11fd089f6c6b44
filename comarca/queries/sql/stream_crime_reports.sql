SELECT crime_type, span, periodo, count(*) AS municipalities, sum(cases)::BIGINT AS cases
FROM upsert_crime_editions GROUP BY ALL
