"""Independent DuckDB SQL reference implementations of some of the corpus queries."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        host || regexp_extract(coalesce(url, ''), '://[^/?#]*([^#]*)', 1) AS address,
        ' ' || regexp_replace(address, '[^A-Za-z0-9]', ' ', 'g') || ' ' AS words
    FROM pages
), ruled AS (
    SELECT page_id, host, path,
        CASE WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule,
        CASE WHEN rule IS NOT NULL THEN NULL
            WHEN regexp_matches(words, ' (porn|xxx) ') THEN 'adult'
            WHEN regexp_matches('.' || host || '/', '\.(ads|adserver)[^A-Za-z0-9]')
                OR regexp_matches(address || '/', '/banners/.*[^A-Za-z0-9]click[^A-Za-z0-9]')
                THEN 'adverts'
            WHEN regexp_matches(words, ' (casino|poker|bets|betting) ') THEN 'gambling'
            WHEN regexp_matches(words, ' (cheap pills|viagra) ') THEN 'pills'
            WHEN address LIKE '%.exe' OR address LIKE '%.apk' THEN 'programs' END AS topic
    FROM parts
)
SELECT page_id, host, path, rule,
    if(rule IN ('net/', 'example.com/de/') OR topic IS NOT NULL, 'block', 'allow') AS verdict, topic
FROM ruled
"""
