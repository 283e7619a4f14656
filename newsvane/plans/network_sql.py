"""DuckDB SQL equivalents of the plans in :mod:`newsvane.plans.network`."""

_LINKS_CTE = """
postings AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY entity) AS articles
    FROM (SELECT DISTINCT entity, url FROM mentions)
),
links AS MATERIALIZED (
    SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS shared,
        a.articles AS articles_a, b.articles AS articles_b
    FROM postings a JOIN postings b ON a.url = b.url AND a.entity <> b.entity
    GROUP BY ALL HAVING count(*) >= 2
)"""

ENTITY_COOCCURRENCE = f"""
WITH {_LINKS_CTE}
SELECT *, shared * (SELECT count(DISTINCT url) FROM mentions) / (articles_a * articles_b) AS lift
FROM links WHERE entity_a < entity_b
"""

RELATED_ENTITIES = f"""
WITH {_LINKS_CTE}
SELECT entity_a AS entity, entity_b AS related,
    row_number() OVER (PARTITION BY entity_a ORDER BY similarity DESC, shared DESC, entity_b)::INT
        AS place,
    shared, similarity
FROM (SELECT *, shared / (articles_a + articles_b - shared) AS similarity FROM links)
QUALIFY place <= 5
"""

ENTITY_INFLUENCE = f"""
WITH RECURSIVE {_LINKS_CTE},
edges AS MATERIALIZED (
    SELECT entity_a, entity_b, shared / sum(shared) OVER (PARTITION BY entity_a) AS share,
        (SELECT count(DISTINCT entity_a) FROM links) AS nodes
    FROM links
),
ranks AS (
    SELECT 0 AS step, entity_a AS entity, count(*) AS neighbours, 1 / max(nodes) AS influence
    FROM edges GROUP BY entity_a
    UNION ALL
    SELECT step + 1, entity_b, count(*), 0.15 / max(nodes) + 0.85 * sum(influence * share)
    FROM ranks JOIN edges ON entity = entity_a WHERE step < 20 GROUP BY step, entity_b
)
SELECT entity, neighbours, influence FROM ranks WHERE step = 20
"""

STORY_COMPONENTS = f"""
WITH RECURSIVE {_LINKS_CTE},
strong AS MATERIALIZED (SELECT * FROM links WHERE 5 * shared >= articles_a + articles_b - shared),
reachable AS (
    SELECT entity_a AS entity, entity_a AS other FROM strong
    UNION
    SELECT entity, entity_b FROM reachable JOIN strong ON other = entity_a
),
members AS (SELECT entity, min(other) AS story FROM reachable GROUP BY entity),
stories AS (
    SELECT story, count(DISTINCT entity) AS story_size, count(DISTINCT url) AS story_articles
    FROM members JOIN postings USING (entity) GROUP BY story
)
SELECT entity, story, story_size, story_articles FROM members JOIN stories USING (story)
"""
