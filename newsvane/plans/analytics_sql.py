"""DuckDB SQL equivalents of the plans in :mod:`newsvane.plans.analytics`."""

from newsvane.plans.common_sql import (
    MEAN_SCORE,
    LATEST_CRAWLS_CTE,
    OUTLET,
    WINDOWED_MENTIONS_CTE,
    strip_sql,
)

_REGIONAL_ARTICLES_CTE = f"""
articles AS (SELECT region, entity, url, {MEAN_SCORE} AS sentiment FROM mentions GROUP BY ALL)"""

_ARTICLES_CTE = f"articles AS (SELECT entity, url, {MEAN_SCORE} AS sentiment FROM mentions GROUP BY ALL)"

_AGENDAS_CTE = """
agendas AS (SELECT region, entity, count(DISTINCT url) AS articles FROM mentions GROUP BY ALL)"""

TRENDING_ENTITIES = f"""
WITH {WINDOWED_MENTIONS_CTE},
counts AS (
    SELECT region, entity, count(DISTINCT url) FILTER (age IN (0, 1)) AS articles_now,
        count(DISTINCT url) FILTER (age IN (2, 3)) AS articles_before,
        (articles_now + 1) / (articles_before + 1) AS growth
    FROM timed GROUP BY region, entity
)
SELECT region, entity,
    row_number() OVER (PARTITION BY region ORDER BY growth DESC, articles_now DESC, entity)::INT
        AS place,
    articles_now, articles_before, growth
FROM counts WHERE articles_now > articles_before QUALIFY place <= 20
"""

ENTITY_BURSTS = f"""
WITH {WINDOWED_MENTIONS_CTE},
counts AS (SELECT entity, window_start, age, count(DISTINCT url) AS articles FROM timed GROUP BY ALL)
SELECT c.entity, c.window_start, c.articles, coalesce(sum(e.articles), 0) / 6 AS baseline,
    (c.articles - baseline) / sqrt(baseline + 1) AS burst_score
FROM counts c LEFT JOIN counts e ON e.entity = c.entity AND e.age > c.age AND e.age <= c.age + 6
GROUP BY c.entity, c.window_start, c.articles
HAVING c.articles >= 3 AND 2 * c.articles >= coalesce(sum(e.articles), 0)
"""

ENTITY_TIMELINE = f"""
WITH {WINDOWED_MENTIONS_CTE},
leaders AS (
    SELECT region, entity FROM timed WHERE age < 24 GROUP BY region, entity
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(DISTINCT url) DESC, entity) <= 10
),
grid AS (SELECT region, entity, unnest(range(24)) AS age FROM leaders),
articles AS (
    SELECT region, entity, age, url, {MEAN_SCORE} AS sentiment FROM timed WHERE age < 24 GROUP BY ALL
),
series AS (
    SELECT g.region, g.entity,
        (SELECT max(window_start) FROM timed) - to_minutes(30 * g.age) AS window_start,
        count(url) FILTER (a.age = g.age) AS articles, count(DISTINCT url) AS articles_so_far,
        avg(sentiment) FILTER (a.age = g.age) AS avg_sentiment
    FROM grid g LEFT JOIN articles a ON a.region = g.region AND a.entity = g.entity AND a.age >= g.age
    GROUP BY g.region, g.entity, g.age
)
SELECT *, last_value(avg_sentiment IGNORE NULLS) OVER (
    PARTITION BY region, entity ORDER BY window_start) AS last_sentiment
FROM series
"""

ENTITY_SPREAD = """
WITH debuts AS (
    SELECT entity, region, min(event_time) AS first_time,
        first(url ORDER BY event_time, url) AS first_url
    FROM mentions WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT *, (row_number() OVER arrival)::INT AS place, first_value(region) OVER arrival AS origin,
    (epoch_us(first_time) - epoch_us(min(first_time) OVER arrival)) // 1000000 AS lag_seconds
FROM debuts WINDOW arrival AS (PARTITION BY entity ORDER BY first_time, region)
QUALIFY count(*) OVER (PARTITION BY entity) >= 2
"""

COVERAGE_TOTALS = f"""
WITH grained AS (
    SELECT grain, CASE WHEN grain LIKE 'region%' THEN region END AS region,
        CASE WHEN grain LIKE '%hour' THEN date_trunc('hour', event_time) END AS hour_start,
        entity, url, sentiment
    FROM (SELECT *, unnest(['region_hour', 'region', 'hour', 'all']) AS grain FROM mentions)
    WHERE event_time IS NOT NULL
),
articles AS (
    SELECT grain, region, hour_start, url, count(*) AS mentions, list(DISTINCT entity) AS names,
        {MEAN_SCORE} AS sentiment
    FROM grained GROUP BY ALL
)
SELECT grain, region, hour_start, sum(mentions)::BIGINT AS mention_count, count(*) AS articles,
    list_unique(flatten(list(names)))::BIGINT AS entities, avg(sentiment) AS avg_sentiment
FROM articles GROUP BY ALL
"""

SENTIMENT_SWINGS = f"""
WITH {WINDOWED_MENTIONS_CTE},
windows AS (
    SELECT region, entity, window_start, count(*) AS articles, avg(sentiment) AS avg_sentiment
    FROM (SELECT region, entity, window_start, url, {MEAN_SCORE} AS sentiment FROM timed GROUP BY ALL)
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT w.*, p.window_start AS previous_start, p.avg_sentiment AS previous_sentiment,
    w.avg_sentiment - p.avg_sentiment AS swing
FROM windows w ASOF JOIN windows p
    ON w.region = p.region AND w.entity = p.entity AND w.window_start > p.window_start
WHERE round(abs(swing), 9) >= 0.25
"""

ENTITY_POLARIZATION = f"""
WITH {_REGIONAL_ARTICLES_CTE}
SELECT region, entity, count(*) AS articles, count(*) FILTER (round(sentiment, 9) > 0) AS favourable,
    count(*) FILTER (round(sentiment, 9) = 0) AS neutral,
    count(*) FILTER (round(sentiment, 9) < 0) AS unfavourable,
    median(sentiment) AS median_sentiment, stddev_pop(sentiment) AS spread
FROM articles GROUP BY ALL HAVING count(*) >= 2
"""

CROSS_COUNTRY_SENTIMENT = f"""
WITH {_REGIONAL_ARTICLES_CTE},
tones AS (
    SELECT entity, region, count(*) AS articles, avg(sentiment) AS avg_sentiment
    FROM articles GROUP BY ALL
)
SELECT t.entity, t.region, t.articles, t.avg_sentiment, count(*) AS other_regions,
    avg(o.avg_sentiment) AS others_sentiment, t.avg_sentiment - others_sentiment AS gap
FROM tones t JOIN tones o ON o.entity = t.entity AND o.region <> t.region
GROUP BY t.entity, t.region, t.articles, t.avg_sentiment
"""

OUTLET_SLANT = f"""
WITH {_ARTICLES_CTE},
outlets AS (
    SELECT {OUTLET} AS outlet, entity, count(*) AS articles, avg(sentiment) AS mean
    FROM articles GROUP BY ALL
)
SELECT t.outlet, t.entity, t.articles, sum(o.articles)::BIGINT AS other_articles,
    t.mean AS avg_sentiment, sum(o.articles * o.mean) / other_articles AS others_sentiment,
    t.mean - others_sentiment AS slant
FROM outlets t JOIN outlets o ON o.entity = t.entity AND o.outlet <> t.outlet
WHERE t.articles >= 2 GROUP BY t.outlet, t.entity, t.articles, t.mean HAVING other_articles >= 2
"""

DISTINCTIVE_ENTITIES = f"""
WITH {_AGENDAS_CTE},
scored AS (
    SELECT *, sum(articles) OVER (PARTITION BY region) * sum(articles) OVER (PARTITION BY entity)
            / sum(articles) OVER () AS expected,
        (articles - expected) / sqrt(expected) AS score
    FROM agendas
)
SELECT region, entity,
    row_number() OVER (PARTITION BY region ORDER BY round(score, 6) DESC, entity)::INT AS place,
    articles, expected, score
FROM scored WHERE articles > expected QUALIFY place <= 20
"""

COUNTRY_AGENDA_SIMILARITY = f"""
WITH {_AGENDAS_CTE},
sizes AS (
    SELECT region, count(*) AS entities, sqrt(sum(articles * articles)) AS length
    FROM agendas GROUP BY ALL
),
common AS (
    SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared,
        sum(a.articles * b.articles) AS product
    FROM agendas a JOIN agendas b USING (entity) GROUP BY ALL
)
SELECT a.region AS region_a, b.region AS region_b, coalesce(shared, 0) AS shared_entities,
    shared_entities / (a.entities + b.entities - shared_entities) AS jaccard,
    coalesce(product, 0) / (a.length * b.length) AS cosine
FROM sizes a JOIN sizes b ON a.region < b.region
    LEFT JOIN common c ON c.region_a = a.region AND c.region_b = b.region
"""

CATEGORY_ENTITY_REPORT = f"""
WITH {_ARTICLES_CTE}, {LATEST_CRAWLS_CTE}
SELECT coalesce(lower({strip_sql("raw_category")}), '') AS category, entity, count(*) AS articles,
    avg(sentiment) AS avg_sentiment
FROM articles LEFT JOIN newest_crawls USING (url) GROUP BY ALL
"""

HEADLINE_PROMINENCE = f"""
WITH {_ARTICLES_CTE}, {LATEST_CRAWLS_CTE}
SELECT entity, count(*) AS articles, count(*) FILTER (contains(title, entity)) AS in_title,
    count(*) FILTER (contains(summary, entity)) AS in_summary, in_title / count(*) AS title_share
FROM articles JOIN newest_crawls USING (url) GROUP BY entity
"""

UNLISTED_ENTITIES = """
SELECT entity, count(DISTINCT url) AS articles, count(DISTINCT region) AS regions,
    min(event_time) AS first_time, max(event_time) AS last_time, min(url) AS example_url
FROM mentions WHERE lower(entity) NOT IN (SELECT lower(entity) FROM gazetteer)
GROUP BY entity HAVING articles >= 3
"""
