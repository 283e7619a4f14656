"""DuckDB SQL equivalents of the plans in :mod:`newsvane.plans.report`."""

from newsvane.plans.common_sql import (
    VALIDATED_LINES_CTE,
    CURRENT_REPORT_CTE,
    EXTRACTED_MENTIONS_CTE,
    MEAN_SCORE,
    LATEST_CRAWLS_CTE,
    PARSED_MESSAGES_CTE,
    WINDOWED_MENTIONS_CTE,
    EXTRACTABLE_FILTER,
)

ENTITY_REPORT = f"WITH {CURRENT_REPORT_CTE} SELECT * FROM report"

TOP_ENTITIES = f"""
WITH {CURRENT_REPORT_CTE}
SELECT country, name, row_number() OVER (PARTITION BY country ORDER BY value DESC, name)::INT AS place,
    value, avg_sentiment, value / urls AS article_share
FROM report JOIN (SELECT country, count(DISTINCT url) AS urls FROM report_articles GROUP BY ALL)
    USING (country)
QUALIFY place <= 50
"""

NUMBERED_ENTITY_ARTICLES = f"""
WITH {CURRENT_REPORT_CTE}
SELECT country, name, url, row_number() OVER (PARTITION BY country, name ORDER BY url) AS article_no,
    sentiment
FROM report_articles
"""

ENTITY_EXTREME_HEADLINES = f"""
WITH {CURRENT_REPORT_CTE}, {LATEST_CRAWLS_CTE},
ranked AS (
    SELECT country, name, url, sentiment, title, count(*) OVER entity AS value,
        row_number() OVER (entity ORDER BY round(sentiment, 9) DESC, url) AS from_best,
        row_number() OVER (entity ORDER BY round(sentiment, 9), url) AS from_worst
    FROM report_articles LEFT JOIN newest_crawls USING (url)
    WINDOW entity AS (PARTITION BY country, name)
)
SELECT country, name, b.url AS best_url, b.sentiment AS best_sentiment, b.title AS best_title,
    w.url AS worst_url, w.sentiment AS worst_sentiment, w.title AS worst_title
FROM ranked b JOIN ranked w USING (country, name)
WHERE b.from_best = 1 AND w.from_worst = 1 AND b.value >= 2
"""

# strip_accents approximates Unicode canonical decomposition; results differ only for Hangul and ligatures.
SPELLING_MERGED_REPORT = f"""
WITH {WINDOWED_MENTIONS_CTE},
keyed AS (
    SELECT *, region AS country,
        regexp_replace(lower(strip_accents(entity)), '[.# -]', '', 'g') AS name_key
    FROM timed WHERE age <= 1
),
names AS (
    SELECT country, name_key, first(entity ORDER BY uses DESC, entity) AS name, count(*) AS spellings
    FROM (SELECT country, name_key, entity, count(*) AS uses FROM keyed GROUP BY ALL) GROUP BY ALL
)
SELECT country, name_key, name, spellings, count(*) AS value, avg(sentiment) AS avg_sentiment
FROM (SELECT country, name_key, url, {MEAN_SCORE} AS sentiment FROM keyed GROUP BY ALL)
    JOIN names USING (country, name_key)
GROUP BY ALL
"""

ALIAS_RESOLVED_REPORT = f"""
WITH RECURSIVE {WINDOWED_MENTIONS_CTE},
visited AS (
    SELECT entity, min(entry_id) AS entry_id FROM gazetteer GROUP BY entity
    UNION
    SELECT v.entity, redirect_to FROM visited v JOIN gazetteer USING (entry_id)
),
preferred AS (
    SELECT v.entity, g.entity AS name FROM visited v JOIN gazetteer g USING (entry_id)
    WHERE NOT EXISTS (FROM gazetteer t WHERE t.entry_id = g.redirect_to)
),
named AS (
    SELECT region AS country, coalesce(name, entity) AS name, entity, url, sentiment
    FROM timed LEFT JOIN preferred USING (entity) WHERE age <= 1
)
SELECT country, name, spellings, count(*) AS value, avg(sentiment) AS avg_sentiment
FROM (SELECT country, name, url, {MEAN_SCORE} AS sentiment FROM named GROUP BY ALL)
    JOIN (SELECT country, name, count(DISTINCT entity) AS spellings FROM named GROUP BY ALL)
    USING (country, name)
GROUP BY ALL
"""

REPORT_HISTORY = f"""
WITH {WINDOWED_MENTIONS_CTE}
SELECT as_of, region AS country, entity AS name, count(*) AS value, avg(sentiment) AS avg_sentiment
FROM (
    SELECT as_of, region, entity, url, {MEAN_SCORE} AS sentiment
    FROM timed JOIN (SELECT DISTINCT window_start AS as_of FROM timed)
        ON window_start BETWEEN as_of - INTERVAL 30 MINUTE AND as_of
    GROUP BY ALL
)
GROUP BY ALL
"""

REPORT_CHANGES = f"""
WITH {CURRENT_REPORT_CTE},
previous AS (
    SELECT region AS country, entity AS name, count(*) AS value, avg(sentiment) AS avg_sentiment
    FROM (
        SELECT region, entity, url, {MEAN_SCORE} AS sentiment
        FROM timed WHERE age IN (1, 2) GROUP BY ALL
    )
    GROUP BY ALL
),
touched AS (SELECT DISTINCT region AS country, entity AS name FROM timed WHERE age IN (0, 2))
SELECT country, name,
    CASE WHEN p.value IS NULL THEN 'insert' WHEN r.value IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    p.value AS old_value, p.avg_sentiment AS old_sentiment, r.value AS new_value,
    r.avg_sentiment AS new_sentiment
FROM touched LEFT JOIN previous p USING (country, name) LEFT JOIN report r USING (country, name)
"""

TOPIC_BACKFILL_REPORT = f"""
WITH {PARSED_MESSAGES_CTE},
texts AS (SELECT msg_offset AS id, * FROM readable WHERE {EXTRACTABLE_FILTER} AND event_time IS NOT NULL),
{EXTRACTED_MENTIONS_CTE}
SELECT report_date, region AS country, entity AS name, count(*) AS value,
    avg(sentiment) AS avg_sentiment
FROM (
    SELECT event_time::DATE AS report_date, region, entity, url, avg(sentiment) AS sentiment
    FROM extracted GROUP BY ALL
)
GROUP BY ALL
"""

PUBLISH_NESTED_REPORT = f"""
WITH {CURRENT_REPORT_CTE}
SELECT country, name,
    row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, name) AS entity_no,
    count(*) AS value, avg(sentiment) AS avg_sentiment,
    list(struct_pack(url, sentiment) ORDER BY url) AS url_sentiments
FROM report_articles GROUP BY country, name
"""

PUBLISH_COUNTRY_DOCUMENTS = f"""
WITH {VALIDATED_LINES_CTE},
scores AS (
    SELECT unnest([1, 2]) AS edition, * FROM saved_state
    UNION ALL BY NAME
    SELECT 2 AS edition, window_start, region, entity, url, sentiment AS score_sum, 1 AS score_count FROM line_scores
),
links AS (
    SELECT edition, region AS country, entity, sum(score_sum) / sum(score_count) AS sentiment,
        count(*) OVER (PARTITION BY edition, region, entity) AS value
    FROM (FROM scores QUALIFY window_start >= max(window_start) OVER (PARTITION BY edition) - INTERVAL 1800 SECOND)
    GROUP BY edition, region, entity, url
)
SELECT edition, country,
    'countries/' || ltrim(regexp_replace(lower(country[:40]), '[^a-z0-9]+', '_', 'g') || '_', '_')
        || md5(country)[:12] || '.json' AS path,
    count(DISTINCT entity) AS entity_count, count(*) AS link_count, avg(sentiment) AS mean_sentiment,
    first(entity ORDER BY value DESC, entity) AS first_name
FROM links GROUP BY edition, country
"""
