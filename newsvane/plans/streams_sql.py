"""DuckDB SQL equivalents of the plans in :mod:`newsvane.plans.streams`."""

from newsvane.plans.common_sql import (
    VALIDATED_LINES_CTE,
    CRAWLED_CTE,
    EXTRACTED_MENTIONS_CTE,
    MEAN_SCORE,
    PARSED_MESSAGES_CTE,
    FIRST_RUN_FILTER,
    WINDOWED_MENTIONS_CTE,
    EXTRACTABLE_FILTER,
    WINDOW_START,
    language_sql,
)

_WATERMARK = "(SELECT max(event_time) - INTERVAL 15 MINUTE FROM mentions)"

_CLOSED_WINDOW_MENTIONS_CTE = f"""{EXTRACTED_MENTIONS_CTE},
closed AS (
    SELECT *, {WINDOW_START} AS window_start FROM extracted
    WHERE window_start + INTERVAL 45 MINUTE <= (SELECT max(event_time) FROM extracted)
)"""

_LINES_TO_STATE_QUERY = """
SELECT window_start, region, entity, url, sentiment AS score_sum, 1 AS score_count FROM line_scores
"""

_STATE_REPORT_QUERY = """
SELECT region AS country, entity AS name, count(*) AS value, avg(total / scores) AS avg_sentiment,
    sum(scores)::BIGINT AS score_count
FROM (
    SELECT region, entity, url, sum(score_sum) AS total, sum(score_count) AS scores FROM state
    WHERE window_start >= (SELECT max(window_start) - INTERVAL 1800 SECOND FROM state) GROUP BY ALL
)
GROUP BY ALL
"""

FEED_TO_REPORT = f"""
WITH {CRAWLED_CTE},
texts AS (
    SELECT object_id AS id, {language_sql("feed_region")} AS lang, body, url, feed_region AS region,
        date_trunc('second', time_stamp) AS event_time
    FROM crawled WHERE is_valid AND {FIRST_RUN_FILTER} AND feed_region <> 'canada'
),
{_CLOSED_WINDOW_MENTIONS_CTE}
SELECT region AS country, entity AS name, count(*) AS value, avg(sentiment) AS avg_sentiment
FROM (
    SELECT region, entity, url, avg(sentiment) AS sentiment FROM closed
    WHERE window_start >= (SELECT max(window_start) - INTERVAL 1800 SECOND FROM closed) GROUP BY ALL
)
GROUP BY ALL
"""

MENTION_STREAM = f"""
WITH {PARSED_MESSAGES_CTE}, texts AS (SELECT msg_offset AS id, * FROM readable WHERE {EXTRACTABLE_FILTER}),
{_CLOSED_WINDOW_MENTIONS_CTE}
SELECT window_start, region, entity, count(*) AS mention_count, count(DISTINCT url) AS url_count,
    sum(sentiment) AS score_sum
FROM closed GROUP BY ALL
"""

ROLLUP_CYCLE = f"""
WITH {VALIDATED_LINES_CTE}, state AS ({_LINES_TO_STATE_QUERY} UNION ALL BY NAME SELECT * FROM saved_state)
{_STATE_REPORT_QUERY}
"""

ROLLING_REPORT_STREAM = f"WITH {VALIDATED_LINES_CTE}, state AS ({_LINES_TO_STATE_QUERY}) {_STATE_REPORT_QUERY}"

WINDOW_STREAM_RESTART = f"""
WITH {WINDOWED_MENTIONS_CTE},
delivered AS (
    SELECT *, CASE WHEN arrived_at < TIMESTAMPTZ '2018-08-08 02:00:00+00' THEN 1
        WHEN arrived_at < TIMESTAMPTZ '2018-08-08 06:00:00+00' THEN 2 ELSE 3 END AS delivery
    FROM timed
),
fronts AS (
    SELECT delivery, max(max(event_time)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM delivered GROUP BY delivery
)
SELECT window_start, region, entity, count(*) AS mention_count, count(DISTINCT url) AS url_count,
    coalesce(sum(sentiment), 0) AS score_sum
FROM delivered JOIN fronts USING (delivery)
WHERE (front IS NULL OR window_start + INTERVAL 45 MINUTE > front)
    AND window_start + INTERVAL 30 MINUTE <= {_WATERMARK}
GROUP BY ALL
"""

STREAM_WINDOW_ARTICLE_COUNTS = f"""
WITH {WINDOWED_MENTIONS_CTE}
SELECT window_start, region, entity, count(*) AS articles, avg(sentiment) AS avg_sentiment
FROM (SELECT window_start, region, entity, url, {MEAN_SCORE} AS sentiment FROM timed GROUP BY ALL)
WHERE window_start + INTERVAL 30 MINUTE <= {_WATERMARK} GROUP BY ALL
"""

STREAM_SLIDING_REPORT = f"""
WITH slid AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM mentions
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, region AS country,
    entity AS name, count(*) AS value, avg(sentiment) AS avg_sentiment
FROM (SELECT window_start, region, entity, url, {MEAN_SCORE} AS sentiment FROM slid GROUP BY ALL)
WHERE window_end <= {_WATERMARK} GROUP BY window_start, region, entity
"""

STREAM_MENTIONS_WITH_HEADLINES = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT entity, sentiment, url, region, m.event_time, msg_offset, title, raw_category
FROM mentions m JOIN readable r USING (url, region)
WHERE abs(epoch_us(m.event_time) - epoch_us(r.event_time)) <= 15 * 60 * 1000000
"""

STREAM_COVERAGE_EPISODES = f"""
WITH marked AS (
    SELECT *, event_time > INTERVAL 30 MINUTE
        + lag(event_time) OVER (PARTITION BY region, entity ORDER BY event_time) AS begins
    FROM mentions WHERE event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY region, entity ORDER BY event_time)
        AS episode
    FROM marked
)
SELECT region, entity, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS mention_count, count(DISTINCT url) AS articles, avg(sentiment) AS mean_score
FROM numbered GROUP BY region, entity, episode
HAVING last_time + INTERVAL 30 MINUTE <= {_WATERMARK}
"""

STREAM_ENTITY_TOTALS = f"""
SELECT region, entity, sum(mentions)::BIGINT AS mention_count, count(*) AS articles,
    avg(sentiment) AS avg_sentiment, max(newest) AS last_time
FROM (
    SELECT region, entity, url, count(*) AS mentions, {MEAN_SCORE} AS sentiment,
        max(event_time) AS newest
    FROM mentions GROUP BY ALL
)
GROUP BY ALL
"""

LATE_MENTION_REPAIR = f"""
WITH {WINDOWED_MENTIONS_CTE},
delivered AS (
    SELECT *, CASE WHEN arrived_at < TIMESTAMPTZ '2018-08-08 04:00:00+00' THEN 1
        WHEN arrived_at < TIMESTAMPTZ '2018-08-08 07:00:00+00' THEN 2
        WHEN arrived_at < TIMESTAMPTZ '2018-08-08 09:00:00+00' THEN 3 ELSE 4 END AS delivery
    FROM timed
),
judged AS (
    SELECT *, coalesce(window_start + INTERVAL 45 MINUTE
        <= (SELECT max(event_time) FROM delivered earlier WHERE earlier.delivery < own.delivery), false) AS is_late
    FROM delivered own
)
SELECT window_start, region, entity, sum(late)::BIGINT AS late_mentions,
    count(before) AS old_articles, avg(before) AS old_sentiment, count(*) AS new_articles, avg(after) AS new_sentiment
FROM (
    SELECT window_start, region, entity, url, count(*) FILTER (is_late) AS late, {MEAN_SCORE} AS after,
        CASE WHEN NOT bool_and(is_late) THEN coalesce(avg(sentiment) FILTER (NOT is_late), 0) END AS before
    FROM judged GROUP BY ALL
)
GROUP BY ALL HAVING sum(late) > 0
"""
