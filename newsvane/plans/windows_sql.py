"""DuckDB SQL equivalents of the plans in :mod:`newsvane.plans.windows`."""

from newsvane.plans.common_sql import VALIDATED_LINES_CTE, WINDOWED_MENTIONS_CTE, score

_MAX_EVENT_TIME_CTE = """
fronts AS (
    SELECT arrived_at, max(max(event_time)) OVER (
        ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM mentions GROUP BY arrived_at
)"""

WINDOW_GROUPS = f"""
WITH {WINDOWED_MENTIONS_CTE}
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, region, entity,
    list(url ORDER BY url, sentiment) AS urls, list(sentiment ORDER BY url, sentiment) AS sentiments
FROM timed WHERE sentiment IS NOT NULL GROUP BY window_start, region, entity
"""

WINDOW_URL_SCORES = f"""
WITH {WINDOWED_MENTIONS_CTE}
SELECT window_start, region, entity, url, coalesce(sum(sentiment), 0) AS score_sum,
    count(sentiment) AS score_count
FROM timed GROUP BY ALL
"""

WINDOW_ARTICLE_COUNTS = f"""
WITH {WINDOWED_MENTIONS_CTE}
SELECT window_start, region, entity, count(DISTINCT url) AS articles FROM timed GROUP BY ALL
"""

PARSE_WINDOW_LINES = f"WITH {VALIDATED_LINES_CTE} SELECT * FROM line_scores"

WINDOW_LINE_REJECTS = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, reason, json_line FROM checked_lines WHERE reason IS NOT NULL
"""

COMPACT_WINDOW_FILES = f"""
WITH {VALIDATED_LINES_CTE}
SELECT window_start, count(DISTINCT file_name) AS source_files,
    count(DISTINCT (file_name, line_no)) AS source_lines,
    count(DISTINCT (region, entity)) AS entity_groups, count(*) AS score_count,
    sum(sentiment) AS score_sum
FROM line_scores GROUP BY ALL
"""

MERGE_STATE = f"""
WITH {VALIDATED_LINES_CTE},
delta AS (
    SELECT window_start, region, entity, url, sum(sentiment) AS new_sum, count(*) AS new_count
    FROM line_scores GROUP BY ALL
)
SELECT window_start, region, entity, url,
    coalesce(s.score_sum, 0) + coalesce(new_sum, 0) AS score_sum,
    coalesce(s.score_count, 0) + coalesce(new_count, 0) AS score_count,
    CASE WHEN s.score_count IS NULL THEN 'inserted' WHEN new_count IS NULL THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM saved_state s FULL JOIN delta USING (window_start, region, entity, url)
"""

COUNTRY_RETENTION = f"""
WITH {WINDOWED_MENTIONS_CTE}
SELECT region, (SELECT max(window_start) FROM timed) AS latest_window,
    max(window_start) AS own_latest_window,
    count(DISTINCT age) FILTER (age <= 1) AS kept_windows,
    count(DISTINCT age) FILTER (age > 1) AS evicted_windows,
    count(*) FILTER (age <= 1) AS kept_mentions, count(*) FILTER (age > 1) AS evicted_mentions,
    min(age) <= 1 AS active
FROM timed GROUP BY region
"""

PACKED_MENTION_AUDIT = f"""
WITH unpacked AS (
    SELECT entity, sentiment, url, items[1] AS entity_back, {score("items[2]")} AS sentiment_back,
        items[3] = url AS url_intact
    FROM (
        SELECT *, string_split(entity || '---' || sentiment || '---' || url, '---') AS items
        FROM mentions WHERE sentiment IS NOT NULL
    )
)
SELECT *, count(*) AS mention_count FROM unpacked
WHERE entity_back <> entity OR sentiment_back IS DISTINCT FROM sentiment OR NOT url_intact
GROUP BY ALL
"""

LATENESS_TRADEOFF = f"""
WITH {WINDOWED_MENTIONS_CTE}, {_MAX_EVENT_TIME_CTE}
SELECT region, delay_minutes, count(*) AS mention_count,
    count(*) FILTER (window_start + to_minutes(30 + delay_minutes) <= front) AS lost,
    lost / mention_count AS lost_share
FROM (
    SELECT *, unnest([0, 5, 15, 30, 60, 120]) AS delay_minutes
    FROM timed JOIN fronts USING (arrived_at)
)
GROUP BY region, delay_minutes
"""

FUTURE_DATED_ARTICLES = f"""
WITH {_MAX_EVENT_TIME_CTE},
articles AS (
    SELECT url, region, event_time, min(arrived_at) AS first_arrival, count(*) AS mention_count
    FROM mentions GROUP BY ALL
)
SELECT url, region, event_time, first_arrival,
    (epoch_us(event_time) - epoch_us(first_arrival)) / 1e6 AS ahead_seconds, mention_count,
    front IS NULL OR event_time > front AS moved_front
FROM articles JOIN fronts ON arrived_at = first_arrival WHERE event_time > first_arrival
"""
