"""DuckDB SQL equivalents of the plans in :mod:`newsvane.plans.ingest`."""

from newsvane.plans.common_sql import (
    CRAWLED_CTE,
    LATEST_BOOKMARK,
    OUTLET,
    PENDING_FILTER,
    PARSED_MESSAGES_CTE,
    FIRST_RUN_FILTER,
    OBJECT_ID_EPOCH_SECONDS,
)

_MESSAGES_QUERY = f"""
WITH {CRAWLED_CTE}
SELECT object_id, 'news' AS topic, 'raw' AS msg_key, body, coalesce(title.text, '') AS title,
    coalesce(summary.text, '') AS summary, feed_region AS region,
    strftime(time_stamp, '%Y-%m-%d %H:%M:%S') AS time_text,
    coalesce(raw_category, '') AS raw_category, url
FROM crawled WHERE is_valid
"""

INGEST_FEED = f"{_MESSAGES_QUERY} AND {PENDING_FILTER}"

INGEST_FEED_FIRST_RUN = f"{_MESSAGES_QUERY} AND {FIRST_RUN_FILTER}"

FEED_REJECTS = f"""
WITH {CRAWLED_CTE}
SELECT object_id, feed_region,
    CASE WHEN coalesce(len(links), 0) = 0 THEN 'no_links' WHEN body IS NULL THEN 'no_body'
        WHEN url IS NULL THEN 'no_url' WHEN feed_region IS NULL THEN 'no_region'
        ELSE 'no_time' END AS reason,
    coalesce(len(list_filter(links[2:],
        lambda link: link.body IS NOT NULL AND link.final_url IS NOT NULL)), 0) > 0
        AS later_link_usable
FROM crawled WHERE NOT is_valid
"""

FEED_BACKLOG = f"""
WITH {CRAWLED_CTE}
SELECT {LATEST_BOOKMARK} AS mark, count(*) AS pending, count(*) FILTER (is_valid) AS publishable,
    max(object_id) AS high_water_mark, min(time_stamp) AS oldest_time,
    max(time_stamp) AS newest_time
FROM crawled WHERE {PENDING_FILTER}
"""

FEED_HEALTH = f"""
WITH {CRAWLED_CTE}
SELECT feed_region, {OUTLET} AS outlet, count(*) AS documents, count(*) FILTER (is_valid) AS valid,
    count(*) - count(nullif(title.text, '')) AS no_title,
    count(*) - count(nullif(summary.text, '')) AS no_summary,
    count(*) - count(nullif(raw_category, '')) AS no_category,
    count(DISTINCT url) AS distinct_urls,
    median({OBJECT_ID_EPOCH_SECONDS} - floor(epoch(time_stamp))) AS median_delay
FROM crawled GROUP BY ALL
"""

UNPUBLISHED_DOCUMENTS = f"""
WITH {CRAWLED_CTE}, {PARSED_MESSAGES_CTE}
SELECT object_id, url, feed_region, time_stamp FROM crawled ANTI JOIN readable USING (url)
WHERE is_valid AND {FIRST_RUN_FILTER} AND object_id <= {LATEST_BOOKMARK}
"""

BOOKMARK_GAP_DOCUMENTS = f"""
WITH {CRAWLED_CTE}
SELECT object_id, min(bookmark_id) AS bookmark_id, to_timestamp({OBJECT_ID_EPOCH_SECONDS}) AS stored_at,
    is_valid AS publishable
FROM crawled JOIN feed_bookmarks ON object_id > last_id_enqueued AND object_id < bookmark_id
GROUP BY ALL
"""

DECODE_ARTICLES = (
    f"WITH {PARSED_MESSAGES_CTE} SELECT * FROM readable WHERE region <> 'canada'"
)

MESSAGE_DEAD_LETTERS = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT m.msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN r.msg_offset IS NULL THEN 'unreadable' WHEN region IS NULL THEN 'no_region'
        WHEN region = 'canada' THEN 'excluded_region' WHEN body IS NULL THEN 'no_body'
        WHEN url IS NULL THEN 'no_url' WHEN event_time IS NULL THEN 'bad_time' END AS reason,
    coalesce(octet_length(msg_value), 0) AS value_bytes, appended_at
FROM news_messages m LEFT JOIN readable r ON m.msg_offset = r.msg_offset
WHERE reason IS NOT NULL
"""

ARTICLE_ARCHIVE_UPSERT = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT url, msg_offset, event_time, region, title, body,
    min(event_time) OVER (PARTITION BY url) AS first_event_time,
    count(*) OVER (PARTITION BY url) AS deliveries
FROM readable WHERE url IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY event_time DESC, msg_offset DESC) = 1
"""
