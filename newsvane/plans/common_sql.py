"""DuckDB SQL expressions and CTEs shared by the ``*_sql`` modules.

The queries require a view named after each table and a UTC session time zone. They favour clarity
and deliberately use different approaches from the Spark code, such as plain self-joins.
"""

WINDOW_START = "time_bucket(INTERVAL 30 MINUTE, event_time)"
MEAN_SCORE = "coalesce(avg(sentiment), 0)"
OBJECT_ID_EPOCH_SECONDS = "('0x' || object_id[:8])::BIGINT"
LATEST_BOOKMARK = "(SELECT max(last_id_enqueued) FROM feed_bookmarks)"
FIRST_RUN_FILTER = "time_stamp >= TIMESTAMPTZ '2018-08-08 00:00:00+00'"
PENDING_FILTER = f"CASE WHEN {LATEST_BOOKMARK} IS NULL THEN {FIRST_RUN_FILTER} ELSE object_id > {LATEST_BOOKMARK} END"
OUTLET = "CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/:?#]*)', 1)) END"
SINGLE_LINE_BODY = "translate(body, chr(13) || chr(10), '  ')"
NAME = r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)*"
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def language_sql(region_expr: str) -> str:
    return f"CASE {region_expr} WHEN 'brazil' THEN 'pt' WHEN 'united states' THEN 'en' ELSE 'es' END"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def score(expr: str) -> str:
    normalized_expr = f"replace({expr}, '--', '-')"
    return rf"""
        CASE WHEN regexp_full_match({normalized_expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST({normalized_expr} AS DOUBLE))
        THEN TRY_CAST({normalized_expr} AS DOUBLE) END"""


CRAWLED_CTE = """
crawled AS (
    SELECT *, links[1].body AS body, links[1].final_url AS url,
        feed_region IS NOT NULL AND time_stamp IS NOT NULL AND links[1].body IS NOT NULL
            AND links[1].final_url IS NOT NULL AS is_valid
    FROM feed_documents
)"""

LATEST_CRAWLS_CTE = f"""{CRAWLED_CTE},
newest_crawls AS (
    SELECT url, raw_category, title.text AS title, summary.text AS summary FROM crawled
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY object_id DESC) = 1
)"""

PARSED_MESSAGES_CTE = rf"""
message_texts AS MATERIALIZED (
    SELECT msg_offset, try(decode(msg_value)) AS text FROM news_messages
),
message_objects AS MATERIALIZED (
    SELECT * FROM message_texts WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
),
readable AS MATERIALIZED (
    SELECT msg_offset, text ->> 'body' AS body, text ->> 'title' AS title,
        text ->> 'summary' AS summary, text ->> 'region' AS region,
        CASE WHEN regexp_full_match(text ->> 'timestamp', '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(text ->> 'timestamp', '%Y-%m-%d %H:%M:%S')::TIMESTAMPTZ
        END AS event_time,
        text ->> 'rawCategory' AS raw_category, text ->> 'url' AS url,
        {language_sql("(text ->> 'region')")} AS lang
    FROM message_objects
)"""

EXTRACTABLE_FILTER = "body IS NOT NULL AND url IS NOT NULL AND region <> 'canada'"

# The next three CTE fragments require a "texts" relation with columns id, lang and body.
SENTENCES_CTE = """
sentences AS (
    SELECT id, sentence, (place - 1)::INT AS sentence_no,
        (sum(length(sentence)) OVER (PARTITION BY id ORDER BY place))::INT AS end_offset
    FROM (
        SELECT id, unnest(found) AS sentence, generate_subscripts(found, 1) AS place
        FROM (SELECT id, regexp_extract_all(body, '[^.!?]*[.!?]+|[^.!?]+') AS found FROM texts)
    )
)"""

SCORED_SENTENCES_CTE = rf"""{SENTENCES_CTE},
sentence_words AS (
    SELECT id, sentence_no, lower(unnest(regexp_extract_all(sentence, '\p{{L}}+'))) AS word
    FROM sentences
),
scored_sentences AS (
    SELECT id, sentence_no, end_offset, count(word)::INT AS word_count,
        count(polarity)::INT AS hits, coalesce(avg(polarity), 0) AS polarity
    FROM sentences LEFT JOIN sentence_words USING (id, sentence_no)
        LEFT JOIN polarity_lexicon USING (word)
    GROUP BY id, sentence_no, end_offset
)"""

FOUND_NAMES_CTE = f"""
candidates AS (
    SELECT id, lang, regexp_extract(piece, '{NAME}') AS entity,
        (sum(length(piece)) OVER (PARTITION BY id ORDER BY place) - length(entity))::INT
            AS start_offset
    FROM (
        SELECT id, lang, unnest(found) AS piece, generate_subscripts(found, 1) AS place
        FROM (SELECT id, lang, regexp_extract_all({SINGLE_LINE_BODY}, '(?s).*?{NAME}') AS found FROM texts)
    )
),
found_names AS (
    SELECT * FROM candidates c
    WHERE NOT EXISTS (FROM stop_words s WHERE s.lang = c.lang AND s.word = lower(c.entity))
)"""

EXTRACTED_MENTIONS_CTE = f"""{SCORED_SENTENCES_CTE}, {FOUND_NAMES_CTE},
extracted AS (
    SELECT n.id, start_offset, entity, polarity AS sentiment, url, region, event_time
    FROM found_names n
        ASOF JOIN scored_sentences s ON n.id = s.id AND n.start_offset <= s.end_offset
        JOIN texts t ON t.id = n.id
)"""

VALIDATED_LINES_CTE = rf"""
line_objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(json_line) THEN
        CASE WHEN json_type(json_line) = 'OBJECT' THEN json_line END END AS line
    FROM window_lines
),
line_fields AS MATERIALIZED (
    SELECT *, line ->> 'region' AS region, line ->> 'entity' AS entity,
        CASE WHEN regexp_full_match(line ->> '$.window.start',
                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{{3}}(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(line ->> '$.window.start' AS TIMESTAMPTZ) END AS window_start,
        line ->> '$."collect_list(url)"[*]' AS urls,
        list_transform(line ->> '$."collect_list(sentiment)"[*]', lambda item: {score("item")})
            AS scores,
        json_type(line, '$."collect_list(url)"[*]')
            || json_type(line, '$."collect_list(sentiment)"[*]') AS item_types
    FROM line_objects
),
checked_lines AS (
    SELECT *, CASE
        WHEN line IS NULL THEN 'not_json'
        WHEN json_type(line, ['$.window.start', '$.region', '$.entity',
                '$."collect_list(sentiment)"', '$."collect_list(url)"'])
            IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR', 'ARRAY', 'ARRAY']
            THEN 'missing_field'
        WHEN window_start IS NULL THEN 'bad_start'
        WHEN len(urls) <> len(scores) OR len(urls) = 0 THEN 'unpaired'
        WHEN list_distinct(item_types) <> ['VARCHAR'] OR list_count(scores) < len(scores)
            OR list_count(urls) < len(urls) THEN 'bad_item'
    END AS reason
    FROM line_fields
),
line_scores AS (
    SELECT file_name, line_no, (generate_subscripts(urls, 1) - 1)::INT AS item_no, window_start,
        region, entity, unnest(urls) AS url, unnest(scores) AS sentiment
    FROM checked_lines WHERE reason IS NULL
)"""

WINDOWED_MENTIONS_CTE = f"""
timed AS (
    SELECT *, {WINDOW_START} AS window_start,
        (epoch(max(window_start) OVER ()) - epoch(window_start))::BIGINT // 1800 AS age
    FROM mentions WHERE event_time IS NOT NULL
)"""

CURRENT_REPORT_CTE = f"""{WINDOWED_MENTIONS_CTE},
report_articles AS (
    SELECT region AS country, entity AS name, url, {MEAN_SCORE} AS sentiment
    FROM timed WHERE age <= 1 GROUP BY ALL
),
report AS (
    SELECT country, name, count(*) AS value, avg(sentiment) AS avg_sentiment
    FROM report_articles GROUP BY ALL
)"""
