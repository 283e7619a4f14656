"""DuckDB SQL equivalents of the plans in :mod:`newsvane.plans.text`."""

from newsvane.plans.common_sql import (
    CRAWLED_CTE,
    EXTRACTED_MENTIONS_CTE,
    SINGLE_LINE_BODY,
    FOUND_NAMES_CTE,
    MEAN_SCORE,
    NAME,
    PARSED_MESSAGES_CTE,
    SCORED_SENTENCES_CTE,
    SENTENCES_CTE,
    EXTRACTABLE_FILTER,
    WINDOW_START,
    language_sql,
    strip_sql,
)

_FEED_TEXTS_CTE = f"""{CRAWLED_CTE},
texts AS (
    SELECT object_id AS id, {language_sql("feed_region")} AS lang, body
    FROM crawled WHERE body IS NOT NULL
)"""

_SCREENED_SPANS_CTE = rf"""
spans AS (
    SELECT *, {strip_sql("span.surface")} AS entity, span.start_offset AS start_offset
    FROM (
        SELECT article_id, url, region, event_time, unnest(spans) AS span,
            (generate_subscripts(spans, 1) - 1)::INT AS span_no
        FROM model_annotations
    )
),
screened AS (
    SELECT *, CASE
        WHEN coalesce(entity, '') = '' THEN 'blank'
        WHEN NOT regexp_full_match(regexp_replace(entity, '[.# -]', '', 'g'), '\p{{L}}+')
            THEN 'not_alphabetic'
        WHEN EXISTS (FROM stop_words WHERE word = lower(entity) AND lang = {language_sql("region")})
            THEN 'stop_word'
        ELSE 'kept' END AS verdict
    FROM spans
)"""

_ALIGNED_MENTIONS_CTE = f"""{_SCREENED_SPANS_CTE},
model_sentences AS (
    SELECT article_id, unnest(sentence_scores, recursive := true),
        generate_subscripts(sentence_scores, 1) AS place
    FROM model_annotations
),
aligned AS (
    SELECT article_id, span_no, entity, end_offset AS sentence_end, polarity AS sentiment, url,
        region, event_time
    FROM screened JOIN model_sentences USING (article_id)
    WHERE verdict = 'kept' AND url IS NOT NULL AND end_offset >= start_offset
    QUALIFY row_number() OVER (PARTITION BY article_id, span_no ORDER BY end_offset, place) = 1
)"""

SPLIT_SENTENCES = f"""
WITH {_FEED_TEXTS_CTE}, {SENTENCES_CTE}
SELECT id AS object_id, sentence_no, (end_offset - length(sentence))::INT AS start_offset,
    end_offset, sentence
FROM sentences
"""

SENTENCE_POLARITY = f"""
WITH {_FEED_TEXTS_CTE}, {SCORED_SENTENCES_CTE}
SELECT id AS object_id, sentence_no, word_count, hits, polarity FROM scored_sentences
"""

ARTICLE_POLARITY_BY_LANGUAGE = rf"""
WITH {_FEED_TEXTS_CTE},
words AS (SELECT id, lower(unnest(regexp_extract_all(body, '\p{{L}}+'))) AS word FROM texts)
SELECT id AS object_id, t.lang, count(polarity)::INT AS shared_hits,
    coalesce(avg(polarity), 0) AS shared_polarity,
    (count(polarity) FILTER (l.lang = t.lang))::INT AS own_hits,
    coalesce(avg(polarity) FILTER (l.lang = t.lang), 0) AS own_polarity
FROM texts t LEFT JOIN words USING (id) LEFT JOIN polarity_lexicon l USING (word)
GROUP BY id, t.lang
"""

FIND_ENTITIES = f"""
WITH {_FEED_TEXTS_CTE}, {FOUND_NAMES_CTE}
SELECT id AS object_id, start_offset, entity, lang FROM found_names
"""

DOCUMENT_ENTITY_INDEX = f"""
SELECT lang, entity, count(*) AS occurrences, count(DISTINCT doc_id) AS document_count,
    min(doc_id) AS first_doc_id
FROM (
    SELECT doc_id, lang, unnest(regexp_extract_all({SINGLE_LINE_BODY}, '{NAME}')) AS entity
    FROM (SELECT doc_id, lang, text AS body FROM documents)
)
GROUP BY ALL
"""

EXTRACT_MENTIONS = f"""
WITH {PARSED_MESSAGES_CTE}, texts AS (SELECT msg_offset AS id, * FROM readable WHERE {EXTRACTABLE_FILTER}), {EXTRACTED_MENTIONS_CTE}
SELECT id AS msg_offset, * EXCLUDE (id) FROM extracted
"""

SCREEN_ENTITY_SPANS = f"""
WITH {_SCREENED_SPANS_CTE} SELECT article_id, span_no, entity, start_offset, verdict FROM screened
"""

ENTITY_POSITIONS = f"""
WITH {_SCREENED_SPANS_CTE}
SELECT article_id, entity, count(*)::INT AS occurrences,
    list(start_offset ORDER BY start_offset) AS positions
FROM screened WHERE verdict = 'kept' AND start_offset IS NOT NULL GROUP BY ALL
"""

ALIGN_MENTIONS = f"WITH {_ALIGNED_MENTIONS_CTE} SELECT * FROM aligned"

MODEL_ENTITY_REPORT = f"""
WITH {_ALIGNED_MENTIONS_CTE}
SELECT region AS country, entity AS name, count(*) AS value, avg(sentiment) AS avg_sentiment
FROM (
    SELECT region, entity, url, {MEAN_SCORE} AS sentiment FROM aligned
    WHERE event_time >= (SELECT max({WINDOW_START}) - INTERVAL 30 MINUTE FROM aligned)
    GROUP BY ALL
)
GROUP BY ALL
"""

ENTITY_SENTIMENT_DRIVERS = f"""
WITH {PARSED_MESSAGES_CTE}, texts AS (SELECT msg_offset AS id, * FROM readable WHERE {EXTRACTABLE_FILTER}),
{SCORED_SENTENCES_CTE}, {FOUND_NAMES_CTE},
weighed AS (
    SELECT n.id, sentence_no, region, entity, url,
        hits * count(*) OVER (PARTITION BY region, entity, url)
            * count(DISTINCT url) OVER (PARTITION BY region, entity) AS divisor
    FROM found_names n
        ASOF JOIN scored_sentences s ON n.id = s.id AND n.start_offset <= s.end_offset
        JOIN texts t ON t.id = n.id
)
SELECT region AS country, entity AS name, word, count(DISTINCT url) AS articles,
    sum(polarity / divisor) AS contribution
FROM weighed JOIN sentence_words USING (id, sentence_no) JOIN polarity_lexicon USING (word) GROUP BY ALL
"""
