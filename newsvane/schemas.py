"""Explicit schemas as DDL strings. The library never infers a schema from data."""

FEED_SCHEMA = """
    object_id string, time_stamp timestamp, feed_region string, raw_category string,
    title struct<text: string>, summary struct<text: string>,
    links array<struct<body: string, final_url: string>>
"""

# FEED_SCHEMA with the field names used by the crawler's document store.
CRAWLER_FEED_SCHEMA = """
    _id string, TimeStamp timestamp, FeedRegion string, RawCategory string,
    Title struct<Text: string>, Summary struct<Text: string>,
    Links array<struct<Body: string, FinalUrl: string>>
"""

FEED_REJECTS_SCHEMA = f"{FEED_SCHEMA}, raw_line string, reason string"

BOOKMARKS_SCHEMA = "bookmark_id string, last_id_enqueued string, run_at timestamp"

MESSAGES_SCHEMA = """
    msg_offset bigint, topic string, msg_key binary, msg_value binary, appended_at timestamp
"""

# Schema of the JSON payload in msg_value.
ARTICLE_JSON_SCHEMA = """
    body string, title string, summary string, region string, timestamp string,
    rawCategory string, url string
"""

ANNOTATIONS_SCHEMA = """
    article_id bigint, region string, url string, event_time timestamp,
    sentence_scores array<struct<end_offset: int, polarity: double>>,
    spans array<struct<surface: string, start_offset: int>>
"""

MENTIONS_SCHEMA = """
    entity string, sentiment double, url string, region string, event_time timestamp,
    arrived_at timestamp
"""

WINDOW_LINES_SCHEMA = (
    "file_name string, line_no bigint, json_line string, written_at timestamp"
)

STATE_SCHEMA = """
    window_start timestamp, region string, entity string, url string, score_sum double,
    score_count bigint
"""

LABELED_SENTENCES_SCHEMA = """
    sentence_id bigint, lang string, fold string, sentence string, rating double,
    name_spans array<struct<start_offset: int, end_offset: int>>
"""

STOP_WORDS_SCHEMA = "lang string, word string"

LEXICON_SCHEMA = "word string, lang string, polarity double"

GAZETTEER_SCHEMA = (
    "entry_id bigint, entity string, lang string, kind string, redirect_to bigint"
)

COUNTRY_STYLES_SCHEMA = """
    country string, mask_file string, width int, height int, title_color string,
    palette array<string>
"""

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

TABLE_SCHEMAS = {
    "feed_documents": FEED_SCHEMA,
    "feed_bookmarks": BOOKMARKS_SCHEMA,
    "news_messages": MESSAGES_SCHEMA,
    "model_annotations": ANNOTATIONS_SCHEMA,
    "mentions": MENTIONS_SCHEMA,
    "window_lines": WINDOW_LINES_SCHEMA,
    "saved_state": STATE_SCHEMA,
    "labeled_sentences": LABELED_SENTENCES_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "polarity_lexicon": LEXICON_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "country_styles": COUNTRY_STYLES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}
