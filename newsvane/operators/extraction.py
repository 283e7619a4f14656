"""Extract sentences, entities and scored mentions from article bodies using rules and word lists.

Extraction is row-wise, so it needs no shuffle. Each operator passes the columns other than
``body`` through to its result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.functions import text
from newsvane.functions.arrays import bind, boundary_offsets, mean_or_zero
from newsvane.operators.skew import broadcast_if_small
from newsvane.operators.word_lists import (
    MAX_INLINE_WORDS,
    drop_stop_words,
    with_lexicon_hits,
    with_sentence_polarities,
)


def split_sentences(articles: DataFrame) -> DataFrame:
    """Split each body into one row per sentence, with its number and its offsets in the body."""
    sentences_with_offsets = bind(
        text.sentences("body"),
        lambda sentences: F.arrays_zip(
            sentences, F.slice(boundary_offsets(sentences), F.lit(1), F.size(sentences))
        ),
    ).cast("array<struct<sentence: string, start_offset: int>>")
    passthrough_columns = _non_body_columns(articles)
    return articles.select(
        *passthrough_columns,
        F.posexplode(sentences_with_offsets).alias("sentence_no", "located"),
    ).select(
        *passthrough_columns,
        "sentence_no",
        "located.start_offset",
        (F.col("located.start_offset") + F.length("located.sentence")).alias(
            "end_offset"
        ),
        "located.sentence",
    )


def score_sentences(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each sentence's word count, lexicon hit count and mean hit polarity (0 if no hits)."""
    passthrough_columns = _non_body_columns(articles)
    sentences = articles.select(
        *passthrough_columns,
        F.posexplode(text.sentences("body")).alias("sentence_no", "sentence"),
    )
    return with_lexicon_polarity(sentences, lexicon, "polarity").select(
        *passthrough_columns,
        "sentence_no",
        F.regexp_count("sentence", F.lit(text.WORD_PATTERN)).alias("word_count"),
        F.size("hits").alias("hits"),
        "polarity",
    )


def with_lexicon_polarity(
    sentences: DataFrame, lexicon: DataFrame, output_column: str
) -> DataFrame:
    """Add each ``sentence``'s lexicon ``hits``, and their mean polarity (0 if no hits) as ``output_column``."""
    return with_lexicon_hits(sentences, "sentence", lexicon).withColumn(
        output_column, mean_or_zero(F.col("hits.polarity"))
    )


def compare_polarity_by_language(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each body against both the full lexicon and only the entries for its own ``lang``."""
    same_language_hits = F.filter("hits", lambda hit: hit.lang == F.col("lang"))
    return (
        with_lexicon_hits(articles, "body", lexicon)
        .withColumn("own", same_language_hits)
        .select(
            *_non_body_columns(articles),
            F.size("hits").alias("shared_hits"),
            mean_or_zero(F.col("hits.polarity")).alias("shared_polarity"),
            F.size("own").alias("own_hits"),
            mean_or_zero(F.col("own.polarity")).alias("own_polarity"),
        )
    )


def find_entities(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``entity`` and ``start_offset`` for each capitalised name, excluding stop words for ``lang``."""
    occurrences = F.inline(text.located_names("body")).alias("entity", "start_offset")
    return drop_stop_words(
        articles.select(*_non_body_columns(articles), occurrences), stop_words
    )


def filter_articles_with_mentions(
    articles: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Keep the articles, bodies included, in which :func:`find_entities` finds an entity. Supports streaming."""
    stop_words_by_lang = broadcast_if_small(
        stop_words.groupBy("lang").agg(F.collect_list("word").alias("_stop_words"))
    )

    def is_mention(name: Column) -> Column:
        return ~F.array_contains("_stop_words", F.lower(name)).eqNullSafe(True)

    return (
        articles.join(stop_words_by_lang, "lang", "left")
        .where(F.exists(text.names("body"), is_mention))
        .drop("_stop_words")
    )


def extract_mentions(
    articles: DataFrame,
    stop_words: DataFrame,
    lexicon: DataFrame,
    with_offsets: bool = False,
    with_hits: bool = False,
) -> DataFrame:
    """Return one row per mention, with its ``entity`` and the ``sentiment`` of its sentence.

    Only sentences containing a name are scored, once each. ``with_offsets`` adds ``start_offset``
    at the cost of a second pass over the text. ``with_hits`` adds the sentence's lexicon ``hits``.
    """
    passthrough_columns = _non_body_columns(articles)

    def zip_with_sentences(scopes: Column) -> Column:
        offsets = [boundary_offsets(scopes)] if with_offsets else []
        return F.arrays_zip(text.sentences("body"), scopes, *offsets)

    fields = (
        ["sentence", "scope", "scope_offset"] if with_offsets else ["sentence", "scope"]
    )
    sentences = articles.select(
        *passthrough_columns,
        F.inline(bind(text.sentence_scopes("body"), zip_with_sentences)).alias(*fields),
    ).where(F.col("scope").rlike(text.NAME))
    scored_sentences = with_lexicon_polarity(sentences, lexicon, "sentiment")
    if with_hits:
        passthrough_columns = [*passthrough_columns, "hits"]
    if with_offsets:
        mentions = scored_sentences.select(
            "*",
            F.inline(text.located_names("scope")).alias("entity", "offset_in_scope"),
        ).select(
            *passthrough_columns,
            "sentiment",
            "entity",
            (F.col("scope_offset") + F.col("offset_in_scope")).alias("start_offset"),
        )
    else:
        entity = F.explode(text.names("scope")).alias("entity")
        mentions = scored_sentences.select(*passthrough_columns, "sentiment", entity)
    return drop_stop_words(mentions, stop_words)


def annotate_with_rules(
    articles: DataFrame, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> DataFrame:
    """Replace ``body`` with ``sentence_scores`` and ``spans`` in the same format as model output.

    Spans are the capitalised names. Sentences are scored with the lexicon entries for the article's
    ``lang``, and the lexicon can be of any size.
    """
    valid_articles = articles.dropna(subset=["body", "lang"])
    end_offsets = F.filter(
        boundary_offsets(text.sentences("body")), lambda offset: offset > 0
    )
    scores = F.arrays_zip(end_offsets, "_polarities").cast(
        "array<struct<end_offset: int, polarity: double>>"
    )
    spans = text.located_names("body").cast(
        "array<struct<surface: string, start_offset: int>>"
    )
    return with_sentence_polarities(
        valid_articles, lexicon, "_polarities", max_inline_words
    ).select(
        *_non_body_columns(articles),
        scores.alias("sentence_scores"),
        spans.alias("spans"),
    )


def build_entity_index(documents: DataFrame) -> DataFrame:
    """Index a plain text archive by ``lang`` and entity: occurrence count, document count and first document id."""
    # Detect each name's first occurrence within the row to avoid the extra shuffle of a distinct count.
    names_with_previous = bind(
        F.sort_array(text.names("text")),
        lambda names: F.arrays_zip(names, F.array_prepend(names, "")),
    )
    return (
        documents.select(
            "doc_id", "lang", F.inline(names_with_previous).alias("entity", "before")
        )
        .where(F.col("entity").isNotNull())
        .groupBy("lang", "entity")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(F.col("entity") != F.col("before")).alias("document_count"),
            F.min("doc_id").alias("first_doc_id"),
        )
    )


def _non_body_columns(articles: DataFrame) -> list[str]:
    return [name for name in articles.columns if name != "body"]
