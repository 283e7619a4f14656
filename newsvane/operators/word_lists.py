"""Sentiment lexicon lookups and stop-word filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.functions.arrays import bind, dictionary, mean_or_zero
from newsvane.functions.text import sentences, words
from newsvane.operators.skew import lookup_join

MAX_INLINE_WORDS = 100_000


def with_lexicon_hits(
    df: DataFrame,
    text_col: str,
    lexicon: DataFrame,
    max_inline_words: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Add ``hits``, an array with a ``struct<word, lang, polarity>`` for each lexicon match in ``text_col``.

    ``df`` is a static DataFrame or a streaming micro-batch. A lexicon of up to ``max_inline_words`` is
    inlined in the query plan to avoid a shuffle. A larger one is joined, with the same result.
    """
    entries = lexicon.select("word", "lang", "polarity").take(max_inline_words + 1)
    if len(entries) > max_inline_words:
        return _join_lexicon(df, text_col, lexicon)
    lookup_entry = dictionary(
        {entry.word: entry.asDict() for entry in entries},
        "struct<word: string, lang: string, polarity: double>",
    )
    return df.withColumn(
        "hits", F.array_compact(F.transform(words(text_col), lookup_entry))
    )


def _join_lexicon(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    with_digest = df.withColumn("_digest", F.sha2(text_col, 256))
    hits = (
        with_digest.select("_digest", text_col)
        .distinct()
        .select("_digest", F.explode(words(text_col)).alias("word"))
        .join(lexicon, "word")
        .groupBy("_digest")
        .agg(F.collect_list(F.struct("word", "lang", "polarity")).alias("hits"))
    )
    scored = lookup_join(with_digest, hits, ["_digest"], "left")
    return scored.select(*df.columns, F.coalesce("hits", F.array()).alias("hits"))


def with_sentence_polarities(
    articles: DataFrame,
    lexicon: DataFrame,
    output_col: str,
    max_inline_words: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Add ``output_col``, an array with the polarity of each sentence in ``body``.

    Sentences are scored with the lexicon entries for the article's ``lang``. A lexicon larger than
    ``max_inline_words`` is joined instead of inlined in the query plan, with the same result.
    """
    lexicon = lexicon.select("lang", "word", "polarity")
    if lexicon.limit(max_inline_words + 1).count() > max_inline_words:
        return _join_sentence_polarities(articles, lexicon, output_col)
    lookup_polarity = dictionary(
        {f"{lang} {word}": polarity for lang, word, polarity in lexicon.collect()},
        "double",
    )

    def score_sentence(sentence: Column) -> Column:
        scores = F.transform(
            words(sentence),
            lambda word: lookup_polarity(F.concat("lang", F.lit(" "), word)),
        )
        return bind(F.array_compact(scores), mean_or_zero)

    return articles.withColumn(
        output_col, F.transform(sentences("body"), score_sentence)
    )


def _join_sentence_polarities(
    articles: DataFrame, lexicon: DataFrame, output_col: str
) -> DataFrame:
    with_digest = articles.withColumn("_digest", F.sha2("body", 256))
    join_keys = ["_digest", "lang"]
    tokens = (
        with_digest.select(*join_keys, "body")
        .distinct()
        .select(
            *join_keys, F.posexplode(sentences("body")).alias("sentence_no", "sentence")
        )
        .select(
            *join_keys, "sentence_no", F.explode_outer(words("sentence")).alias("word")
        )
    )
    polarities = (
        lookup_join(tokens, lexicon, ["lang", "word"], "left")
        .groupBy(*join_keys, "sentence_no")
        .agg(F.coalesce(F.avg("polarity"), F.lit(0.0)).alias("polarity"))
        .groupBy(*join_keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("sentence_no", "polarity"))
            ).polarity.alias(output_col)
        )
    )
    scored = lookup_join(with_digest, polarities, join_keys, "left")
    return scored.select(
        *articles.columns, F.coalesce(output_col, F.array()).alias(output_col)
    )


def drop_stop_words(entities: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose lowercased ``entity`` exactly matches a stop word for their ``lang``."""
    return entities.join(
        _alias_stop_word_columns(stop_words), _is_stop_word(), "left_anti"
    )


def flag_stop_words(entities: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``is_stop_word``, which is true for the rows that :func:`drop_stop_words` removes."""
    joined = entities.join(
        _alias_stop_word_columns(stop_words).distinct(), _is_stop_word(), "left"
    )
    return joined.select(
        *entities.columns, F.col("_stop_word").isNotNull().alias("is_stop_word")
    )


def _alias_stop_word_columns(stop_words: DataFrame) -> DataFrame:
    return stop_words.select(
        F.col("lang").alias("_stop_lang"), F.col("word").alias("_stop_word")
    )


def _is_stop_word() -> Column:
    return (F.col("lang") == F.col("_stop_lang")) & (
        F.lower("entity") == F.col("_stop_word")
    )
