"""Plans that extract sentences, entities and mentions from article bodies and language-model output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newsvane.operators import annotations, extraction, rollup
from newsvane.operators.articles import (
    decode_articles_with_body,
    get_extractable_articles,
)
from newsvane.operators.drivers import compute_sentiment_drivers
from newsvane.operators.feed import extract_article_bodies
from newsvane.operators.gazetteer import find_gazetteer_matches
from newsvane.session import materialize, materialize_to_parquet
from newsvane.sources.tables import table_exists, read_table
from newsvane.sources.word_lists import starter_lexicon


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed document into sentences with their offsets."""
    return extraction.split_sentences(
        _read_article_bodies(spark, data_dir).drop("lang")
    )


def sentence_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sentence using one lexicon shared by all languages."""
    lexicon = read_table(spark, data_dir, "polarity_lexicon")
    return extraction.score_sentences(
        _read_article_bodies(spark, data_dir).drop("lang"), lexicon
    )


def article_polarity_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with both the shared lexicon and the subset for the document's language."""
    lexicon = read_table(spark, data_dir, "polarity_lexicon")
    return extraction.compare_polarity_by_language(
        _read_article_bodies(spark, data_dir), lexicon
    )


def find_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every occurrence of a capitalised name in the feed."""
    stop_words = read_table(spark, data_dir, "stop_words")
    entities = extraction.find_entities(
        _read_article_bodies(spark, data_dir), stop_words
    )
    return entities.select("object_id", "start_offset", "entity", "lang")


def gazetteer_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every gazetteer match in the feed, including dotted, hyphenated and tag forms."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return find_gazetteer_matches(
        _read_article_bodies(spark, data_dir), gazetteer, "object_id"
    )


def document_entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an entity index from the plain-text ``documents`` table."""
    return extraction.build_entity_index(
        read_table(spark, data_dir, "documents", spread=True)
    )


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mention table from the topic: one row per entity occurrence, with its sentence's score."""
    messages = read_table(spark, data_dir, "news_messages", spread=True)
    mentions = extraction.extract_mentions(
        get_extractable_articles(messages, need_time=False),
        read_table(spark, data_dir, "stop_words"),
        read_table(spark, data_dir, "polarity_lexicon"),
        with_offsets=True,
    )
    columns = [
        "msg_offset",
        "start_offset",
        "entity",
        "sentiment",
        "url",
        "region",
        "event_time",
    ]
    return materialize_to_parquet(mentions.select(*columns), "mentions")


def entity_sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lexicon word's contribution to sentiment per country and entity."""
    articles = get_extractable_articles(
        read_table(spark, data_dir, "news_messages", spread=True), need_time=False
    )
    word_lists = (
        read_table(spark, data_dir, name) for name in ("stop_words", "polarity_lexicon")
    )
    return compute_sentiment_drivers(
        extraction.extract_mentions(articles, *word_lists, with_hits=True)
    )


def annotate_with_model(
    spark: SparkSession,
    data_dir: str,
    loader: annotations.ModelLoader | None = None,
    excluded_regions: Sequence[str] = (),
) -> DataFrame:
    """Annotate each article with the model for its language and return a ``model_annotations`` table.

    Without a ``loader``, apply the text rules natively in Spark, using the lexicon table if it
    exists and the starter lexicon otherwise.
    """
    articles = decode_articles_with_body(
        read_table(spark, data_dir, "news_messages", spread=True), excluded_regions
    ).select("msg_offset", "region", "lang", "url", "event_time", "body")
    if loader is None:
        has_lexicon = table_exists(spark, data_dir, "polarity_lexicon")
        lexicon = (
            read_table(spark, data_dir, "polarity_lexicon")
            if has_lexicon
            else starter_lexicon(spark)
        )
        annotated = extraction.annotate_with_rules(articles, lexicon)
    else:
        annotated = annotations.annotate_with_model(articles, loader)
    return annotated.withColumnRenamed("msg_offset", "article_id")


def screen_entity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each entity span predicted by a language model."""
    return annotations.validate_spans(
        *_read_annotations_and_stop_words(spark, data_dir)
    )


def entity_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets of each valid entity in each annotated article."""
    return annotations.entity_positions(
        *_read_annotations_and_stop_words(spark, data_dir)
    )


def align_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert model annotations to mentions by assigning each valid span its sentence's polarity."""
    return annotations.align_mentions(
        *_read_annotations_and_stop_words(spark, data_dir)
    )


def model_entity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current entity report from model annotations instead of the built-in rules."""
    mentions = align_mentions(spark, data_dir).drop(
        "article_id", "span_no", "sentence_end"
    )
    return rollup.entity_report(materialize(mentions))


def _read_article_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_article_bodies(
        read_table(spark, data_dir, "feed_documents", spread=True)
    )


def _read_annotations_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "model_annotations", spread=True),
        read_table(spark, data_dir, "stop_words"),
    )
