"""Predefined queries that apply the corpus operators to whole tables.

Long outputs, such as token ids and cleaned texts, are reported as SHA-256 digests, which makes two
runs cheap to compare. The operators themselves return the full outputs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.llm.bpe import BpeTokenizer
from newsvane.llm.decontamination import contamination_report
from newsvane.llm.embedding_dedup import find_near_duplicate_vectors
from newsvane.llm.language_id import LanguageIdentifier
from newsvane.llm.language_model import LanguageModel
from newsvane.llm.pii import PiiModel
from newsvane.llm.pii_labelers import BASE_KINDS
from newsvane.llm.quality import QualityModel, grade_documents, grade_from_labels
from newsvane.llm.simhash import find_near_duplicate_groups
from newsvane.llm.substring_dedup import remove_repeated_passages
from newsvane.llm.tables import read_corpus_table

WORD_TOKENIZER_FILE = "word_bpe_49k.json"

_HELD_OUT_FOLD = 2


def load_word_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the lowercasing tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BpeTokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokens = load_word_tokenizer(tokenizer_dir).round_trip("text")
    return (
        _documents(spark, data_dir)
        .select("doc_id", tokens.alias("tokens"))
        .select(
            "doc_id",
            F.size("tokens.ids").cast("long").alias("n_tokens"),
            F.sha2(
                F.concat_ws(" ", F.col("tokens.ids").cast("array<string>")), 256
            ).alias("ids_sha256"),
            F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, along with its closest match."""
    return contamination_report(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""
    docs = _documents(spark, data_dir)
    spans_df = docs.select("doc_id", PiiModel.fit(docs).spans("text").alias("spans"))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade from toxic (0) to clean (2), and whether it is likely clean."""
    docs = _documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    ratings = labels.select(
        "doc_id", grade_from_labels(F.col("quality"), F.col("toxic")).alias("grade")
    )
    return grade_documents(docs, QualityModel.fit(docs, ratings))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven corpus folds."""
    docs = _documents(spark, data_dir)
    held_out = is_held_out(folds=7)
    model = LanguageModel.fit(docs.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the remaining text."""
    return remove_repeated_passages(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the labels out of training."""
    docs = _documents(spark, data_dir)
    held_out = is_held_out(folds=4)
    prediction = LanguageIdentifier.fit(docs.where(~held_out)).predict("text")
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id", held_out.alias("held_out"), "guess.*"
    )


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold of a ``folds``-way split. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(_HELD_OUT_FOLD)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", spread=True)
