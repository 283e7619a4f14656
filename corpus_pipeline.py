"""Pipeline that turns raw documents into training tokens using the ``newsvane.llm`` operators.

Each stage consumes the full output of the previous one. Stage output is materialized as Parquet in
the session's shared directory, so losing an executor recomputes at most part of one stage.

All stages accept full texts of any length, pass through arbitrary extra columns (including nulls),
and return empty output for empty input. Only deduplication uses ids or drops duplicate rows.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.llm.decontamination import drop_contaminated
from newsvane.llm.language_id import LanguageIdentifier, filter_by_language_score
from newsvane.llm.pii import PiiModel, redact_personal_data
from newsvane.llm.queries import load_word_tokenizer
from newsvane.llm.simhash import drop_near_duplicates
from newsvane.llm.tables import read_corpus_table
from newsvane.session import build_session, materialize_to_parquet
from newsvane.sources.tables import repartition_if_few_files


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters or match none of the corpus languages.

    The model is trained on the ``lang`` labels; labelled and unlabelled documents are both classified
    by their text. If the corpus has no labels, every document containing a letter is kept.
    """
    return filter_by_language_score(docs, LanguageIdentifier.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per group of exact and near duplicates; null and blank texts form one group.

    The row with the smallest id is kept. Ties between equal or null ids are broken by text hash.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Rows with no PII or null text are unchanged."""
    return redact_personal_data(docs, PiiModel.fit(docs), length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids``, ``n_tokens`` and ``decoded_sha256`` columns.

    ``decoded_sha256`` is a hash of the decoded tokens, so consumers can verify that they have the
    right vocabulary. All rows are kept; null or empty text produces no tokens.
    """
    tokens = F.col("token_ids")
    return docs.withColumn(
        "token_ids", load_word_tokenizer().round_trip("text")
    ).withColumns(
        {
            "token_ids": tokens.ids,
            "n_tokens": F.size(tokens.ids).cast("long"),
            "decoded_sha256": F.sha2(tokens.decoded, 256),
        }
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the redacted, tokenized rows."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(
            stage(spark, repartition_if_few_files(docs, docs), data_dir), name
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output_dir
    )
