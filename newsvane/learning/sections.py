"""Classify documents into news sections, since many arrive without one."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsvane.functions.text import normalize_category, words
from newsvane.operators.feed import first_link_field
from newsvane.operators.skew import lookup_join
from newsvane.session import materialize, materialize_to_parquet

# Sentinel token added to every document, so that predictions fall back to the most frequent section.
_FALLBACK = ""


@dataclass(frozen=True)
class SectionModel:
    """Naive Bayes classifier that weights each word by how informative it is about the section.

    The weight is the KL divergence between the section distribution of documents containing the word
    and the prior (Lee et al., "Calculating feature weights in naive Bayes with Kullback-Leibler
    measure", 2011). This downweights the many words that only indicate an article's language. The
    model is a table of ``word``, ``label`` and ``evidence`` that is applied with a join.
    """

    evidence: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, smoothing: float = 5.0) -> Self:
        """Train on ``words`` and ``label``. Each word gets ``smoothing`` pseudo-counts, split by class prior."""
        labelled = documents.where(F.col("label").isNotNull())
        counts = materialize(_explode_words(labelled).groupBy("word", "label").count())
        class_counts = counts.where(F.col("word") == _FALLBACK)
        priors = class_counts.select(
            "label",
            (F.col("count") / class_counts.agg(F.sum("count")).scalar()).alias("prior"),
        )

        word_window = Window.partitionBy("word")
        prior, total = F.col("prior"), F.col("total")
        posterior = (F.col("count") + smoothing * prior) / total
        unseen_divergence = (
            (1 - F.sum(prior).over(word_window))
            * smoothing
            / total
            * F.log(smoothing / total)
        )
        divergence = (
            F.sum(posterior * F.log(posterior / prior)).over(word_window)
            + unseen_divergence
        )
        evidence = (
            counts.where(F.col("word") != _FALLBACK)
            .join(priors, "label")
            .withColumn("total", F.sum("count").over(word_window) + smoothing)
            .select(
                "word",
                "label",
                divergence * F.log1p(F.col("count") / (smoothing * prior)),
                "count",
            )
        )
        majority_class = class_counts.orderBy(F.desc("count"), "label").limit(1)
        evidence = evidence.union(
            majority_class.select("word", "label", F.lit(0.0), "count")
        )
        return cls(
            materialize_to_parquet(
                evidence.toDF("word", "label", "evidence", "documents"), "section-model"
            )
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Replace ``words`` with ``predicted_category``. The other columns must uniquely identify a document."""
        keys = [name for name in documents.columns if name != "words"]
        best_section = F.min(F.struct(-F.round("score", 9), "section")).section
        evidence = self.evidence.withColumnRenamed("label", "section")
        return (
            lookup_join(_explode_words(documents), evidence, ["word"], size="documents")
            .groupBy(*keys, "section")
            .agg(F.sum("evidence").alias("score"))
            .groupBy(*keys)
            .agg(best_section.alias("predicted_category"))
        )


def _explode_words(documents: DataFrame) -> DataFrame:
    distinct_words = F.array_append(F.array_distinct("words"), _FALLBACK)
    return documents.withColumn("word", F.explode(distinct_words)).drop("words")


def categorize_pending(feed: DataFrame, bookmark: str | None) -> DataFrame:
    """Train on the documents up to and including ``bookmark`` and predict the section of each later one."""
    body = first_link_field("body")
    documents = feed.where(body.isNotNull()).select(
        "object_id",
        F.nullif(normalize_category("raw_category"), F.lit("")).alias("label"),
        words(F.concat_ws(" ", "title.text", "summary.text", body)).alias("words"),
    )
    model = SectionModel.fit(documents.where(F.col("object_id") <= F.lit(bookmark)))
    pending = documents.where(F.col("object_id") > F.lit(bookmark))
    return model.predict(pending).withColumnRenamed("label", "given_category")
