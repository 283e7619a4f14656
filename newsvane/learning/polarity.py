"""A sentence-level sentiment model trained on human ratings."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.functions.text import words
from newsvane.learning.ridge import WEIGHTS_SCHEMA, fit_ridge
from newsvane.operators.skew import lookup_join

# Added to every sentence, so its weight is the predicted rating of a sentence with no known words.
_INTERCEPT_TERM = ""


def _to_language_terms(tokens: Column) -> Column:
    """Append the language to each token, since the same spelling can mean different things across languages."""
    return F.transform(tokens, lambda word: F.concat(word, F.lit(" "), F.col("lang")))


def _build_training_examples(sentences: DataFrame, terms: Column) -> DataFrame:
    rated = sentences.dropna(subset=["sentence", "rating"])
    return rated.select(terms.alias("terms"), F.col("rating").alias("label"))


def learn_lexicon(
    sentences: DataFrame,
    lexicon: DataFrame,
    min_sentences: int = 5,
    penalty: float = 5.0,
) -> DataFrame:
    """Return a learned weight for each frequent word per language, alongside its polarity in ``lexicon``.

    Ridge regression models a sentence's rating as the sum of its word weights.
    Languages share no terms, so a single fit covers all of them.
    """
    weights = fit_ridge(
        _build_training_examples(sentences, _to_language_terms(words("sentence"))),
        penalty,
        min_sentences,
    )
    word_and_lang = F.split("term", " ", 2)
    return (
        weights.withColumns({"word": word_and_lang[0], "lang": word_and_lang[1]})
        .join(
            lexicon.select("word", F.col("polarity").alias("listed_polarity")),
            "word",
            "left",
        )
        .select(
            "lang",
            "word",
            F.col("examples").alias("sentence_count"),
            "weight",
            "listed_polarity",
        )
    )


@dataclass(frozen=True)
class PolarityModel:
    """A per-language linear bag-of-words model, stored as a table so that any Spark job can apply it."""

    weights: DataFrame

    @classmethod
    def fit(
        cls, sentences: DataFrame, min_sentences: int = 2, penalty: float = 5.0
    ) -> Self:
        """Train on the rows where ``lang``, ``sentence`` and ``rating`` are all non-null."""
        return cls(
            fit_ridge(
                _build_training_examples(sentences, cls._features()),
                penalty,
                min_sentences,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.schema(WEIGHTS_SCHEMA).parquet(path))

    def save(self, path: str) -> None:
        self.weights.write.parquet(path)

    def score(self, sentences: DataFrame, key: str) -> DataFrame:
        """Return ``key``, ``lang`` and a ``polarity`` in [-1, 1] for each row with a non-null ``sentence``."""
        weight_sum = F.coalesce(F.sum("weight"), F.lit(0.0))
        terms = sentences.where(F.col("sentence").isNotNull()).select(
            key, "lang", F.explode(self._features()).alias("term")
        )
        return (
            lookup_join(terms, self.weights, ["term"], "left", size="examples")
            .groupBy(key, "lang")
            .agg(
                F.least(F.greatest(weight_sum, F.lit(-1.0)), F.lit(1.0)).alias(
                    "polarity"
                )
            )
        )

    @staticmethod
    def _features() -> Column:
        return _to_language_terms(F.array_append(words("sentence"), _INTERCEPT_TERM))
