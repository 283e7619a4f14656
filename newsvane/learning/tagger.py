"""A named-entity tagger trained on sentences with human-annotated name spans."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.functions.arrays import bind
from newsvane.functions.text import (
    WHITESPACE_PATTERN,
    extract_matches_with_offsets,
    extract_matches,
)
from newsvane.learning.clues import (
    BEGINS,
    CONTINUES,
    OUTSIDE,
    build_feature_templates,
    build_name_finder,
)
from newsvane.session import materialize

# Matches a dotted abbreviation, a word (with hyphens and optional "#"), a number, or any other non-space character.
_TOKEN_PATTERN = rf"(?:\p{{Lu}}\.){{2,}}+|#?\p{{L}}[\p{{L}}\p{{M}}-]*+|\p{{N}}++|[^{WHITESPACE_PATTERN}]"

# Matches a sentence. As in the annotated data, a dotted abbreviation is not a sentence boundary.
_SENTENCE_PATTERN = r"(?:(?:\p{Lu}\.){2,}+|\p{L}++|[^.!?])++[.!?]*+"

# Column names for a token's context window, keyed by offset from the token.
_SHAPE_COLUMNS = {offset: f"_shape_{offset + 2}" for offset in range(-2, 3)}
_WORD_COLUMNS = {offset: f"_word_{offset + 1}" for offset in range(-1, 2)}

# Feature hashing keeps the model size fixed regardless of the vocabulary size.
_NUM_FEATURES = 2**15
_MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class NameTagger:
    """BIO tagger that classifies each token as beginning, inside or outside a name.

    Features are the text and word shape of the token and its neighbours. Unlike the capitalisation
    heuristic, it can therefore skip a sentence's first word and keep a lowercase particle inside a name.
    """

    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls, sentences: DataFrame, penalty: float = 1.0, tolerance: float = 1e-3
    ) -> Self:
        """Train on the rows where both ``sentence`` and ``name_spans`` are non-null.

        Training stops when the loss improves by no more than ``tolerance`` relative to its initial value.
        """
        annotated = sentences.dropna(subset=["sentence", "name_spans"])
        tokens = _tokenize_sentences(annotated).select("clues", "label")
        # Add one featureless example per class so that all three exist even in a tiny training set.
        dummy_examples = sentences.sparkSession.range(3, numPartitions=1).select(
            F.array(), "id"
        )
        examples = materialize(
            _hash_features(tokens.union(dummy_examples)).drop("clues")
        )
        estimator = LogisticRegression(
            maxIter=_MAX_ITERATIONS,
            tol=tolerance,
            regParam=penalty / examples.count(),
            standardization=False,
        )
        return cls(estimator.fit(examples))

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.model.save(path)

    def tag(self, sentences: DataFrame, key: str) -> DataFrame:
        """Return ``key``, ``start_offset``, ``end_offset`` and ``entity`` for each name in ``sentence``."""
        texts = sentences.select(key, "sentence").dropna()
        find_names = build_name_finder(
            self.model.coefficientMatrix.toArray(), self.model.interceptVector.toArray()
        )

        def build_udf_input(joined: Column) -> Column:
            pieces = extract_matches(
                "sentence", rf"\G{WHITESPACE_PATTERN}*+(?:{_TOKEN_PATTERN})"
            ).alias("pieces")
            return F.struct(
                joined.alias("tokens"),
                F.lower(joined).alias("words"),
                _word_shape(joined).alias("shapes"),
                pieces,
            )

        spans = find_names(
            bind(
                F.array_join(extract_matches("sentence", _TOKEN_PATTERN), " "),
                build_udf_input,
            )
        )
        start = F.col("start_offset")
        end = F.col("end_offset")
        return texts.select("*", F.inline(spans)).select(
            key,
            start,
            end,
            F.substr("sentence", start + 1, end - start).alias("entity"),
        )

    def tag_articles(self, articles: DataFrame, key: str) -> DataFrame:
        """Tag each ``body`` sentence by sentence, returning ``key``, ``start_offset`` and ``entity`` per name."""
        sentences = articles.select(
            key,
            F.inline(
                extract_matches_with_offsets(F.col("body"), _SENTENCE_PATTERN)
            ).alias("sentence", "at"),
        )
        entities = self.tag(
            sentences.withColumn("origin", F.struct(key, "at")), "origin"
        )
        start = F.col("origin.at") + F.col("start_offset")
        return entities.select(f"origin.{key}", start.alias("start_offset"), "entity")


def _hash_features(tokens: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.transform(tokens)


def _tokenize_sentences(sentences: DataFrame) -> DataFrame:
    """Return one row per token with its position, offsets, features (``clues``) and, if annotated, ``label``.

    Spark interprets higher-order functions but generates code for plain column expressions. Lowercase
    forms and word shapes are therefore computed once per sentence on the space-joined tokens, and
    features are built only after the tokens are exploded into rows.
    """

    def add_context(tokens: Column) -> Column:
        token_count = F.size(tokens)
        joined = F.array_join(tokens.text, " ")

        def pad_and_split(text: Column, radius: int) -> Column:
            return F.split(
                F.concat(F.lit(" " * radius), text, F.lit(" " * radius)), " "
            )

        def get_shifted_slices(items: Column, window_size: int) -> list[Column]:
            return [
                F.slice(items, F.lit(shift + 1), token_count)
                for shift in range(window_size)
            ]

        def zip_context(shapes: Column, words: Column) -> Column:
            positions = F.slice(
                F.sequence(F.lit(0), token_count), F.lit(1), token_count
            )
            return F.arrays_zip(
                tokens,
                positions,
                *get_shifted_slices(shapes, len(_SHAPE_COLUMNS)),
                *get_shifted_slices(words, len(_WORD_COLUMNS)),
            )

        return bind(
            pad_and_split(_word_shape(joined), max(_SHAPE_COLUMNS)),
            lambda shapes: bind(
                pad_and_split(F.lower(joined), max(_WORD_COLUMNS)),
                lambda words: zip_context(shapes, words),
            ),
        )

    token_rows = F.inline(
        bind(
            extract_matches_with_offsets(F.col("sentence"), _TOKEN_PATTERN), add_context
        )
    )
    start = F.col("_token.start_offset")
    label_cols = (
        [_bio_label(start).alias("label")] if "name_spans" in sentences.columns else []
    )
    return sentences.select(
        "*",
        token_rows.alias(
            "_token", "place", *_SHAPE_COLUMNS.values(), *_WORD_COLUMNS.values()
        ),
    ).select(
        *sentences.columns,
        "place",
        start,
        (start + F.length("_token.text")).alias("end_offset"),
        _token_features().alias("clues"),
        *label_cols,
    )


def _word_shape(text: Column) -> Column:
    """Return the word shape, e.g. ``Aa`` for ``Lima``, ``A.A.`` for ``U.S.`` and ``0`` for ``2018``."""
    for char_class, symbol in (
        (r"\p{Lu}", "A"),
        (r"[\p{L}\p{M}&&[^A]]", "a"),
        (r"\p{N}", "0"),
    ):
        text = F.regexp_replace(text, f"{char_class}++", symbol)
    return text


def _token_features() -> Column:
    templates = build_feature_templates(
        _SHAPE_COLUMNS,
        _WORD_COLUMNS,
        F.right(_WORD_COLUMNS[0], F.lit(3)),
        F.length(_WORD_COLUMNS[0]),
    )
    return F.array(
        *(
            F.concat_ws(" ", F.lit(template_id), *parts)
            for template_id, parts in enumerate(templates)
        )
    )


def _bio_label(start: Column) -> Column:
    begins_span = F.exists("name_spans", lambda span: span.start_offset == start)
    inside_span = F.exists(
        "name_spans", lambda span: start.between(span.start_offset, span.end_offset - 1)
    )
    return F.when(begins_span, BEGINS).when(inside_span, CONTINUES).otherwise(OUTSIDE)
