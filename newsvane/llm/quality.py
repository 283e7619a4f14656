"""Document quality grading using ordinal (cumulative-link) regression on hashed text features.

All grades share one weight vector w and differ in their ordered thresholds:
P(grade >= g) = sigmoid(w·x - threshold[g]).
"""

from dataclasses import dataclass
from functools import partial
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.llm.batches import map_in_chunks, text_bytes, to_struct_array
from newsvane.llm.examples import balanced_sample, collect_examples, featurize_texts
from newsvane.llm.linear import SparseRows, inner, minimize, sigmoid

MAX_TRAINING_ROWS = 12_000
TOXIC, JUNK, CLEAN = range(3)

_WORD_BUCKETS = 1 << 22
_CHAR_SHAPES = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " \t",
    "\r\n",
    ".,;:'\"",
    "!?",
)
_SHAPE_COUNT = len(_CHAR_SHAPES) + 1
# Non-ASCII bytes count as lowercase letters, and unlisted characters share the last shape.
_SHAPE_BY_BYTE = bytes(
    next(
        (
            shape
            for shape, chars in enumerate(_CHAR_SHAPES)
            if chr(byte) in chars or byte > 127
        ),
        len(_CHAR_SHAPES),
    )
    for byte in range(256)
)
_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Ratios are smaller than binary word features; unscaled, they would be penalised more for the same effect.
_RATIO_FEATURE_SCALE = 4.0
_L1_PENALTY = 0.5
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with ``weights`` for the selected ``features`` and a threshold per grade above the lowest."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        grade_column: str = "grade",
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityModel":
        """Fit the model on at most ``max_training_rows`` rated documents.

        The sample is balanced by grade and reweighted to the true grade distribution. A document with
        several ratings uses its lowest; ratings with a null id or grade are ignored.
        """
        doc_id = F.col(id_column).cast("long").alias("doc_id")
        valid_ratings = ratings.select(
            doc_id, F.col(grade_column).cast("long").alias("label")
        ).dropna()
        min_ratings = valid_ratings.groupBy("doc_id").agg(F.min("label").alias("label"))
        sampled_ratings = balanced_sample(
            min_ratings.join(docs.select(doc_id), "doc_id", "semi"),
            "doc_id",
            max_training_rows,
        )
        train_ratings = F.broadcast(
            sampled_ratings.orderBy("turn").limit(max_training_rows)
        )
        train_df = (
            docs.select(doc_id, F.col(text_column).alias("text"))
            .join(train_ratings, "doc_id")
            .distinct()
        )
        rows, examples = collect_examples(train_df, _text_features, max_training_rows)
        return cls.from_examples(
            rows, examples["label"].to_numpy(), examples["weight"].to_numpy()
        )

    @classmethod
    def from_examples(
        cls, rows: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "QualityModel":
        """Fit by penalised maximum likelihood. The likelihood is zero unless the thresholds are increasing."""
        grades, ranks = np.unique(labels, return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(0, int), np.zeros(0))
        # Features seen in a single example can only overfit, so map them all to one unused column.
        features = np.flatnonzero(np.bincount(rows.columns) > 1)
        num_columns = len(features) + 1
        feature_to_column = np.full(rows.columns.max() + 1, num_columns - 1, np.int32)
        feature_to_column[features] = np.arange(len(features))
        rows = rows._replace(columns=feature_to_column[rows.columns])
        sample_weights = sample_weights / sample_weights.mean()

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:num_columns]
            cutpoints = np.concatenate([[-np.inf], params[num_columns:], [np.inf]])
            gaps = np.diff(cutpoints)[ranks]
            if (gaps <= 0).any():
                return np.inf, params
            scores = rows.dot(weights)
            upper_logits = scores - cutpoints[ranks + 1]
            lower_logits = cutpoints[ranks] - scores
            gap_factors = -np.expm1(-gaps)
            loss = inner(
                sample_weights,
                np.logaddexp(0, upper_logits)
                + np.logaddexp(0, lower_logits)
                - np.log(gap_factors),
            )
            upper_grad, lower_grad = (
                sample_weights * (sigmoid(logits) + 1 / gap_factors - 1)
                for logits in (upper_logits, lower_logits)
            )
            weight_grad = (
                rows.weighted_sum(upper_grad - lower_grad, num_columns)
                + _L2_PENALTY * weights
            )
            weight_grad[-1] = 0
            threshold_grad = (
                np.bincount(ranks, lower_grad)[1:] - np.bincount(ranks, upper_grad)[:-1]
            )
            return loss + _L2_PENALTY * inner(weights, weights) / 2, np.concatenate(
                [weight_grad, threshold_grad]
            )

        initial_params = np.concatenate(
            [np.zeros(num_columns), np.arange(len(grades) - 1)]
        )
        solution = minimize(
            objective,
            initial_params,
            _L1_PENALTY * (np.arange(len(initial_params)) < num_columns),
            tolerance=2e-3,
        )
        nonzero_columns = np.flatnonzero(solution[:num_columns])
        return cls(
            grades,
            solution[num_columns:],
            features[nonzero_columns],
            solution[nonzero_columns],
        )

    def predict(self, text: Column | str, min_grade: int) -> Column:
        """Return a struct of ``expected_grade`` and ``tail_probability``, which is P(grade >= ``min_grade``).

        Both are null if the model was fitted without any ratings.
        """
        schema = "struct<expected_grade: double, tail_probability: double>"
        if not len(self.grades):
            return F.lit(None).cast(schema)
        return map_in_chunks(
            partial(self._predict, min_grade=min_grade), text_bytes(text), schema
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return each row's probability distribution over ``grades``."""
        indices = np.searchsorted(self.features, rows.columns)
        indices[np.append(self.features, -1)[indices] != rows.columns] = len(
            self.features
        )
        scores = rows._replace(columns=indices).dot(np.append(self.weights, 0))
        return -np.diff(sigmoid(scores[:, None] - self.thresholds), prepend=1, append=0)

    def _predict(self, texts: pa.Array, min_grade: int) -> pa.Array:
        grade_probs = self.probabilities(featurize_texts(texts, _text_features))
        tail_probs = np.clip(grade_probs @ (self.grades >= min_grade), 0, 1)
        return to_struct_array(
            expected_grade=grade_probs @ self.grades, tail_probability=tail_probs
        )


def grade_from_labels(quality: Column, toxic: Column) -> Column:
    """Combine two binary labels into one ordinal grade (toxic < junk < clean), or null if undetermined."""
    return (
        F.when(toxic == 1, TOXIC)
        .when((toxic == 0) & (quality == 0), JUNK)
        .when((toxic == 0) & (quality == 1), CLEAN)
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each input row.

    A document is kept if P(grade >= ``min_grade``) is at least ``min_probability``, or if the model
    had no training data. Texts are not truncated, and null texts are treated as empty. Rows are
    graded independently, so null and duplicate ids pass through. Other columns are ignored, and an
    empty table gives an empty result.
    """
    graded_df = docs.select(
        F.col(id_column).alias("doc_id"),
        model.predict(text_column, min_grade).alias("grade"),
    )
    is_kept = F.coalesce(
        F.col("grade.tail_probability") >= min_probability, F.lit(True)
    )
    return graded_df.select("doc_id", "grade.*", is_kept.alias("kept"))


def _text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Extract hashed word presence, character-shape bigram ratios and the ratio of adjacent duplicate words."""
    words = (
        text.translate(_NON_ALNUM_TO_SPACE)
        .decode(errors="replace")
        .lower()
        .encode()
        .split()
    )
    word_indices = np.sort(
        np.fromiter(map(crc32, set(words)), np.int64) % _WORD_BUCKETS
    )
    shapes = np.frombuffer(text.translate(_SHAPE_BY_BYTE), np.uint8)
    bigram_counts = np.bincount(
        shapes[:-1] * _SHAPE_COUNT + shapes[1:], minlength=_SHAPE_COUNT**2
    )
    ratios = np.append(
        bigram_counts / max(len(text), 1),
        sum(map(eq, words, words[1:])) / max(len(words), 1),
    )
    ratio_indices = np.flatnonzero(ratios)
    values = np.concatenate(
        [
            np.ones(len(word_indices)),
            _RATIO_FEATURE_SCALE * np.sqrt(ratios[ratio_indices]),
        ]
    )
    return np.concatenate([word_indices, _WORD_BUCKETS + ratio_indices]), values
