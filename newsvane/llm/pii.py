"""Weakly supervised PII detection that needs no labeled data and runs no Python on the executors.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark
counts the combinations of votes and features over the whole corpus; their cardinality is bounded.
From those counts, expectation-maximisation (EM) estimates each labeler's accuracy. The resulting
probabilistic labels train a logistic span classifier, which is then applied as a SQL expression.

Email addresses, IPv4 addresses, card numbers and international phone numbers also have base rules,
which override the classifier: a match is kept if and only if it passes its rule.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.functions.arrays import bind, scan
from newsvane.llm.linear import SparseRows, inner, minimize, sigmoid
from newsvane.llm.pii_labelers import (
    KINDS,
    LABELERS,
    SHAPE_BUCKETS,
    WORD_BUCKETS,
    candidates,
)

MIN_PROBABILITY = 0.6

# Prior on each labeler's accuracy, equivalent to 18 correct votes out of 20.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 20
_NO_VOTE_PROBABILITY = 0.05
_MASKED_VOTES_FRACTION = 0.25
_L2_PENALTY = 0.05
_EM_TOLERANCE = 1e-6

# Weight layout per kind: one for each labeler, then the shape buckets, then the word buckets.
_SHAPE_FEATURE_OFFSET = len(LABELERS)
_WORD_FEATURE_OFFSET = _SHAPE_FEATURE_OFFSET + SHAPE_BUCKETS
_NUM_FEATURES = _WORD_FEATURE_OFFSET + WORD_BUCKETS
_RULE_LABELER_INDEX = LABELERS.index("rule")


@dataclass(frozen=True)
class PiiModel:
    """PII detector holding labeler ``reliabilities`` and span classifier ``weights``, one row per kind.

    Null or empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so duplicate rows and extra columns need no special handling. A model fitted on an
    empty table detects only base spans.
    """

    reliabilities: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text_column: str = "text") -> "PiiModel":
        feature_columns = ["kind", "votes", "shape", "word"]
        candidates_df = docs.select(F.inline(candidates(F.col(text_column))))
        feature_counts = sorted(
            candidates_df.groupBy(*feature_columns).count().collect()
        )
        if not feature_counts:
            return cls(
                np.full((len(KINDS), len(LABELERS)), _PRIOR_ACCURACY),
                np.zeros((len(KINDS), _NUM_FEATURES)),
            )
        kinds, votes, shapes, words, counts = map(np.array, zip(*feature_counts))
        patterns, pattern_ids = np.unique(
            np.column_stack([kinds, votes]), axis=0, return_inverse=True
        )
        reliabilities, labels = estimate_reliabilities(
            patterns[:, 0], patterns[:, 1:], np.bincount(pattern_ids, counts)
        )
        return cls(
            reliabilities,
            _fit_classifier(kinds, votes, shapes, words, counts, labels[pattern_ids]),
        )

    def spans(
        self, text: Column | str, min_probability: float = MIN_PROBABILITY
    ) -> Column:
        """Return the PII spans in ``text``, sorted by kind (in ``KINDS`` order) and then by ``start``.

        Each has ``kind``, ``start`` and exclusive ``end`` in code points, ``is_base`` and
        ``probability``. Spans may overlap, but a non-base span is dropped if another span contains it.
        """
        weights = F.from_json(
            F.lit(json.dumps(self.weights.tolist())), "array<array<double>>"
        )

        def classify_span(span: Column) -> Column:
            kind_weights = weights[span["kind"]]
            votes = span["votes"]
            logit = (
                kind_weights[span["shape"] + _SHAPE_FEATURE_OFFSET]
                + kind_weights[span["word"] + _WORD_FEATURE_OFFSET]
            )
            logit = sum(
                (
                    kind_weights[labeler] * votes[labeler]
                    for labeler in range(len(LABELERS))
                ),
                logit,
            )
            probability = 1 / (1 + F.exp(-logit))
            # This field order sorts a span before any spans it contains.
            scored = F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("longest_first"),
                (votes[_RULE_LABELER_INDEX] == 0).alias("is_added"),
                span["kind"].alias("kind"),
                span["end"].alias("end"),
                probability.alias("probability"),
            )
            return F.when(
                (votes[_RULE_LABELER_INDEX] == 1)
                | (
                    (votes[_RULE_LABELER_INDEX] == 0) & (probability >= min_probability)
                ),
                scored,
            )

        def drop_if_nested(span: Column, prev_max_end: Column) -> Column:
            keyed_span = F.struct(span["kind"].alias("kind"), span.alias("span"))
            return F.when(~span["is_added"] | (span["end"] > prev_max_end), keyed_span)

        def to_output_struct(span: Column) -> Column:
            return F.struct(
                F.lit(list(KINDS))[span["kind"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                (~span["is_added"]).alias("is_base"),
                span["probability"].alias("probability"),
            )

        candidate_spans = candidates(F.col(text) if isinstance(text, str) else text)
        accepted = F.sort_array(
            F.array_compact(F.transform(candidate_spans, classify_span))
        )
        outermost = bind(
            accepted,
            lambda spans: F.zip_with(spans, _running_max_ends(spans), drop_if_nested),
        )
        return F.transform(
            F.sort_array(F.array_compact(outermost))["span"], to_output_struct
        )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the ``spans`` in ``text`` with a tag such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged and replaced with the tag of the first.
    """

    def redact(state: Column) -> Column:
        characters = state["characters"]
        sorted_spans = state["spans"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, prev_max_end: Column) -> Column:
            tagged = F.concat(
                slice_text(prev_max_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(
                span.isNull(), slice_text(prev_max_end, F.size(characters))
            ).when(span["start"] >= prev_max_end, tagged)

        return F.array_join(
            F.zip_with(sorted_spans, _running_max_ends(sorted_spans), build_segment), ""
        )

    def redact_if_needed(pii_spans: Column) -> Column:
        sortable_spans = F.transform(
            pii_spans,
            lambda span: F.struct(
                *[span[f].alias(f) for f in ("start", "end", "kind")]
            ),
        )
        # Split into characters: substring scans from the start of the text, but an array slice does not.
        state = F.struct(
            F.split(text, "").alias("characters"),
            F.sort_array(sortable_spans).alias("spans"),
        )
        return F.when(F.size(pii_spans) > 0, bind(state, redact)).otherwise(text)

    return bind(spans, redact_if_needed)


def redact_personal_data(
    docs: DataFrame,
    model: PiiModel,
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace the PII spans that ``model`` detects with tags, keeping all rows and columns.

    If given, ``length_column`` is recomputed for rows whose text changed.
    """
    redacted_df = docs.select(
        F.struct("*").alias("row"),
        redact_spans(F.col(text_column), model.spans(text_column)).alias("new"),
    )
    old_row, new_text = F.col("row"), F.col("new")
    row = old_row.withField(text_column, new_text)
    if length_column:
        row = row.withField(
            length_column,
            F.when(new_text != old_row[text_column], F.length(new_text)).otherwise(
                old_row[length_column]
            ),
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy per kind and each row's probability of being PII, using EM.

    Row i represents ``counts[i]`` spans with the same ``votes``. Assumes that labelers make
    independent errors and are no worse than chance, and that base rules are always correct.
    """
    accuracy = np.full((len(KINDS), len(LABELERS)), _PRIOR_ACCURACY)
    total_votes = np.full(accuracy.shape, float(_PRIOR_VOTES))
    np.add.at(total_votes, kinds, counts[:, None] * np.abs(votes))
    while True:
        log_odds = np.sum(votes * np.log(accuracy / (1 - accuracy))[kinds], axis=1)
        labels = np.where(
            votes[:, _RULE_LABELER_INDEX] == 0,
            sigmoid(log_odds),
            votes[:, _RULE_LABELER_INDEX] > 0,
        )
        correct_votes = np.full(accuracy.shape, _PRIOR_ACCURACY * _PRIOR_VOTES)
        agreement = (votes > 0) * labels[:, None] + (votes < 0) * (1 - labels[:, None])
        np.add.at(correct_votes, kinds, counts[:, None] * agreement)
        prev_accuracy = accuracy
        accuracy = np.maximum(correct_votes / total_votes, 0.5)
        if np.abs(accuracy - prev_accuracy).max() < _EM_TOLERANCE:
            return accuracy, np.where(votes.any(axis=1), labels, _NO_VOTE_PROBABILITY)


def _fit_classifier(
    kinds: np.ndarray,
    votes: np.ndarray,
    shapes: np.ndarray,
    words: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on the probabilistic labels.

    Each example is augmented with a copy whose weak votes are masked, so the classifier learns the
    contexts in which PII appears and detects spans that no labeler covers. The base rule's vote is
    never masked; otherwise any number would look like a phone number of the same length.
    """
    labelers = np.broadcast_to(np.arange(len(LABELERS)), votes.shape)
    columns = kinds[:, None] * _NUM_FEATURES + np.column_stack(
        [labelers, _SHAPE_FEATURE_OFFSET + shapes, _WORD_FEATURE_OFFSET + words]
    )
    values = np.pad(
        np.vstack([votes, votes * (labelers == _RULE_LABELER_INDEX)]),
        ((0, 0), (0, 2)),
        constant_values=1,
    )
    rows = SparseRows(
        np.tile(columns.ravel(), 2),
        values.ravel(),
        np.full(len(values), values.shape[1]),
    )
    targets = np.tile(labels, 2)
    sample_weights = np.concatenate([counts, counts * _MASKED_VOTES_FRACTION])
    # Counts span many orders of magnitude, so precondition to give all weights a similar curvature.
    scales = (
        rows._replace(values=rows.values**2).weighted_sum(
            sample_weights, len(KINDS) * _NUM_FEATURES
        )
        + 1
    ) ** -0.5

    def cross_entropy(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scales
        logits = rows.dot(weights)
        loss = (
            inner(sample_weights, np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY * inner(weights, weights) / 2
        )
        gradient = rows.weighted_sum(
            sample_weights * (sigmoid(logits) - targets), len(weights)
        )
        return loss, (gradient + _L2_PENALTY * weights) * scales

    return (
        minimize(cross_entropy, np.zeros(len(scales)), tolerance=1e-8) * scales
    ).reshape(len(KINDS), _NUM_FEATURES)


def _running_max_ends(spans: Column) -> Column:
    """Given spans sorted by start, return the maximum end offset before each, then the overall maximum."""
    return scan(spans, F.lit(0), lambda max_end, span: F.greatest(max_end, span["end"]))
