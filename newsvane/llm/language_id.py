"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-versus-one linear support vector machines (SVMs) over hashed character n-grams.
The SVM for two related languages is trained only on their texts, so it learns what distinguishes them.
The SVMs can only predict training languages; other languages are detected by their unknown n-grams.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvane.llm.batches import (
    code_points,
    decoded,
    map_in_chunks,
    text_bytes,
    to_struct_array,
)
from newsvane.llm.examples import balanced_sample, collect_examples, featurize_texts
from newsvane.llm.linear import SparseRows, inner, minimize

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4000
# A text on the decision boundary in both stages scores 0.25.
MIN_SCORE = 0.27

# ISO 639-1 codes by language family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-aryan": "as bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "semitic": "am ar he mt",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg ms su tl",
    "bantu": "rw sn sw xh zu",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in LANGUAGE_FAMILIES.items()
    for code in codes.split()
}

_LETTER_PATTERN = r"\p{L}"
_HASH_BITS = 16
_MAX_NGRAM_LENGTH = 3
_SVM_COST = 4.0
# The model is shipped to every task, at 256 KB per SVM.
_MAX_SVM_MODELS = 1024
# An n-gram is known if it occurs in at least this fraction of any one language's texts.
_KNOWN_NGRAM_THRESHOLD = 0.01
# Labelled texts above this quantile may be noise, so they do not set a language's baseline novelty.
_BASELINE_NOVELTY_QUANTILE = 0.9
# Divided by the square root of a text's distinct n-gram count, to allow a few proper names in short texts.
_NOVELTY_TOLERANCE = 2.0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NON_ALPHA_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class OneVersusOne:
    """Classifier with one linear SVM per pair of ``labels``; a positive margin predicts the first label."""

    labels: np.ndarray
    machines: list[np.ndarray]

    @classmethod
    def fit(cls, features: SparseRows, targets: np.ndarray) -> "OneVersusOne":
        labels, svm_weights = np.unique(targets), []
        for positive, negative in combinations(labels, 2):
            pair_mask = (targets == positive) | (targets == negative)
            svm_weights.append(
                _fit_svm(
                    features.where(pair_mask),
                    np.where(targets[pair_mask] == positive, 1.0, -1.0),
                )
            )
        return cls(labels, svm_weights)

    def predict(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted label and its lowest pairwise probability, which also breaks ties."""
        votes = np.zeros((len(self.labels), len(features.sizes)))
        min_probs = np.ones_like(votes)
        for (positive, negative), weights in zip(
            combinations(range(len(self.labels)), 2), self.machines
        ):
            # Under the squared hinge loss, the margin estimates 2 * probability - 1.
            probs = np.clip((1 + features.dot(weights)) / 2, 0, 1)
            for label, label_probs in ((positive, probs), (negative, 1 - probs)):
                votes[label] += label_probs > 0.5
                min_probs[label] = np.minimum(min_probs[label], label_probs)
        best_indices = np.argmax(2 * votes + min_probs, axis=0)
        return (
            self.labels[best_indices],
            min_probs[best_indices, np.arange(len(best_indices))],
        )


@dataclass(frozen=True)
class Coverage:
    """Mask of known n-grams (``familiar``) and each language's baseline unknown ratio (``usual_novelty``)."""

    familiar: np.ndarray
    usual_novelty: dict[str, float]

    @classmethod
    def fit(cls, features: SparseRows, languages: np.ndarray) -> "Coverage":
        """Find the known n-grams and estimate baseline novelty by leave-one-out within each language."""
        is_known = np.zeros(1 << _HASH_BITS, bool)
        baseline_novelty = {}
        for language in np.unique(languages):
            lang_features = features.where(languages == language)
            doc_freq = np.bincount(lang_features.columns, minlength=len(is_known))
            min_doc_freq = max(_KNOWN_NGRAM_THRESHOLD * len(lang_features.sizes), 1)
            is_known |= doc_freq >= min_doc_freq
            baseline_novelty[language] = float(
                np.quantile(
                    _unknown_ngram_ratio(lang_features, doc_freq - 1 >= min_doc_freq),
                    _BASELINE_NOVELTY_QUANTILE,
                )
            )
        return cls(is_known, baseline_novelty)

    def covers(self, features: SparseRows, languages: np.ndarray) -> np.ndarray:
        """Return whether each text's unknown n-gram ratio is at most its language's baseline plus a tolerance."""
        baselines = np.array(
            [self.usual_novelty.get(language, 0.0) for language in languages]
        )
        return (_unknown_ngram_ratio(features, self.familiar) - baselines) * np.sqrt(
            features.sizes
        ) <= _NOVELTY_TOLERANCE


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts ``lang_pred`` and a ``score`` between 0 and 1, using the full text as the only input.

    Null texts and texts without letters get ``und`` and 0, as do all texts if there was no training
    data. Exact ties resolve to the label that sorts first. Rows are scored independently, so
    duplicate rows, extra columns and empty tables need no special handling.
    """

    families: OneVersusOne
    within: dict[str, OneVersusOne]
    coverage: Coverage

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        lang_column: str = "lang",
        family_of: Mapping[str, str] = FAMILY_BY_LANGUAGE,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "LanguageIdentifier":
        """Train on at most ``max_training_rows`` distinct labelled texts, sampled evenly by language.

        ``pt-BR`` belongs to the family of ``pt``; a language missing from ``family_of`` is its own family.
        """
        labelled_df = docs.select(
            F.col(lang_column).cast("string").alias("label"),
            F.col(text_column).alias("text"),
        )
        valid_df = labelled_df.where(
            F.col("label").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        sample_df = balanced_sample(valid_df, "text", max_training_rows)
        features, examples = collect_examples(
            sample_df, _ngram_features, max_training_rows
        )

        languages = np.array(examples["label"].to_pylist(), object)
        families = np.array(
            [family_of.get(code.split("-")[0].lower(), code) for code in languages],
            object,
        )
        family_masks = {family: families == family for family in np.unique(families)}
        class_counts = [
            len(family_masks),
            *(len(set(languages[mask])) for mask in family_masks.values()),
        ]
        if sum(comb(count, 2) for count in class_counts) > _MAX_SVM_MODELS:
            raise ValueError(
                f"These languages need over {_MAX_SVM_MODELS} machines; regroup them in family_of."
            )
        classifiers_by_family = {
            family: OneVersusOne.fit(features.where(mask), languages[mask])
            for family, mask in family_masks.items()
        }
        return cls(
            OneVersusOne.fit(features, families),
            classifiers_by_family,
            Coverage.fit(features, languages),
        )

    def predict(self, text: Column | str) -> Column:
        return map_in_chunks(
            self._predict, text_bytes(text), "lang_pred string, score double"
        )

    def identifies(self, text: Column | str, min_score: float = MIN_SCORE) -> Column:
        """Return whether a text is assigned a language with at least ``min_score`` and passes the coverage check."""

        def is_identified(texts: pa.Array) -> pa.Array:
            features = featurize_texts(texts, _ngram_features)
            languages, scores = self._guess(texts, features)
            return pa.array(
                (languages != UNDETERMINED)
                & (scores >= min_score)
                & self.coverage.covers(features, languages)
            )

        return map_in_chunks(is_identified, text_bytes(text), "boolean")

    def _predict(self, texts: pa.Array) -> pa.Array:
        languages, scores = self._guess(texts, featurize_texts(texts, _ngram_features))
        return to_struct_array(lang_pred=pa.array(languages, pa.string()), score=scores)

    def _guess(
        self, texts: pa.Array, features: SparseRows
    ) -> tuple[np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.within:
            has_letter = np.array(
                [any(map(str.isalpha, text)) for text in decoded(texts)]
            )
            families, family_probs = self.families.predict(features)
            for family in set(families[has_letter]):
                mask = has_letter & (families == family)
                languages[mask], language_probs = self.within[family].predict(
                    features.where(mask)
                )
                scores[mask] = family_probs[mask] * language_probs
        return languages, scores


def filter_by_language_score(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows identified as a training language with at least ``min_score``, preserving all columns.

    If the identifier had no training data, only texts without letters are dropped.
    """
    if not identifier.within:
        return docs.where(F.col(text_column).rlike(_LETTER_PATTERN))
    flagged_df = docs.select(
        F.struct("*").alias("row"),
        identifier.identifies(text_column, min_score).alias("identified"),
    )
    return flagged_df.where("identified").select("row.*")


def _unknown_ngram_ratio(features: SparseRows, is_known: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's n-grams that are not marked in ``is_known``."""
    return features._replace(values=np.square(features.values)).dot(~is_known)


def _ngram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the square root of each hashed n-gram's relative frequency, giving a vector with unit L2 norm."""
    normalized_text = (
        b" ".join(text.translate(_NON_ALPHA_TO_SPACE).split())
        .decode(errors="replace")
        .lower()
    )
    char_codes = code_points(f" {normalized_text} ")
    hashes = [char_codes * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + char_codes[length:]) * _HASH_MULTIPLIER)
    hashes[0] = hashes[0][char_codes != ord(" ")]
    columns, counts = np.unique(
        np.concatenate(hashes) >> (32 - _HASH_BITS), return_counts=True
    )
    return columns, np.sqrt(counts / counts.sum())


def _fit_svm(features: SparseRows, targets: np.ndarray) -> np.ndarray:
    def squared_hinge(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - targets * features.dot(weights), 0)
        slack_weighted_sum = features.weighted_sum(targets * slack, len(weights))
        return (
            inner(weights, weights) / 2 + _SVM_COST * inner(slack, slack),
            weights - 2 * _SVM_COST * slack_weighted_sum,
        )

    return minimize(squared_hinge, np.zeros(1 << _HASH_BITS), tolerance=1e-3).astype(
        np.float32
    )
