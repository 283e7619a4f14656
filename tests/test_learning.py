"""Tests for the ML jobs, using exact solutions where available and held-out metrics otherwise."""

from collections import Counter
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from newsvane import schemas
from newsvane.learning.forecast import forecast_latest_window
from newsvane.learning.polarity import PolarityModel
from newsvane.learning.ridge import fit_ridge
from newsvane.learning.sections import categorize_pending
from newsvane.learning.tagger import NameTagger
from tests.builders import at, make_document, mention, object_id, collect_rows
from tests.comparison import assert_same_rows

TRAIN_FROM_CLAUSE = "labeled_sentences WHERE fold = 'train' AND sentence IS NOT NULL AND rating IS NOT NULL"
TEST_FROM_CLAUSE = "labeled_sentences WHERE fold = 'test' AND sentence IS NOT NULL"


def fit_exact_ridge(examples: list[tuple], penalty: float, min_examples: int) -> dict:
    """Solve the ridge normal equations and return each term's document frequency and weight."""
    doc_freq = Counter(term for terms, _ in examples for term in set(terms))
    vocabulary = [term for term, count in doc_freq.items() if count >= min_examples]
    counts = np.array(
        [[terms.count(term) for term in vocabulary] for terms, _ in examples], float
    )
    labels = np.array([label for _, label in examples])
    weights = np.linalg.solve(
        counts.T @ counts + penalty * np.eye(len(vocabulary)), counts.T @ labels
    )
    return {
        term: (doc_freq[term], pytest.approx(weight, abs=0.002))
        for term, weight in zip(vocabulary, weights)
    }


@pytest.mark.parametrize("max_shared_terms", [0, 100], ids=["by joins", "by MLlib"])
@pytest.mark.parametrize(
    "examples",
    [
        [
            (list("aab"), 1.0),
            (list("bc"), -0.5),
            (list("abcx"), 0.25),
            ([], 1.0),
            (list("cc"), -1.0),
        ],
        [(["always"], 0.5)] * 3,
        [(list("ab"), 0.0)] * 3,
    ],
    ids=["mixed", "constant", "all zero"],
)
def test_ridge_matches_closed_form_solution(frame, examples, max_shared_terms):
    train_df = frame("terms array<string>, label double", examples)
    fitted = collect_rows(
        fit_ridge(train_df, 5.0, min_examples=2, max_shared_terms=max_shared_terms)
    )
    assert {term: (count, weight) for term, count, weight in fitted} == fit_exact_ridge(
        examples, 5.0, 2
    )


def test_polarity_is_bounded_and_language_specific(spark, frame, tmp_path):
    schema = "id int, lang string, sentence string, rating double"
    train_rows = [
        (0, "en", "Gift!", 1.0),
        (0, "pt", "gift", -1.0),
        (0, "en", "no", -1.0),
        (0, "pt", "no", 1.0),
    ]
    PolarityModel.fit(frame(schema, train_rows * 20)).save(str(tmp_path / "model"))
    test_rows = [
        (1, "en", "gift " * 9, None),
        (2, "pt", "GIFT " * 9, None),
        (3, "es", "", None),
    ]
    scored_df = PolarityModel.load(spark, str(tmp_path / "model")).score(
        frame(schema, test_rows), "id"
    )
    assert dict(collect_rows(scored_df, "id", "polarity")) == {1: 1.0, 2: -1.0, 3: 0.0}


def test_saved_tagger_returns_full_spans_with_code_point_offsets(frame, tmp_path):
    schema = "id int, sentence string, name_spans array<struct<start_offset: int, end_offset: int>>"
    labeled_rows = [
        (0, "Today we met Ana de Lima here.", [(13, 24)]),
        (0, "Nobody came.", []),
    ]
    edge_cases = [(0, None, []), (0, "Unmarked", None), (0, "", [])]
    NameTagger.fit(frame(schema, labeled_rows * 10 + edge_cases)).save(
        str(tmp_path / "model")
    )
    test_df = frame(
        schema,
        [(1, "Today 😀 met Eva de Sousa here.", None), (2, None, None), (3, "", None)],
    )
    assert collect_rows(
        NameTagger.load(str(tmp_path / "model")).tag(test_df, "id")
    ) == [(1, 12, 24, "Eva de Sousa")]


def test_categorize_ignores_pending_labels_and_falls_back_to_majority_class(frame):
    examples = [
        ("goal", " Sports"),
        ("vote", "politics"),
        ("law", "POLITICS"),
        ("goal", ""),
    ]
    examples += [("Goal!", "leak"), ("", None), (None, "sports")]
    feed_df = frame(
        schemas.FEED_SCHEMA,
        [
            make_document(n, links=[(body, "u")], raw_category=label)
            for n, (body, label) in enumerate(examples)
        ],
    )
    assert sorted(collect_rows(categorize_pending(feed_df, object_id(3)))) == [
        (object_id(4), "leak", "sports"),
        (object_id(5), None, "politics"),
    ]
    assert categorize_pending(feed_df, None).isEmpty()
    assert categorize_pending(
        feed_df.withColumn("raw_category", F.lit("")), object_id(3)
    ).isEmpty()


@pytest.mark.parametrize(
    "earlier", [["09:30"], ["08:00", "08:30", "08:31", "09:00", "09:30"]]
)
def test_forecast_has_no_leakage_from_latest_window(frame, earlier):
    def run_forecast(latest_urls: str) -> list[tuple]:
        mentions = [mention(event_time, event_time) for event_time in earlier]
        mentions += [mention(url, "10:00") for url in latest_urls]
        result_df = forecast_latest_window(frame(schemas.MENTIONS_SCHEMA, mentions))
        return collect_rows(result_df, "window_start", "predicted_articles")

    baseline = run_forecast("a")
    assert baseline[0][0] == at("10:00") and np.isfinite(baseline[0][1])
    assert_same_rows(run_forecast("abcdefg"), baseline)
