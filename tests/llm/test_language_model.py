import random
from collections import Counter
from itertools import product
from math import fsum, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from newsvane.llm import queries
from newsvane.llm.language_model import END, LanguageModel, ModelSize
from newsvane.llm.log_bilinear import LogBilinear
from tests.builders import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def compute_unigram_stats(counts: Counter, text: str | None) -> tuple[int, int, float]:
    doc_tokens = tokens(text)
    total = counts.total() + len(counts) + 1
    return (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
        fsum(log10((counts[token] + 1) / total) for token in doc_tokens),
    )


def compute_softmax_log_prob(
    model: LanguageModel, counts: Counter, text: str | None
) -> float:
    """Return the log10 probability of `text` using a full softmax over the vocabulary plus one unknown token."""
    vocabulary = [*counts, b"an unknown word"]
    targets = model.head.encode(pa.array([vocabulary]))[2]
    frequencies = np.array([counts[word] + 1 for word in vocabulary])
    log_prob = 0.0
    for token, context in zip(
        tokens(text), model.head.encode(pa.array([tokens(text)]))[1].T
    ):
        weights = frequencies * np.exp(
            model.network.scores(np.repeat(context[:, None], len(targets), 1), targets)
        )
        log_prob += log10(
            weights[vocabulary.index(token) if token in counts else -1] / weights.sum()
        )
    return log_prob


@pytest.fixture
def network() -> LogBilinear:
    rng = np.random.default_rng(11)
    base_network = LogBilinear(rng.dirichlet(np.ones(7)), context_count=5, width=3)
    return base_network.with_parameters(
        rng.normal(scale=0.7, size=len(base_network.parameters))
    )


def test_probabilities_sum_to_one_in_every_context(network):
    normalisers = network.log_normalisers()
    for context in product(range(5), repeat=2):
        scores = network.scores(
            np.repeat(np.array(context)[:, None], 7, 1), np.arange(7)
        )
        assert network.prior @ np.exp(scores - normalisers[context]) == pytest.approx(
            1, abs=1e-5
        )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(12)
    contexts = rng.integers(5, size=(2, 6))
    targets = rng.integers(7, size=6)
    noise = rng.integers(7, size=(2, 4))

    def nce_loss(parameters: np.ndarray) -> float:
        model = network.with_parameters(parameters)
        target_scores = model.scores(contexts, targets)
        noise_scores = [
            model.scores(contexts, np.repeat(sample, 3)) for sample in noise.T
        ]
        return (
            np.logaddexp(0, np.log(4) - target_scores).sum()
            + np.logaddexp(0, noise_scores - np.log(4)).sum()
        )

    deltas = np.eye(len(network.parameters)) * 0.01
    numerical_gradient = [
        (nce_loss(network.parameters + delta) - nce_loss(network.parameters - delta))
        / 0.02
        for delta in deltas
    ]
    assert network.contrast_gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=0.005
    )


@pytest.mark.parametrize(
    "size",
    [ModelSize(), ModelSize(target_words=10, context_words=4, width=5, head_words=20)],
)
def test_edge_case_rows_match_brute_force(frame, as_if_large, size):
    rng = random.Random(13)
    train_texts = [
        None,
        "",
        "A a\tÉ é",
        "A a\tÉ é",
        "x" * 500,
        " ".join(random_words(rng, 100_000, 60)),
    ]
    train_texts += [" \t\r\n", "  a\x0b\x0cB \n", "a\x1cb\x85c\xa0d \x00"]
    docs = [
        *enumerate(train_texts),
        (1, "w1 w2 never seen w59"),
        (None, "w3"),
        (None, "w3"),
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))

    model = LanguageModel.fit(
        with_conflicting_columns(frame(DOCS_SCHEMA, enumerate(train_texts))), size=size
    )
    result = collect_rows(
        model.score(with_conflicting_columns(frame(DOCS_SCHEMA, docs)))
    )

    assert_same_rows(
        [row[:-1] for row in result],
        [(doc_id, *compute_unigram_stats(counts, text)) for doc_id, text in docs],
    )
    scores = {(doc_id, n_tokens): score for doc_id, n_tokens, *_, score in result}
    for doc_id, text in docs:
        if len(tokens(text)) < 10:
            assert scores[doc_id, len(tokens(text))] == pytest.approx(
                compute_softmax_log_prob(model, counts, text), abs=1e-4
            )


def test_model_learns_word_order(frame):
    texts = [
        " ".join(f"w{(start + step) % 20}" for step in range(100))
        for start in range(3000)
    ]
    model = LanguageModel.fit(frame(DOCS_SCHEMA, enumerate(texts)), epochs=2)
    reversed_text = " ".join(texts[0].split()[::-1])
    ordered_row, reversed_row = sorted(
        model.score(frame(DOCS_SCHEMA, enumerate([texts[0], reversed_text]))).collect()
    )
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        reversed_row.score
        < ordered_row.base_score
        < ordered_row.base_score / 4
        < ordered_row.score
    )


def test_empty_tables(frame):
    model = LanguageModel.fit(frame(DOCS_SCHEMA, []))
    assert model.score(frame(DOCS_SCHEMA, [])).collect() == []
    assert collect_rows(model.score(frame(DOCS_SCHEMA, [(1, "a b")])))[
        0
    ] == pytest.approx((1, 3, 0, 0, 0), abs=1e-6)


def test_language_model_scores_query(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs}
    counts = Counter(
        token for doc_id, text in docs if not held_out[doc_id] for token in tokens(text)
    )
    expected = [
        (doc_id, held_out[doc_id], counts.total(), *compute_unigram_stats(counts, text))
        for doc_id, text in docs
    ]

    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    result = collect_rows(queries.language_model_scores(spark, sample_dir), *columns)

    assert_same_rows([row[:-1] for row in result], expected)
    assert (
        sum(
            score - base_score
            for _, is_held_out, *_, base_score, score in result
            if is_held_out
        )
        > 0
    )
