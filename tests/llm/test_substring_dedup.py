import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvane.llm import queries
from newsvane.llm.recompression import window_anchors
from newsvane.llm.substring_dedup import remove_repeated_passages
from tests.builders import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    random_words,
    count_shuffles_with_column,
    read_table_rows,
    with_conflicting_columns,
)

TOKEN_HASHES = np.random.default_rng(0).integers(0, 2**64, 5000, dtype=np.uint64)

# Repeat short patterns from a small vocabulary, since runs and periodic sequences are the hard cases for parsing.
repetitive_sequences = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 6)), max_size=12
).map(
    lambda patterns: [
        word for pattern, repeats in patterns for word in pattern * repeats
    ]
)


def brute_force_dedup(docs: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in docs
    ]

    def iter_windows(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else []
        return ((start, " ".join(words[start : start + window])) for start in starts)

    min_doc_ids = {}
    for doc_id, words in tokenized_docs:
        for _, passage in iter_windows(doc_id, words):
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    result = []
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, passage in iter_windows(doc_id, words)
            if min_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduped_text))
    return result


@settings(max_examples=300, deadline=None)
@given(
    repetitive_sequences, repetitive_sequences, repetitive_sequences, st.integers(1, 50)
)
def test_anchor_depends_only_on_its_window(prefix, passage, suffix, window):
    passage_anchors = window_anchors(TOKEN_HASHES[passage], window)
    doc_anchors = window_anchors(TOKEN_HASHES[prefix + passage + suffix], window)
    assert len(passage_anchors) == max(len(passage) - window + 1, 0)
    assert (
        passage_anchors.tolist()
        == doc_anchors[len(prefix) :][: len(passage_anchors)].tolist()
    )


def test_anchors_are_sparse_and_disjoint_for_unrelated_texts():
    first, second = (
        window_anchors(np.random.default_rng(seed).choice(TOKEN_HASHES, 20_000), 50)
        for seed in (1, 2)
    )
    assert len(set(first)) < len(first) / 15
    assert not set(first) & set(second)


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(50, 5000), (50, 2), (12, 2), (1, 3000)]
)
def test_matches_brute_force(frame, as_if_large, window, vocabulary):
    rng = random.Random(window)
    shared_passages = [
        random_words(rng, length, vocabulary) for length in (49, 50, 51, 80, 300)
    ]
    shared_passages += [["same"] * 120, ["tick", "tock"] * 60, ["a"] * 30 + ["b"] * 30]
    texts = []
    for _ in range(150):
        words = []
        for passage in rng.choices(shared_passages, k=rng.randrange(4)):
            words += random_words(rng, rng.randrange(40), vocabulary)
            words += passage[rng.choice([0, 0, 1, 20]) :]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    docs = list(zip(rng.sample(range(-100, 1000), 200), [*texts, *texts[:50]]))
    result = remove_repeated_passages(frame(DOCS_SCHEMA, docs), window=window)
    assert_same_rows(
        collect_rows(result.drop("removed")), brute_force_dedup(docs, window)
    )


def test_handles_edge_case_rows(frame):
    rng = random.Random(3)
    passage, other_passage, long_text = (
        " ".join(random_words(rng, length)) for length in (50, 60, 120_000)
    )
    docs = [
        (1, None),
        (2, ""),
        (None, other_passage),
        (3, f"{passage} x {passage}"),
        (3, passage),
        (4, other_passage),
    ]
    docs += [
        (5, f"é {passage} y z"),
        (5, f"é {passage} y z"),
        (6, passage.upper()),
        (None, passage),
    ]
    docs += [(7, long_text), (8, f"so {long_text} end")]
    result = (
        remove_repeated_passages(with_conflicting_columns(frame(DOCS_SCHEMA, docs)))
        .toArrow()
        .to_pylist()
    )
    removed_spans = {
        row["doc_id"]: spans for row in result if (spans := row.pop("removed"))
    }
    assert removed_spans == {
        5: [{"start": 1, "stop": 51}],
        8: [{"start": 1, "stop": 120_001}],
    }
    assert_same_rows([row.values() for row in result], brute_force_dedup(docs, 50))


def test_empty_table(frame):
    assert remove_repeated_passages(frame(DOCS_SCHEMA, [])).collect() == []


def test_text_column_is_shuffled_once(spark, sample_dir, as_if_large):
    assert (
        count_shuffles_with_column(
            "text",
            remove_repeated_passages(
                spark.read.parquet(f"{sample_dir}/documents.parquet")
            ),
        )
        == 1
    )


def test_repeated_passages_query(spark, sample_dir):
    expected = brute_force_dedup(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    expected_hashed = [
        (*fields, sha256(deduped_text.encode()).hexdigest())
        for *fields, deduped_text in expected
    ]
    assert_same_rows(
        collect_rows(queries.repeated_passages(spark, sample_dir)), expected_hashed
    )
