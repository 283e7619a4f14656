import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from newsvane.llm import decontamination, queries
from newsvane.llm.decontamination import (
    ContaminationRule,
    PassageIndex,
    contamination_report,
    drop_contaminated,
    find_contamination,
    normalized,
)
from tests.builders import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = (
    "Which river runs through the old town of Straßburg, and how many bridges cross it?"
)


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from `passage` to any substring of `text`, using the full DP table."""
    chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(passage, 1):
        row_costs = np.append(
            row, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(row_costs - positions) + positions
    return int(costs.min())


def edited(rng: random.Random, text: str, num_edits: int, alphabet: str) -> str:
    operations = rng.choice(
        [["insert"], ["delete"], ["replace"], ["insert", "delete", "replace"]]
    )
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        operation = rng.choice(operations)
        text = (
            text[:pos]
            + rng.choice(alphabet) * (operation != "delete")
            + text[pos + (operation != "insert") :]
        )
    return text


@pytest.mark.parametrize("alphabet", ["ab", "aaaaaaab", "abcdefghé中"])
@pytest.mark.parametrize(
    "rule",
    [
        ContaminationRule(),
        ContaminationRule(40, 20, 0.2, 3),
        ContaminationRule(error_rate=0),
    ],
)
def test_qgram_filter_and_banded_alignment_match_full_alignment(alphabet, rule):
    rng = random.Random(4)

    def random_text(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    passages = [
        random_text(rng.randint(rule.min_chars, rule.passage_chars)) for _ in range(5)
    ]
    passages.append(random_text(rule.passage_chars))
    texts = [
        random_text(rng.choice([0, 3, 60]))
        + edited(rng, passage, edits, alphabet)
        + random_text(rng.choice([0, 50]))
        for passage in passages
        for edits in range(12)
    ]
    texts += [passages[0][:-15], passages[0][-15:], ""]
    distances = {
        (text_idx, passage_idx): min_substring_edit_distance(passage, text)
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
    }
    expected = {
        key: edits
        for key, edits in distances.items()
        if edits <= rule.error_rate * len(passages[key[1]])
    }
    index = PassageIndex(
        pa.table({"item_id": range(len(passages)), "passage": passages}), rule
    )
    assert expected
    assert index.search(texts) == expected


def test_detects_partial_quotes_at_every_offset(frame):
    # The benchmark items and the text surrounding the quotes are synthetic.
    rng = random.Random(6)
    words = random_words(rng, 160)
    unspaced = "".join(rng.choices("山川日月水火木金土人", k=750))
    spaced = " ".join(words)
    quotes = [
        (1, " ".join(words[start : start + 13])) for start in range(len(words) - 12)
    ]
    quotes += [(1, spaced[start : start + 100]) for start in range(len(spaced) - 99)]
    quotes += [
        (2, unspaced[start : start + 100]) for start in range(len(unspaced) - 99)
    ]
    quotes += [
        (None, " ".join(words[start : start + 10])) for start in range(len(words) - 9)
    ]
    docs_df = frame(
        DOCS_SCHEMA,
        [
            (doc_id, f"As they say, {quote} and so on.")
            for doc_id, (_, quote) in enumerate(quotes)
        ],
    )
    report_df = contamination_report(
        docs_df, frame(ITEMS_SCHEMA, [(1, spaced), (2, unspaced)])
    )
    expected = [
        (doc_id, item_id, 0 if item_id else None)
        for doc_id, (item_id, _) in enumerate(quotes)
    ]
    assert sorted(collect_rows(report_df, "doc_id", "item_id", "edits")) == expected


@pytest.mark.parametrize("alphabet", ["ab ", "aaaaaaab ", "abcdefé中  "])
@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(40, 20, 0.2, 3, passage_words=5)]
)
def test_fuzzy_matching_of_partial_quotes_agrees_with_full_alignment(
    alphabet, rule, monkeypatch
):
    # Synthetic items are quoted with random edits. Small hit batches force batch boundaries to fall inside matches.
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 500)
    rng = random.Random(7)
    items = [
        normalized("".join(rng.choices(alphabet, k=rule.passage_chars + 40)))
        for _ in range(2)
    ]
    quotes = [item[rng.randrange(40) :][: rng.randint(30, 120)] for item in items * 8]
    texts = [edited(rng, quote, rng.randrange(9), alphabet) for quote in quotes]
    expected = {}
    for (text_idx, text), (item_idx, item) in product(
        enumerate(texts), enumerate(items)
    ):
        distances = [
            (min_substring_edit_distance(passage, normalized(text)), passage)
            for passage in rule.passages(item)
        ]
        if matches := [
            (edits, passage)
            for edits, passage in distances
            if edits <= rule.error_rate * len(passage)
        ]:
            expected[text_idx, item_idx] = min(matches, key=lambda match: match[0])
    assert expected
    assert (
        PassageIndex(pa.table({"item_id": [1, 2], "passage": items}), rule).closest(
            texts
        )
        == expected
    )


@pytest.mark.parametrize("word_lengths", [[1], [2, 5, 9], [3] * 20 + [90, 250], [2000]])
def test_splitting_into_sections_preserves_passages(word_lengths):
    rng, rule = random.Random(8), ContaminationRule()
    text = " ".join(
        "".join(rng.choices("abcdefgh", k=rng.choice(word_lengths))) for _ in range(800)
    )
    for length in (0, 29, 30, 100, 101, 400, 401, 402, 701, 1500):
        sections = rule.sections(text[:length])
        assert all(len(section) <= 6 * rule.passage_chars for section in sections)
        assert {
            passage for section in sections for passage in rule.passages(section)
        } == set(rule.passages(text[:length]))


def test_search_handles_long_runs_of_repeated_characters():
    index = PassageIndex(
        pa.table({"item_id": [1], "passage": ["-" * 90 + "x" * 10]}),
        ContaminationRule(),
    )
    assert index.search(["-" * 50_000, "-" * 50_000 + "xxxxxxxx"]) == {(1, 0): 2}


def test_rejects_error_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="shared q-gram"):
        ContaminationRule(error_rate=0.2)


@pytest.mark.parametrize("block_passages", [20_000, 7])
def test_handles_edge_case_rows(frame, as_if_large, block_passages):
    rng = random.Random(5)
    rule = ContaminationRule(block_passages=block_passages)
    essay, long_text = (
        " ".join(random_words(rng, length)) for length in (150, 300_000)
    )
    benchmark_df = frame(
        ITEMS_SCHEMA,
        [
            (8, QUESTION),
            *[(7, QUESTION)] * 2,
            (None, essay),
            (1, None),
            (2, ""),
            (3, "yes"),
        ],
    )
    reformatted_question = QUESTION.upper().replace(" ", "\n ")
    docs = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (3, reformatted_question),
        (4, QUESTION[:50]),
        (None, QUESTION.replace("old", "new")),
    ]
    docs += [(5, f"{long_text} {QUESTION}"), (6, essay[333:483]), (6, essay[333:483])]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, docs))

    clean = [(doc_id, False, 0, None, None) for doc_id in (1, 2, 3, 4)]
    contaminated = [
        (3, True, 1, 7, 0),
        (None, True, 1, 7, 3),
        (5, True, 1, 7, 0),
        *[(6, True, 1, None, 0)] * 2,
    ]
    assert_same_rows(
        collect_rows(
            contamination_report(docs_df, with_conflicting_columns(benchmark_df), rule)
        ),
        clean + contaminated,
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, rule)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(collect_rows(clean_df, "doc_id", "text"), [*docs[:3], docs[4]])


def test_empty_tables(frame):
    assert (
        find_contamination(
            frame(DOCS_SCHEMA, []), frame(ITEMS_SCHEMA, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert collect_rows(
        drop_contaminated(frame(DOCS_SCHEMA, [(1, QUESTION)]), frame(ITEMS_SCHEMA, []))
    ) == [(1, QUESTION)]


def test_contamination_query(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark", "text")
    passages = [
        passage for (item,) in items for passage in ContaminationRule().passages(item)
    ]
    texts = {
        doc_id: normalized(text)
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(passage in text for passage in passages))
        for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        collect_rows(
            queries.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
        ),
        expected,
    )
