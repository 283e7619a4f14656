import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from newsvane.llm import queries
from newsvane.llm.hamming_trie import find_hamming_links
from newsvane.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.builders import collect_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    find_connected_components,
    random_words,
    count_shuffles_with_column,
    read_table_rows,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> set[tuple[int, int]]:
    values = np.array(fingerprints, np.uint64)
    return set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(values[:, None] ^ values) <= max_distance
            ).tolist(),
        )
    )


def brute_force_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in docs]
    groups = find_connected_components(
        len(docs), find_pairs_within_distance(fingerprints, 4)
    )
    group_ids = [
        min({docs[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, fingerprint, group_id)
        for (doc_id, _), fingerprint, group_id in zip(docs, fingerprints, group_ids)
    ]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(2)
    base_words = random_words(rng, 3000)
    near_duplicates = [
        base_words[:pos] + ["edited"] + base_words[pos + 1 :]
        for pos in range(0, 3000, 300)
    ]
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É a",
        "é a",
        "a b c\x0bd e\x1cf",
        "a b c d e",
        "a b c d",
    ]
    texts += [
        " ".join(words) for words in [*near_duplicates, random_words(rng, 70_000)]
    ]
    return [
        *enumerate(texts),
        (3, "One"),
        (3, "another text"),
        (None, "one"),
        (None, "alone"),
        (-5, "é a"),
    ]


@pytest.mark.parametrize(
    ("distance", "assumed_count", "branch_size"),
    [(4, 1, 2048), (4, 1, 16), (3, 10**9, 50), (0, 1, 16), (9, 1, 64)],
)
def test_trie_join_components_match_brute_force(
    frame, as_if_large, distance, assumed_count, branch_size
):
    rng = random.Random(distance)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for cluster_size, max_flips in [(400, 3), (150, 6), *[(4, 5)] * 150]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, max_flips))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = sorted(fingerprints)
    nodes = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    index_by_node = {node: idx for idx, node in enumerate(nodes)}

    edges_df = find_hamming_links(
        frame("node long", zip(nodes)), assumed_count, distance, branch_size
    )

    edges = {(index_by_node[a], index_by_node[b]) for a, b in collect_rows(edges_df)}
    expected = find_pairs_within_distance(fingerprints, distance)
    assert find_connected_components(
        len(fingerprints), edges
    ) == find_connected_components(len(fingerprints), expected)


def test_edge_case_groups_match_brute_force(frame, as_if_large):
    docs = make_edge_case_corpus()
    result = collect_rows(
        find_near_duplicate_groups(with_conflicting_columns(frame(DOCS_SCHEMA, docs)))
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in result
        ],
        brute_force_groups(docs),
    )


def test_deduplication_keeps_one_row_per_group(frame, as_if_large):
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, make_edge_case_corpus()))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert count_shuffles_with_column("text", deduped_df) == 1
    assert_same_rows(
        collect_rows(deduped_df, "doc_id"), zip([0, 3, 3, 5, -5, 7, 8, 9, 10, 20, None])
    )


def test_empty_table(frame):
    assert find_near_duplicate_groups(frame(DOCS_SCHEMA, [])).collect() == []
    assert drop_near_duplicates(frame(DOCS_SCHEMA, [])).collect() == []


def test_simhash_groups_query(spark, sample_dir):
    expected = brute_force_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert_same_rows(
        collect_rows(queries.simhash_groups(spark, sample_dir)), expected_hex
    )
