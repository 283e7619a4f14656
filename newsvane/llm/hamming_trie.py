"""Exact Hamming-distance self-join of 64-bit fingerprints using binary tries.

Two fingerprints that differ in at most k bits match on all but at most k of their bit blocks. One
trie is built for each combination of matching blocks, with those bits as the prefix, so only nodes
that share a prefix need to be compared. Spark sorts each trie and splits it into branches of bounded
size. Tasks then traverse pairs of nodes, pruning a pair as soon as the bits that are fixed in both
nodes differ in more than k positions.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.llm.batches import flatten_list_array, pieces, to_list_array
from newsvane.llm.components import UnionFind
from newsvane.llm.ragged import sizes_to_offsets
from newsvane.session import materialize_to_parquet

MAX_BRANCH_SIZE = 2048

_FINGERPRINT_BITS = 64
_EXPECTED_KEYS_PER_PREFIX = 128
_MAX_MATCHING_BLOCKS = 4
_PAIRS_PER_BATCH = 1 << 16
_BRANCHES_SCHEMA = (
    "trie long, top long, branch long, ones long, zeros long, keys array<long>"
)


def find_hamming_links(
    fingerprints_df: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    branch_size: int = MAX_BRANCH_SIZE,
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` holds ``num_fingerprints`` distinct ``node`` values. The result has the columns
    ``node`` and ``neighbour``. Neither ``num_fingerprints`` nor ``branch_size`` affects the components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS - _MAX_MATCHING_BLOCKS:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BITS - _MAX_MATCHING_BLOCKS - 1}."
        )
    masks = F.array(
        *[
            F.lit(mask).cast("long")
            for mask in _prefix_masks(num_fingerprints, max_distance)
        ]
    )
    keys_df = fingerprints_df.select(F.explode(masks).alias("trie"), "node")
    keys_df = keys_df.withColumn("top", F.col("node").bitwiseAND(F.col("trie")))
    sort_columns = ["trie", "top", "node"]
    sorted_df = keys_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    branches_df = materialize_to_parquet(
        sorted_df.mapInArrow(
            partial(_split_into_branches, size=branch_size), _BRANCHES_SCHEMA
        ),
        "branches",
    )

    self_pairs_df = branches_df.where(F.size("keys") > 1).select(
        "keys", F.lit(None).alias("other_keys")
    )
    pairs_df = self_pairs_df.unionByName(
        _find_candidate_branch_pairs(branches_df, max_distance)
    )
    return pairs_df.mapInArrow(
        partial(_join_branches, budget=max_distance), "node long, neighbour long"
    )


def _prefix_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return each trie's prefix mask, with enough bits to separate unrelated fingerprints."""
    for num_matching in range(1, _MAX_MATCHING_BLOCKS + 1):
        num_blocks = max_distance + num_matching
        if (
            num_fingerprints >> (_FINGERPRINT_BITS * num_matching // num_blocks)
            <= _EXPECTED_KEYS_PER_PREFIX
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected_masks)
        for selected_masks in combinations(block_masks, num_matching)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_into_branches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted keys into same-prefix branches, recording each one's first key (its ID) and fixed bits."""
    for batch in batches:
        trie_ids, prefixes, keys = (
            batch[name].to_numpy() for name in ("trie", "top", "node")
        )
        is_branch_start = np.arange(len(keys)) % size == 0
        is_branch_start[1:] |= (trie_ids[1:] != trie_ids[:-1]) | (
            prefixes[1:] != prefixes[:-1]
        )
        starts = np.flatnonzero(is_branch_start)
        yield pa.record_batch(
            {
                "trie": trie_ids[starts],
                "top": prefixes[starts],
                "branch": keys[starts],
                "ones": np.bitwise_and.reduceat(keys, starts),
                "zeros": np.bitwise_and.reduceat(~keys, starts),
                "keys": to_list_array(keys, np.diff(starts, append=len(keys))),
            }
        )


def _find_candidate_branch_pairs(branches_df: DataFrame, budget: int) -> DataFrame:
    """Return the keys of same-prefix branch pairs whose fixed bits differ in at most ``budget`` positions.

    A skewed prefix has many branches, so pairs are filtered on their bitmasks before the keys are joined in.
    """
    other_df = branches_df.withColumnsRenamed(
        {name: f"other_{name}" for name in ("branch", "ones", "zeros", "keys")}
    )
    min_distance = F.expr("bit_count((ones & other_zeros) | (zeros & other_ones))")
    return (
        branches_df.drop("keys")
        .join(other_df.drop("other_keys"), ["trie", "top"])
        .where((F.col("branch") < F.col("other_branch")) & (min_distance <= budget))
        .join(branches_df.select("trie", "branch", "keys"), ["trie", "branch"])
        .join(
            other_df.select("trie", "other_branch", "other_keys"),
            ["trie", "other_branch"],
        )
        .repartition("trie", "branch", "other_branch")
        .select("keys", "other_keys")
    )


def _join_branches(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Join each row's two branches by Hamming distance, or self-join if the row has only one."""
    for batch in pieces(batches, "keys", _PAIRS_PER_BATCH):
        (left_keys, left_sizes), (right_keys, right_sizes) = flatten_list_array(
            batch["keys"]
        ), flatten_list_array(batch["other_keys"])
        keys = np.concatenate([left_keys, right_keys])
        is_paired = right_sizes > 0
        tries = _CompressedTries(
            keys.view(np.uint64), np.concatenate([left_sizes, right_sizes[is_paired]])
        )
        left = np.arange(len(batch))
        right = np.where(is_paired, len(batch) + np.cumsum(is_paired) - 1, left)

        unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
        union_find = UnionFind(len(unique_keys))
        for left_indices, right_indices in tries.close_leaves(left, right, budget):
            union_find.link(
                inverse_indices[left_indices], inverse_indices[right_indices]
            )
        nodes, roots = union_find.links()
        yield pa.record_batch(
            {"node": unique_keys[nodes], "neighbour": unique_keys[roots]}
        )


class _CompressedTries:
    """Path-compressed binary tries over sorted runs of distinct keys; node i is the root of run i.

    ``ones`` and ``zeros`` are masks of a node's fixed bits, those shared by all its keys. An
    internal node's children are ``child`` and ``child + 1``.
    """

    def __init__(self, keys: np.ndarray, sizes: np.ndarray):
        levels, node_count = [], 0
        key_indices = np.arange(len(keys))
        while len(sizes):
            starts = sizes_to_offsets(sizes)[:-1]
            level_keys = keys[key_indices]
            ones = np.bitwise_and.reduceat(level_keys, starts)
            zeros = np.bitwise_and.reduceat(~level_keys, starts)
            is_internal = sizes > 1
            node_count += len(sizes)
            levels.append(
                (
                    ones,
                    zeros,
                    sizes,
                    key_indices[starts],
                    node_count + 2 * np.cumsum(is_internal) - 2,
                )
            )

            # A key differs from its node's first key at the highest non-fixed bit if flipping
            # all non-fixed bits makes their XOR smaller.
            diff_bits = level_keys ^ np.repeat(level_keys[starts], sizes)
            in_right_child = (diff_bits ^ np.repeat(~(ones | zeros), sizes)) < diff_bits
            right_sizes = np.add.reduceat(in_right_child.astype(np.int64), starts)
            key_indices = key_indices[np.repeat(is_internal, sizes)]
            sizes = np.column_stack([sizes - right_sizes, right_sizes])[
                is_internal
            ].ravel()
        self.ones, self.zeros, self.size, self.first_key, self.child = map(
            np.concatenate, zip(*levels)
        )

    def close_leaves(
        self, left: np.ndarray, right: np.ndarray, budget: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all key pairs under the given node pairs that differ in at most ``budget`` bits.

        The traversal is depth-first over bounded batches of pairs to limit memory use.
        """
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            diff_bits = (self.ones[left] & self.zeros[right]) | (
                self.zeros[left] & self.ones[right]
            )
            is_candidate = np.bitwise_count(diff_bits) <= budget
            left = left[is_candidate]
            right = right[is_candidate]
            swap = self.size[left] < self.size[right]
            larger = np.where(swap, right, left)
            smaller = np.where(swap, left, right)

            is_internal = self.size[larger] > 1
            is_self_pair = larger == smaller
            is_match = ~is_internal & ~is_self_pair
            yield self.first_key[larger[is_match]], self.first_key[smaller[is_match]]

            self_children = self.child[larger[is_internal & is_self_pair]]
            larger_children = self.child[larger[is_internal & ~is_self_pair]]
            other_nodes = smaller[is_internal & ~is_self_pair]
            left = np.concatenate(
                [
                    self_children,
                    self_children,
                    self_children + 1,
                    larger_children,
                    larger_children + 1,
                ]
            )
            right = np.concatenate(
                [
                    self_children,
                    self_children + 1,
                    self_children + 1,
                    other_nodes,
                    other_nodes,
                ]
            )
            for start in range(0, len(left), _PAIRS_PER_BATCH):
                stack.append(
                    (
                        left[start : start + _PAIRS_PER_BATCH],
                        right[start : start + _PAIRS_PER_BATCH],
                    )
                )
