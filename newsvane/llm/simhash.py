"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from newsvane.llm.batches import document_key, map_in_chunks, text_bytes
from newsvane.llm.components import with_component_leader
from newsvane.llm.hamming_trie import find_hamming_links
from newsvane.operators.skew import lookup_join
from newsvane.session import materialize_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Same seed as Spark's xxhash64, so shingle hashes can be reproduced in SQL.
_SEED = 42
_HASHES_PER_BATCH = np.iinfo(np.uint16).max


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: each bit is set if more than half of the XXH64 shingle hashes set it.

    Text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count each time.
    Text shorter than a shingle is treated as a single shingle; null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    return map_in_chunks(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        text_bytes(text),
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is identified by its smallest id, or null if it has no ids. Null and blank
    texts are duplicates of each other. Rows with a duplicate or null id are grouped by their own
    text. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints, groups = _group_fingerprints(
        docs, id_column, text_column, shingle_words, max_distance
    )
    component_ids = materialize_to_parquet(
        groups.select("node", "copies", F.col("leader.doc_id").alias("component_id")),
        "groups",
    )
    return lookup_join(fingerprints, component_ids, ["node"], size="copies").select(
        "key.doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest id is kept. If that id is duplicated or null, one of the tied rows is kept.
    """
    _, groups = _group_fingerprints(
        docs, id_column, text_column, shingle_words, max_distance
    )
    leaders = groups.where(F.col("key") == F.col("leader")).select("key")
    keyed_docs = docs.select(
        document_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )
    return keyed_docs.dropDuplicates(["key"]).join(leaders, "key").select("row.*")


def _group_fingerprints(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints, and distinct fingerprints with their group's smallest document key."""
    key = document_key(id_column, text_column)
    node = fingerprint(text_column, shingle_words)
    fingerprints = materialize_to_parquet(
        docs.select(key.alias("key"), node.alias("node")), "fingerprints"
    )
    fingerprint_stats = fingerprints.groupBy("node").agg(
        F.min("key").alias("key"), F.count("*").alias("copies")
    )
    nodes = materialize_to_parquet(fingerprint_stats, "distinct-fingerprints")
    edges = find_hamming_links(nodes.select("node"), nodes.count(), max_distance)
    return fingerprints, with_component_leader(nodes, edges, "key")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
