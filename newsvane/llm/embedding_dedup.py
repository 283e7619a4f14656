"""Exact near-duplicate search over embeddings, prefiltered by tiled int8 matrix multiplication.

Every distinct vector is L2-normalised and quantised to int8. If x and y are the unit vectors,
x' and y' their quantised forms and e the norm of the quantisation error, then

    x·y = x'·y' + (x - x')·y + x'·(y - y') <= x'·y' + e(x) + (1 + e(x)) e(y).

Only the int8 tiles are shuffled for the multiplication. Full vectors are joined back for pairs whose
upper bound reaches the threshold, and those pairs are verified in double precision. Tasks emit a link
count per vector and a spanning forest, never the full list of pairs.

There are no false negatives, but the cost is quadratic in the number of distinct vectors.
"""

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.llm.components import UnionFind, with_component_leader
from newsvane.operators.skew import lookup_join, summary_join
from newsvane.session import materialize_to_parquet

COSINE_THRESHOLD = 0.9
MAX_TILE_VALUES = 1 << 22

_QUANTISATION_LEVELS = 127
_MIN_TILE_ROWS = 2048
_TILE_PAIRS_PER_CORE = 4
_PRODUCTS_PER_BATCH = 1 << 20
_VALUES_PER_BATCH = 1 << 18
# Allows for rounding error from computing the bound in single precision.
_COSINE_TOLERANCE = 1e-5

_TILES_SCHEMA = "width int, tiles int, tile int, nodes binary, codes binary, steps binary, errors binary"
_CANDIDATES_SCHEMA = "width int, tile int, other_tile int, is_other boolean, node long"
_MATCHES_SCHEMA = "node long, links long, neighbour long"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = COSINE_THRESHOLD,
    max_tile_values: int = MAX_TILE_VALUES,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their cosine similarity is at least ``threshold``. Identical vectors are
    always linked, even if they share an id. ``n_links`` counts a row's direct links, ``component_id``
    is the smallest id in its connected component, and ``kept`` is true for that id. Vectors that are
    null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors of
    different dimensions. Rows with a null id are linked as usual but never kept. Other columns are
    ignored, and an empty input gives an empty result. ``max_tile_values`` limits memory per task and
    does not affect the result.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.when(is_valid, vector).alias("vector"),
    )
    valid_rows = rows.where(F.col("vector").isNotNull())
    vector_counts = valid_rows.groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_vectors = materialize_to_parquet(
        vector_counts.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )

    matches = materialize_to_parquet(
        _compare_tiles(distinct_vectors, threshold, max_tile_values), "vector-links"
    )
    edges = matches.select("node", "neighbour").where(
        F.col("node") != F.col("neighbour")
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = materialize_to_parquet(
        with_component_leader(distinct_vectors, edges, "first_id").join(
            degrees, "node", "left"
        ),
        "groups",
    )

    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    valid_results = lookup_join(
        valid_rows, components, ["vector"], size="copies"
    ).select("vec_id", n_links.alias("n_links"), F.col("leader").alias("component_id"))
    invalid_results = rows.where(F.col("vector").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    is_leader = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return valid_results.union(invalid_results).withColumn("kept", is_leader)


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as int8 ``codes`` scaled by ``steps``, with L2 quantisation ``errors``."""

    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = (np.abs(unit_vectors).max(axis=1) / _QUANTISATION_LEVELS).astype(np.float32)
    codes = np.rint(unit_vectors / steps[:, None])
    errors = np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
    return QuantisedVectors(codes.astype(np.int8), steps, errors.astype(np.float32))


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs whose cosine similarity may reach ``threshold``. A self-join yields each pair once."""
    # BLAS has no integer matrix multiplication, but floats represent these integer dot products exactly.
    dtype = (
        np.float32
        if left.codes.shape[1] * _QUANTISATION_LEVELS**2 < 2**24
        else np.float64
    )
    right_transposed = right.codes.T.astype(dtype)
    max_error = right.errors.max()
    batch_size = _PRODUCTS_PER_BATCH // len(right.codes) + 1
    for start in range(0, len(left.codes), batch_size):
        codes, steps, errors = (field[start : start + batch_size] for field in left)
        products = codes.astype(dtype) @ right_transposed
        products *= right.steps
        cutoffs = threshold - _COSINE_TOLERANCE - errors
        candidates = np.flatnonzero(
            products.max(axis=1) * steps + (1 + errors) * max_error >= cutoffs
        )
        bounds = products[candidates] * steps[candidates, None] + np.outer(
            1 + errors[candidates], right.errors
        )
        rows, cols = np.nonzero(bounds >= cutoffs[candidates, None])
        rows = candidates[rows] + start
        yield (rows[rows < cols], cols[rows < cols]) if left is right else (rows, cols)


def _compare_tiles(
    distinct_vectors: DataFrame, threshold: float, max_tile_values: int
) -> DataFrame:
    """Return each tile pair's linked nodes, with their ``links`` count and spanning-forest ``neighbour``.

    Every tile is replicated to every other, so the tile count is only as high as memory and parallelism require.
    """
    target_tiles = isqrt(
        2
        * _TILE_PAIRS_PER_CORE
        * distinct_vectors.sparkSession.sparkContext.defaultParallelism
    )
    tiles_for_cores = F.least(
        F.ceil(F.count("*") / _MIN_TILE_ROWS), F.lit(target_tiles)
    )
    tiles_for_memory = F.ceil(F.count("*") * F.col("width") / max_tile_values)
    with_width = distinct_vectors.withColumn("width", F.size("vector"))
    tile_counts = with_width.groupBy("width").agg(
        F.greatest(tiles_for_cores, tiles_for_memory).cast("int").alias("tiles")
    )
    with_tile = summary_join(with_width, tile_counts, ["width"]).withColumn(
        "tile", F.pmod(F.hash("node"), F.col("tiles"))
    )
    tiles = with_tile.groupBy("width", "tile").applyInArrow(_pack_tile, _TILES_SCHEMA)

    own_tile = F.col("own_tile")
    partner_tile = F.col("partner")
    pair_keys = ["width", "tile", "other_tile"]
    candidates = (
        tiles.withColumnRenamed("tile", "own_tile")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {
                "tile": F.least(own_tile, partner_tile),
                "other_tile": F.greatest(own_tile, partner_tile),
            }
        )
        .groupBy(*pair_keys)
        .applyInArrow(
            lambda tile_pair: _screen_candidates(tile_pair, threshold),
            _CANDIDATES_SCHEMA,
        )
    )
    candidate_vectors = candidates.join(
        distinct_vectors.select("node", "vector", "copies"), "node"
    )
    return candidate_vectors.groupBy(*pair_keys).applyInArrow(
        lambda rows: _verify_candidates(rows, threshold), _MATCHES_SCHEMA
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors as a matrix, scaled by powers of two to avoid overflow and underflow when squared."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _pack_tile(rows: pa.Table) -> pa.Table:
    arrays = {
        "nodes": rows["node"].to_numpy(),
        **quantise(_to_scaled_matrix(rows))._asdict(),
    }
    metadata = {name: rows[name][:1] for name in ("width", "tiles", "tile")}
    return pa.table(
        metadata | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _unpack_tile(packed: dict[str, bytes]) -> tuple[np.ndarray, QuantisedVectors]:
    nodes = np.frombuffer(packed["nodes"], np.int64)
    codes = np.frombuffer(packed["codes"], np.int8).reshape(len(nodes), -1)
    steps, errors = (
        np.frombuffer(packed[name], np.float32) for name in ("steps", "errors")
    )
    return nodes, QuantisedVectors(codes, steps, errors)


def _screen_candidates(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes with a candidate link across two tiles or within one. Empty tiles are absent from the input."""
    first, *rest = tile_pair.sort_by("own_tile").to_pylist()
    left_nodes, left_tile = _unpack_tile(first)
    right_nodes, right_tile = (
        _unpack_tile(*rest) if rest else (left_nodes[:0], left_tile)
    )
    is_candidate = np.zeros(len(left_nodes) + len(right_nodes), bool)
    if rest or first["tile"] == first["other_tile"]:
        for rows, cols in find_candidate_pairs(left_tile, right_tile, threshold):
            is_candidate[rows] = is_candidate[cols + len(left_nodes) * len(rest)] = True
    indices = np.flatnonzero(is_candidate)
    key_columns = {
        key: np.full(len(indices), first[key], np.int32)
        for key in ("width", "tile", "other_tile")
    }
    return pa.table(
        key_columns
        | {
            "is_other": indices >= len(left_nodes),
            "node": np.concatenate([left_nodes, right_nodes])[indices],
        }
    )


def _verify_candidates(candidates: pa.Table, threshold: float) -> pa.Table:
    vectors = _to_scaled_matrix(candidates)
    is_other = candidates["is_other"].to_numpy()
    nodes = candidates["node"].to_numpy()
    copies = candidates["copies"].to_numpy()
    left_rows = right_rows = np.flatnonzero(~is_other)
    left_tile = right_tile = quantise(vectors[left_rows])
    if is_other.any():
        right_rows = np.flatnonzero(is_other)
        right_tile = quantise(vectors[right_rows])

    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(nodes), np.int64)
    forest = UnionFind(len(nodes))
    for rows, cols in find_candidate_pairs(left_tile, right_tile, threshold):
        left, right = left_rows[rows], right_rows[cols]
        is_match = (
            _dot_products(vectors, left, right) / (norms[left] * norms[right])
            >= threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        forest.link(left, right)

    neighbours = nodes.copy()
    members, roots = forest.links()
    neighbours[members] = nodes[roots]
    return pa.table(
        {"node": nodes, "links": link_counts, "neighbour": neighbours}
    ).filter(link_counts > 0)


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left))
    batch_size = _VALUES_PER_BATCH // vectors.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    return products
