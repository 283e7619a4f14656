"""Bounded sampling and feature extraction for the text classifiers' training data."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvane.llm.batches import (
    flatten_list_array,
    map_in_chunks,
    text_bytes,
    to_list_array,
    to_struct_array,
)
from newsvane.llm.linear import SparseRows

MAX_LABELS = 1000

# Maps a text to the column indices and values of its sparse feature vector.
Featurizer = Callable[[bytes], tuple[np.ndarray, np.ndarray]]


def featurize_texts(texts: pa.Array, featurize: Featurizer) -> SparseRows:
    columns, values = zip(*map(featurize, texts.to_pylist()))
    sizes = np.array([len(row_columns) for row_columns in columns])
    return SparseRows(
        np.concatenate(columns).astype(np.int32),
        np.concatenate(values, dtype=np.float32),
        sizes,
    )


def balanced_sample(df: DataFrame, key_column: str, max_rows: int) -> DataFrame:
    """Sample about ``max_rows`` rows, stratified evenly by ``label``; rare labels are kept in full.

    Sampling uses a hash of ``key_column``, so it is independent of partitioning and duplicates count once.
    Adds ``turn``, the sampling order, and ``weight``, the number of rows each sampled row represents.
    """
    counts_df = df.groupBy("label").agg(F.approx_count_distinct(key_column, 0.02))
    counts = dict(counts_df.limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels.")
    quota, remaining_rows = float("inf"), max_rows
    for i, count in enumerate(sorted(counts.values())):
        if count > (rows_per_label := remaining_rows / (len(counts) - i)):
            quota = rows_per_label
            break
        remaining_rows -= count

    label_count = F.lit(0)
    if counts:
        label_count = F.map_from_arrays(
            F.lit(list(counts)), F.lit(list(counts.values()))
        )[F.col("label")]
    sample_rank = (F.xxhash64(key_column) / 2.0**64 + 0.5) * label_count
    ranked_df = df.withColumns(
        {"turn": sample_rank, "weight": F.greatest(label_count / quota, F.lit(1.0))}
    )
    return ranked_df.where(F.col("turn") < quota).dropDuplicates(["label", "turn"])


def collect_examples(
    sample_df: DataFrame, featurize: Featurizer, max_rows: int
) -> tuple[SparseRows, pa.Table]:
    """Collect the features, ``label`` and ``weight`` of the first ``max_rows`` sampled texts to the driver."""

    def extract_features(texts: pa.Array) -> pa.Array:
        rows = featurize_texts(texts, featurize)
        return to_struct_array(
            columns=to_list_array(rows.columns, rows.sizes),
            values=to_list_array(rows.values, rows.sizes),
        )

    features_col = map_in_chunks(
        extract_features, text_bytes("text"), "columns array<int>, values array<float>"
    )
    examples_df = sample_df.select(
        "turn", "label", "weight", features_col.alias("features")
    )
    table = (
        examples_df.orderBy("turn", "label")
        .limit(max_rows)
        .select("label", "weight", "features.*")
        .toArrow()
    )
    (columns, sizes), (values, _) = (
        flatten_list_array(table[name].combine_chunks())
        for name in ("columns", "values")
    )
    return SparseRows(columns, values, sizes), table.select(["label", "weight"])
