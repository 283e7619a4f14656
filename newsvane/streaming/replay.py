"""Replay stored data through streaming jobs to backfill their output or test them on historical data."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvane.session import estimated_bytes
from newsvane.sources.stored import AppendTable
from newsvane.streaming.runtime import (
    SMALL_STATE_CONFIG,
    default_settings,
    start_parquet_sink,
)

# Streaming state can be up to 100 times the size of the compressed input.
_MAX_BYTES_FOR_HEAP_STATE = 10 * 1024 * 1024


def split_at_timestamps(
    df: DataFrame, time_col: str, boundaries: Sequence[datetime | Column]
) -> list[DataFrame]:
    """Split ``df`` at ``boundaries`` into batches covering ``[start, end)``. ``time_col`` must be non-null."""
    batches = []
    for start, end in pairwise([None, *boundaries, None]):
        batch = df if start is None else df.where(F.col(time_col) >= F.lit(start))
        batches.append(
            batch if end is None else batch.where(F.col(time_col) < F.lit(end))
        )
    return batches


def split_evenly(df: DataFrame, time_col: str, num_batches: int = 3) -> list[DataFrame]:
    """Split ``df`` on ``time_col`` into chronological batches of roughly equal size."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(F.unix_seconds(time_col).alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    return split_at_timestamps(
        df, time_col, [F.timestamp_seconds(F.lit(boundary)) for boundary in boundaries]
    )


def configure_state_store(*tables: DataFrame) -> AbstractContextManager:
    """Default to an on-heap state store for queries started in this context if ``tables`` are small."""
    is_small = sum(map(estimated_bytes, tables)) <= _MAX_BYTES_FOR_HEAP_STATE
    return default_settings(
        tables[0].sparkSession, SMALL_STATE_CONFIG if is_small else {}
    )


def replay(
    batches: Sequence[DataFrame],
    folder: str,
    start: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Feed each of ``batches`` to a streaming job as one micro-batch, restarting the query in between."""
    input_table = AppendTable(
        batches[0].sparkSession, f"{folder}/inbox", batches[0].schema.toDDL()
    )
    with configure_state_store(*batches):
        for batch_id, batch in enumerate(batches):
            input_table.append(batch, f"delivery-{batch_id}")
            start(input_table.stream()).awaitTermination()


def replay_with_transform(
    batches: Sequence[DataFrame],
    folder: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """:func:`replay` the batches through ``transform`` and return its append-mode output."""
    output_path = f"{folder}/output"
    checkpoint = f"{folder}/checkpoint"
    replay(
        batches,
        folder,
        lambda stream: start_parquet_sink(transform(stream), output_path, checkpoint),
    )
    return _read_output(transform(batches[0]), output_path)


def run_until_caught_up(stream: DataFrame, folder: str) -> DataFrame:
    """Run a stream until all available input is processed and return its append-mode output."""
    output_path = f"{folder}/output"
    start_parquet_sink(stream, output_path, f"{folder}/checkpoint").awaitTermination()
    return _read_output(stream, output_path)


def _read_output(schema_source: DataFrame, path: str) -> DataFrame:
    return schema_source.sparkSession.read.schema(schema_source.schema.toDDL()).parquet(
        path
    )
