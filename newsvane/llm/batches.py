"""Helpers for passing text to NumPy code on the executors in bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsvane.llm.ragged import CHUNK_SIZE, sizes_to_offsets, chunk_slices

DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, content: long>"


def text_bytes(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string.

    On bytes, Python's ``lower`` only affects A to Z and ``split`` only splits on ASCII
    whitespace, which is how the word-based operators define a word.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id.

    Keys sort by ``doc_id``, with null ids last. The key type is identical to the type read back
    from Parquet, because a cast in the join would trigger another shuffle.
    """
    doc_id = F.col(id_column).cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_bytes(text_column)).alias("content"),
    ).cast(DOCUMENT_KEY_TYPE)


def decoded(texts: pa.Array) -> list[str]:
    """Decode the output of :func:`text_bytes`, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the length of each list or byte string, plus one so that empty values count too."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy() + 1


def pieces(
    batches: Iterator[pa.RecordBatch], column: str, chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_size`` bytes or list elements of ``column``."""
    for batch in batches:
        yield from (
            batch[rows] for rows in chunk_slices(value_sizes(batch[column]), chunk_size)
        )


def map_in_chunks(
    func: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply ``func`` to chunks of ``values`` in an Arrow UDF. Other columns stay in the JVM."""

    @F.arrow_udf(result_type)
    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (func(batch[rows]) for rows in chunk_slices(value_sizes(batch)))

    # Mark the UDF nondeterministic so the optimiser does not inline the expensive call wherever it is used.
    return apply_to_chunks.asNondeterministic()(values)


def to_list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the size of each list, treating null lists as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), value_sizes(lists) - 1


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
