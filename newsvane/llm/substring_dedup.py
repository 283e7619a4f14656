"""Substring deduplication: remove long passages that already appear in an earlier document.

1. Recompression assigns each word window an anchor, a high-level symbol shared by all identical
   windows. Adjacent windows with the same anchor form a segment, and only segments are shuffled.
2. Anchors found in only one document are discarded. A segment identical to its anchor's first
   segment is a duplicate in its entirety.
3. The remaining segments of shared anchors lie on the boundaries of duplicate passages. Their
   windows are verified individually using 128-bit digests of their words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from newsvane.llm.batches import (
    DOCUMENT_KEY_TYPE,
    document_key,
    pieces,
    text_bytes,
    value_sizes,
)
from newsvane.llm.ragged import sizes_to_offsets, concat_ranges
from newsvane.llm.recompression import window_anchors
from newsvane.operators.skew import lookup_join
from newsvane.session import materialize_to_parquet

WINDOW_WORDS = 50

_KEY_FIELD_DDL = f"key {DOCUMENT_KEY_TYPE}"


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` for each input row.

    Text is split on ASCII whitespace. A word is removed if it is among ``window`` consecutive words
    that also appear in an input document with a smaller id. ``removed`` lists those spans as word
    offsets (``start`` and exclusive ``stop``); ``kept_text`` joins the remaining words with spaces.

    Null text has no words. Rows that share an id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Texts are searched in full regardless of length.
    Other columns are ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")

    def select_key_and_text(df: DataFrame) -> DataFrame:
        return df.select(
            document_key(id_column, text_column).alias("key"),
            text_bytes(text_column).alias("text"),
        )

    texts = select_key_and_text(docs)
    shared_segments = _find_shared_segments(
        select_key_and_text(docs.where(F.col(id_column).isNotNull())), window
    )

    # Both joins against the texts are in the same query plan, so the texts are shuffled only once.
    candidates = texts.join(
        _group_spans_by_document(shared_segments.where(~F.col("is_copy"))), "key"
    )
    windows = candidates.mapInArrow(
        partial(_extract_windows, window=window),
        f"{_KEY_FIELD_DDL}, digest binary, start int, stop int",
    )
    duplicates = _find_duplicate_windows(windows).select("key", "start", "stop")
    spans_to_remove = _group_spans_by_document(
        shared_segments.where("is_copy")
        .select("key", "start", "stop")
        .union(duplicates)
    )
    return texts.join(spans_to_remove, "key", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: long, stop: long>>, kept_text string",
    )


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Find segments that duplicate an earlier one (``is_copy``) or may contain shared windows."""
    schema = f"{_KEY_FIELD_DDL}, anchor long, digest long, start int, stop int"
    segments = materialize_to_parquet(
        texts.mapInArrow(partial(_extract_segments, window=window), schema), "segments"
    )
    doc_id = F.col("key.doc_id")
    anchors = segments.groupBy("anchor").agg(
        F.min(doc_id).alias("first_id"),
        F.min_by("digest", doc_id).alias("first_digest"),
        (F.min(doc_id) < F.max(doc_id)).alias("is_shared"),
        (F.min("digest") < F.max("digest")).alias("varies"),
        F.count("*").alias("uses"),
    )
    is_copy = (doc_id > F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    joined = lookup_join(
        segments,
        materialize_to_parquet(anchors.where("is_shared"), "anchors"),
        ["anchor"],
        size="uses",
    )
    candidates = joined.where(is_copy | F.col("varies"))
    return materialize_to_parquet(
        candidates.select("key", "start", "stop", is_copy.alias("is_copy")),
        "shared-segments",
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Find windows whose digest also appears in a document with a smaller id.

    To avoid skew, windows are compared within each partition first, and only the local minima are
    compared globally. A passage common to most documents therefore never lands in a single task.
    """

    def has_earlier_doc(*partition_columns: str) -> Column:
        return F.col("key.doc_id") > F.min("key.doc_id").over(
            Window.partitionBy(*partition_columns)
        )

    with_partition_id = windows.withColumn("heat", F.spark_partition_id())
    locally_flagged = with_partition_id.withColumn(
        "lost_in", F.when(has_earlier_doc("digest", "heat"), F.col("heat"))
    )
    is_duplicate = F.col("lost_in").isNotNull() | has_earlier_doc("digest", "lost_in")
    return locally_flagged.withColumn("is_repeat", is_duplicate).where("is_repeat")


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "stop")).alias("stretches")
    )


class _TokenizedBatch:
    """A batch of texts as a flat sequence of words, where text i starts at ``offsets[i]``."""

    def __init__(self, batch: pa.RecordBatch):
        self.by_text = [text.split() for text in batch["text"].to_pylist()]
        self.counts = np.array([len(words) for words in self.by_text])
        self.offsets = sizes_to_offsets(self.counts)

    def __iter__(self) -> Iterator[bytes]:
        return chain.from_iterable(self.by_text)

    def spell(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words of each span, joined with spaces."""
        joined = b" ".join(self)
        byte_offsets = sizes_to_offsets(np.fromiter(map(len, self), np.int64) + 1)
        return map(
            joined.__getitem__,
            map(
                slice, byte_offsets[starts].tolist(), (byte_offsets[stops] - 1).tolist()
            ),
        )

    def locate(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each span's text index and its start and stop offsets in the flat sequence."""
        text_indices = np.repeat(np.arange(len(spans)), value_sizes(spans) - 1)
        starts, stops = (
            field.to_numpy() + self.offsets[text_indices]
            for field in spans.flatten().flatten()
        )
        return text_indices, starts, stops


def _extract_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        words = _TokenizedBatch(batch)
        positions = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
        )
        if not len(positions):
            continue
        # An anchor depends only on its window, so the texts can be parsed as one concatenated sequence.
        anchors = window_anchors(
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64), window
        )[positions]
        is_boundary = (
            (anchors[1:] != anchors[:-1])
            | (np.diff(positions) > 1)
            | np.isin(positions[1:], words.offsets)
        )
        is_segment_start = np.append(True, is_boundary)
        starts = positions[is_segment_start]
        stops = positions[np.append(is_boundary, True)] + window
        text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        digests = np.fromiter(
            map(xxh3_64_intdigest, words.spell(starts, stops)), np.uint64
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "anchor": anchors[is_segment_start].view(np.int64),
                "digest": digests.view(np.int64),
                "start": (starts - words.offsets[text_indices]).astype(np.int32),
                "stop": (stops - words.offsets[text_indices]).astype(np.int32),
            }
        )


def _extract_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Hash the windows in each span, merging identical adjacent or overlapping windows into one row."""
    for batch in pieces(batches, "text"):
        words = _TokenizedBatch(batch)
        text_indices, starts, stops = words.locate(batch["stretches"])
        window_counts = stops - starts - window + 1
        text_indices = np.repeat(text_indices, window_counts)
        positions = concat_ranges(starts, window_counts)
        digests = pa.array(
            map(xxh3_128_digest, words.spell(positions, positions + window)),
            pa.binary(),
        )

        digest_ids = digests.dictionary_encode().indices.to_numpy()
        order = np.lexsort((positions, digest_ids))
        is_boundary = (
            (np.diff(digest_ids[order]) != 0)
            | (np.diff(text_indices[order]) != 0)
            | (np.diff(positions[order]) > window)
        )
        first_indices = order[np.append(True, is_boundary)]
        last_indices = order[np.append(is_boundary, True)]
        text_offsets = words.offsets[text_indices[first_indices]]
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices[first_indices]),
                "digest": digests.take(first_indices),
                "start": (positions[first_indices] - text_offsets).astype(np.int32),
                "stop": (positions[last_indices] - text_offsets + window).astype(
                    np.int32
                ),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    for batch in pieces(batches, "text"):
        words = _TokenizedBatch(batch)
        text_indices, starts, stops = words.locate(batch["stretches"])
        size = words.offsets[-1] + 1
        keep_mask = (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )
            == 0
        )

        kept_words, removed_spans = list(words.by_text), [[] for _ in range(len(batch))]
        for text_index in np.unique(text_indices):
            text_mask = keep_mask[
                words.offsets[text_index] : words.offsets[text_index + 1]
            ]
            kept_words[text_index] = list(
                compress(kept_words[text_index], text_mask.tolist())
            )
            boundaries = np.flatnonzero(
                np.diff(text_mask, prepend=True, append=True)
            ).tolist()
            removed_spans[text_index] = list(zip(boundaries[::2], boundaries[1::2]))
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_words": words.counts,
                "n_removed": words.counts
                - [len(text_words) for text_words in kept_words],
                "removed": pa.array(removed_spans, span_list_type),
                "kept_text": pa.array(
                    [b" ".join(text_words) for text_words in kept_words], pa.binary()
                ).view(pa.string()),
            }
        )
