"""Streaming deduplication of redelivered articles."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsvane.operators.articles import get_extractable_articles


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, with no state expiry.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would reach one task.
    To limit that skew, a stateless stage deduplicates each Arrow batch before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_table = pa.table(batch).select(list(keys)).flatten()
            indexed_keys = key_table.append_column("_row", [np.arange(len(batch))])
            first_rows = indexed_keys.group_by(
                key_table.column_names, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Return the extractable articles, deduplicated by URL, region and event time.

    Redeliveries can arrive arbitrarily late, so no watermark is used. The state holds only the keys.
    """
    return deduplicate_stream(
        get_extractable_articles(messages), ["url", "region", "event_time"]
    )
