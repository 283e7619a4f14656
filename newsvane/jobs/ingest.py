"""Ingest job that publishes new feed documents to the topic as article messages."""

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane import schemas
from newsvane.operators.articles import encode_articles
from newsvane.operators.feed import (
    high_water_mark,
    get_latest_bookmark,
    filter_pending_documents,
    split_rejects,
    split_malformed,
    to_articles,
)
from newsvane.session import materialize
from newsvane.settings import FIRST_RUN_SINCE, MESSAGE_KEY
from newsvane.sources.feed import BookmarkLog
from newsvane.sources.stored import AppendTable
from newsvane.sources.topics import Topic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Counts of the documents a run selected, published and rejected, and the resulting bookmark.

    ``unreadable`` is the number of malformed rows that the run quarantined.
    """

    selected: int
    published: int
    rejected: int
    mark: str | None
    unreadable: int = 0


class Ingest:
    """Incremental feed ingestion that stores its ``bookmarks`` and ``rejects`` under one folder.

    Kafka routes messages with the same key to one partition; ``key_by_url`` spreads them across partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        since: datetime = FIRST_RUN_SINCE,
        key_by_url: bool = False,
    ):
        self.bookmarks = BookmarkLog(spark, f"{folder}/bookmarks")
        self.rejects = AppendTable(
            spark, f"{folder}/rejects", schemas.FEED_REJECTS_SCHEMA
        )
        self._since = since
        self._key = F.col("url") if key_by_url else MESSAGE_KEY

    def run(self, feed: DataFrame, topic: Topic) -> IngestResult:
        """Publish the documents after the bookmark, quarantine invalid ones, then advance the bookmark.

        The ID range is recorded before the batch is written. After a failure, the next run retries
        the same range under the same batch label, even if the feed has grown, and so skips any
        output that was already committed.
        """
        feed, malformed_rows = split_malformed(feed)
        malformed_count = self._set_aside_once(malformed_rows)
        bookmark = get_latest_bookmark(self.bookmarks.read())
        batch_label = f"after-{bookmark}" if bookmark else "first-run"
        pending = filter_pending_documents(feed, bookmark, self._since)
        if planned_end := self.bookmarks.planned_end(batch_label):
            pending = pending.where(F.col("object_id") <= planned_end)

        selected_count, last_id = high_water_mark(pending)
        logger.info("%d documents selected after bookmark %s", selected_count, bookmark)
        last_id = planned_end or last_id
        if last_id is None:
            return IngestResult(
                selected=0,
                published=0,
                rejected=0,
                mark=bookmark,
                unreadable=malformed_count,
            )

        self.bookmarks.plan(batch_label, last_id)
        valid, invalid = split_rejects(pending.where(F.col("object_id") <= last_id))
        self.rejects.append(invalid, batch_label)
        topic.publish(
            encode_articles(to_articles(valid), topic.name, self._key), batch_label
        )
        self.bookmarks.append(last_id)

        rejected_count = self.rejects.read(batch_label).count()
        return IngestResult(
            selected_count,
            selected_count - rejected_count,
            rejected_count,
            last_id,
            malformed_count,
        )

    def _set_aside_once(self, malformed_rows: DataFrame) -> int:
        """Quarantine the malformed rows that are not yet in ``rejects`` and return their count.

        The bookmark does not cover these rows, so every run reads them again.
        """
        malformed_rows = materialize(malformed_rows)
        if malformed_rows.isEmpty():
            return 0
        new_rejects = materialize(
            malformed_rows.exceptAll(
                self.rejects.read().select(*malformed_rows.columns)
            )
        )
        if count := new_rejects.count():
            self.rejects.append(new_rejects, f"unreadable-{uuid.uuid4().hex}")
        return count
