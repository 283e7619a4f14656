"""Streaming rollup: merge window files into persisted state and publish the report from it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsvane.jobs.country_documents import CountryDocuments
from newsvane.jobs.publish import PublishedReport
from newsvane.jobs.state import StateStore
from newsvane.operators import rollup, window_lines
from newsvane.session import cached
from newsvane.settings import REFRESH_INTERVAL, RETENTION
from newsvane.sources.stored import AppendTable
from newsvane.sources.window_files import WindowFiles
from newsvane.streaming.runtime import start_foreach_batch

BAD_LINES_SCHEMA = "file_name string, json_line string, reason string"

# At the default refresh interval, each version stays available to readers for an hour.
RETAINED_VERSIONS = 12


class RollingReport:
    """Rollup job that stores its ``state``, ``report``, ``bad_lines`` and checkpoint under ``folder``.

    If ``documents`` is given, every report is also published to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention: timedelta = RETENTION,
        initial_state: DataFrame | None = None,
        states_kept: int = RETAINED_VERSIONS,
        documents: CountryDocuments | None = None,
    ):
        self.state = StateStore(
            spark, f"{folder}/state", initial_state, keep=states_kept
        )
        self.report = PublishedReport(spark, f"{folder}/report", keep=RETAINED_VERSIONS)
        self.bad_lines = AppendTable(spark, f"{folder}/bad_lines", BAD_LINES_SCHEMA)
        self._checkpoint = f"{folder}/checkpoint"
        self._retention = retention
        self._documents = documents

    def start(
        self, window_files: WindowFiles, every: timedelta | None = REFRESH_INTERVAL
    ) -> StreamingQuery:
        """Start a streaming query that processes new window files on each trigger."""
        return start_foreach_batch(
            window_files.stream_lines(), self.apply, self._checkpoint, every
        )

    def run_cycle(self, window_files: WindowFiles) -> None:
        """Process all new files and ensure a report exists, even if there were none."""
        self.start(window_files, every=None).awaitTermination()
        if self.report.table.current_path() is None:
            self._publish(label=None)

    def apply(self, lines_df: DataFrame, label: str) -> None:
        """Process one micro-batch idempotently, skipping steps already completed for ``label``."""
        with cached(window_lines.validate_lines(lines_df)) as validated_df:
            self.apply_checked(validated_df, label)

    def apply_checked(self, validated_df: DataFrame, label: str) -> None:
        """Process a micro-batch already validated by :func:`window_lines.validate_lines`."""
        self.bad_lines.append(window_lines.get_rejected_lines(validated_df), label)
        scores_df = window_lines.explode_groups(
            window_lines.get_valid_groups(validated_df)
        )
        self.state.merge(scores_df, label, self._retention)
        self._publish(label)

    def _publish(self, label: str | None) -> None:
        articles_df = rollup.merge_windows(self.state.read())
        self.report.publish(articles_df, label)
        if self._documents:
            self._documents.publish(articles_df.drop("score_count"))
