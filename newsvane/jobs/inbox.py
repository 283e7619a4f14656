"""A rollup with its own inbox, from which files are deleted once their scores are saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.operators.window_lines import validate_lines
from newsvane.session import cached
from newsvane.sources.small_files import SmallFileTable, small_file_settings
from newsvane.sources.storage import AtomicDirectory
from newsvane.sources.stored import AppendTable
from newsvane.streaming.rolling_report import RollingReport
from newsvane.streaming.runtime import default_settings

RETIRED_FILES_SCHEMA = """
    file_name string, cycle_no int, good_lines bigint, bad_lines bigint, score_count bigint,
    state_scores bigint
"""


class WindowInbox:
    """Runs one ``rollup`` cycle per batch of window files and records the processed files in ``log``.

    Only batches and state snapshots written by this instance are deleted. Batches left pending by an
    earlier run are still processed exactly once, but the caller must clean up their files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.rollup = RollingReport(spark, folder, states_kept=1)
        self.log = AppendTable(spark, f"{folder}/retired", RETIRED_FILES_SCHEMA)
        self.waiting = SmallFileTable(spark, f"{folder}/inbox")
        self._spark = spark
        self._own_deliveries: dict[str, AtomicDirectory] = {}

    def deliver(self, lines: DataFrame, label: str) -> None:
        """Write a batch of lines to the inbox, one file per ``file_name``."""
        if batch_dir := self.waiting.append_files(lines, label):
            self._own_deliveries[label] = batch_dir

    def run_cycles(self) -> None:
        """Roll up the pending batches in label order. Safe to retry after a failure."""
        for label in self.waiting.labels():
            if not self.log.has(label):
                with default_settings(self._spark, small_file_settings(self._spark)):
                    self._roll_up(label)
            self.retire(label)

    def retire(self, label: str) -> None:
        """Delete a batch this instance wrote once it is logged. Logging is the last step that needs its files."""
        if self.log.has(label) and label in self._own_deliveries:
            self._own_deliveries.pop(label).discard()

    def _roll_up(self, label: str) -> None:
        is_valid = F.col("reason").isNull()
        with cached(validate_lines(self.waiting.read(label))) as validated_lines:
            self.rollup.apply_checked(validated_lines, label)
            state_score_count = (
                self.rollup.state.read()
                .agg(F.coalesce(F.sum("score_count"), F.lit(0)))
                .scalar()
            )
            file_stats = validated_lines.groupBy("file_name").agg(
                F.lit(len(self.log.labels()) + 1).alias("cycle_no"),
                F.count_if(is_valid).alias("good_lines"),
                F.count_if(~is_valid).alias("bad_lines"),
                F.sum(F.when(is_valid, F.size("pairs")).otherwise(0)).alias(
                    "score_count"
                ),
            )
            self.log.append(
                file_stats.withColumn("state_scores", state_score_count), label
            )
