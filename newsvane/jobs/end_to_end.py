"""Run ingest, extraction and rollup in sequence, storing their files under one folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsvane.jobs.ingest import Ingest
from newsvane.jobs.publish import PublishedReport
from newsvane.settings import FIRST_RUN_SINCE
from newsvane.sources.tables import repartition_if_few_files
from newsvane.sources.topics import FileTopic
from newsvane.sources.window_files import WindowFiles
from newsvane.streaming.extraction import start_extraction
from newsvane.streaming.rolling_report import RollingReport


class AllStages:
    def __init__(
        self, spark: SparkSession, folder: str, since: datetime = FIRST_RUN_SINCE
    ):
        self.ingest = Ingest(spark, f"{folder}/ingest", since)
        self.topic = FileTopic(spark, f"{folder}/topic")
        self.windows = WindowFiles(spark, f"{folder}/windows")
        self.rollup = RollingReport(spark, f"{folder}/rollup")
        self._checkpoint = f"{folder}/extraction"

    def run(
        self, feed: DataFrame, stop_words: DataFrame, lexicon: DataFrame
    ) -> PublishedReport:
        """Incrementally ingest, extract and roll up new data. Each stage resumes where it stopped."""
        self.ingest.run(feed, self.topic)
        messages = repartition_if_few_files(self.topic.stream(), self.topic.read())
        start_extraction(
            messages, stop_words, lexicon, self.windows, self._checkpoint
        ).awaitTermination()
        self.rollup.run_cycle(self.windows)
        return self.rollup.report
