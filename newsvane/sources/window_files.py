"""The JSON staging directory that passes closed windows to the rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvane.operators.skew import with_row_number
from newsvane.operators.window_lines import LINE_SCHEMA, decode_groups, encode_groups
from newsvane.sources.stored import AppendTable


class WindowFiles:
    """Append-only JSON files written by extraction. Readers never move or delete them."""

    def __init__(self, spark: SparkSession, path: str):
        self._json = AppendTable(spark, path, LINE_SCHEMA, "json")
        self._text = AppendTable(spark, path, "json_line string", "text")

    def append_groups(self, groups: DataFrame, label: str) -> None:
        self._json.append(encode_groups(groups), label)

    def append_lines(self, lines: DataFrame, label: str) -> None:
        """Append raw JSON lines, such as archived lines or repaired lines from quarantine."""
        self._text.append(lines.select("json_line"), label)

    def read_groups(self, *labels: str) -> DataFrame:
        """Read groups from the given batches (default: all), which must come from :meth:`append_groups`."""
        return decode_groups(self._json.read(*labels))

    def read_lines(self) -> DataFrame:
        """Read every ``json_line`` with its ``file_name`` and 1-based ``line_no``."""
        self._text.create()
        lines = self._text.read().select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            "json_line",
        )
        numbered_lines = with_row_number(
            lines, ["file_name"], ["block", "row"], "line_no"
        )
        return numbered_lines.select("file_name", "line_no", "json_line")

    def stream_lines(self) -> DataFrame:
        """Stream ``file_name`` and ``json_line``, processing each file once as it arrives."""
        return self._text.stream().select(
            F.col("_metadata.file_path").alias("file_name"), "json_line"
        )
