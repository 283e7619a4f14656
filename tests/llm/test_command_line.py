from newsvane.llm.__main__ import main
from tests.builders import collect_rows
from tests.llm.corpus import read_table_rows


def test_query_command_writes_parquet_output(spark, sample_dir, tmp_path):
    main(["benchmark_contamination", sample_dir, str(tmp_path / "result")], spark)
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_table_rows(sample_dir, "documents", "doc_id")
    )


def test_derive_archives_reports_corrupt_records(spark, tmp_path):
    # Synthetic input that is not a valid WARC file.
    (tmp_path / "crawl.warc").write_text("junk")
    main(
        ["derive_archives", str(tmp_path / "crawl.warc"), str(tmp_path / "result")],
        spark,
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "result" / "damaged")), "problem"
    ) == [("not_a_record",)]
