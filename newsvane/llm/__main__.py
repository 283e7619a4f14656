"""Run a ready-made corpus query, or build the metadata and text files of a crawl."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from newsvane.llm import queries
from newsvane.llm.warc_derivatives import derive_archives
from newsvane.session import build_session

QUERIES = (
    queries.document_languages,
    queries.quality_grades,
    queries.language_model_scores,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.personal_data,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m newsvane.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in (*QUERIES, derive_archives):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "source",
            help="folder of Parquet tables" if job in QUERIES else "WARC files",
        )
        subparser.add_argument("target", help="new folder for the result")
        subparser.set_defaults(job=job)

    args = parser.parse_args(argv)
    spark = spark or build_session(f"newsvane {args.command}")
    if args.job is derive_archives:
        derive_archives(spark, args.source, args.target).write.parquet(
            f"{args.target}/damaged"
        )
    else:
        args.job(spark, args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
