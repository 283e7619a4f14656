"""Entity and sentiment analytics over news: run one stage, all of them, or a ready-made query."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from newsvane import schemas, settings
from newsvane.jobs.country_documents import CountryDocuments
from newsvane.jobs.end_to_end import AllStages
from newsvane.jobs.history import compact_window_lines, describe_score_history
from newsvane.jobs.ingest import Ingest
from newsvane.jobs.learned_extraction import LearnedExtractionJob
from newsvane.jobs.trace import trace_documents
from newsvane.plans import (
    analytics,
    ingest,
    learning,
    network,
    report,
    streams,
    text,
    windows,
)
from newsvane.session import build_session
from newsvane.sources.feed import read_feed
from newsvane.sources.topics import FileTopic, KafkaTopic, Topic
from newsvane.sources.window_files import WindowFiles
from newsvane.sources.word_lists import default_stop_words, starter_lexicon
from newsvane.streaming.extraction import start_extraction, start_model_extraction
from newsvane.streaming.rolling_report import RollingReport

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, text, windows, report, analytics, network, streams, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(spark or build_session(f"newsvane {args.command}"), args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the feed documents added since the last run to the topic."""
    job = Ingest(spark, args.folder, args.since, args.key_by_url)
    print(
        json.dumps(asdict(job.run(_load_feed(spark, args), _open_topic(spark, args))))
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the topic into scored mentions and write each closed window as JSON lines."""
    default_limit = None if args.once else settings.MESSAGES_PER_BATCH
    messages = _open_topic(spark, args).stream(args.max_per_batch or default_limit)
    if args.tasks:
        messages = messages.repartition(args.tasks)
    trigger_interval = None if args.once else timedelta(seconds=args.every)
    stop_words = _stop_words(spark, args)
    window_files = WindowFiles(spark, args.windows)
    if args.models:
        query = start_model_extraction(
            messages,
            stop_words,
            args.models,
            window_files,
            args.folder,
            trigger_interval,
        )
    else:
        lexicon = _load_lexicon(spark, args)
        query = start_extraction(
            messages, stop_words, lexicon, window_files, args.folder, trigger_interval
        )
    query.awaitTermination()


def _rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold new window files into the saved state and publish the per-country report."""
    documents = CountryDocuments(spark, args.documents) if args.documents else None
    job = RollingReport(spark, args.folder, documents=documents)
    window_files = WindowFiles(spark, args.windows)
    if args.once:
        job.run_cycle(window_files)
        print(job.report.table.current_path())
    else:
        job.start(window_files, timedelta(seconds=args.every)).awaitTermination()


def _run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest, extraction and roll-up in a row, through a topic kept in the folder."""
    inputs = (
        _load_feed(spark, args),
        _stop_words(spark, args),
        _load_lexicon(spark, args),
    )
    published_report = AllStages(spark, args.folder, args.since).run(*inputs)
    print(published_report.table.current_path())


def _trace(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all stages and record for every line of the feed whether it is reported, or why not."""
    inputs = (
        _load_feed(spark, args),
        _stop_words(spark, args),
        _load_lexicon(spark, args),
    )
    print(trace_documents(*inputs, args.folder, args.since).current_path())


def _extract_learned(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a name tagger and a sentence scorer, extract the topic with them and publish the report."""
    job = LearnedExtractionJob(spark, args.folder)
    sentences = (
        spark.read.schema(schemas.LABELED_SENTENCES_SCHEMA)
        .parquet(args.sentences)
        .where("fold = 'train'")
    )
    messages = spark.read.schema(schemas.MESSAGES_SCHEMA).parquet(
        args.messages, recursiveFileLookup=True
    )
    job.run(sentences, messages, _stop_words(spark, args), _load_lexicon(spark, args))
    print(job.report.table.current_path())


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the window files into one typed history table and show its totals."""
    scores_table, _ = compact_window_lines(
        WindowFiles(spark, args.windows).read_lines(), args.folder
    )
    describe_score_history(scores_table.read()).orderBy(
        "window_start", ascending=False
    ).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _load_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_feed(
        spark, args.feed, args.feed_format, dict(args.feed_option), args.crawler_names
    )


def _open_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, dict(args.kafka_option))
    return FileTopic(spark, args.topic_folder, args.topic, args.messages_per_file)


def _stop_words(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.stop_words is None:
        return default_stop_words(spark)
    return spark.read.schema(schemas.STOP_WORDS_SCHEMA).parquet(args.stop_words)


def _load_lexicon(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.lexicon is None:
        return starter_lexicon(spark)
    return spark.read.schema(schemas.LEXICON_SCHEMA).parquet(args.lexicon)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsvane", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "ingest", _ingest, _folder_option, _feed_options, _topic_options
    ).add_argument(
        "--key-by-url",
        action="store_true",
        help="key messages by URL, to use all of Kafka's partitions",
    )

    extract_parser = add_command(
        "extract",
        _extract,
        _folder_option,
        _topic_options,
        _word_list_options,
        _windows_option,
    )
    _add_schedule_options(extract_parser, default=timedelta(0))
    extract_parser.add_argument(
        "--max-per-batch",
        type=int,
        help=f"messages in one batch (default: {settings.MESSAGES_PER_BATCH}; all with --once)",
    )
    extract_parser.add_argument(
        "--tasks", type=int, help="spread each batch over this many tasks"
    )
    extract_parser.add_argument(
        "--models",
        type=pkgutil.resolve_name,
        metavar="MODULE:LOADER",
        help="use these language models instead of the name rule and the lexicon",
    )

    rollup_parser = add_command("rollup", _rollup, _folder_option, _windows_option)
    _add_schedule_options(rollup_parser, default=settings.REFRESH_INTERVAL)
    rollup_parser.add_argument(
        "--documents",
        help="also keep one JSON file for each country, and an index, in this folder",
    )

    learned_parser = add_command(
        "extract-learned", _extract_learned, _folder_option, _word_list_options
    )
    learned_parser.add_argument(
        "--sentences",
        required=True,
        help="Parquet of rated sentences with marked names",
    )
    learned_parser.add_argument(
        "--messages",
        required=True,
        help="a topic folder, or Parquet of stored messages",
    )

    add_command("run-all", _run_all, _folder_option, _feed_options, _word_list_options)
    add_command("trace", _trace, _folder_option, _feed_options, _word_list_options)
    add_command("compact", _compact, _folder_option, _windows_option)

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with one NAME.parquet for each table"
    )
    query_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _folder_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, help="where the job keeps progress and results"
    )


def _windows_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--windows", required=True, help="folder of the window files")


def _feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--feed", help="path of the feed; a connector needs none")
    parser.add_argument(
        "--feed-format", default="parquet", help="parquet, json or a connector"
    )
    parser.add_argument(
        "--feed-option", **_key_value_option_kwargs("for the feed's reader")
    )
    parser.add_argument(
        "--crawler-names",
        action="store_true",
        help="the fields are named _id, TimeStamp and so on",
    )
    parser.add_argument(
        "--since",
        type=_instant,
        default=settings.FIRST_RUN_SINCE,
        help="where a first run begins, in UTC unless it has an offset (default: %(default)s)",
    )


def _topic_options(parser: argparse.ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--topic-folder", help="keep the topic as files in this folder"
    )
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    parser.add_argument("--topic", default=settings.TOPIC, help="default: %(default)s")
    parser.add_argument(
        "--kafka-option", **_key_value_option_kwargs("for the Kafka connector")
    )
    parser.add_argument(
        "--messages-per-file",
        type=int,
        default=settings.MESSAGES_PER_BATCH,
        help="size of the files in the topic folder (default: %(default)s)",
    )


def _word_list_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words", help="Parquet of lang and word (default: Spark's lists)"
    )
    parser.add_argument(
        "--lexicon", help="Parquet of word, lang and polarity (default: a tiny one)"
    )


def _add_schedule_options(parser: argparse.ArgumentParser, default: timedelta) -> None:
    schedule_group = parser.add_mutually_exclusive_group()
    schedule_group.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )
    schedule_group.add_argument(
        "--every",
        type=float,
        default=default.total_seconds(),
        metavar="SECONDS",
        help="time between batches (default: %(default)g)",
    )


def _key_value_option_kwargs(purpose: str) -> dict:
    return {
        "type": lambda pair: pair.split("=", 1),
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": f"an option {purpose}; may be repeated",
    }


def _instant(value: str) -> datetime:
    timestamp = datetime.fromisoformat(value)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
