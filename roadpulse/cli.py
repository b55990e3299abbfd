"""The entry point: train and forecast in batch mode, score the topics in streaming mode, or replay history."""

import argparse
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from roadpulse.plans.forecasts import batch_forecast_job
from roadpulse.plans.replay import replay_capped, replay_wide_to_messages
from roadpulse.schemas import FORECAST_COLUMNS, SIGNALS
from roadpulse.session import build_session
from roadpulse.sources.storage import resolve_work_dir
from roadpulse.sources.tables import TABLE_NAMES, table_path
from roadpulse.sources.topics import ConsoleSink, FolderTopic, KafkaTopic
from roadpulse.streaming.feeds import LiveFeed, Recorded
from roadpulse.streaming.publishing import (
    stream_forecast_job,
    stream_forecast_live_topics,
)
from roadpulse.streaming.round_trip import broker_round_trip


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def lateness(text: str) -> timedelta | None:
    return None if text == "unlimited" else minutes(text)


def option(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="roadpulse", description=__doc__)
    parser.add_argument(
        "mode",
        nargs="?",
        default="batch",
        choices=["batch", "streaming", "replay", "check-broker"],
        help="batch (the default) fits and saves the models and writes the forecast file; streaming scores the "
        "topics with the saved 5-minute model; replay sends the wide tables to the topics; check-broker sends the "
        "recorded messages to the topics and reads them back",
    )
    parser.add_argument(
        "--streaming", action="store_true", help="the same as the mode streaming"
    )
    parser.add_argument(
        "--data",
        default=".",
        help="the folder that holds the input tables as <table>.parquet",
    )
    parser.add_argument(
        "--work",
        required=True,
        help="the folder for outputs and checkpoints, on shared storage",
    )
    parser.add_argument(
        "--model",
        help="where batch mode saves the models and streaming mode loads them (WORK/models)",
    )
    parser.add_argument(
        "--spark-ml",
        action="store_true",
        help="batch: save the 5-minute model in Spark ML's format",
    )
    parser.add_argument(
        "--part-files",
        action="store_true",
        help="batch: write the forecast text in ordered parts",
    )
    parser.add_argument(
        "--limit", type=int, help="replay: send at most this many messages per topic"
    )

    stream_group = parser.add_argument_group("streaming")
    stream_group.add_argument(
        "--follow",
        action="store_true",
        help="follow the message folders as live topics",
    )
    stream_group.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="where live topics begin",
    )
    stream_group.add_argument(
        "--deliveries",
        type=int,
        default=1,
        help="micro-batches to play recorded topics in",
    )
    stream_group.add_argument(
        "--console",
        action="store_true",
        help="print forecasts instead of publishing them",
    )
    stream_group.add_argument(
        "--score-repeats",
        action="store_true",
        help="also forecast from repeated messages",
    )
    stream_group.add_argument(
        "--every",
        type=minutes,
        default="0",
        metavar="MINUTES",
        help="time between live micro-batches",
    )
    stream_group.add_argument(
        "--max-lateness",
        type=lateness,
        default=argparse.SUPPRESS,
        metavar="MINUTES",
        help="set aside messages that arrive further than this from their event time, which bounds the state; "
        "live topics need this option, with the value unlimited if the state may grow for ever",
    )

    table_group = parser.add_argument_group("input tables that are not in DATA")
    for name in TABLE_NAMES:
        table_group.add_argument(f"--{name.replace('_', '-')}", metavar="PATH")

    kafka_group = parser.add_argument_group(
        "Kafka; without a broker, topics are folders"
    )
    kafka_group.add_argument("--bootstrap-servers", metavar="HOST:PORT")
    kafka_group.add_argument("--speed-topic", default="speed")
    kafka_group.add_argument("--volume-topic", default="volume")
    kafka_group.add_argument("--forecast-topic", default="traffic")
    for flag, help_text in [
        (
            "--kafka-option",
            "for readers and writers, such as kafka.security.protocol=SSL",
        ),
        (
            "--read-option",
            "for readers, such as maxOffsetsPerTrigger=100000, or maxFilesPerTrigger=10 for folders",
        ),
    ]:
        kafka_group.add_argument(
            flag,
            type=option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=help_text,
        )

    args = parser.parse_args(argv)
    if args.streaming:
        args.mode = "streaming"
    if "max_lateness" not in args:
        if args.mode == "streaming" and (args.follow or args.bootstrap_servers):
            parser.error(
                "a job on live topics needs --max-lateness MINUTES, or --max-lateness unlimited"
            )
        args.max_lateness = None
    return args


def _broker_topic(args: argparse.Namespace, role: str) -> KafkaTopic:
    topic_name = vars(args)[f"{role}_topic"]
    return KafkaTopic(
        args.bootstrap_servers,
        topic_name,
        dict(args.kafka_option),
        dict(args.read_option),
    )


def _build_signal_topics(args: argparse.Namespace) -> dict[str, KafkaTopic] | None:
    return (
        {signal: _broker_topic(args, signal) for signal in SIGNALS}
        if args.bootstrap_servers
        else None
    )


def _run_streaming_job(
    spark: SparkSession,
    args: argparse.Namespace,
    table_paths: Mapping[str, str],
    model_path: str,
) -> DataFrame:
    feed = Recorded(args.deliveries)
    topics = _build_signal_topics(args)
    sink = None
    if topics:
        sink = _broker_topic(args, "forecast")
    elif args.follow:
        topics = {
            signal: FolderTopic(
                table_paths[f"{signal}_messages"], dict(args.read_option)
            )
            for signal in SIGNALS
        }
    if topics:
        feed = LiveFeed(topics, from_latest=args.start == "latest", every=args.every)
    job = stream_forecast_live_topics if args.score_repeats else stream_forecast_job
    sink = ConsoleSink() if args.console else sink
    return job(spark, table_paths, args.work, feed, model_path, sink, args.max_lateness)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected mode and return its result."""
    table_paths = {
        name: vars(args)[name] or table_path(args.data, name) for name in TABLE_NAMES
    }
    model_path = args.model or f"{args.work}/models"
    if args.mode == "streaming":
        return _run_streaming_job(spark, args, table_paths, model_path)
    if args.mode == "check-broker":
        return broker_round_trip(
            spark,
            table_paths,
            args.work,
            _build_signal_topics(args),
            args.start == "latest",
        )
    if args.mode == "replay" and args.limit:
        return replay_capped(
            spark, table_paths, args.work, _build_signal_topics(args), args.limit
        )
    if args.mode == "replay":
        return replay_wide_to_messages(
            spark, table_paths, args.work, _build_signal_topics(args)
        )
    options = {"single_file": not args.part_files, "as_spark_ml": args.spark_ml}
    return batch_forecast_job(spark, table_paths, args.work, model_path, **options)


def train_then_serve(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the CLI in batch mode, then in streaming mode. The saved model is the only state the two runs share."""
    argv = ["--data", data_dir, "--work", resolve_work_dir(spark, work_dir)]
    run(spark, parse_arguments(argv))
    return run(spark, parse_arguments([*argv, "--streaming"])).select(*FORECAST_COLUMNS)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    spark = build_session()
    try:
        run(spark, args).show(truncate=False)
    finally:
        spark.stop()
