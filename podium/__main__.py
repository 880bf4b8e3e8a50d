"""Command-line launcher for the jobs, for use with ``spark-submit`` or ``python -m podium``.

    python -m podium lake --records /landing/landed_csv.parquet --root /lake
    python -m podium lake --csv athlete_bio=/landing/bio --csv athlete_event_results=/landing/results --root /lake
    python -m podium publish --facts /db/athlete_event_results.parquet --topic-dir /topics/results
    python -m podium stream --bio /db/athlete_bio.parquet --topic-dir /topics/results \\
        --stats-topic-dir /topics/stats --stats-table aggregated_athlete_stats --checkpoint /checkpoints/stats
    python -m podium read-stats --topic-dir /topics/stats --checkpoint /checkpoints/read

Kafka replaces a ``--topic-dir`` with ``--kafka-servers`` (and ``--kafka-option key=value`` for
security settings); a JDBC table replaces ``--stats-table``'s catalog table with ``--jdbc-url``
(and ``--jdbc-option key=value``). With ``--jdbc-url``, ``--facts`` and ``--bio`` name database tables,
read in parallel key ranges (``--range-column``, ``--range-lower``, ``--range-upper``, ``--ranges``). Settings such as passwords can be given as ``key=env:NAME``
to read them from the environment instead of the command line.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession

from podium.plans import lake, stream
from podium.sources.tables import Table, read_by_ranges
from podium.sources.topics import Topic
from podium.spec import RESULTS_TOPIC, STATS_TABLE, STATS_TOPIC
from podium.streaming.sinks import console_sink


def _pairs(values: list[str] | None) -> dict[str, str]:
    out = {}
    for item in values or []:
        key, _, value = item.partition("=")
        if value.startswith("env:"):
            value = os.environ[value[4:]]
        out[key] = value
    return out


def _topic(args, name: str, folder: str | None) -> Topic:
    if args.kafka_servers:
        return Topic.kafka(name, args.kafka_servers, **_pairs(args.kafka_option))
    if not folder:
        raise SystemExit(f"give --kafka-servers or a folder for topic {name}")
    return Topic.files(name, folder)


def _add_source(parser: argparse.ArgumentParser, option: str, range_column: str) -> None:
    parser.add_argument(option, required=True, help="Parquet path, or a table name with --jdbc-url")
    parser.add_argument("--range-column", default=range_column, help="whole-number column that splits a database read")
    parser.add_argument("--range-lower", type=int, help="where the ranges start (default: the column's minimum)")
    parser.add_argument("--range-upper", type=int, help="where the ranges end (default: the column's maximum)")
    parser.add_argument("--ranges", type=int, default=10, help="database connections reading at once")


def _source(spark: SparkSession, args, name: str) -> DataFrame:
    """A table of the source database, or a Parquet folder."""
    if not args.jdbc_url:
        return spark.read.parquet(name)
    table = Table.jdbc(args.jdbc_url, name, **_pairs(args.jdbc_option))
    return read_by_ranges(spark, table, args.range_column, args.range_lower, args.range_upper, args.ranges)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="podium", description="Athlete statistics jobs on Spark.")
    parser.add_argument("--kafka-servers")
    parser.add_argument("--kafka-option", action="append")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-option", action="append")
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("lake", help="landed CSV -> bronze -> silver -> gold")
    p.add_argument("--records", help="Parquet table of landed CSV records (file, line_no, line)")
    p.add_argument("--csv", action="append", help="table=path of landed CSV files")
    p.add_argument("--root", required=True)

    p = jobs.add_parser("publish", help="publish the results table as keyed JSON messages")
    _add_source(p, "--facts", "result_id")
    p.add_argument("--topic-dir")

    p = jobs.add_parser("stream", help="running statistics to a topic and a table, until stopped")
    _add_source(p, "--bio", "athlete_id")
    p.add_argument("--topic-dir")
    p.add_argument("--stats-topic-dir")
    p.add_argument("--stats-table", default=STATS_TABLE)
    p.add_argument("--stats-table-path", help="location of the catalog table (default: the warehouse)")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--rule", choices=["strip", "json"], default="strip")
    p.add_argument("--max-per-trigger", type=int)
    p.add_argument(
        "--hot-athlete", action="append", type=int,
        help="athlete id to spread over join tasks; without any, heavy athletes are known from the last run or the first messages, "
        "or a small bio that cannot change during the run is sent to every task",
    )
    p.add_argument("--available-now", action="store_true", help="process what is on the topic, then stop")
    p.add_argument(
        "--cache-dimension", action="store_true",
        help="read the bio once at start instead of on every micro-batch (later changes are not seen)",
    )

    p = jobs.add_parser("read-stats", help="print every statistics record on the topic, then stop")
    p.add_argument("--topic-dir")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--max-per-trigger", type=int, default=50)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"podium-{args.job}").getOrCreate()

    if args.job == "lake":
        if args.records:
            landing = spark.read.parquet(args.records)
        elif args.csv:
            landing = _pairs(args.csv)
        else:
            raise SystemExit("give --records or --csv")
        lake.run_lake(spark, landing, args.root)
    elif args.job == "publish":
        stream.publish_table(_source(spark, args, args.facts), _topic(args, RESULTS_TOPIC, args.topic_dir))
    elif args.job == "stream":
        bio = _source(spark, args, args.bio)
        if args.jdbc_url:
            table = Table.jdbc(args.jdbc_url, args.stats_table, **_pairs(args.jdbc_option))
        else:
            table = Table.catalog(args.stats_table, args.stats_table_path)
        sink = stream.stats_sinks(_topic(args, STATS_TOPIC, args.stats_topic_dir), table)
        results = _topic(args, RESULTS_TOPIC, args.topic_dir)
        join = {"hot_keys": args.hot_athlete}
        if not args.hot_athlete:
            join = stream.safe_join(spark, results, bio, args.cache_dimension or args.available_now, args.checkpoint, args.rule)
        query = stream.stream_stats(
            spark,
            results,
            bio,
            sink,
            args.checkpoint,
            rule=args.rule,
            max_per_trigger=args.max_per_trigger,
            available_now=args.available_now,
            cache_dimension=args.cache_dimension,
            **join,
        )
        query.awaitTermination()
    elif args.job == "read-stats":
        stream.read_stats(
            spark,
            _topic(args, STATS_TOPIC, args.topic_dir),
            console_sink(None),
            args.checkpoint,
            max_per_trigger=args.max_per_trigger,
        )


if __name__ == "__main__":
    main(sys.argv[1:])
