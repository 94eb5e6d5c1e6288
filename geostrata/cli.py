"""Command-line interface to run a stage, the full pipeline, a maintenance job or a named query."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from geostrata import schemas
from geostrata.operators.locate import AreaIndex
from geostrata.plans import inspection, silver_updates, topic_audit
from geostrata.plans.bronze import compact, ingest, latest_events
from geostrata.plans.erasure import erase_users
from geostrata.plans.gold import build_gold, refresh_gold
from geostrata.plans.hourly import run_hourly
from geostrata.plans.silver import Enrichment, build_silver
from geostrata.plans.users import load_register
from geostrata.queries.catalog import get_all_queries
from geostrata.session import build_session
from geostrata.sources.geojson import read_features
from geostrata.sources.lake import FORMATS, GOLD_TABLES, Lake
from geostrata.sources.topic import read_topic, stream_topic
from geostrata.streaming import runner
from geostrata.streaming.layers import refresh_all_layers


def _run_bronze(spark: SparkSession, args: Namespace) -> None:
    """Decode topic records and append them to bronze."""
    ingest(_read_records(spark, args), _open_lake(spark, args).bronze)


def _run_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver from bronze and quarantine rejected records."""
    lake = _open_lake(spark, args)
    build_silver(lake.bronze.read_settled(), lake, _load_enrichment(spark, args))


def _run_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the gold tables from silver."""
    build_gold(_open_lake(spark, args), min_events=args.min_events)


def _run_hourly(spark: SparkSession, args: Namespace) -> None:
    """Run bronze, silver and gold in order, retrying a failed stage once."""
    lake = _open_lake(spark, args)
    enrichment = _load_enrichment(spark, args)
    run_hourly(
        _read_records(spark, args), lake, enrichment, args.min_events, args.retry_delay
    )


def _run_incremental(spark: SparkSession, args: Namespace) -> None:
    """Process records added since the last incremental run through all layers."""
    if args.kafka:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(args.batch_records)}
            if args.batch_records
            else {}
        )
        records_df = stream_topic(spark, args.kafka, args.topic, **rate_limit)
    else:
        rate_limit = (
            {"maxBytesPerTrigger": str(args.batch_bytes)} if args.batch_bytes else {}
        )
        reader = spark.readStream.schema(schemas.TOPIC_RECORD).options(**rate_limit)
        records_df = reader.parquet(args.records)
    job = refresh_all_layers(
        records_df,
        _open_lake(spark, args),
        _load_enrichment(spark, args),
        args.min_events,
    )
    if args.every:
        runner.start(job, processingTime=args.every).awaitTermination()
    else:
        runner.run_available_now(job)


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Remove exact duplicates from bronze and compact small files in bronze and silver."""
    lake = _open_lake(spark, args)
    hourly_stats_df = compact(lake.bronze.read_settled(), lake.bronze)
    hourly_stats_df.groupBy().sum("rows_before", "rows_after").show()
    if lake.silver.exists():
        silver_updates.compact_small_files(lake.silver)


def _run_refresh_users(spark: SparkSession, args: Namespace) -> None:
    """Apply user attribute changes to silver and refresh gold for the affected dates."""
    lake = _open_lake(spark, args)
    silver_updates.refresh_users(lake.silver, load_register(args.users, lake))
    refresh_gold(lake, min_events=args.min_events)


def _run_relocate(spark: SparkSession, args: Namespace) -> None:
    """Reassign silver events to revised neighbourhoods and refresh gold for the affected dates."""
    lake = _open_lake(spark, args)
    silver_updates.relocate(
        lake.silver, AreaIndex.build(read_features(spark, args.barrios))
    )
    refresh_gold(lake, min_events=args.min_events)


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Delete events from all layers for users who requested erasure."""
    requests_df = spark.read.schema(schemas.ERASURE_REQUEST).parquet(args.requests)
    erase_users(
        requests_df,
        _open_lake(spark, args),
        _load_enrichment(spark, args),
        args.min_events,
    )


def _run_busiest(spark: SparkSession, args: Namespace) -> None:
    """Show the top ten rows by activity in each gold activity table."""
    inspection.show_busiest(_open_lake(spark, args))


def _run_check(spark: SparkSession, args: Namespace) -> None:
    """Report on a layer, rejected records, rule candidates or gold-to-silver reconciliation."""
    lake = _open_lake(spark, args)
    reports = {
        "bronze": lambda: latest_events(lake.bronze.read()),
        "silver": lambda: inspection.check_silver(lake).orderBy("n", ascending=False),
        "rejects": lambda: inspection.check_rejects(lake),
        "candidates": lambda: inspection.rule_candidates(lake.silver.read()).orderBy(
            "event_id"
        ),
        "gold": lambda: inspection.check_gold(lake, args.tables),
        "totals": lambda: inspection.reconcile_gold(lake.silver.read(), lake).orderBy(
            "agree"
        ),
    }
    reports[args.what]().show(100, truncate=False)


def _run_check_topic(spark: SparkSession, args: Namespace) -> None:
    """Show sample messages and a summary of each topic partition."""
    records_df = _read_records(spark, args)
    topic_audit.show_payloads(records_df)
    topic_audit.summarize_partitions(records_df).orderBy("kafka_partition").show(
        100, truncate=False
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of input tables."""
    result_df = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.format)


def _load_enrichment(spark: SparkSession, args: Namespace) -> Enrichment:
    return Enrichment.from_files(_open_lake(spark, args), args.users, args.barrios)


def _read_records(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return read_topic(spark, args.kafka, args.topic)
    return spark.read.schema(schemas.TOPIC_RECORD).parquet(args.records)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    lake, source, users, barrios, rules = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--format", choices=FORMATS, default="parquet", help="table format"
    )
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--records", metavar="PATH", help="Parquet folder of topic records"
    )
    source.add_argument("--topic", default="geo-events", help="Kafka topic")
    users.add_argument(
        "--users", required=True, help="CSV file of users, with a header"
    )
    barrios.add_argument(
        "--barrios", required=True, help="GeoJSON file of neighbourhoods"
    )
    rules.add_argument(
        "--min-events", type=int, default=1, help="events a recommendation needs"
    )

    parser = ArgumentParser(prog="geostrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = handler.__doc__
        command = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        command.set_defaults(run=handler)
        return command

    add_command("bronze", _run_bronze, lake, source)
    add_command("silver", _run_silver, lake, users, barrios)
    add_command("gold", _run_gold, lake, rules)
    hourly = add_command("hourly", _run_hourly, lake, source, users, barrios, rules)
    hourly.add_argument(
        "--retry-delay", type=float, default=120, help="seconds before a retry"
    )
    incremental = add_command(
        "incremental", _run_incremental, lake, source, users, barrios, rules
    )
    incremental.add_argument(
        "--every", help='keep running, with a batch every e.g. "5 minutes"'
    )
    incremental.add_argument(
        "--batch-records", type=int, help="most Kafka records per batch"
    )
    incremental.add_argument(
        "--batch-bytes", type=int, help="most bytes of record files per batch"
    )
    add_command("compact", _run_compact, lake)
    add_command("refresh-users", _run_refresh_users, lake, users, rules)
    add_command("relocate", _run_relocate, lake, barrios, rules)
    erase = add_command("erase", _run_erase, lake, users, barrios, rules)
    erase.add_argument(
        "--requests", required=True, help="Parquet table with the user_id to erase"
    )
    check = add_command("check", _run_check, lake)
    check.add_argument(
        "what", choices=("bronze", "silver", "rejects", "candidates", "gold", "totals")
    )
    check.add_argument(
        "--tables", nargs="+", default=list(GOLD_TABLES), help="gold tables"
    )
    add_command("busiest", _run_busiest, lake)
    add_command("check-topic", _run_check_topic, source)
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--output", help="new Parquet folder for the result; default: show it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command with job metrics logging enabled."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("geostrata").setLevel(logging.INFO)
    args.run(build_session(), args)
