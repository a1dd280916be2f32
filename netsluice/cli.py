"""Ingest, query and maintain network flows and container logs with Spark."""

from __future__ import annotations

import argparse
import inspect
import os
import signal
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from threading import Event

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netsluice import publishing, schemas
from netsluice.functions.times import DAY, MICROSECOND, MINUTE, as_utc, time_cutoff
from netsluice.operators import geo, logs, rollups, traffic
from netsluice.operators.messages import AVRO_TOPIC, DECODERS, TOPIC_FORMATS
from netsluice.plans import all_plans
from netsluice.session import build_session
from netsluice.sources.brokers import LOGIN_MODULES, Broker, Security, open_broker
from netsluice.sources.datasets import stream_files
from netsluice.store import upkeep
from netsluice.store.flows import (
    FLOW_TABLES,
    FLOWS,
    MINUTE_ROLLUP,
    TALKER_ROLLUP,
    append_flows,
    consumer_progress,
    create_tables,
    ingest_backlog,
    reconcile,
)
from netsluice.store.logs import LOGS, RETENTION_HOURS, expire_logs, recover_flows
from netsluice.store.tables import Store
from netsluice.store.versions import Receipt
from netsluice.streaming.ingest import stream_ingest
from netsluice.streaming.jobs import FLUSH_INTERVAL, UNTIL_DRAINED, drain_and_stop
from netsluice.streaming.logs import ship_logs

PASSWORD_VARIABLE = "NETSLUICE_SASL_PASSWORD"

Arguments = argparse.Namespace
CommandHandler = Callable[[SparkSession, Arguments], DataFrame | None]
Option = tuple[str, dict]

_COMMANDS: dict[CommandHandler, Sequence[Option]] = {}


def _register_command(*options: Option) -> Callable[[CommandHandler], CommandHandler]:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[handler] = options
        return handler

    return register


def _option(name: str, description: str, **kwargs) -> Option:
    return name, {"help": description, **kwargs}


def _time_option(name: str, description: str, **kwargs) -> Option:
    return _option(
        name,
        f"{description} (ISO 8601, UTC unless it says otherwise)",
        type=datetime.fromisoformat,
        **kwargs,
    )


_STORE_OPTION = _option("store", "folder of the store")
_RECORDS_OPTION = _option("records", "Parquet table of collected records")
_QUARANTINE_OPTION = _option(
    "--aside", "folder of the store that takes refused records", required=True
)
_TOPIC_OPTION = _option("--topic", "name of the topic", default=AVRO_TOPIC)
_LOAD_ID_OPTION = _option(
    "--load-id", "a name under which this load is applied at most once", type=Receipt
)
_NOW_OPTION = _time_option("--now", "the current time, if not the clock's")
_TIME_RANGE_OPTIONS = (
    _time_option("--start", "start of the range"),
    _time_option("--end", "end of the range"),
)
_OUTPUT_OPTION = _option(
    "--output",
    "write the rows to this new Parquet folder instead of printing them as JSON lines",
)
_STREAMING_OPTIONS = (
    _option(
        "--flush-seconds",
        "seconds between batches",
        type=float,
        default=FLUSH_INTERVAL.total_seconds(),
    ),
    _option("--once", "work off what has arrived, then stop", action="store_true"),
)
_BROKER_OPTIONS = (
    _option("--broker", "kafka://host:port, or a folder of messages", required=True),
    _TOPIC_OPTION,
    _option("--tls", "encrypt the connection", action="store_true"),
    _option("--ca-file", "PEM file with the certificates to trust"),
    _option(
        "--client-key-file",
        "PEM file with the client's private key, and its certificate unless given apart",
    ),
    _option("--client-cert-file", "PEM file with the client's certificate"),
    _option(
        "--any-hostname",
        "do not check the broker's name against its certificate",
        action="store_true",
    ),
    _option(
        "--sasl-user", f"SASL user name; the password is read from {PASSWORD_VARIABLE}"
    ),
    _option(
        "--sasl-mechanism",
        "how to log in",
        choices=list(LOGIN_MODULES),
        default="PLAIN",
    ),
    _option(
        "--kafka-option",
        "NAME=VALUE for Spark's Kafka connector; may be repeated",
        action="append",
        default=[],
    ),
)
_CONSUMER_OPTION = _option(
    "--consumer",
    "a name under which this source's progress is kept apart from that of others",
)
_ADDRESS_RANGES_OPTION = _option(
    "ranges", "Parquet table of address ranges with their places"
)
_WIRE_FORMAT_OPTION = _option(
    "--wire-format",
    "format of the messages, if the topic's name does not tell",
    choices=list(DECODERS),
)
_SCHEMA_ID_OPTION = _option(
    "--schema-id",
    "registry id to frame messages with",
    type=int,
    default=publishing.DEFAULT_SCHEMA_ID,
)


def _open_broker_from_args(spark: SparkSession, args: Arguments) -> Broker:
    security_config = Security(
        tls=args.tls,
        ca_file=args.ca_file,
        client_key_file=args.client_key_file,
        client_cert_file=args.client_cert_file,
        verify_hostname=not args.any_hostname,
        username=args.sasl_user,
        password=os.environ.get(PASSWORD_VARIABLE, ""),
        mechanism=args.sasl_mechanism,
    )
    return open_broker(
        spark,
        args.broker,
        security_config,
        dict(option.split("=", 1) for option in args.kafka_option),
    )


def _read_address_ranges(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.GEO_RANGE).parquet(args.ranges)


def _resolve_wire_format(args: Arguments) -> str:
    return args.wire_format or TOPIC_FORMATS.get(args.topic, "avro")


def _resolve_flush_interval(args: Arguments) -> timedelta | None:
    return UNTIL_DRAINED if args.once else timedelta(seconds=args.flush_seconds)


def _await_termination(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate. On SIGINT or SIGTERM, drain it for up to a minute, then stop it."""
    stop_event = Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not stop_event.is_set():
            if query.awaitTermination(1):
                return
        drain_and_stop(query, patience=MINUTE)
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


@_register_command(_STORE_OPTION)
def create(spark: SparkSession, args: Arguments) -> None:
    """Create any missing tables in a flow store."""
    create_tables(spark, args.store)


@_register_command(
    _STORE_OPTION,
    _option("flows", "Parquet table of valid flows with their ingested_at"),
    _LOAD_ID_OPTION,
)
def load(spark: SparkSession, args: Arguments) -> None:
    """Bulk-load flow history into the raw table and both rollups."""
    flows = spark.read.schema(schemas.STORED_FLOW).parquet(args.flows)
    append_flows(create_tables(spark, args.store), flows, args.load_id)


@_register_command(
    _STORE_OPTION,
    *_BROKER_OPTIONS,
    _WIRE_FORMAT_OPTION,
    _CONSUMER_OPTION,
    *_STREAMING_OPTIONS,
    _time_option("--rewind-to", "start anew at this time of arrival"),
)
def ingest(spark: SparkSession, args: Arguments) -> None:
    """Consume a topic into the store, resuming where the last run stopped."""
    broker = _open_broker_from_args(spark, args)
    store = Store(spark, args.store)
    wire_format = _resolve_wire_format(args)
    flush_interval = _resolve_flush_interval(args)
    _await_termination(
        stream_ingest(
            broker,
            store,
            args.topic,
            wire_format,
            flush_interval,
            args.rewind_to,
            None,
            args.consumer,
        )
    )


@_register_command(
    _STORE_OPTION, *_BROKER_OPTIONS, _WIRE_FORMAT_OPTION, _CONSUMER_OPTION
)
def catch_up(spark: SparkSession, args: Arguments) -> None:
    """Ingest a topic's backlog of unconsumed messages in a single batch run."""
    backlog = _open_broker_from_args(spark, args).read([args.topic])
    ingest_backlog(
        create_tables(spark, args.store),
        backlog,
        {args.topic: _resolve_wire_format(args)},
        args.consumer,
    )


@_register_command(
    _RECORDS_OPTION,
    _QUARANTINE_OPTION,
    _option(
        "--no-self-flows",
        "leave out Avro records whose source is their destination",
        action="store_true",
    ),
    *_BROKER_OPTIONS,
    _WIRE_FORMAT_OPTION,
    _SCHEMA_ID_OPTION,
)
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish collected records as messages keyed by address pair."""
    records = spark.read.schema(schemas.AGENT_RECORD).parquet(args.records)
    broker = _open_broker_from_args(spark, args)
    quarantine_store = Store(spark, args.aside)
    if _resolve_wire_format(args) == "protobuf":
        publishing.publish_flows_protobuf(records, broker, quarantine_store, args.topic)
    else:
        publishing.publish_flows(
            records,
            broker,
            quarantine_store,
            args.topic,
            args.schema_id,
            not args.no_self_flows,
        )


@_register_command(
    _option("packets", "Parquet table of packet headers"),
    _option("--seconds", "length of a summary's interval", type=int, default=1),
    *_BROKER_OPTIONS,
    _SCHEMA_ID_OPTION,
)
def publish_packets(spark: SparkSession, args: Arguments) -> None:
    """Aggregate packets by connection and interval, and publish the summaries."""
    packets = spark.read.schema(schemas.PACKET_HEADER).parquet(args.packets)
    interval = timedelta(seconds=args.seconds)
    publishing.publish_packet_summaries(
        packets,
        _open_broker_from_args(spark, args),
        args.topic,
        args.schema_id,
        interval,
    )


@_register_command(
    _RECORDS_OPTION,
    _option("lines", "folder of the text files"),
    _QUARANTINE_OPTION,
    _TOPIC_OPTION,
)
def export_lines(spark: SparkSession, args: Arguments) -> None:
    """Write collected records as JSON lines instead of publishing them."""
    records = spark.read.schema(schemas.AGENT_RECORD).parquet(args.records)
    publishing.write_json_lines(
        records, args.lines, Store(spark, args.aside), args.topic
    )


@_register_command(
    _STORE_OPTION,
    _option("--limit", "number of sources", type=int, default=rollups.DEFAULT_LIMIT),
    *_TIME_RANGE_OPTIONS,
    _OUTPUT_OPTION,
)
def top_talkers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank sources by bytes, over all time or within a time range."""
    rollups.validate_limit(args.limit)
    store = Store(spark, args.store)
    if args.start or args.end:
        return rollups.top_talkers(
            rollups.talker_rollup(store.scan(FLOWS, args.start, args.end)), args.limit
        )
    return rollups.top_talkers(store.scan(TALKER_ROLLUP), args.limit)


@_register_command(
    _STORE_OPTION,
    _option(
        "--minutes", "length of the lookback", type=int, default=rollups.DEFAULT_MINUTES
    ),
    _NOW_OPTION,
    _OUTPUT_OPTION,
)
def bandwidth(spark: SparkSession, args: Arguments) -> DataFrame:
    """List bytes and packets per minute over the lookback window."""
    rollups.validate_minutes(args.minutes)
    return rollups.bandwidth_per_minute(
        Store(spark, args.store).scan(MINUTE_ROLLUP), args.minutes, args.now
    )


@_register_command(_STORE_OPTION, _OUTPUT_OPTION)
def bits(spark: SparkSession, args: Arguments) -> DataFrame:
    """List bits transferred per minute over the full history."""
    return rollups.bits_per_minute(Store(spark, args.store).scan(MINUTE_ROLLUP))


@_register_command(
    _STORE_OPTION,
    _option("--seconds", "length of an interval", type=int, default=60),
    *_TIME_RANGE_OPTIONS,
    _OUTPUT_OPTION,
)
def rates(spark: SparkSession, args: Arguments) -> DataFrame:
    """List flows, bytes, and bits and packets per second for each interval."""
    flows = Store(spark, args.store).scan(FLOWS, args.start, args.end)
    return traffic.bucket_traffic(flows, [args.seconds]).orderBy("bucket_start")


@_register_command(_STORE_OPTION, *_TIME_RANGE_OPTIONS, _OUTPUT_OPTION)
def delays(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count flows by ingestion hour and ingestion latency band."""
    flows = Store(spark, args.store).scan(FLOWS, args.start, args.end)
    return traffic.ingest_latency_heatmap(
        flows, measures=rollups.flow_total_aggs()
    ).orderBy("hour_start", "band")


@_register_command(
    _STORE_OPTION, _ADDRESS_RANGES_OPTION, *_TIME_RANGE_OPTIONS, _OUTPUT_OPTION
)
def places(spark: SparkSession, args: Arguments) -> DataFrame:
    """Aggregate traffic by source geolocation."""
    return geo.geo_traffic(
        Store(spark, args.store).scan(FLOWS, args.start, args.end),
        _read_address_ranges(spark, args),
    )


@_register_command(_STORE_OPTION, _OUTPUT_OPTION)
def progress(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show what each consumer has ingested and quarantined from each partition."""
    return consumer_progress(Store(spark, args.store)).orderBy(
        "consumer", "topic", "msg_partition"
    )


@_register_command(
    _STORE_OPTION,
    _option("src_ip", "source address"),
    _option("dst_ip", "destination address"),
    *_TIME_RANGE_OPTIONS,
    _OUTPUT_OPTION,
)
def lookup(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the raw flows for a source and destination address."""
    return traffic.raw_flow_lookup(
        Store(spark, args.store).scan(FLOWS, args.start, args.end),
        args.src_ip,
        args.dst_ip,
    )


@_register_command(_STORE_OPTION, _OUTPUT_OPTION)
def count(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the raw flows."""
    return rollups.flow_count(Store(spark, args.store).scan(FLOWS))


@_register_command(_STORE_OPTION, _OUTPUT_OPTION)
def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile each day's raw flows against the per-minute rollup."""
    return reconcile(Store(spark, args.store)).orderBy("day")


@_register_command(
    _STORE_OPTION,
    _option("--days", "days to keep", type=int, default=upkeep.RETENTION_DAYS),
    _NOW_OPTION,
)
def expire(spark: SparkSession, args: Arguments) -> None:
    """Remove raw flows older than the retention period. The rollups keep their history."""
    upkeep.expire_flows(Store(spark, args.store), args.now, args.days)


@_register_command(
    _STORE_OPTION,
    _option("--days", "days to keep raw", type=int, default=7),
    _NOW_OPTION,
)
def downsample(spark: SparkSession, args: Arguments) -> None:
    """Replace old raw flows with per-minute aggregates."""
    if args.days < 1:
        raise ValueError(f"days must be at least 1, not {args.days}")
    upkeep.downsample_flows(
        Store(spark, args.store), time_cutoff(args.now, args.days * DAY)
    )


@_register_command(
    _STORE_OPTION,
    _option(
        "--min-parts",
        "leave tables and days with fewer parts alone",
        type=int,
        default=8,
    ),
    _NOW_OPTION,
)
def compact(spark: SparkSession, args: Arguments) -> None:
    """Re-aggregate both rollups and compact small files in the other flow tables."""
    store = Store(spark, args.store)
    upkeep.compact_finished_minutes(store, args.now)
    for table in FLOW_TABLES:
        if table is not MINUTE_ROLLUP:
            upkeep.compact(
                store, table, 1 if table is TALKER_ROLLUP else args.min_parts
            )


@_register_command(
    _STORE_OPTION,
    _time_option("--before", "leave this day and later ones alone; by default today"),
    _option(
        "--file-mib", "wanted size of a file", type=int, default=upkeep.FILE_BYTES >> 20
    ),
)
def merge_files(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in the raw table's completed daily partitions."""
    upkeep.merge_files(
        Store(spark, args.store), as_utc(args.before), args.file_mib << 20
    )


@_register_command(_STORE_OPTION, _ADDRESS_RANGES_OPTION)
def add_countries(spark: SparkSession, args: Arguments) -> None:
    """Add the src_country column to the raw table and backfill missing values."""
    store = Store(spark, args.store)
    country_index = geo.build_country_index(_read_address_ranges(spark, args))
    store.add_column(FLOWS, "src_country", schemas.TEXT)
    upkeep.backfill(
        store,
        "src_country",
        lambda flows: geo.with_source_country(flows, country_index),
    )


@_register_command(_STORE_OPTION, *_TIME_RANGE_OPTIONS, _OUTPUT_OPTION)
def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove duplicate records from the raw table and the rollups, and list the affected records."""
    return upkeep.deduplicate_stored_flows(
        Store(spark, args.store), args.start, args.end
    )


@_register_command(_STORE_OPTION)
def truncate(spark: SparkSession, args: Arguments) -> None:
    """Truncate the raw table and keep the rollups."""
    upkeep.truncate_flows(Store(spark, args.store))


@_register_command(
    _STORE_OPTION,
    _option(
        "--grace-hours", "keep what was in use this recently", type=float, default=24
    ),
)
def reclaimable(spark: SparkSession, args: Arguments) -> None:
    """Print the paths that the store no longer needs. Nothing is deleted."""
    for path in Store(spark, args.store).reclaimable(timedelta(hours=args.grace_hours)):
        print(path)


@_register_command(
    _STORE_OPTION,
    _option("inbox", "folder in which container output arrives as Parquet"),
    *_STREAMING_OPTIONS,
)
def logs_ship(spark: SparkSession, args: Arguments) -> None:
    """Label streaming container logs and write them to the store, partitioned by day."""
    log_stream = stream_files(spark, args.inbox, schemas.CONTAINER_OUTPUT)
    _await_termination(
        ship_logs(log_stream, Store(spark, args.store), _resolve_flush_interval(args))
    )


@_register_command(
    _STORE_OPTION,
    _option("--containers", "regular expression for the whole container name"),
    _option(
        "--contains",
        "text that a line must hold; may be repeated",
        action="append",
        default=[],
    ),
    _option("--regex", "regular expression that a line must match somewhere"),
    *_TIME_RANGE_OPTIONS,
    _OUTPUT_OPTION,
)
def logs_search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search the stored logs."""
    entries = (
        Store(spark, args.store)
        .scan(LOGS, args.start, args.end and args.end + MICROSECOND)
        .drop("day")
    )
    if args.containers:
        entries = logs.select_logs(entries, "container", args.containers)
    return logs.search_logs(entries, contains=args.contains, regex=args.regex)


@_register_command(_STORE_OPTION, _TOPIC_OPTION, *_TIME_RANGE_OPTIONS, _LOAD_ID_OPTION)
def logs_recover(spark: SparkSession, args: Arguments) -> None:
    """Recover flow records from stored agent logs and append them to the raw table and both rollups."""
    store = Store(spark, args.store)
    recover_flows(
        store, store.scan(LOGS, args.start, args.end), args.topic, args.load_id
    )


@_register_command(
    _STORE_OPTION,
    _option("--hours", "hours to keep", type=int, default=RETENTION_HOURS),
    _NOW_OPTION,
)
def logs_expire(spark: SparkSession, args: Arguments) -> None:
    """Remove log entries older than the retention period."""
    expire_logs(Store(spark, args.store), args.now, args.hours)


@_register_command(
    _option("plan", "name of a plan; `plans` lists them"),
    _option("data_dir", "folder of the dataset"),
    _OUTPUT_OPTION,
)
def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in plan on a dataset directory."""
    plans = all_plans()
    if args.plan not in plans:
        raise ValueError(f"there is no plan {args.plan}")
    return plans[args.plan](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="netsluice", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(function=handler)
        for name, kwargs in options:
            subparser.add_argument(name, **kwargs)
    subparsers.add_parser("plans", help="List the ready-made plans.").set_defaults(
        function=None
    )
    return parser


def _write_output(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        for (line,) in df.select(
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        ).toLocalIterator():
            print(line)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, building a Spark session if `spark` is not provided."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.function is None:
        for name, plan in sorted(all_plans().items()):
            print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")
        return
    try:
        result = args.function(spark or build_session(), args)
    except (ValueError, LookupError, AnalysisException) as error:
        parser.error(str(error))
    except TimeoutError as timeout_error:
        parser.exit(1, f"{timeout_error}\n")
    if result is not None:
        _write_output(result, args.output)
