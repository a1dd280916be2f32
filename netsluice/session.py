"""Spark session settings that the library depends on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect results, so they are always applied.
_REQUIRED_CONF = {
    # A byte total that overflows 64 bits must fail rather than wrap around.
    "spark.sql.ansi.enabled": "true",
    # A log line with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These settings do not affect results, so values set by the caller take precedence.
_DEFAULT_CONF = {
    # Redact the Kafka client's private key from query plans and logs, as Spark already does for passwords.
    "spark.sql.redaction.options.regex": "(?i)url|keystore[.]key",
    # The default INT96 has no Parquet statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A batch is only cached for seconds; compressing it would cost more than decoding and validating it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Limit Python worker memory: each holds several Arrow batches at once, and 10,000 long strings make a large batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Use RocksDB because streaming state may not fit in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to `spark-submit`."""
    builder = (
        SparkSession.builder.appName("netsluice")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Every reader and store calls this automatically."""
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    defaults = dict(_DEFAULT_CONF)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # In local mode, listing directories on the driver is faster than launching a listing job.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "4096"
        # Local files are cheap to open. Overestimating the cost packs a store's few large files into one task.
        defaults["spark.sql.files.openCostInBytes"] = "512k"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
