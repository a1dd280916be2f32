"""Message brokers: Kafka, or a Parquet directory that emulates it.

Both read and write rows using the `schemas.MESSAGE` schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsluice.functions.times import EPOCH, MILLISECOND, as_utc
from netsluice.schemas import MESSAGE
from netsluice.session import configure
from netsluice.sources.datasets import stream_files
from netsluice.sources.files import Folder

KAFKA_SCHEME = "kafka://"

# JAAS login module for each of Kafka's username/password SASL mechanisms.
LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}

_BATCH_MESSAGES_PER_CORE = 2_000_000

# monotonically_increasing_id stores the row number within each partition in the lower 33 bits.
_ROW_NUMBER_MASK = 2**33 - 1


@dataclass(frozen=True)
class Security:
    """TLS and SASL settings for connecting to Kafka. Certificate and key files are in PEM format.

    `ca_file` must be readable on every executor, as must a `client_key_file` that also contains the
    certificate. With a separate `client_cert_file`, the key and certificate are read on the driver and
    sent to the executors with the job.
    """

    tls: bool = False
    ca_file: str | None = None
    client_key_file: str | None = None
    client_cert_file: str | None = None
    verify_hostname: bool = True
    username: str | None = None
    password: str = field(default="", repr=False)
    mechanism: str = "PLAIN"

    def options(self) -> dict[str, str]:
        """Return the Kafka client settings as `kafka.`-prefixed Spark connector options."""
        if not self.tls and (
            self.ca_file or self.client_key_file or self.client_cert_file
        ):
            raise ValueError("certificates are only used with tls=True")
        if self.client_cert_file and not self.client_key_file:
            raise ValueError("a client certificate needs its key file")
        if self.mechanism not in LOGIN_MODULES:
            raise ValueError(
                f"mechanism must be one of {', '.join(LOGIN_MODULES)}, not {self.mechanism}"
            )
        transport = "SSL" if self.tls else "PLAINTEXT"
        settings = {
            "security.protocol": f"SASL_{transport}" if self.username else transport
        }
        if self.ca_file:
            settings |= {
                "ssl.truststore.type": "PEM",
                "ssl.truststore.location": self.ca_file,
            }
        if self.client_cert_file:
            chain, key = (
                Path(file).read_text()
                for file in (self.client_cert_file, self.client_key_file)
            )
            settings |= {
                "ssl.keystore.type": "PEM",
                "ssl.keystore.certificate.chain": chain,
                "ssl.keystore.key": key,
            }
        elif self.client_key_file:
            settings |= {
                "ssl.keystore.type": "PEM",
                "ssl.keystore.location": self.client_key_file,
            }
        if not self.verify_hostname:
            settings["ssl.endpoint.identification.algorithm"] = ""
        if self.username:
            credentials = (
                f"username={_quote(self.username)} password={_quote(self.password)}"
            )
            settings["sasl.mechanism"] = self.mechanism
            settings["sasl.jaas.config"] = (
                f"{LOGIN_MODULES[self.mechanism]} required {credentials};"
            )
        return {f"kafka.{key}": value for key, value in settings.items()}


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package on the classpath.

    `extra_options` are passed to the connector and override the defaults set here, such as `kafka.acks` and
    `maxOffsetsPerTrigger`.
    """

    spark: SparkSession
    servers: str
    security: Security = Security()
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def connection_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **self.security.options(),
            **self.extra_options,
        }

    def read_options(
        self, topics: Sequence[str], since: datetime | None
    ) -> dict[str, str]:
        if since is None:
            start_options = {"startingOffsets": "earliest"}
        else:
            start_options = {
                "startingTimestamp": str((as_utc(since) - EPOCH) // MILLISECOND),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        # minPartitions splits the offset range of a hot Kafka partition across several tasks.
        partition_options = {
            "minPartitions": str(self.spark.sparkContext.defaultParallelism)
        }
        return {
            "subscribe": ",".join(topics),
            **start_options,
            **partition_options,
            **self.connection_options(),
        }

    def read(self, topics: Sequence[str], since: datetime | None = None) -> DataFrame:
        """Batch-read the messages in `topics` that arrived at or after `since`."""
        reader = configure(self.spark).read
        return _from_kafka(
            reader.load(format="kafka", **self.read_options(topics, since))
        )

    def stream(self, topics: Sequence[str], since: datetime | None = None) -> DataFrame:
        """Stream `topics`, starting at `since` if given, otherwise at the earliest offset."""
        reader = configure(self.spark).readStream
        batch_limit = {
            "maxOffsetsPerTrigger": str(
                _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
            )
        }
        return _from_kafka(
            reader.load(
                format="kafka", **batch_limit | self.read_options(topics, since)
            )
        )

    def write(self, messages: DataFrame, topic: str) -> None:
        """Send `msg_key` and `msg_value` to `topic` with `acks=all`. Task retries can produce duplicates."""
        options = {"topic": topic, "kafka.acks": "all", **self.connection_options()}
        kafka_records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        kafka_records.write.save(format="kafka", **options)


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset", "timestamp", "key", "value").toDF(
        *MESSAGE.names
    )


@dataclass(frozen=True)
class FolderBroker:
    """A Parquet-backed broker for any number of topics, used as a message archive or a substitute for Kafka."""

    spark: SparkSession
    path: str

    def read(self, topics: Sequence[str], since: datetime | None = None) -> DataFrame:
        """Batch-read the messages in `topics` that arrived at or after `since`."""
        return _filter_messages(
            configure(self.spark).read.schema(MESSAGE).parquet(self.path), topics, since
        )

    def stream(self, topics: Sequence[str], since: datetime | None = None) -> DataFrame:
        """Stream `topics`, starting at `since` if given, otherwise at the earliest offset."""
        return _filter_messages(
            stream_files(self.spark, self.path, MESSAGE), topics, since
        )

    def read_columns(self, schema: str) -> DataFrame:
        """Read all messages using `schema`, which may include extra columns written by a producer."""
        return self.spark.read.schema(schema).parquet(self.path)

    def write(self, messages: DataFrame, topic: str) -> None:
        """Append `msg_key` and `msg_value` to `topic`. Extra columns are stored alongside them, like headers.

        Each task writes one partition, at offsets above all existing ones. Concurrent producers are not supported.
        """
        first_offset = 0
        if Folder(self.spark, self.path).exists():
            first_offset = (
                self.read([topic]).select(F.max("msg_offset") + 1).first()[0] or 0
            )
        metadata_cols = {
            "topic": F.lit(topic),
            "msg_partition": F.spark_partition_id(),
            "msg_offset": F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
            + first_offset,
            "broker_ts": F.lit(as_utc()),
        }
        messages.withColumns(metadata_cols).write.mode("append").parquet(self.path)


def _filter_messages(
    messages: DataFrame, topics: Sequence[str], since: datetime | None
) -> DataFrame:
    messages = messages.filter(F.col("topic").isin(*topics))
    return (
        messages
        if since is None
        else messages.filter(F.col("broker_ts") >= as_utc(since))
    )


Broker = KafkaBroker | FolderBroker


def open_broker(
    spark: SparkSession,
    address: str,
    security: Security = Security(),
    kafka_options: Mapping[str, str] | None = None,
) -> Broker:
    """Return a `KafkaBroker` for `kafka://host:port[,host:port]`, or a `FolderBroker` for any other address."""
    if address.startswith(KAFKA_SCHEME):
        return KafkaBroker(
            spark, address.removeprefix(KAFKA_SCHEME), security, kafka_options or {}
        )
    return FolderBroker(spark, address)
