"""Message topics backed by a Kafka broker or a Parquet landing folder of log records.

Both backends return the columns of the ``topic_records`` table. The Kafka backend requires Spark's
``spark-sql-kafka`` package.
"""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import LongType

from gaugeline.functions.records import encode_payload
from gaugeline.sources.sinks import write_once
from gaugeline.sources.tables import read_table, stream_table

KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class Topic:
    """A topic identified by ``name`` and ``location``, either ``kafka://host:port,...`` or a folder.

    ``start`` is ``latest`` or ``earliest`` and applies only to a job's first run; later runs resume
    from the checkpoint. ``group`` is the Kafka consumer group ID. ``batch_limit`` caps the
    micro-batch size, in records for Kafka and in files for a folder.
    """

    location: str
    name: str
    group: str | None = None
    start: str = "latest"
    batch_limit: int | None = None

    def __post_init__(self):
        if self.start not in ("latest", "earliest"):
            raise ValueError(
                f"start must be 'latest' or 'earliest', not {self.start!r}"
            )

    @property
    def servers(self) -> str | None:
        """The Kafka bootstrap servers, or None for a folder-backed topic."""
        is_kafka = self.location.startswith(KAFKA_SCHEME)
        return self.location.removeprefix(KAFKA_SCHEME) if is_kafka else None

    def consumer_options(self) -> dict[str, str]:
        """Return the Spark Kafka source options for this subscription."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start,
            "kafka.group.id": self.group,
            "maxOffsetsPerTrigger": self.batch_limit,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the topic's records for the job that owns ``checkpoint``."""
        if self.servers:
            reader = spark.readStream.format("kafka").options(**self.consumer_options())
            return from_kafka_records(reader.load())
        records = stream_table(spark, self.location, "topic_records", self.batch_limit)
        records = records.filter(col("topic") == self.name)
        if self.start == "earliest":
            return records
        initial_max_seq = self._end_at_first_start(spark, checkpoint)
        return (
            records
            if initial_max_seq is None
            else records.filter(col("seq") > initial_max_seq)
        )

    def send(self, messages: DataFrame) -> None:
        """Publish the ``message`` column to Kafka as UTF-8 records without keys."""
        writer = messages.select(encode_payload("message").alias("value")).write.format(
            "kafka"
        )
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def partition_folder(self, partition: int) -> str:
        """Return the dedicated subfolder where a publisher writes one topic partition's records."""
        return f"{self.location}/topic-{quote(self.name, safe='')}-{partition}"

    def as_records(
        self, messages: DataFrame, partition: int, offset: Column
    ) -> DataFrame:
        """Convert messages to log records for this topic. A non-BIGINT ``seq`` is replaced by the offset."""
        return messages.select(
            (
                col("seq") if messages.schema["seq"].dataType == LongType() else offset
            ).alias("seq"),
            lit(self.name).alias("topic"),
            lit(partition).cast("bigint").alias("partition_id"),
            offset.alias("log_offset"),
            encode_payload("message").alias("payload"),
            "arrival_time",
        )

    def _end_at_first_start(self, spark: SparkSession, checkpoint: str) -> int | None:
        position_path = f"{checkpoint}/subscribed"
        records = read_table(spark, self.location, "topic_records")
        write_once(
            records.filter(col("topic") == self.name).agg(F.max("seq").alias("seq")),
            position_path,
        )
        return spark.read.parquet(position_path).first()["seq"]


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to log records.

    Kafka does not guarantee ordering across partitions, so ``seq`` is a struct that sorts by
    timestamp, partition and offset. Timestamps are not monotonic, so apply
    ``operators.delivery.align_seq_with_offsets`` before any order-sensitive operator.
    """
    return records.select(
        struct("timestamp", "partition", "offset").alias("seq"),
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("log_offset"),
        col("value").alias("payload"),
        col("timestamp").alias("arrival_time"),
    )
