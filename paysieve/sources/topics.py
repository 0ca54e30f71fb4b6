"""Message topics for producers and streaming consumers, backed by Kafka or Parquet files.

Every topic yields the same columns: ``msg_offset``, ``msg_partition``, ``sent_at`` and ``body``.
"""

from __future__ import annotations

import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paysieve.operators.ordered import index_in_partition
from paysieve.schemas import MESSAGES_SCHEMA, to_ddl
from paysieve.sources.files import FileSystemClient

# Producer delivery guarantees: require acks from all replicas, retry on failure, and tolerate slow brokers.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "10",
    "kafka.request.timeout.ms": "30000",
    "kafka.max.block.ms": "60000",
}

RATE_LIMITED_CHECKPOINT_DIR = "paced"

# By default Spark ignores files over a week older than the newest file, such as restored or backfilled ones.
_UNLIMITED_FILE_AGE = "1000000d"
_RUN_HEADER = "paysieve_run"
_CLOCK_TOLERANCE_MS = 10 * 60 * 1000
_STATUS_POLL_SECONDS = 0.05

Transform = Callable[[DataFrame], DataFrame]
Write = Callable[[DataFrame, int], object]


class BatchSource(ABC):
    """A message source for jobs that process each micro-batch independently."""

    @abstractmethod
    def deliver(
        self,
        spark: SparkSession,
        transform: Transform,
        write_batch: Write,
        checkpoint_dir: str,
    ) -> None:
        """Call ``write_batch(transform(messages_df), batch_id)`` per micro-batch, resuming from the last checkpoint.

        ``transform`` must be a row-wise transformation. ``write_batch`` must be idempotent; a replayed batch keeps
        its id and its processing time.
        """


@dataclass(frozen=True, kw_only=True)
class Topic(BatchSource):
    """A message topic that supports publishing, batch reads and streaming reads.

    Jobs drain the backlog and stop, unless a ``poll_interval`` such as ``"10 seconds"`` keeps them running.
    """

    poll_interval: str | None = None

    def deliver(
        self,
        spark: SparkSession,
        transform: Transform,
        write_batch: Write,
        checkpoint_dir: str,
    ) -> None:
        self.run(
            build_batch_sink(
                transform(self.read_stream(spark)), write_batch, checkpoint_dir
            )
        )

    def run(self, *sinks: DataStreamWriter) -> None:
        """Run ``sinks`` concurrently until they terminate. The first failure stops them all and is raised."""
        run_sinks(sinks, self.poll_interval)

    @abstractmethod
    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame, starting from the earliest message."""

    @abstractmethod
    def publish(self, payloads_df: DataFrame) -> None:
        """Publish one keyless message per ``body``, blocking until all are written."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""

    @abstractmethod
    def for_new_run(self) -> Topic:
        """Return a view of the topic that reads only messages published through it, to isolate reruns."""


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by Parquet files. For reads, ``path`` may also be a single file."""

    path: str
    max_files_per_batch: int = 10_000

    def publish(self, payloads_df: DataFrame) -> None:
        # Each task writes to its own topic partition, so producers never have to coordinate offsets.
        partition = F.shiftrightunsigned(
            F.xxhash64(F.lit(uuid.uuid4().hex), F.spark_partition_id()), 1
        )
        messages_df = payloads_df.select(
            index_in_partition().alias("msg_offset"),
            partition.alias("msg_partition"),
            F.current_timestamp().alias("sent_at"),
            "body",
        )
        messages_df.write.parquet(f"{self.path}/delivery-{uuid.uuid4().hex}")

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(to_ddl(MESSAGES_SCHEMA))
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        path = self.path
        if FileSystemClient(spark).is_file(path):
            # The file stream source accepts a directory or a glob but not a file, so wrap the file name in a glob.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        reader = spark.readStream.schema(to_ddl(MESSAGES_SCHEMA)).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        return reader.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self.max_files_per_batch
        ).parquet(path)

    def for_new_run(self) -> FolderTopic:
        return replace(self, path=f"{self.path}/run-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. The session needs Spark's ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    run_id: str | None = None

    def writer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            **KAFKA_PRODUCER_OPTIONS,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def reader_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the Kafka source options. ``minPartitions`` splits large topic partitions across tasks."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return {**options, **self.options}

    def to_records(self, payloads_df: DataFrame) -> DataFrame:
        """Convert message payloads to the Kafka sink schema, adding the run id header if set."""
        records_df = payloads_df.select(F.col("body").alias("value"))
        if self.run_id is None:
            return records_df
        header = F.struct(
            F.lit(_RUN_HEADER).alias("key"), F.lit(self.run_id.encode()).alias("value")
        )
        return records_df.withColumn("headers", F.array(header))

    def from_records(self, records_df: DataFrame) -> DataFrame:
        """Convert Kafka source records to the message schema, filtering by run id if set."""
        if self.run_id is not None:
            run_id_bytes = self.run_id.encode()
            records_df = records_df.filter(
                F.exists(
                    "headers",
                    lambda h: (h["key"] == _RUN_HEADER) & (h["value"] == run_id_bytes),
                )
            )
        return records_df.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").cast("bigint").alias("msg_partition"),
            F.col("timestamp").alias("sent_at"),
            F.col("value").alias("body"),
        )

    def publish(self, payloads_df: DataFrame) -> None:
        self.to_records(payloads_df).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.read.format("kafka").options(**self.reader_options(spark)).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self.from_records(
            spark.readStream.format("kafka")
            .options(**self.reader_options(spark))
            .load()
        )

    def for_new_run(self) -> KafkaTopic:
        start_options = {
            "startingTimestamp": str(int(time.time() * 1000) - _CLOCK_TOLERANCE_MS),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return replace(
            self, run_id=uuid.uuid4().hex, options={**self.options, **start_options}
        )


def build_batch_sink(
    stream_df: DataFrame,
    write_batch: Write,
    checkpoint_dir: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a checkpointed ``foreachBatch`` sink. ``write_batch(batch_df, batch_id)`` must be idempotent."""
    if FileSystemClient(stream_df.sparkSession).exists(
        f"{checkpoint_dir}/{RATE_LIMITED_CHECKPOINT_DIR}"
    ):
        raise ValueError(
            f"the job at {checkpoint_dir} began paced, and without pacing it would read the topic again"
        )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )


def run_sinks(
    sinks: Sequence[DataStreamWriter], poll_interval: str | None = None
) -> None:
    """Start ``sinks`` and wait for all of them; without a ``poll_interval`` they stop once the backlog is drained."""
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    queries = []
    try:
        for sink in sinks:
            queries.append(sink.trigger(**trigger).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_STATUS_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
