"""Rate limiting for file-based topics. Spark's file source can only divide micro-batches by whole files.

Two streaming queries are used. The first discovers new files, reads only their key columns, and writes a small batch
spec per micro-batch to ``tickets``: the files to read and a predicate selecting the messages. The second consumes one
spec per micro-batch and reads those messages in place. Message bodies are never shuffled or copied, and each query has
a checkpoint so that a later run can resume.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.numeric import floor_divide
from paysieve.functions.times import SECONDS_PER_DAY
from paysieve.operators.ordered import with_row_index
from paysieve.schemas import MESSAGE_KEY, MESSAGES_SCHEMA, to_ddl
from paysieve.sources.files import FileSystemClient, literal_path
from paysieve.sources.topics import (
    RATE_LIMITED_CHECKPOINT_DIR,
    BatchSource,
    FolderTopic,
    Transform,
    Write,
    build_batch_sink,
    run_sinks,
)
from paysieve.workspace import cached

_UNLIMITED_FILES = 2**31 - 1

# The file URIs for a micro-batch, and the SQL predicate that selects its messages.
BatchSpec = tuple[list[str], str]


@dataclass(frozen=True)
class RateLimitedTopic(BatchSource):
    """A rate-limited topic at ``path``. Jobs process all available messages and stop, unless ``poll_interval`` is set."""

    path: str
    poll_interval: str | None = field(default=None, kw_only=True)

    @abstractmethod
    def portions(self, keys_df: DataFrame) -> Iterator[BatchSpec]:
        """Yield batch specs for new messages in delivery order. ``keys_df`` has a ``file`` column and no bodies."""

    def deliver(
        self,
        spark: SparkSession,
        transform: Transform,
        write: Write,
        checkpoint_dir: str,
    ) -> None:
        fs = FileSystemClient(spark)
        state_dir = f"{checkpoint_dir}/{RATE_LIMITED_CHECKPOINT_DIR}"
        if set(fs.names(checkpoint_dir)) - {RATE_LIMITED_CHECKPOINT_DIR}:
            raise ValueError(
                f"the job at {checkpoint_dir} began unpaced, and pacing it would read the topic again"
            )
        specs_dir = f"{state_dir}/tickets"
        fs.make_folder(specs_dir)

        def plan_batches(keys_df: DataFrame, batch_id: int) -> None:
            with cached(keys_df):
                for index, spec in enumerate(self.portions(keys_df)):
                    fs.publish_text(
                        f"{specs_dir}/ticket-{batch_id:012d}-{index:09d}.json",
                        json.dumps(spec),
                    )

        def process_batch(trigger_df: DataFrame, batch_id: int) -> None:
            # Spec files can share a modification time, so select the next one by batch ID, not file source order.
            uris, predicate = json.loads(
                fs.read_text(f"{specs_dir}/{fs.names(specs_dir, 'ticket-')[batch_id]}")
            )
            paths = (literal_path(unquote(uri)) for uri in uris)
            batch_df = transform(
                spark.read.schema(to_ddl(MESSAGES_SCHEMA))
                .parquet(*paths)
                .filter(predicate)
            )
            if "processed_timestamp" in batch_df.columns:
                batch_df = batch_df.withColumn(
                    "processed_timestamp",
                    F.timestamp_micros(F.lit(trigger_df.first()["batch_time"])),
                )
            write(batch_df, batch_id)

        message_stream = FolderTopic(self.path, _UNLIMITED_FILES).read_stream(spark)
        key_stream = message_stream.select(
            *MESSAGE_KEY, "sent_at", F.col("_metadata.file_path").alias("file")
        )
        batch_time = F.unix_micros(F.current_timestamp()).alias("batch_time")
        trigger_stream = (
            spark.readStream.option("maxFilesPerTrigger", 1)
            .text(specs_dir)
            .select(batch_time)
        )
        sinks = [
            build_batch_sink(key_stream, plan_batches, f"{state_dir}/planned"),
            build_batch_sink(trigger_stream, process_batch, f"{state_dir}/served"),
        ]
        for concurrent_sinks in (
            [sinks] if self.poll_interval else [[sink] for sink in sinks]
        ):
            run_sinks(concurrent_sinks, self.poll_interval)


@dataclass(frozen=True)
class CountLimitedTopic(RateLimitedTopic):
    """A topic read in micro-batches of at most ``max_messages``, preserving offset order within each partition."""

    max_messages: int

    def __post_init__(self):
        if self.max_messages < 1:
            raise ValueError("a portion must hold at least one message")

    def portions(self, keys_df: DataFrame) -> Iterator[BatchSpec]:
        position = F.struct(*MESSAGE_KEY)
        file_ranges = (
            keys_df.groupBy("file").agg(F.min(position), F.max(position)).collect()
        )
        indexed_df = with_row_index(keys_df.select(*MESSAGE_KEY), MESSAGE_KEY, "index")
        batch_ends_df = indexed_df.groupBy(
            floor_divide("index", self.max_messages)
        ).agg(F.max(position).alias("last"))
        previous_end = None
        for end in sorted({row["last"] for row in batch_ends_df.collect()}):
            uris = [
                uri
                for uri, file_min, file_max in file_ranges
                if file_min <= end and (not previous_end or file_max > previous_end)
            ]
            yield sorted(uris), _build_offset_predicate(*end) + (
                f" AND NOT {_build_offset_predicate(*previous_end)}"
                if previous_end
                else ""
            )
            previous_end = end


class DateBatchedTopic(RateLimitedTopic):
    """A topic whose new messages are read in one micro-batch per UTC date of ``sent_at``, oldest first."""

    def portions(self, keys_df: DataFrame) -> Iterator[BatchSpec]:
        epoch_day_col = floor_divide(F.unix_seconds("sent_at"), SECONDS_PER_DAY)
        for epoch_day, uris in sorted(
            keys_df.groupBy(epoch_day_col).agg(F.collect_set("file")).collect()
        ):
            start, end = (
                f"timestamp_seconds({SECONDS_PER_DAY * bound})"
                for bound in (epoch_day, epoch_day + 1)
            )
            yield sorted(uris), f"sent_at >= {start} AND sent_at < {end}"


def _build_offset_predicate(partition: int, offset: int) -> str:
    """Build a filter for positions up to and including ``(partition, offset)`` that allows Parquet predicate pushdown."""
    return f"(msg_partition < {partition} OR msg_partition = {partition} AND msg_offset <= {offset})"
