"""Fault injection to verify, on real data and storage, that the consumer recovers from a partially written batch."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from paysieve.sources.store import SUMMARY_TABLE, ParquetStore
from paysieve.sources.topics import BatchSource
from paysieve.streaming.consumers import consume


class _FaultInjectingStore(ParquetStore):
    """A store that writes ``complete_batches`` batches, then fails between the next detail and summary writes."""

    def __init__(self, spark: SparkSession, root: str, complete_batches: int):
        super().__init__(spark, root)
        self._summaries_left = complete_batches
        self.has_stopped = False

    def write(self, table: str, df: DataFrame, load: str | None = None) -> None:
        if table == SUMMARY_TABLE:
            if not self._summaries_left:
                self.has_stopped = True
                raise InterruptedError(
                    "planned stop between the detail write and the summary write"
                )
            self._summaries_left -= 1
        super().write(table, df, load)


def consume_until_failure(
    spark: SparkSession, source: BatchSource, root: str, complete_batches: int
) -> bool:
    """Run the consumer for ``complete_batches`` batches and inject a failure partway through the next one.

    Returns whether the failure was triggered. Running ``consume`` on the same store then replays the failed batch and
    drains the backlog.
    """
    store = _FaultInjectingStore(spark, root, complete_batches)
    try:
        consume(source, store)
    except StreamingQueryException:
        if not store.has_stopped:
            raise
    return store.has_stopped
