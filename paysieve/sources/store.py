"""Storage for the detail table, the summary table, and the checkpoints of the consumers that write to them."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.ordered import assign_sequential_ids
from paysieve.operators.summaries import build_batch_summaries
from paysieve.schemas import SUMMARIES_SCHEMA, TRANSACTIONS_SCHEMA, Schema
from paysieve.sources.batch_tables import create_empty_df
from paysieve.sources.files import FileSystemClient
from paysieve.sources.load_folders import LoadPartitionedTable
from paysieve.workspace import cached

# Table names, used both as directory names and as database table names.
DETAIL_TABLE = "transactions"
SUMMARY_TABLE = "transaction_summary"
TABLE_SCHEMAS: dict[str, Schema] = {
    DETAIL_TABLE: TRANSACTIONS_SCHEMA,
    SUMMARY_TABLE: SUMMARIES_SCHEMA,
}
# In Parquet, detail rows written by a consumer also carry lineage columns.
TRACED_TRANSACTIONS_SCHEMA: Schema = {
    **TRANSACTIONS_SCHEMA,
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "batch_id": "bigint",
}

_GENERATION_PREFIX = "generation-"

logger = logging.getLogger(__name__)


class Store(ABC):
    """Base class for storage backends. Supports one writer at a time.

    Files are stored in a numbered generation directory under ``root``, and a reset creates the next generation. This
    resets the data and the consumer checkpoints in one step without deleting anything; the owner is responsible for
    expiring old generations.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root.rstrip("/")
        self._files = FileSystemClient(spark)

    def transactions(self) -> DataFrame:
        """Read the detail table."""
        return self.read(DETAIL_TABLE)

    def summaries(self) -> DataFrame:
        """Read the summary table."""
        return self.read(SUMMARY_TABLE)

    def side_folder(self, name: str) -> str:
        """Return the path for a side output, such as a quarantine table, that is reset along with the store."""
        return f"{self._generation()}/{name}"

    def progress_folder(self, consumer: str) -> str:
        """Return the streaming checkpoint location of the named consumer."""
        return self.side_folder(f"progress/{consumer}")

    def create(self) -> None:
        """Create the store if it does not exist."""
        if not self._files.names(self._root, _GENERATION_PREFIX):
            self._open_generation()

    @abstractmethod
    def reset(self) -> None:
        """Leave both tables empty and ready for appends, and reset the consumer checkpoints."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the detail or summary table with its declared columns. Fails if the store does not exist."""

    @abstractmethod
    def append_batch(self, batch_df: DataFrame, consumer: str, batch_id: int) -> None:
        """Write a micro-batch's timestamped detail rows and then their summary, each with unique ids.

        An empty batch writes nothing. A replayed batch overwrites its previous output.
        """

    def _generation(self) -> str:
        generation_dirs = self._files.names(self._root, _GENERATION_PREFIX)
        if not generation_dirs:
            raise FileNotFoundError(f"there is no store at {self._root}")
        return f"{self._root}/{generation_dirs[-1]}"

    def _open_generation(self) -> None:
        generations = (
            int(name.removeprefix(_GENERATION_PREFIX))
            for name in self._files.names(self._root, _GENERATION_PREFIX)
        )
        self._files.make_folder(
            f"{self._root}/{_GENERATION_PREFIX}{max(generations, default=0) + 1:08d}"
        )


class ParquetStore(Store):
    """A Parquet-backed store. Each table has one directory per micro-batch or bulk load."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._next_id: int | None = None

    def create(self) -> None:
        super().create()
        # Every job calls this first. Invalidate the cached id, as another job may have written in the meantime.
        self._next_id = None

    def reset(self) -> None:
        self._open_generation()
        for table, schema in TABLE_SCHEMAS.items():
            self.write(table, create_empty_df(self.spark, schema), load="schema")

    def read(self, table: str) -> DataFrame:
        return self._folders(table).read().select(*TABLE_SCHEMAS[table])

    def traced_transactions(self) -> DataFrame:
        """Read the detail table with each row's topic partition, offset and batch id (null for bulk loads)."""
        return self._folders(DETAIL_TABLE).read()

    def write(
        self,
        table: str,
        df: DataFrame,
        load: str | None = None,
        partition_by: Column | None = None,
    ) -> None:
        """Append ``df``, which must already have ids, to a table. Reusing a ``load`` name overwrites that load."""
        self.create()
        self._folders(table).write(df, load or f"bulk-{uuid.uuid4().hex}", partition_by)

    def compact(self, max_rows_per_file: int = 1_000_000) -> list[str]:
        """Compact the detail table to the fewest files per UTC processing date; see ``LoadPartitionedTable.compact``."""
        return self._folders(DETAIL_TABLE).compact(max_rows_per_file)

    def last_id(self, table: str) -> int:
        """Return the maximum id in a table, or 0 if it is empty."""
        self.create()
        if not self._files.exists(f"{self._generation()}/{table}"):
            return 0
        return self.read(table).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def append_batch(self, batch_df: DataFrame, consumer: str, batch_id: int) -> None:
        first_id = self._next_id or 1 + max(
            0, *(self.last_id(table) for table in TABLE_SCHEMAS)
        )
        with cached(batch_df):
            id_col, row_count = assign_sequential_ids(batch_df, first_id)
            if row_count:
                detail_df = batch_df.withColumns(
                    {"id": id_col, "batch_id": F.lit(batch_id)}
                )
                load = f"{consumer}-{batch_id:012d}"
                if not self._folders(DETAIL_TABLE).is_compacted(load):
                    self.write(DETAIL_TABLE, detail_df, load)
                self.write(
                    SUMMARY_TABLE, build_batch_summaries(detail_df, batch_id), load
                )
        self._next_id = first_id + row_count
        logger.info("%s stored %d rows from batch %d", consumer, row_count, batch_id)

    def _folders(self, table: str) -> LoadPartitionedTable:
        schema = (
            TRACED_TRANSACTIONS_SCHEMA
            if table == DETAIL_TABLE
            else TABLE_SCHEMAS[table]
        )
        return LoadPartitionedTable(
            self.spark, self._files, f"{self._generation()}/{table}", schema
        )
