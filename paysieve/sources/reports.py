"""Storage for date-partitioned report tables and TSV exports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from paysieve.session import map_concurrently, get_shuffle_partitions
from paysieve.sources.files import FileSystemClient

# Preserve whitespace, and distinguish an empty string ("") from null (nothing between the tabs).
_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def format_run_date(run_date: date) -> str:
    """Format ``run_date`` as ``YYYYMMDD``."""
    return f"{run_date:%Y%m%d}"


class ReportFolder:
    """Report tables under ``<root>/<table>/report_date=<YYYYMMDD>``. Rerunning a date overwrites only its partition."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")

    def save(self, run_date: date, name: str, df: DataFrame) -> DataFrame:
        """Write the ``run_date`` partition of a report table and read it back."""
        path = f"{self._root}/{name}/report_date={format_run_date(run_date)}"
        df.write.mode("overwrite").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def save_all(
        self, run_date: date, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and save several tables concurrently, and return them keyed by name."""

        def build_and_save(name: str) -> DataFrame:
            return self.save(run_date, name, builders[name]())

        return dict(
            zip(builders, map_concurrently(self._spark, build_and_save, builders))
        )

    def save_dates(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the ``report_date`` partitions present in ``df`` and return the full table."""
        path = f"{self._root}/{name}"
        writer = df.repartition(
            get_shuffle_partitions(self._spark), "report_date"
        ).write.partitionBy("report_date")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )
        return self._spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def export(self, run_date: date, name: str, df: DataFrame) -> DataFrame:
        """Write the aggregated ``df`` to a single TSV file, ``<name>_<YYYYMMDD>.txt``, and read it back."""
        fs = FileSystemClient(self._spark)
        path = f"{self._root}/{name}_{format_run_date(run_date)}.txt"
        with fs.temporary_folder(self._root) as staging_dir:
            df.repartition(1).write.options(**_TSV_OPTIONS).csv(f"{staging_dir}/rows")
            (part_file,) = fs.names(f"{staging_dir}/rows", prefix="part-")
            fs.copy_file(f"{staging_dir}/rows/{part_file}", path)
        # The reader converts any field equal to nullValue to null, so use a random sentinel that won't match the data.
        reader = self._spark.read.options(
            **_TSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
        return reader.schema(df.schema).csv(path)
