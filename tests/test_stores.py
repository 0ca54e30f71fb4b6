"""Tests for the Parquet store, the database store and streaming sink tables."""

from __future__ import annotations

import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F
from paysieve.operators.store_audits import reconcile, find_replayed_batches
from paysieve.schemas import STANDARD_COLUMNS, TRANSACTIONS_SCHEMA
from paysieve.sources import source_layout
from paysieve.sources.batch_tables import KeyedTable
from paysieve.sources.files import FileSystemClient
from paysieve.sources.store import ParquetStore
from paysieve.sources.tables import read_table
from paysieve.streaming.consumers import consume
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    physical_plan,
    sorted_rows,
)


@pytest.fixture
def stored(spark, awkward_dir):
    return read_table(spark, awkward_dir, "stored_transactions")


@pytest.fixture
def target(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path))


def make_batch(spark, offset_seconds, amounts):
    rows = [
        (1.0, amount, 0, None, timestamp_at(seconds=offset_seconds, milliseconds=5))
        for amount in amounts
    ]
    return make_df(
        spark,
        {
            name: TRANSACTIONS_SCHEMA[name]
            for name in (*STANDARD_COLUMNS, "processed_timestamp")
        },
        rows,
    )


def test_append_batch_tolerates_cache_eviction(spark, tmp_path):
    class CacheEvictingStore(ParquetStore):
        def write(self, table, df, load=None):
            block_manager_master = (
                spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
            )
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                block_manager_master.removeRdd(rdd_id, True)
            super().write(table, df, load)

    store = CacheEvictingStore(spark, str(tmp_path))
    store.append_batch(
        make_batch(spark, 0, range(100)).repartition(5, "transaction_amount"),
        "consumer",
        0,
    )
    detail_pdf = store.transactions().toPandas()
    assert (
        sorted(detail_pdf["id"] - 1)
        == sorted(detail_pdf["transaction_amount"])
        == list(range(100))
    )
    assert sorted_rows(store.summaries().select("transaction_count")) == [(100,)]


def test_interrupted_compaction_and_replayed_batches_create_no_duplicates(
    spark, target, tmp_path, monkeypatch
):
    def read_amounts():
        return [
            amount
            for (amount,) in sorted_rows(
                target.transactions().select("transaction_amount")
            )
        ]

    target.append_batch(make_batch(spark, 0, [1.0, 2.0]), "consumer", 0)
    compaction_store = ParquetStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(FileSystemClient, "publish_text")
        compaction_store.compact()
    assert read_amounts() == [1, 2]

    (superseded_path,) = compaction_store.compact()
    assert FileSystemClient(spark).exists(superseded_path) and read_amounts() == [1, 2]
    for batch_id, batch_amounts in enumerate([[1.0, 2.0], [3.0]]):
        target.append_batch(
            make_batch(spark, batch_id, batch_amounts), "consumer", batch_id
        )
    assert read_amounts() == [1, 2, 3]


def test_reading_missing_store_raises(target):
    with pytest.raises(FileNotFoundError):
        target.transactions()


def test_keyed_table_upsert_keeps_latest_row_across_snapshots(spark, tmp_path):
    schema = {"key": "string", "value": "int"}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    expected = {}
    for version, changes in enumerate(
        [{"a": 1, None: 2}, {"a": None}, {"b": 3}, {None: 4, "b": 5}, {}]
    ):
        for _ in range(2):
            table.upsert(make_df(spark, schema, changes.items()), version)
        assert dict(table.read(before=version).collect()) == expected
        expected = expected | changes
        assert dict(table.read().collect()) == expected


def test_keyed_table_removes_superseded_versions(spark, tmp_path):
    schema = {"key": "int"}
    table = KeyedTable(
        spark, str(tmp_path), {**schema, "value": "int"}, ["key"], snapshot_every=2
    )
    for version in range(7):
        table.upsert(make_df(spark, schema, [(version,)]), version)
    assert min(tmp_path.glob("v*")).name == "v000000000002-snapshot"
    assert (table.read().count(), table.read(before=6).count()) == (7, 6)


def test_replay_detection_is_exact_when_all_hashes_collide(spark):
    amounts = [[1.0, 2.0], [1.0, 1.0], [2.0, 1.0], [1.0, 1.0], [3.0, 3.0]]
    rows = [
        {"processed_timestamp": timestamp_at(days=n), "transaction_amount": x}
        for n, xs in enumerate(amounts)
        for x in xs
    ]
    replays_df = find_replayed_batches(
        make_df(spark, "stored_transactions", rows), row_hash=F.lit(0)
    )
    assert sorted_rows(replays_df) == [
        (timestamp_at(days=2), timestamp_at(days=0), 2),
        (timestamp_at(days=3), timestamp_at(days=1), 2),
    ]


def test_replay_detection_handles_frequently_replayed_batches(strained_spark):
    amounts = [0.0, -0.0, float("nan")] * 100
    rows = [
        {"processed_timestamp": timestamp_at(seconds=n), "transaction_amount": x}
        for n, x in enumerate(amounts)
    ]
    replays_df = find_replayed_batches(
        make_df(strained_spark, "stored_transactions", rows)
    )
    assert sorted_rows(replays_df.groupBy("original_timestamp").count()) == [
        (timestamp_at(), 199),
        (timestamp_at(seconds=2), 99),
    ]


def test_source_layout_is_lossless_and_supports_partition_pruning(
    spark, stored, tmp_path
):
    output_dir = str(tmp_path)
    source_layout.write_by_source(
        stored.withColumn("data_source", F.lit("gone")).limit(1), output_dir
    )
    source_layout.write_by_source(stored, output_dir)
    assert_same_rows(
        source_layout.read_all(spark, output_dir).select(stored.columns), stored
    )
    for tag in (None, "", "bank_sim ", "é/ü=%", "x" * 400):
        expected_df = stored.where(F.col("data_source").eqNullSafe(tag))
        assert_same_rows(source_layout.read_source(spark, output_dir, tag), expected_df)

    single_source_df = source_layout.read_source(spark, output_dir, "")
    single_day_df = source_layout.read_date(spark, output_dir, date(2024, 3, 25))
    assert_same_rows(
        single_day_df,
        stored.where(
            F.col("processed_timestamp").between(
                timestamp_at(), timestamp_at(days=1, seconds=-1)
            )
        ),
    )
    assert "PartitionFilters: [isnotnull(source_folder" in physical_plan(
        single_source_df
    )
    assert "PartitionFilters: [isnotnull(processed_date" in physical_plan(single_day_df)
