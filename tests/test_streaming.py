"""Streaming results match batch results regardless of micro-batch boundaries, restarts and batch replays."""

from __future__ import annotations

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paysieve.models.logistic import FraudModel
from paysieve.operators.store_audits import reconcile
from paysieve.plans.scoring.queries import card_topic_model_refresh, stream_model_scores
from paysieve.plans.streams.queries import stream_rate_limit
from paysieve.schemas import MESSAGE_KEY, STANDARD_COLUMNS
from paysieve.sources.batch_tables import HistoryTable
from paysieve.sources.pacing import CountLimitedTopic
from paysieve.sources.store import ParquetStore
from paysieve.sources.tables import read_table, table_path
from paysieve.sources.topics import FolderTopic, build_batch_sink
from paysieve.streaming import alerts, consumers, live_tables, scoring
from paysieve.streaming.recovery import consume_until_failure
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    make_df,
    pairwise_auc,
    sorted_rows,
    run_reference_sql,
)


def make_store_job(consumer):
    def job(spark, topic, folder):
        store = ParquetStore(spark, folder)
        consumer(topic, store)
        return store.transactions().select(*STANDARD_COLUMNS)

    return job


def quarantined(spark, topic, folder):
    store = ParquetStore(spark, folder)
    quarantine_df = consumers.consume_strictly(topic, store)
    assert (
        quarantine_df.count() + store.transactions().count()
        == topic.read(spark).count()
    )
    return quarantine_df.select(*MESSAGE_KEY, "reason", F.octet_length("body"))


JOBS = {
    "consume_to_store": make_store_job(consumers.consume),
    "stream_drop_republished": make_store_job(consumers.consume_first_copies),
    "stream_quarantine": quarantined,
    "stream_window_fraud_rate": live_tables.window_fraud_rates,
    "stream_account_balances": live_tables.account_balances,
    "stream_publish_sessions": live_tables.publish_sessions,
    "stream_velocity_alerts": alerts.velocity_alerts,
    "stream_cash_out_alerts": alerts.cash_out_alerts,
}
JOBS_ON_STORED_ROWS = {
    "stream_running_totals": live_tables.running_totals,
    "stream_fraud_alerts": alerts.fraud_alerts,
}


@dataclass
class IncrementalTopic:
    """A folder topic that tests populate incrementally, with one file per micro-batch."""

    folder: Path

    @property
    def topic(self):
        return FolderTopic(str(self.folder), max_files_per_batch=1)

    def add(self, messages, age_days=0):
        self.folder.mkdir(exist_ok=True)
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(messages, path)
        os.utime(path, (path.stat().st_mtime - age_days * 86_400,) * 2)


def delete_last_commit(folder):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    (commits_dir,) = folder.rglob("commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir, tmp_path_factory):
    messages = pq.read_table(table_path(awkward_dir, "topic_messages"))
    stored_df = read_table(spark, awkward_dir, "stored_transactions")

    def run_with_restart(name, folder):
        job, first_argument = (
            (JOBS[name], spark)
            if name in JOBS
            else (JOBS_ON_STORED_ROWS[name], stored_df)
        )
        source = IncrementalTopic(folder / "topic")
        for batch in (messages[:300], messages[300:420]):
            source.add(batch)
        job(first_argument, source.topic, f"{folder}/job")
        delete_last_commit(folder / "job")
        for batch in (messages[420:497], messages[:0], messages[497:]):
            source.add(batch)
        return job(first_argument, source.topic, f"{folder}/job").toArrow()

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", [*JOBS, *JOBS_ON_STORED_ROWS])
def test_matches_reference_after_late_messages_restart_and_replay(
    interrupted_runs, awkward_dir, name
):
    assert_same_rows(
        interrupted_runs[name].result(), run_reference_sql(awkward_dir, name)
    )


def test_recovers_from_failure_between_transaction_and_summary_writes(
    spark, awkward_dir, tmp_path
):
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    root = f"{tmp_path}/store"
    topic = CountLimitedTopic(table_path(awkward_dir, "topic_messages"), 200)
    assert consume_until_failure(spark, topic, root, complete_batches=1)
    store = ParquetStore(spark, root)
    assert store.transactions().count() == 400
    assert store.summaries().agg(F.sum("transaction_count")).first()[0] == 200

    consumers.consume(topic, store)
    assert reconcile(store.transactions(), store.summaries()).isEmpty()
    assert store.transactions().select("id").distinct().count() == messages_df.count()
    assert (
        store.summaries().select("id").distinct().count() == store.summaries().count()
    )
    assert store.transactions().select("processed_timestamp").distinct().count() == 3

    files = sorted(Path(root).rglob("*.parquet"))
    consumers.consume(topic, store)
    assert sorted(Path(root).rglob("*.parquet")) == files


def test_batches_respect_rate_limit_and_offset_order(spark, awkward_dir):
    rows = (
        stream_rate_limit(spark, awkward_dir).toPandas().sort_values(list(MESSAGE_KEY))
    )
    assert len(rows.drop_duplicates(list(MESSAGE_KEY))) == len(rows) == 500
    assert rows.groupby("batch_id").size().to_dict() == {
        **dict.fromkeys(range(7), 63),
        7: 59,
    }
    assert rows.groupby("msg_partition")["batch_id"].is_monotonic_increasing.all()
    assert sorted(rows["transaction_amount"]) == sorted(
        run_reference_sql(awkward_dir, "consume_to_store")[1].to_pylist()
    )


def test_monitor_prints_each_batch(spark, awkward_dir, tmp_path, capsys):
    topic = FolderTopic(
        table_path(awkward_dir, "topic_messages"), max_files_per_batch=2
    )
    consumers.consume_and_monitor(topic, ParquetStore(spark, str(tmp_path)))
    assert capsys.readouterr().out.count("transaction_amount") == 2


def test_sink_failure_stops_all_queries_in_job(spark, awkward_dir, tmp_path):
    def fail_write(batch_df, batch_id):
        raise OSError("the disk is full")

    topic = FolderTopic(
        table_path(awkward_dir, "topic_messages"), poll_interval="1 second"
    )
    stream_df = topic.read_stream(spark)
    healthy_sink = build_batch_sink(
        stream_df, lambda batch_df, batch_id: None, f"{tmp_path}/healthy"
    ).queryName("healthy")
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        topic.run(
            healthy_sink, build_batch_sink(stream_df, fail_write, f"{tmp_path}/failing")
        )
    assert "healthy" not in [query.name for query in spark.streams.active]


@pytest.mark.parametrize("is_paced", [False, True])
def test_polling_consumer_reads_new_messages(spark, tmp_path, is_paced):
    session = spark.newSession()
    topic = FolderTopic(f"{tmp_path}/topic", poll_interval="0 seconds")
    store = ParquetStore(session, f"{tmp_path}/store")
    bodies_df = make_df(session, {"body": "binary"}, [(b"{}",)])
    topic.publish(bodies_df)
    source = (
        CountLimitedTopic(topic.path, 1, poll_interval="0 seconds")
        if is_paced
        else topic
    )
    store.create()

    def wait_for_summaries(min_count):
        deadline = time.monotonic() + 300
        while (
            store.summaries().count() < min_count
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(consumers.consume, source, store)
        try:
            wait_for_summaries(1)
            topic.publish(bodies_df)
            wait_for_summaries(2)
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
            for query in session.streams.active:
                query.stop()
        future.result()
    assert sorted_rows(store.transactions().select("id")) == [(1,), (2,)]


def make_messages_at_offsets(offsets):
    return make_arrow_table(
        "topic_messages", [(offset, 0, timestamp_at(), b"{}") for offset in offsets]
    )


def test_late_file_with_old_mtime_is_consumed_exactly_once(spark, tmp_path):
    source = IncrementalTopic(tmp_path / "topic")
    store = ParquetStore(spark, f"{tmp_path}/store")
    for offsets, age_days in [([1], 0), ([2], 30), ([], 0)]:
        source.add(make_messages_at_offsets(offsets), age_days)
        consumers.consume(source.topic, store)
    assert sorted_rows(store.traced_transactions().select("msg_offset")) == [(1,), (2,)]


def test_rate_limited_consumer_splits_large_files_and_reads_late_files(spark, tmp_path):
    source = IncrementalTopic(tmp_path / "a topic")
    store = ParquetStore(spark, f"{tmp_path}/store")
    for offsets, age_days, limit in [
        ([5, 1, 4, 2, 3], 0, 2),
        ([9, 8, 7, 6], 30, 3),
        ([], 0, 3),
    ]:
        source.add(make_messages_at_offsets(offsets), age_days)
        consumers.consume(CountLimitedTopic(str(source.folder), limit), store)
    stored_df = store.traced_transactions().select("msg_offset", "batch_id")
    assert sorted_rows(stored_df) == list(
        enumerate([0, 0, 1, 1, 2, 3, 3, 3, 4], start=1)
    )
    with pytest.raises(ValueError, match="began paced"):
        consumers.consume(source.topic, store)


def test_late_row_reads_only_nearby_history_partitions(spark, tmp_path):
    schema = {"sent": "bigint"}
    history = HistoryTable(spark, str(tmp_path), schema, period_micros=10)
    history.append(
        make_df(spark, schema, [(hour,) for hour in range(100)]), 0, margin_micros=2
    )
    nearby_df = history.append(
        make_df(spark, schema, [(31,), (105,)]), 1, margin_micros=2
    )
    assert {Path(uri).parts[-3] for uri in nearby_df.inputFiles()} == {
        "period=2",
        "period=3",
        "period=10",
    }
    assert sorted_rows(nearby_df) == sorted(
        [*((hour, 0) for hour in range(20, 40)), (31, 1), (105, 1)]
    )


def test_streaming_scores_meet_auc_threshold(spark, large_sample_dir):
    scores = stream_model_scores(spark, large_sample_dir).toPandas()
    assert scores["fraud_score"].between(0, 1).all()
    assert pairwise_auc(scores, "fraud_score") >= 0.9


def card_messages(payments, first_offset=0):
    bodies = (
        json.dumps({"data_source": "kaggle_fraud", **payment}).encode()
        for payment in payments
    )
    return make_arrow_table(
        "topic_messages",
        [
            (offset, 0, timestamp_at(), body)
            for offset, body in enumerate(bodies, first_offset)
        ],
    )


def test_streaming_scores_are_written_to_transactions_and_summaries(spark, tmp_path):
    FraudModel(0.0, {"v1": 1.0}).save(spark, f"{tmp_path}/model.json")
    source = IncrementalTopic(tmp_path / "topic")
    store = ParquetStore(spark, f"{tmp_path}/store")
    source.add(
        card_messages([{"V1": 2, "Class": 0}, {}, {"V1": 2, "data_source": "bank_sim"}])
    )

    scores_df = scoring.consume_with_scores(
        source.topic, store, f"{tmp_path}/model.json"
    )
    assert sorted_rows(scores_df) == [(0, 0, 0, pytest.approx(0.75)), (0, 1, None, 0.5)]
    assert sorted_rows(store.transactions().select("fraud_score")) == [
        (0.5,),
        (pytest.approx(0.75),),
        (None,),
    ]
    summaries = sorted_rows(store.summaries().select("data_source", "avg_fraud_score"))
    assert summaries == [("bank_sim", None), ("kaggle_fraud", pytest.approx(0.625))]


def test_challenger_is_promoted_only_when_significantly_better(spark, tmp_path):
    rng = Random(6)

    def make_payments(predictive_feature, count=400):
        labels = (int(rng.random() < 0.2) for _ in range(count))
        return [
            {
                "Class": label,
                **{
                    name: rng.gauss(4 * label * (name == predictive_feature), 1)
                    for name in ("V1", "V2")
                },
            }
            for label in labels
        ]

    def refresh(batch):
        source.add(card_messages(batch))
        decisions_df = scoring.refresh_model(
            history_df, source.topic, f"{tmp_path}/job"
        )
        return decisions_df.orderBy("batch_id").collect(), FraudModel.load(
            spark, f"{tmp_path}/job/current.json"
        )

    history_rows = [
        {"is_fraud": payment["Class"], "v1": payment["V1"], "v2": payment["V2"]}
        for payment in make_payments("V1")
    ]
    history_df = make_df(spark, "card_feed", history_rows)
    source = IncrementalTopic(tmp_path / "topic")
    decisions, initial_model = refresh(make_payments("V2"))
    assert decisions == []

    # The challenger was trained on the new pattern, but only two fraud cases in this batch match it.
    frauds = [{"Class": 1, "V2": 4}] * 2 + [{"Class": 1, "V1": 4}] * 10
    (rejection,), current_model = refresh(
        frauds + [{"Class": 0, "V1": -2, "V2": -2}] * 40
    )
    assert rejection["challenger_log_loss"] < rejection["current_log_loss"]
    assert not rejection["is_promoted"] and current_model == initial_model

    (_, promotion), promoted_model = refresh(make_payments("V2"))
    assert (
        promotion["is_promoted"]
        and promotion["test_rows"] == 400
        and promoted_model.weights["v2"] > 1
    )
    assert refresh([{"V2": 1}]) == ([rejection, promotion], promoted_model)


def test_model_refresh_adapts_to_concept_drift(spark, large_sample_dir):
    decisions = card_topic_model_refresh(spark, large_sample_dir).toPandas()
    gain = decisions["current_log_loss"] - decisions["challenger_log_loss"]
    assert list(decisions["is_promoted"]) == list(
        gain > 2 * decisions["gain_standard_error"]
    )
    assert 0 < decisions["is_promoted"].sum() < len(decisions)
