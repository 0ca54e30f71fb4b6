"""End-to-end CLI tests, from CSV files on disk to reports."""

from __future__ import annotations

import pytest

from paysieve.cli import main
from paysieve.feeds import BANK
from paysieve.jobs.release import RELEASED_TABLE
from paysieve.sources import source_layout
from paysieve.sources.batch_tables import KeyedTable
from paysieve.sources.store import ParquetStore
from paysieve.sources.tables import read_table
from tests.support import assert_same_rows, read_pandas, sorted_rows, run_reference_sql


@pytest.fixture(scope="module")
def csv_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("csv")
    for name, lines in (
        read_pandas(sample_dir, "feed_lines")
        .sort_values("line_no")
        .groupby("file_name")
    ):
        (output_dir / name).parent.mkdir(exist_ok=True)
        (output_dir / name).write_text(
            "\n".join(lines["line_text"]) + "\n", encoding="utf-8"
        )
    return output_dir


def run(command):
    main(command.split())


def test_individual_commands_produce_summary(spark, sample_dir, csv_dir, tmp_path):
    topic_arg = f"--topic {tmp_path}/topic"
    store_arg = f"--store {tmp_path}/store"
    run(f"reset {store_arg}")
    for feed in ("card", "bank"):
        run(
            f"publish --input {csv_dir} {topic_arg} --output {tmp_path}/{feed} --feed {feed}"
        )
        run(f"consume {topic_arg} {store_arg}")
    run(f"report {store_arg} --reports {tmp_path}/reports --date 2024-03-25")

    summary = spark.read.parquet(
        f"{tmp_path}/reports/summary/report_date=20240325"
    ).drop("position", "fraud_label")
    assert_same_rows(summary, run_reference_sql(sample_dir, "feeds_to_summary"))
    assert (tmp_path / "reports" / "fraud_summary_20240325.txt").exists()

    run(f"rewrite enrich {store_arg} --output {tmp_path}/enriched")
    assert (
        ParquetStore(spark, f"{tmp_path}/enriched")
        .transactions()
        .where("processed_hour is null")
        .isEmpty()
    )


def test_staged_and_loaded_tables_can_be_queried(spark, sample_dir, csv_dir, tmp_path):
    run(f"stage --input {csv_dir} --output {tmp_path}")
    staged_rows, source_rows = (
        sorted_rows(read_table(spark, data_dir, "feed_lines"))
        for data_dir in (str(tmp_path), sample_dir)
    )
    assert staged_rows == [
        (name, line_no, text.removeprefix("\N{BYTE ORDER MARK}"))
        for name, line_no, text in source_rows
    ]

    run(f"load --input {tmp_path}/feed_lines.parquet --output {tmp_path}")
    run(f"query feed_fraud_rate --tables {tmp_path} --output {tmp_path}")
    counts = dict(
        read_table(spark, str(tmp_path), "feed_fraud_rate")
        .select("data_source", "row_count")
        .collect()
    )
    publish_queries = {
        "kaggle_fraud": "publish_card_feed",
        "bank_sim": "publish_bank_feed",
    }
    assert counts == {
        tag: run_reference_sql(sample_dir, query).num_rows
        for tag, query in publish_queries.items()
    }


def test_single_file_is_published_consumed_in_batches_and_compacted(
    spark, tmp_path, capsys
):
    records = (f"{step},DEBIT,1,C1,1,0,C2,0,1,0,0" for step in range(3))
    (tmp_path / "x.csv").write_text(
        "\n".join([",".join(field.name for field in BANK.fields), *records])
    )
    run(
        f"publish --input {tmp_path}/x.csv --feed bank --topic {tmp_path}/topic --output {tmp_path}/rejects"
    )
    run(f"consume --topic {tmp_path}/topic --store {tmp_path}/store --batch-limit 2")
    capsys.readouterr()
    run(f"compact --store {tmp_path}/store")

    stored_df = ParquetStore(spark, f"{tmp_path}/store").traced_transactions()
    assert sorted_rows(stored_df.select("batch_id", "transaction_time")) == [
        (0, 0),
        (0, 1),
        (1, 2),
    ]
    assert (len(stored_df.inputFiles()), len(capsys.readouterr().out.splitlines())) == (
        1,
        2,
    )


def test_report_fails_on_missing_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(f"report --store {tmp_path}/nothing --reports {tmp_path}")


def test_feeds_can_be_appended_scored_and_split(spark, awkward_dir, tmp_path):
    run(f"append --tables {awkward_dir} --store {tmp_path}/store")
    run(
        f"rewrite score --rule id/10 --store {tmp_path}/store --output {tmp_path}/scored"
    )
    run(f"split --store {tmp_path}/scored --output {tmp_path}")
    card_df = source_layout.read_source(spark, str(tmp_path), "kaggle_fraud").select(
        "id", "fraud_score"
    )
    assert sorted_rows(card_df) == [(row_id, row_id / 10) for row_id in range(1, 301)]


def test_release_requires_token_key_and_does_not_leak_key_or_account_names(
    spark, sample_dir, tmp_path, monkeypatch
):
    command = f"release --tables {sample_dir} --output {tmp_path}"
    monkeypatch.delenv("PAYSIEVE_TOKEN_KEY", raising=False)
    with pytest.raises(SystemExit):
        run(command)

    # Dummy key for testing only.
    monkeypatch.setenv("PAYSIEVE_TOKEN_KEY", "not-a-real-key")
    run(command)
    bank_df = read_pandas(sample_dir, "bank_feed")
    sensitive_values = {
        "not-a-real-key",
        *bank_df["name_orig"],
        *bank_df["name_dest"],
    } - {"", None}
    assert sensitive_values.isdisjoint(
        read_pandas(str(tmp_path), RELEASED_TABLE).to_numpy().ravel()
    )


def test_watch_writes_table_to_output_dir(spark, sample_dir, tmp_path):
    run(
        f"watch balances --topic {sample_dir}/topic_messages.parquet --output {tmp_path}"
    )
    balances = KeyedTable.open(spark, f"{tmp_path}/table").read()
    assert_same_rows(balances, run_reference_sql(sample_dir, "stream_account_balances"))
