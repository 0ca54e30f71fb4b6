"""Tests for date-partitioned reports and the daily run."""

from __future__ import annotations

from datetime import date

import pytest

from paysieve.jobs import reporting
from paysieve.jobs.daily_run import daily_run
from paysieve.operators.comparison import compare_as_text
from paysieve.operators.summaries import amount_boxes, count_by_amount, aggregate_totals
from paysieve.sources.reports import ReportFolder
from paysieve.sources.store import DETAIL_TABLE, ParquetStore
from paysieve.sources.tables import read_table
from paysieve.sources.topics import FolderTopic
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    sorted_rows,
    run_reference_sql,
)

MONDAY = date(2024, 3, 25)
TUESDAY = date(2024, 3, 26)
AMOUNTS = {
    ("kaggle_fraud", 0): [0, 10, 20],
    ("kaggle_fraud", 1): [250],
    ("bank_sim", 0): [30, 1000],
    ("bank_sim", 1): [500, 750],
}


@pytest.fixture
def transactions(spark):
    rows = [
        {
            "data_source": tag,
            "is_fraud": label,
            "transaction_amount": amount,
            "processed_timestamp": timestamp_at(days=2 * label),
        }
        for (tag, label), amounts in AMOUNTS.items()
        for amount in amounts
    ]
    return make_df(spark, "stored_transactions", rows)


@pytest.fixture
def reports(spark, tmp_path):
    return ReportFolder(spark, str(tmp_path))


def test_comparison_matches_known_values(transactions):
    assert sorted_rows(
        compare_as_text(count_by_amount(transactions), aggregate_totals(transactions))
    ) == [
        (1, "Total Transactions", "4", "4", "8"),
        (2, "Fraud Transactions", "1", "2", "3"),
        (3, "Fraud Rate (%)", "25.0000%", "50.0000%", "37.5000%"),
        (4, "Avg Amount ($)", "$70.00", "$570.00", "$320.00"),
        (5, "Median Amount ($)", "$15.00", "$625.00", "$140.00"),
        (6, "Max Amount ($)", "$250.00", "$1000.00", "$1000.00"),
    ]


def test_rerun_overwrites_only_its_date_partition(
    spark, transactions, reports, tmp_path
):
    reporting.write_daily_report(transactions, reports, MONDAY)
    reporting.write_daily_report(transactions, reports, TUESDAY)
    report = reporting.write_daily_report(
        transactions.filter("is_fraud = 0"), reports, TUESDAY
    )

    assert set(report) == {
        "headline",
        "summary",
        "class_counts",
        "amount_boxes",
        "source_shares",
        "mean_amounts",
    }
    assert sorted_rows(report["class_counts"]) == [(0, "Non-Fraud", 5), (1, "Fraud", 0)]
    headlines_df = spark.read.parquet(f"{tmp_path}/headline").select(
        "report_date", "transaction_count", "bank_count"
    )
    assert sorted_rows(headlines_df) == [(20240325, 8, 4), (20240326, 5, 2)]


def test_export_writes_single_file_and_overwrites_on_rerun(
    transactions, reports, tmp_path
):
    reporting.export_totals(transactions, reports, MONDAY)
    reporting.export_totals(
        transactions.filter("transaction_amount = 250"), reports, MONDAY
    )
    (file,) = tmp_path.glob("[!.]*")
    assert file.name == "fraud_summary_20240325.txt"
    assert (
        file.read_text()
        == "is_fraud\tdata_source\tcount\ttotal_amount\n1\tkaggle_fraud\t1\t250.0\n"
    )


def test_export_preserves_edge_case_source_tags(spark, reports):
    control_characters = ["\t", "a\nb", "a\r\nb", "a\rb", "\r", "\0"]
    tags = [
        None,
        "",
        " ",
        '""',
        '"',
        "\\",
        "\\N",
        "NULL",
        "#x",
        " é ",
        'a"b',
        *control_characters,
    ]
    df = make_df(
        spark,
        "stored_transactions",
        [{"data_source": tag, "transaction_amount": 0.1 + 0.2} for tag in tags],
    )
    exported_df = reporting.export_totals(df, reports, MONDAY)
    assert set(sorted_rows(exported_df)) == {(None, tag, 1, 0.1 + 0.2) for tag in tags}


def test_backfill_covers_empty_days_and_is_idempotent(transactions, reports, tmp_path):
    reporting.backfill_summaries(transactions, reports)
    summaries_df = reporting.backfill_summaries(transactions, reports)
    assert sorted_rows(summaries_df.groupBy("report_date").count()) == [
        ("20240325", 2),
        ("20240326", 2),
        ("20240327", 4),
    ]
    assert len(list(tmp_path.glob("summary_to_date/report_date=*"))) == 3


def test_daily_run_can_be_retried_after_failure(spark, awkward_dir, reports, tmp_path):
    class FailingReportFolder(ReportFolder):
        def save(self, run_date, name, df):
            raise OSError("the report folder is unreachable")

    lines_df = read_table(spark, awkward_dir, "feed_lines")
    topic = FolderTopic(f"{tmp_path}/topic")
    store = ParquetStore(spark, f"{tmp_path}/store")
    with pytest.raises(OSError, match="unreachable"):
        daily_run(
            lines_df, topic, store, FailingReportFolder(spark, str(tmp_path)), MONDAY
        )
    summary_df = daily_run(lines_df, topic, store, reports, MONDAY)["summary"]
    assert_same_rows(
        summary_df.drop("position", "fraud_label"),
        run_reference_sql(awkward_dir, "feeds_to_summary"),
    )


def test_unknown_feed_file_raises_and_leaves_store_unchanged(
    spark, transactions, reports, tmp_path
):
    store = ParquetStore(spark, f"{tmp_path}/store")
    store.write(DETAIL_TABLE, transactions)
    with pytest.raises(ValueError, match="payments.csv"):
        lines_df = make_df(spark, "feed_lines", [("payments.csv", 1, "step")])
        daily_run(lines_df, FolderTopic(f"{tmp_path}/topic"), store, reports, MONDAY)
    assert store.transactions().count() == 8


def test_reports_read_their_input_once(spark, sample_dir, reports):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables = [
        read_table(spark, sample_dir, name)
        for name in ("card_feed", "bank_feed", "stored_transactions")
    ]
    card_df, bank_df, stored_df = (
        table.mapInArrow(count_rows, table.schema) for table in tables
    )
    reporting.write_comparison_report(card_df, bank_df, reports, MONDAY)
    reporting.write_daily_report(stored_df, reports, MONDAY)
    amount_boxes(count_by_amount(stored_df)).collect()
    assert rows_read.value == sum(table.count() for table in [*tables, tables[-1]])
