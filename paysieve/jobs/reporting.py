"""Dated report jobs. Each job saves its tables and returns the saved DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators import comparison, summaries, trends
from paysieve.operators.frames import explode_variants, union_all
from paysieve.operators.standardize import union_feeds
from paysieve.schemas import LABEL_AND_SOURCE
from paysieve.sources.reports import ReportFolder, format_run_date
from paysieve.workspace import checkpoint


def write_daily_report(
    transactions: DataFrame, reports: ReportFolder, run_date: date
) -> dict[str, DataFrame]:
    """Save the headline metrics, summary table and four chart series computed from the detail table."""
    counts = summaries.count_by_amount(transactions)
    totals = checkpoint(summaries.aggregate_totals_from_counts(counts))
    builders = {
        "headline": lambda: summaries.compute_headline_metrics(totals),
        "summary": lambda: summaries.fraud_summary(totals),
    }
    return reports.save_all(
        run_date, {**builders, **_get_chart_builders(counts, totals)}
    )


def build_report_metrics(report: Mapping[str, DataFrame], run_date: date) -> DataFrame:
    """Unpivot the key metrics from ``write_daily_report`` into a long-format table for dashboards."""
    medians = (
        report["amount_boxes"]
        .filter(F.col("dataset") == summaries.COMBINED)
        .select("is_fraud", "median")
    )
    class_stats = report["class_counts"].join(medians, "is_fraud", "left")

    def unpivot_section(name: str, df: DataFrame, **metrics: str) -> DataFrame:
        variants = (
            {"metric": F.lit(key), "figure": F.col(column).cast("double")}
            for key, column in metrics.items()
        )
        keys = (key for key in LABEL_AND_SOURCE if key in df.columns)
        return df.select(
            F.lit(name).alias("section"), *keys, explode_variants(*variants)
        )

    count = {"count": "transaction_count"}
    headline = {
        "card": "card_count",
        "bank": "bank_count",
        "frauds": "fraud_count",
        "fraud_rate": "fraud_rate",
    }
    amounts = {metric: f"{metric}_amount" for metric in ("total", "avg", "min", "max")}
    sections = [
        unpivot_section("headline", report["headline"], **count, **headline),
        unpivot_section("summary", report["summary"], **count, **amounts),
        unpivot_section("classes", class_stats, **count, median="median"),
        unpivot_section("sources", report["source_shares"], **count, pct="pct"),
    ]
    report_date = F.lit(format_run_date(run_date)).alias("report_date")
    return union_all(sections).select(
        report_date, "section", *LABEL_AND_SOURCE, "metric", "figure"
    )


def export_totals(
    transactions: DataFrame, reports: ReportFolder, run_date: date
) -> DataFrame:
    """Write the count and total per label and source to ``fraud_summary_<YYYYMMDD>.txt``."""
    totals = summaries.select_fraud_totals(summaries.aggregate_totals(transactions))
    return reports.export(run_date, "fraud_summary", totals)


def write_overview_report(
    transactions: DataFrame, reports: ReportFolder, run_date: date
) -> DataFrame:
    """Save an overview of the stored transactions, overall and per feed."""
    return reports.save(
        run_date, "overview", summaries.build_source_overview(transactions)
    )


def write_comparison_report(
    card: DataFrame, bank: DataFrame, reports: ReportFolder, run_date: date
) -> dict[str, DataFrame]:
    """Save comparison metrics and chart series for the two full feeds, bypassing the topic and the store."""
    counts = summaries.count_by_amount(union_feeds(card, bank))
    totals = checkpoint(summaries.aggregate_totals_from_counts(counts))
    builders = {
        "comparison": lambda: comparison.compare_as_text(counts, totals),
        **_get_chart_builders(counts, totals),
    }
    return reports.save_all(
        run_date, {f"feed_{name}": build for name, build in builders.items()}
    )


def backfill_summaries(transactions: DataFrame, reports: ReportFolder) -> DataFrame:
    """Save the cumulative summary table as of the end of each historical date."""
    return reports.save_dates(
        "summary_to_date", trends.compute_cumulative_summaries(transactions)
    )


def _get_chart_builders(
    counts: DataFrame, totals: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "class_counts": lambda: summaries.class_counts(totals),
        "amount_boxes": lambda: summaries.amount_boxes(counts),
        "source_shares": lambda: summaries.source_shares(totals),
        "mean_amounts": lambda: summaries.mean_amounts(totals),
    }
