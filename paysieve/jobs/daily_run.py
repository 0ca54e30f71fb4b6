"""End-to-end daily pipeline, from input files to the daily report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.jobs.ingest import publish_feeds
from paysieve.jobs.reporting import write_daily_report
from paysieve.operators.deliveries import per_feed
from paysieve.sources.reports import ReportFolder
from paysieve.sources.store import Store
from paysieve.sources.topics import Topic
from paysieve.streaming.consumers import consume


def daily_run(
    lines: DataFrame, topic: Topic, store: Store, reports: ReportFolder, run_date: date
) -> dict[str, DataFrame]:
    """Reset the store, publish both feeds, drain the topic into the store, and save and return the report.

    Errors propagate to the caller. Retries create no duplicates, because every run starts from an empty store and
    consumes only the messages it published. Rejected lines are written to the store's ``rejects`` folder. If there
    are input files but none belongs to a feed, the run fails before modifying the store or the report.
    """
    if topic.poll_interval:
        raise ValueError(
            "the daily run has to end, so its topic can't have a poll interval"
        )
    if lines.filter(per_feed(lambda feed: F.lit(True))).isEmpty() and (
        unmatched := lines.select("file_name").first()
    ):
        raise ValueError(
            f"no delivered file lies in a feed's folder; one of them is {unmatched['file_name']}"
        )
    store.reset()
    run_topic = topic.for_new_run()
    publish_feeds(lines, run_topic, store.side_folder("rejects"))
    consume(run_topic, store)
    return write_daily_report(store.transactions(), reports, run_date)
