"""Tests for topics. Kafka options and record schemas are checked without a broker."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysieve.cli import open_topic
from paysieve.schemas import MESSAGE_KEY, MESSAGES_SCHEMA
from paysieve.sources.topics import FolderTopic
from tests.support import timestamp_at, make_df, sorted_rows

# Dummy broker addresses for testing.
KAFKA_LOCATION = "kafka://one.example:9092,two.example:9092/payments"


def make_bodies_df(spark, *bodies):
    return make_df(spark, {"body": "binary"}, [(body,) for body in bodies])


def test_folder_topic_assigns_unique_message_keys(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    run_topic = topic.for_new_run()
    topic.publish(make_bodies_df(spark, b"a", b"a", b"b"))
    run_topic.publish(make_bodies_df(spark, b"c"))
    assert topic.read(spark).select(*MESSAGE_KEY).distinct().count() == 4
    assert sorted_rows(run_topic.read(spark).select("body")) == [(b"c",)]


def test_kafka_options(spark):
    topic = open_topic(KAFKA_LOCATION, batch_limit=500)
    servers = {"kafka.bootstrap.servers": "one.example:9092,two.example:9092"}
    assert (
        topic.writer_options().items()
        >= {**servers, "topic": "payments", "kafka.acks": "all"}.items()
    )
    expected = {
        **servers,
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.reader_options(spark).items() >= expected.items()


def test_kafka_run_reads_only_its_own_records(spark):
    topic = open_topic(KAFKA_LOCATION)
    run_topic = topic.for_new_run()
    other_run_topic = topic.for_new_run()
    tagged_df = run_topic.to_records(make_bodies_df(spark, b"own")).union(
        other_run_topic.to_records(make_bodies_df(spark, b"other"))
    )
    records_df = tagged_df.unionByName(
        topic.to_records(make_bodies_df(spark, b"plain")), allowMissingColumns=True
    ).withColumns(
        {
            "offset": F.lit(7).cast("bigint"),
            "partition": F.lit(2),
            "timestamp": F.lit(timestamp_at()),
        }
    )
    assert topic.from_records(records_df).dtypes == list(MESSAGES_SCHEMA.items())
    assert topic.from_records(records_df).count() == 3
    assert sorted_rows(run_topic.from_records(records_df)) == [
        (7, 2, timestamp_at(), b"own")
    ]
