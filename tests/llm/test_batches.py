"""Test the size limit on Arrow batches that the operators send to Python workers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paysieve.llm.batches import by_text_size, limit_batch_bytes
from paysieve.llm.jaccard_join import near_duplicate_classes
from paysieve.llm.quality import fit_quality_model
from paysieve.llm.queries import production_packing

OPERATORS = {
    "quality": lambda docs: fit_quality_model(
        docs, docs.filter("doc_id < 4")
    ).keep_good(docs, 0.0),
    "jaccard_join": near_duplicate_classes,
    "packing": production_packing,
}


@pytest.mark.parametrize("module", OPERATORS)
def test_large_partition_is_split_into_small_arrow_batches(spark, monkeypatch, module):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch["text"].nbytes > 3 * 2**20:
                raise ValueError(f"a batch holds {batch['text'].nbytes} bytes of text")
            yield from by_text_size([batch])

    monkeypatch.setattr(f"paysieve.llm.{module}.by_text_size", check_batch_sizes)
    ids = spark.newSession().range(300, numPartitions=1).toDF("doc_id")
    docs = ids.withColumns(
        {"text": F.repeat(F.lit(" information"), 1500), "quality": F.col("doc_id") % 2}
    )
    assert OPERATORS[module](docs).select("doc_id").distinct().count() == 300


def test_preserves_configured_batch_limit(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "12345")
    limit_batch_bytes(session)
    assert session.conf.get(config_key) == "12345"
