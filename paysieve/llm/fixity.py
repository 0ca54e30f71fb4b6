"""Fixity (integrity) checks for WARC archive replicas using Merkle trees.

Each replica's tree is built once, where the replica is stored, and is a small fraction of its size. A leaf hashes the
records that start in one offset range, a node hashes its children in order, and each archive has one root. An audit
compares the roots and descends only into the nodes that differ.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysieve.llm.corpus import broadcast_if_small, integer_divide
from paysieve.llm.warc import hash_records
from paysieve.operators.frames import literal_array, union_labelled
from paysieve.workspace import CheckpointFn, checkpoint, scratch_tables

_RECORD_SCHEMA = "archive string, offset bigint, length bigint, url string, digest string, parent bigint"
_NODE_SCHEMA = "archive string, node bigint, digest string, parent bigint"


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Tree layout: leaves span ``leaf_bytes``, nodes have ``fanout`` children, and a root hashes the whole level below.

    Only trees built with the same configuration can be compared.
    """

    leaf_bytes: int = 2**16
    fanout: int = 128
    levels_below_root: int = 2


def build_merkle_tree(
    spark: SparkSession,
    replica_path: str,
    tree_path: str,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> None:
    """Hash the archives in ``replica_path`` into a new directory ``tree_path``: a records table and one per level."""
    with scratch_tables(spark) as materialize:
        records = hash_records(spark, replica_path, materialize).withColumn(
            "parent", integer_divide(F.col("offset"), config.leaf_bytes)
        )
        records.write.parquet(f"{tree_path}/records")
    children = _read_records(spark, tree_path).withColumns(
        {"node": F.col("offset"), "digest": _concat_with_colons("length", "digest")}
    )
    for level in range(config.levels_below_root + 1):
        sorted_entries = F.sort_array(
            F.collect_list(
                F.struct("node", _concat_with_colons("node", "digest").alias("entry"))
            )
        )["entry"]
        nodes = children.groupBy("archive", F.col("parent").alias("node")).agg(
            F.sha2(
                _concat_with_colons(F.lit(level), F.array_join(sorted_entries, " ")),
                256,
            ).alias("digest")
        )
        parent = (
            integer_divide(F.col("node"), config.fanout)
            if level + 1 < config.levels_below_root
            else F.lit(0)
        )
        nodes.withColumn("parent", parent.cast("bigint")).write.parquet(
            f"{tree_path}/level-{level}"
        )
        children = _read_level(spark, tree_path, level)


def compare_roots(
    spark: SparkSession,
    tree_paths: Mapping[str, str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Return each archive's ``roots`` by replica name and whether it is ``intact`` (present and identical in all)."""
    roots = _read_level_across_replicas(
        spark, tree_paths, config.levels_below_root
    ).groupBy("archive")
    digests_by_replica = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("replica", "digest")))
    )
    return roots.agg(
        digests_by_replica.alias("roots"),
        _all_replicas_match(tree_paths).alias("intact"),
    )


def locate_corruption(
    spark: SparkSession,
    tree_paths: Mapping[str, str],
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Return the records where a ``replica`` differs from the majority, given tree paths keyed by replica name.

    The ``finding`` is ``altered`` if different bytes replace a majority record, ``missing`` if that record is absent,
    ``moved`` if it is intact at another offset, and ``unconfirmed`` if neither the record nor a conflicting version
    has a majority. With two replicas, every difference is unconfirmed. ``offset``, ``length`` and ``digest`` describe
    the replica's record, and the ``expected_`` columns describe the majority's. An absent or empty archive is missing
    all of its records. Identical replicas, including empty ones, produce no rows.
    """
    with scratch_tables(spark) as materialize:
        suspect_nodes = None
        for level in reversed(range(config.levels_below_root + 1)):
            nodes = _filter_suspect_children(
                _read_level_across_replicas(spark, tree_paths, level), suspect_nodes
            ).groupBy("archive", "node")
            suspect_nodes = materialize(
                nodes.agg(_all_replicas_match(tree_paths).alias("agree"))
                .filter(~F.col("agree"))
                .drop("agree")
            )
        records = union_labelled(
            "replica",
            {
                name: _read_records(spark, tree_path)
                for name, tree_path in tree_paths.items()
            },
        )
        return checkpoint(
            _classify_mismatches(
                _filter_suspect_children(records, suspect_nodes),
                list(tree_paths),
                materialize,
            )
        )


def _classify_mismatches(
    records: DataFrame, replicas: list[str], materialize: CheckpointFn
) -> DataFrame:
    versions = materialize(
        records.groupBy("archive", "offset", "length", "digest").agg(
            F.min("url").alias("url"), F.collect_set("replica").alias("holders")
        )
    )
    has_majority = F.size("holders") * 2 > len(replicas)
    content_keys = ["replica", "archive", "length", "digest"]
    occurrence = (
        F.row_number()
        .over(Window.partitionBy(*content_keys).orderBy("offset"))
        .alias("turn")
    )
    record = F.struct("offset", "length", "digest", "url")

    def explode_replicas(
        df: DataFrame, replica_names: Column, record_alias: str
    ) -> DataFrame:
        return df.withColumn("replica", F.explode(replica_names)).select(
            *content_keys, occurrence, record.alias(record_alias)
        )

    missing_records = explode_replicas(
        versions.filter(has_majority),
        F.array_except(literal_array(replicas), "holders"),
        "expected",
    )
    unexpected_records = explode_replicas(
        versions.filter(~has_majority), F.col("holders"), "found"
    )
    joined_by_content = unexpected_records.join(
        missing_records, [*content_keys, "turn"], "full"
    )

    found = F.col("found")
    expected = F.col("expected")
    is_moved = (found.isNotNull() & expected.isNotNull()).alias("is_moved")
    grouped_by_offset = joined_by_content.groupBy(
        "replica", "archive", is_moved, F.coalesce(found["offset"], expected["offset"])
    )
    finding = (
        F.when(F.col("is_moved"), "moved")
        .when(found.isNull(), "missing")
        .when(expected.isNull(), "unconfirmed")
        .otherwise("altered")
    )
    return grouped_by_offset.agg(
        F.max(found).alias("found"), F.max(expected).alias("expected")
    ).select(
        "replica",
        "archive",
        finding.alias("finding"),
        F.coalesce(expected["url"], found["url"]).alias("url"),
        *(found[name].alias(name) for name in ("offset", "length", "digest")),
        *(
            expected[name].alias(f"expected_{name}")
            for name in ("offset", "length", "digest")
        ),
    )


def _filter_suspect_children(
    children: DataFrame, suspect_nodes: DataFrame | None
) -> DataFrame:
    """Filter to the children of ``suspect_nodes``. At the root level, where it is ``None``, return all rows."""
    if suspect_nodes is None:
        return children
    return children.join(
        broadcast_if_small(suspect_nodes.toDF("archive", "parent")),
        ["archive", "parent"],
        "semi",
    )


def _all_replicas_match(tree_paths: Mapping[str, str]) -> Column:
    return (F.count("*") == len(tree_paths)) & (F.min("digest") == F.max("digest"))


def _concat_with_colons(*values: Column | str) -> Column:
    return F.concat_ws(":", *values)


def _read_records(spark: SparkSession, tree_path: str) -> DataFrame:
    return spark.read.schema(_RECORD_SCHEMA).parquet(f"{tree_path}/records")


def _read_level(spark: SparkSession, tree_path: str, level: int) -> DataFrame:
    return spark.read.schema(_NODE_SCHEMA).parquet(f"{tree_path}/level-{level}")


def _read_level_across_replicas(
    spark: SparkSession, tree_paths: Mapping[str, str], level: int
) -> DataFrame:
    return union_labelled(
        "replica",
        {
            name: _read_level(spark, tree_path, level)
            for name, tree_path in tree_paths.items()
        },
    )
