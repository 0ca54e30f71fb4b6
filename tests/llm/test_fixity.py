"""Test WARC output against a reference parser, and the fixity audit on corrupted archives.

The pages are synthetic, and the files are corrupted on purpose.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from paysieve.llm.fixity import (
    MerkleTreeConfig,
    build_merkle_tree,
    compare_roots,
    locate_corruption,
)
from paysieve.llm.warc import build_warc_records, write_archives
from tests.llm.support import with_conflicting_columns
from tests.support import timestamp_at, make_df, sorted_rows

TREE_SHAPE = MerkleTreeConfig(leaf_bytes=1024, fanout=4)
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
PLAIN_PAGES = [
    (page_id, f"https://example.org/{page_id}", f"<p>page {page_id:03d} é</p>")
    for page_id in range(100)
]
EDGE_CASE_PAGES = [
    (100, None, None),
    (None, "https://example.org/a\r\nForged: 1", ""),
    *[
        (
            101,
            "https://example.org/quote",
            "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        )
    ]
    * 2,
    (102, "https://example.org/long", "y" * 300_000),
]


def parse_records(data):
    """Yield each WARC record's offset, length, headers and content block, using Content-Length to find its end."""
    offset = 0
    while offset < len(data):
        block_start = data.index(b"\r\n\r\n", offset) + 4
        version, *fields = data[offset : block_start - 4].decode().split("\r\n")
        headers = dict(field.split(": ", 1) for field in fields)
        end = block_start + int(headers["Content-Length"])
        assert version == "WARC/1.1" and data[end : end + 4] == b"\r\n\r\n"
        yield offset, end + 4 - offset, headers, data[block_start:end]
        offset = end + 4


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, PLAIN_PAGES + EDGE_CASE_PAGES).coalesce(1)
    )
    write_archives(
        build_warc_records(pages, timestamp_at()),
        str(archive_dir),
        records_per_archive=25,
    )
    return {path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc"))}


def build_replica_trees(spark, base_dir, replicas):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50000")

    def build_replica_tree(name):
        (base_dir / name).mkdir()
        for archive, data in replicas[name].items():
            (base_dir / name / archive).write_bytes(data)
        build_merkle_tree(
            session if name == "a" else spark,
            f"{base_dir}/{name}",
            f"{base_dir}/{name}-tree",
            TREE_SHAPE,
        )
        return name, f"{base_dir}/{name}-tree"

    with ThreadPoolExecutor() as pool:
        return dict(pool.map(build_replica_tree, replicas))


def test_pages_round_trip_through_archives(archives):
    records = [record for data in archives.values() for record in parse_records(data)]
    assert [block.decode() for *_, block in records] == [
        html or "" for *_, html in PLAIN_PAGES + EDGE_CASE_PAGES
    ]
    urls = [headers["WARC-Target-URI"] for _, _, headers, _ in records]
    assert urls[99:102] == [
        "https://example.org/99",
        "about:blank",
        "https://example.org/a%0D%0AForged: 1",
    ]
    assert (
        len(
            {
                uuid.UUID(headers["WARC-Record-ID"].strip("<>"))
                for _, _, headers, _ in records
            }
        )
        == len(records) - 1
    )
    for _, _, headers, block in records:
        assert (
            headers["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )


def test_locates_each_corruption_type(spark, archives, tmp_path):
    names = list(archives)
    record_spans = [
        [record[:2] for record in parse_records(data)] for data in archives.values()
    ]
    (deleted_offset, deleted_length), truncation_offset = (
        record_spans[1][22],
        record_spans[2][23][0] + 50,
    )
    replica_b = archives | {
        names[0]: archives[names[0]].replace(b"page 007", b"page \xff07"),
        names[1]: archives[names[1]][:deleted_offset]
        + archives[names[1]][deleted_offset + deleted_length :],
        "stray.warc": b"junk",
    }
    replica_c = archives | {
        names[0]: archives[names[0]] + b"WARC/1.",
        names[2]: archives[names[2]][:truncation_offset],
        names[3]: b"",
    }
    trees = build_replica_trees(
        spark, tmp_path, {"a": archives, "b": replica_b, "c": replica_c}
    )

    roots = compare_roots(spark, trees, TREE_SHAPE)
    assert sorted_rows(roots.filter("intact").select("archive")) == [(names[4],)]
    findings = locate_corruption(spark, trees, TREE_SHAPE)
    assert sorted_rows(
        findings.select("replica", "archive", "finding", "expected_offset", "offset")
    ) == [
        ("b", names[0], "altered", record_spans[0][7][0], record_spans[0][7][0]),
        ("b", names[1], "missing", deleted_offset, None),
        *(
            ("b", names[1], "moved", offset, offset - deleted_length)
            for offset, _ in record_spans[1][23:]
        ),
        ("b", "stray.warc", "unconfirmed", None, 0),
        ("c", names[0], "altered", record_spans[0][24][0], record_spans[0][24][0]),
        ("c", names[2], "altered", record_spans[2][23][0], record_spans[2][23][0]),
        ("c", names[2], "missing", record_spans[2][24][0], None),
        *(("c", names[3], "missing", offset, None) for offset, _ in record_spans[3]),
    ]
    assert (
        findings.filter("replica = 'b' and finding = 'altered'").first()["url"]
        == "https://example.org/7"
    )


def test_mismatch_between_two_replicas_is_unconfirmed(spark, archives, tmp_path):
    data = next(iter(archives.values()))
    versions = {"a": data, "b": data.replace(b"page 003", b"page 004")}
    trees = build_replica_trees(
        spark,
        tmp_path,
        {
            name: {"x y.warc.gz": gzip.compress(content)}
            for name, content in versions.items()
        },
    )
    offset, length, _, _ = list(parse_records(data))[3]
    findings = locate_corruption(spark, trees, TREE_SHAPE).select(
        "replica", "archive", "finding", "offset", "length"
    )
    assert sorted_rows(findings) == [
        (name, "x y.warc.gz", "unconfirmed", offset, length) for name in versions
    ]


def test_empty_replicas_report_no_corruption(spark, tmp_path):
    write_archives(
        build_warc_records(make_df(spark, PAGES_SCHEMA, []), timestamp_at()),
        f"{tmp_path}/archives",
    )
    build_merkle_tree(spark, f"{tmp_path}/archives", f"{tmp_path}/tree")
    assert locate_corruption(spark, dict.fromkeys("ab", f"{tmp_path}/tree")).isEmpty()
