"""Test reading, loading and publishing CSV files."""

from __future__ import annotations

import csv
import io
import json
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from paysieve.feeds import BANK, CARD
from paysieve.functions.csv_cells import cast_cell, split_cells
from paysieve.jobs import ingest
from paysieve.operators.deliveries import belongs_to_feed, profile_files
from paysieve.operators.standardize import standardize
from paysieve.sources.csv_files import read_csv_records, stage_csv_lines
from paysieve.sources.files import FileSystemClient
from paysieve.sources.loaded_feeds import LOADED_TABLE_SCHEMAS
from paysieve.sources.tables import read_table
from paysieve.sources.topics import FolderTopic
from paysieve.workspace import scratch_tables
from tests.support import make_df, measure_read_and_shuffle_rows, sorted_rows

BANK_HEADER = ",".join(field.name for field in BANK.fields)


def count_data_lines(lines_df):
    return profile_files(lines_df).agg(F.sum("row_count")).first()[0]


def test_split_cells_round_trips_python_csv_writer(spark):
    rng = Random(2)
    records = [
        ["".join(rng.choices('a,"é ', k=rng.randrange(4))) for _ in range(4)]
        for _ in range(500)
    ]
    records.append(['"long", ' * 20_000, "end"])

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(record)
        return buffer.getvalue()

    lines_df = make_df(
        spark, {"text": "string"}, [(to_csv_line(record),) for record in records]
    )
    assert [
        cells for (cells,) in lines_df.select(split_cells(F.col("text"))).collect()
    ] == records


def test_cast_cell_parses_only_valid_numbers(spark):
    valid = {
        " 7 ": (7, 7),
        "+1.": (1, 1),
        "-.5": (-0.5, None),
        "1.2E+1": (12, 12),
        "2147483648": (2**31, None),
    }
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1,000",
        "$5",
        "1.2.3",
        "\t1",
        "1\n",
        "١",
        ".",
    ]
    expected = {**valid, **dict.fromkeys(invalid, (None, None))}
    cells_df = make_df(spark, {"cell": "string"}, [(cell,) for cell in expected])
    parsed_df = cells_df.select(
        "cell", cast_cell(F.col("cell"), "double"), cast_cell(F.col("cell"), "int")
    )
    assert {
        cell: (as_double, as_int) for cell, as_double, as_int in parsed_df.collect()
    } == expected


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "bank/a b+c%.csv": [f"line {n}" if n % 7 else "" for n in range(1, 3000)],
        "card/b.csv": ["x", "y"],
    }
    for (name, lines), line_ending in zip(files.items(), ["\n", "\r\n"]):
        (tmp_path / "csv" / name).parent.mkdir(parents=True)
        (tmp_path / "csv" / name).write_bytes(line_ending.join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert (
        sorted_rows(stage_csv_lines(session, f"{tmp_path}/csv", str(tmp_path)))
        == expected
    )


def test_load_ingests_each_line_exactly_once(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "feed_lines")
    ingest.load_feeds(lines_df.filter(F.col("line_no") < 10), str(tmp_path))
    ingest.load_feeds(lines_df, str(tmp_path))
    assert {
        action for _, action in ingest.load_feeds(lines_df, str(tmp_path)).collect()
    } == {"unchanged"}
    tables = {
        name: read_table(spark, str(tmp_path), name) for name in LOADED_TABLE_SCHEMAS
    }

    line_keys = [
        row
        for table in tables.values()
        for row in sorted_rows(table.select("file_name", "line_no"))
    ]
    assert len(line_keys) == len(set(line_keys)) == count_data_lines(lines_df)
    for feed in (CARD, BANK):
        loaded_df = tables[feed.table]
        assert loaded_df.dtypes[1:-2] == [
            (field.column, field.data_type) for field in feed.fields
        ]
        assert loaded_df.select("record_id").distinct().count() == loaded_df.count() > 0


def test_corrected_file_replaces_its_rows_in_all_tables(spark, tmp_path, monkeypatch):
    def load(**files):
        lines_by_file = {
            name: [
                BANK_HEADER,
                *(f"1,DEBIT,{amount},C1,1,0,C2,0,1,0,0" for amount in amounts),
            ]
            for name, amounts in files.items()
        }
        rows = [
            (f"bank/{name}", *line)
            for name, lines in lines_by_file.items()
            for line in enumerate(lines, start=1)
        ]
        return dict(
            ingest.load_feeds(
                make_df(spark, "feed_lines", rows), str(tmp_path)
            ).collect()
        )

    def snapshot_tables():
        bank_df, quarantine_df = (
            read_table(spark, str(tmp_path), name)
            for name in ("bank_feed", "quarantine")
        )
        return sorted_rows(
            bank_df.select("record_id", "file_name", "amount")
        ), sorted_rows(quarantine_df.select("line_no"))

    assert load(a="1x3y", b="9") == {"bank/a": "new", "bank/b": "new"}
    before = snapshot_tables()
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(FileSystemClient, "publish_text")
        load(a="72z4")
    assert (
        snapshot_tables()
        == before
        == ([(2, "bank/a", 1), (4, "bank/a", 3), (7, "bank/b", 9)], [(3,), (5,)])
    )

    assert load(a="72z4", b="9") == {"bank/a": "replaced", "bank/b": "unchanged"}
    assert snapshot_tables() == (
        [(7, "bank/b", 9), (9, "bank/a", 7), (10, "bank/a", 2), (12, "bank/a", 4)],
        [(4,)],
    )


def test_multiline_records_across_file_splits_match_python_csv_reader(spark, tmp_path):
    rng, path = Random(3), tmp_path / "any [name].csv"
    cells = [
        '""',
        '"\n"',
        '"a""\r\n\n,"',
        '"""\n"""',
        '",\n"",b"',
        'stray " quote',
        "plain",
        "",
    ]
    text = "".join(
        ",".join(rng.choices(cells, k=3)) + rng.choice(["\n", "\r\n"])
        for _ in range(400)
    )
    path.write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    with scratch_tables(session) as materialize:
        records_df = read_csv_records(session, [str(path)], materialize).orderBy(
            "line_no"
        )
        actual = [
            cells
            for (cells,) in records_df.select(split_cells(F.col("line_text"))).collect()
        ]
    assert actual == list(csv.reader(io.StringIO(text, newline="")))


def test_multiline_records_are_materialized_once_without_raw_lines(spark, tmp_path):
    path = tmp_path / "notes.csv"
    materialized_counts = []
    expected = [(4 * index + 1, f'{index},"a\n\nb\nc"') for index in range(1000)]
    path.write_text("".join(f"{text}\n" for _, text in expected))

    with scratch_tables(spark) as materialize:

        def materialize_and_count(df):
            materialized_df = materialize(df)
            materialized_counts.append(materialized_df.count())
            return materialized_df

        assert (
            sorted_rows(
                read_csv_records(spark, [str(path)], materialize_and_count).drop(
                    "file_name"
                )
            )
            == expected
        )
    assert sum(materialized_counts) < 1.1 * len(expected)


def test_records_larger_than_file_split_or_arrow_batch_stay_intact(spark, tmp_path):
    # Synthetic data with an invalid UTF-8 byte and an unterminated quote.
    files = {
        "a.csv": [
            b"x,y",
            b'1,"' + b"plain\n" * 400 + b'"',
            b'\xff,"\n"',
            b"",
            b'2,"' + b'\n","' * 333 + b"open",
        ],
        "b.csv": [b'"\r\n",y', *[b'3,"\n"'] * 200, b"end"],
    }
    expected = []
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"\r\n".join(records))
        line_numbers = accumulate(
            (record.count(b"\n") + 1 for record in records), initial=1
        )
        texts = (record.decode(errors="replace") for record in records)
        expected += [
            (f"{tmp_path}/{name}"[1:], line_no, text)
            for line_no, text in zip(line_numbers, texts)
        ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.files.maxPartitionNum", "2")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    with scratch_tables(session) as materialize:
        assert (
            sorted_rows(
                read_csv_records(
                    session, [f"{tmp_path}/{name}" for name in files], materialize
                )
            )
            == expected
        )


@pytest.mark.parametrize("batch_lines", [3, 10_000])
def test_records_are_independent_of_split_boundaries(spark, tmp_path, batch_lines):
    # Synthetic data: duplicate and empty records, and cells whose closing quote could be read as an opening quote.
    rng = Random(5)
    cells = [
        "",
        '""',
        "plain",
        'stray " quote',
        '"a\n"',
        '",\n,"',
        '"a\nb"',
        '"' + "long\n" * 60 + '"',
    ]
    files = {
        "ambiguous.csv": ['1,"a\n"'] * 300,
        "blank.csv": [""] * 500,
        "empty.csv": [],
        "long_header.csv": ['"' + "name\n" * 200 + '",y', "1,2"],
        "mixed.csv": [
            ",".join(rng.choices(cells, k=rng.randrange(3))) for _ in range(300)
        ],
        "one_cell.csv": [*["1,2"] * 200, '"' + "long\n" * 60 + '"', *["1,2"] * 200],
        "unquoted.csv": ["1,2", "", "1,2"] * 200,
    }
    expected = []
    for name, records in files.items():
        (tmp_path / name).write_text("".join(f"{record}\n" for record in records))
        line_numbers = accumulate(
            (record.count("\n") + 1 for record in records), initial=1
        )
        expected += [
            (f"{tmp_path}/{name}"[1:], line_no, record)
            for line_no, record in zip(line_numbers, records)
        ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "211")
    session.conf.set("spark.sql.files.maxPartitionNum", "4")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_lines)

    with scratch_tables(session) as materialize:
        assert (
            sorted_rows(
                read_csv_records(
                    session, [f"{tmp_path}/{name}" for name in files], materialize
                )
            )
            == expected
        )


@pytest.mark.parametrize("memo", ["plain", '"a\n\nb"'])
def test_publish_files_scans_input_and_each_materialized_table_once(
    spark, tmp_path, memo
):
    path = tmp_path / "notes.csv"
    topic = FolderTopic(f"{tmp_path}/topic")
    record_count = 250_000
    text = (
        f"{BANK_HEADER},memo\n" + f"1,DEBIT,1,C1,1,0,C2,0,1,0,0,{memo}\n" * record_count
    )
    path.write_text(text)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", len(text) // 2 + 1)

    rows_read, _ = measure_read_and_shuffle_rows(
        session,
        lambda: ingest.publish_files(session, [str(path)], BANK, topic, str(tmp_path)),
    )
    # In addition to the raw line scan, each record is read once for validation and once for publishing.
    assert 2 * record_count <= rows_read - text.count("\n") < 2.4 * record_count
    assert topic.read(session).count() == record_count


def test_lines_between_sparse_quotes_are_not_shuffled(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text(("1,2\n" * 98 + '1,"a\n"\n') * 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20100")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")

    with scratch_tables(session) as materialize:
        _, rows_shuffled = measure_read_and_shuffle_rows(
            session, lambda: read_csv_records(session, [str(path)], materialize)
        )
    assert rows_shuffled < 10


def test_publish_files_publishes_all_files_or_none(spark, tmp_path):
    valid_line = "NA,1,DEBIT,2.5,C1,1,0,C2,0,1,0,0,x, é "
    malformed_line = "too,short"
    header = f"\N{BYTE ORDER MARK}note,{BANK_HEADER},data_source,memo"
    files = {
        "good": f"{header}\n{valid_line}\n{malformed_line}",
        "bad": "step\n1",
        "empty": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    topic = FolderTopic(f"{tmp_path}/topic")

    def publish(*names):
        return ingest.publish_files(
            spark, [f"{tmp_path}/{name}" for name in names], BANK, topic, str(tmp_path)
        )

    for invalid_file, error in [
        ("absent", FileNotFoundError),
        ("bad", ValueError),
        ("empty", ValueError),
    ]:
        with pytest.raises(error, match=f"/{invalid_file}$"):
            publish("good", invalid_file)
    assert sorted_rows(publish("good").select("line_no", "reason")) == [
        (3, "cell_count")
    ]
    (message,) = topic.read(spark).collect()
    expected = {
        "note": None,
        "memo": " é ",
        "step": 1,
        "amount": 2.5,
        "data_source": "bank_sim",
    }
    assert json.loads(message["body"]).items() >= expected.items()


def test_published_and_rejected_counts_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "feed_lines")
    topic = FolderTopic(f"{tmp_path}/topic")
    rejects = ingest.publish_feeds(lines_df, topic, str(tmp_path), [BANK])

    rejected_count = read_table(spark, str(tmp_path), ingest.REJECTED_LINES).count()
    missing_columns = dict(rejects[ingest.REJECTED_FILES].drop("reason").collect())
    unknown_feed_df = (
        lines_df.filter(~belongs_to_feed(BANK) & ~belongs_to_feed(CARD))
        .select("file_name", F.lit("unknown_feed"))
        .distinct()
    )
    assert (
        set(rejects[ingest.REJECTED_FILES].select("file_name", "reason").collect())
        >= set(unknown_feed_df.collect())
        != set()
    )
    assert missing_columns["bank/short.csv"] == ["step"]
    assert len(missing_columns["bank/headless.csv"]) == len(BANK.fields)
    assert "bank/header_only.csv" not in missing_columns
    assert topic.read(spark).count() + rejected_count == count_data_lines(
        lines_df.filter(~belongs_to_feed(CARD))
    )


def test_publish_and_load_parse_each_line_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lines_df = read_table(spark, awkward_dir, "feed_lines")
    parse_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_calls(line):
        parse_count.add(1)
        return line

    monkeypatch.setattr(
        "paysieve.operators.deliveries.split_cells",
        lambda line: split_cells(count_calls(line)),
    )
    ingest.publish_feeds(lines_df, FolderTopic(f"{tmp_path}/topic"), str(tmp_path))
    ingest.load_feeds(lines_df, str(tmp_path))
    assert parse_count.value == 2 * count_data_lines(lines_df)


def test_trial_mode_publishes_sample(spark, tmp_path):
    texts = [
        BANK_HEADER,
        *(f"{step},DEBIT,1,C1,1,0,C2,0,1,0,0" for step in range(1500)),
    ]
    lines_df = make_df(
        spark,
        "feed_lines",
        [("bank/a.csv", line_no, text) for line_no, text in enumerate(texts, start=1)],
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    ingest.publish_feeds(lines_df, topic, str(tmp_path), trial=True)
    assert (
        standardize(topic.read(spark)).select("transaction_time").distinct().count()
        == 150
    )


def test_files_missing_standard_columns_are_reported(spark, tmp_path):
    headers = {
        "bank/good.csv": "step,transaction_amount,isFraud",
        "bank/bad.csv": "step,Amount",
        "other.csv": "step",
    }
    lines_df = make_df(
        spark, "feed_lines", [(name, 1, header) for name, header in headers.items()]
    )
    ingest.standardize_files(lines_df, str(tmp_path))
    assert sorted_rows(read_table(spark, str(tmp_path), ingest.REJECTED_FILES)) == [
        ("bank/bad.csv", ["transaction_amount", "is_fraud"]),
        ("other.csv", ["transaction_time", "transaction_amount", "is_fraud"]),
    ]
