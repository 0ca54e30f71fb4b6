"""Small synthetic input tables with many ties, boundary values, hot keys and malformed values."""

from __future__ import annotations

import json
import math
from random import Random

from paysieve.feeds import BANK, CARD, CARD_FEATURES, Feed
from tests.support import timestamp_at

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_TAGS = [
    None,
    "",
    " ",
    "bank_sim ",
    "BANK_SIM",
    "Combined",
    "é/ü=%",
    "😀",
    "ｚ",
    'a\t"b"\nc\\',
    "NULL",
    "x" * 400,
]
TAGS = [CARD.tag] * 10 + [BANK.tag] * 18 + EDGE_CASE_TAGS
LABELS = [0] * 12 + [1] * 3 + [2, -1, None]
NAMES = (
    ["C0"] * 12
    + [f"C{n}" for n in range(1, 16)]
    + ["M1", "M2", "m1", "c1", "C1 ", "", None, "😀", "ｚ"]
)
CASH_OUT_BOUNDARY_AMOUNTS = [89.99, 90.0, 93.5, 97.0, 100.0, 100.0, 100.01, 111.11]
AMOUNTS = [
    0.0,
    -0.0,
    -3.0,
    0.001,
    0.99,
    9.0,
    10.0,
    *CASH_OUT_BOUNDARY_AMOUNTS,
    999.99,
    1000.0,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = Random(seed)
    transactions = _generate_transactions(rng)
    return {
        "bank_feed": _generate_bank_feed(rng),
        "card_feed": _generate_card_feed(rng),
        "feed_lines": _generate_feed_lines(rng),
        "topic_messages": _generate_messages(rng),
        "stored_transactions": transactions,
        "stored_summaries": _generate_summaries(rng, transactions),
    }


def _amount(rng: Random) -> float | None:
    return rng.choice(
        [
            *AMOUNTS,
            *NON_FINITE_VALUES,
            *(round(rng.uniform(85, 115), 2) for _ in range(10)),
        ]
    )


def _ids(rng: Random, count: int) -> list[int]:
    return rng.sample(range(-count, 4 * count), count - 1) + [2**40]


def _generate_bank_feed(rng: Random) -> list[dict]:
    balance_columns = [
        "old_balance_orig",
        "new_balance_orig",
        "old_balance_dest",
        "new_balance_dest",
    ]
    pay_types = (
        ["TRANSFER"] * 8
        + ["CASH_OUT"] * 6
        + ["CASH_IN", "PAYMENT", "DEBIT", "transfer", "", None]
    )
    rows = [
        {
            "step": rng.choice(
                [
                    None,
                    -30,
                    0,
                    1,
                    1,
                    1,
                    24,
                    25,
                    26,
                    49,
                    73,
                    74,
                    *rng.sample(range(744), 6),
                ]
            ),
            "pay_type": rng.choice(pay_types),
            "amount": _amount(rng),
            "name_orig": rng.choice(NAMES),
            "name_dest": rng.choice(NAMES),
            **{
                name: rng.choice([0.0, 100.0, 100.004, 200.0] * 4 + NON_FINITE_VALUES)
                for name in balance_columns
            },
            "is_fraud": rng.choice(LABELS + [0] * 30),
            "is_flagged": rng.choice(LABELS),
        }
        for _ in range(800)
    ]
    rows += rng.choices(rows, k=100)
    return [
        {"record_id": record_id, **row}
        for record_id, row in zip(_ids(rng, len(rows)), rows)
    ]


def _generate_card_feed(rng: Random) -> list[dict]:
    def generate_row(record_id: int) -> dict:
        label = rng.choice(LABELS)
        features = {
            name: (
                round(rng.gauss(label == 1, 1), 1)
                if rng.random() < 0.9
                else rng.choice(NON_FINITE_VALUES)
            )
            for name in CARD_FEATURES
        }
        has_v4 = rng.random() < 0.5
        feature_overrides = {
            "v2": 0.1,
            "v3": None,
            "v4": rng.random() if has_v4 else None,
            "v5": 0.3 if has_v4 else 7.0,
        }
        elapsed = rng.choice(
            [
                -1.0,
                0.0,
                86_399.5,
                86_400.0,
                *NON_FINITE_VALUES,
                *rng.sample(range(172_800), 20),
            ]
        )
        payment = {
            "record_id": record_id,
            "elapsed_s": elapsed,
            "amount": _amount(rng),
            "is_fraud": label,
        }
        return payment | features | feature_overrides

    return [generate_row(record_id) for record_id in _ids(rng, 300)]


def _generate_feed_lines(rng: Random) -> list[tuple]:
    valid_values = [
        "",
        "NA",
        "NaN",
        "null",
        '""',
        '"NA"',
        " 7 ",
        "+3",
        "1.",
        "1.0",
        "2e1",
        '"4"',
        "-0",
        "007",
        "2147483647",
    ]
    edge_case_values = [
        ".5",
        "1e-2",
        str(2**31),
        str(2**63),
        "1e999",
        "inf",
        "nan",
        "1d",
        "0x1",
        " ",
        "\t1",
        '"1,5"',
    ]
    text_values = [
        "C1",
        " C2 ",
        "ü",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        "NA",
        "",
        "na",
        "12",
    ]

    def generate_value(name: str) -> str:
        if name in ("type", "nameOrig", "nameDest", "memo"):
            return rng.choice(text_values)
        return rng.choice(
            rng.choices(
                [["0", "1", "12"], valid_values, edge_case_values], [80, 18, 2]
            )[0]
        )

    def generate_lines(names: list[str], count: int) -> list[str]:
        lines = [",".join(map(generate_value, names)) for _ in range(count)]
        edge_case_lines = [
            "",
            "   ",
            "\t",
            ",".join(names),
            lines[0] + ",9",
            "1,2",
            "," * (len(names) - 1),
            lines[0],
        ]
        return rng.sample(lines + edge_case_lines, count + len(edge_case_lines))

    def generate_files(feed: Feed) -> dict[str, list[str]]:
        names = [field.name for field in feed.fields]
        standard_names = {
            field.name: column for column, field in feed.standard_fields.items()
        }
        quoted_header = ",".join(f'"{name}"' for name in names)
        layouts = {
            "shuffled": rng.sample(names, len(names)),
            "memo": ["memo", *names],
            "twice": [*names, names[0], ""],
            "standard": [standard_names.get(name, name) for name in names],
            "both": [*standard_names.values(), *names],
            "short": names[1:],
            "cased": [name.swapcase() for name in names],
        }
        return {
            **{
                f"{feed.name}/{layout}.csv": [
                    ",".join(header),
                    *generate_lines(header, 12),
                ]
                for layout, header in layouts.items()
            },
            f"{feed.name}/large.csv": [
                "\N{BYTE ORDER MARK}" + quoted_header,
                *generate_lines(names, 120),
            ],
            f"{feed.name}/header_only.csv": [",".join(names)],
            f"{feed.name}/blank_header.csv": ["", *generate_lines(names, 2)],
            f"{feed.name.upper()}/elsewhere.csv": [
                ",".join(names),
                *generate_lines(names, 2),
            ],
        }

    files = {
        **generate_files(CARD),
        **generate_files(BANK),
        "counts.csv": ["a,b,c", "1,2,x", "-4,,5"],
    }
    lines = [
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [*lines, ("bank/headless.csv", 7, "1,2"), ("card/only_blank.csv", 2, " ")]


def _generate_messages(rng: Random) -> list[dict]:
    mistyped_values = [
        None,
        math.nan,
        -math.inf,
        "12.5",
        "",
        True,
        [1],
        {"Amount": 5},
        1.5,
        2**31,
        1.0,
    ]
    malformed_bodies = [
        None,
        b"",
        b"null",
        b"[1]",
        b'[{"Amount": 1}]',
        b'{"Amount": 1',
        b'{"Amount": 1} x',
        b'{"a": "\xff"}',
    ]

    def generate_body() -> bytes | None:
        features = {"V1": rng.random(), "V28": -1}
        card = {
            "Time": 5.0,
            **features,
            "Amount": _amount(rng),
            "Class": rng.choice(LABELS),
        }
        bank = {
            "step": rng.choice([1, 2, 24]),
            "type": rng.choice(["TRANSFER", "CASH_OUT", "PAYMENT"]),
            rng.choice(["amount", "bank_amount"]): rng.choice(
                [100.0, 100.0, 90.0, _amount(rng)]
            ),
            "nameOrig": rng.choice(NAMES),
            "newbalanceOrig": _amount(rng),
            "nameDest": rng.choice(NAMES),
            "newbalanceDest": _amount(rng),
            "isFraud": rng.choice(LABELS),
            "isFlaggedFraud": rng.choice(LABELS),
        }
        payment = rng.choice([card, bank, bank, bank, card | bank, {}])
        fields = {**payment, "data_source": rng.choice([*TAGS, 7, False])}
        members = list(fields.items())
        if rng.random() < 0.3:
            insert_index = rng.randint(0, len(members))
            members.insert(
                insert_index,
                (rng.choice([*fields, "AMOUNT"]), rng.choice(mistyped_values)),
            )
        text = (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {json.dumps(value)}" for key, value in members
            )
            + "}"
        )
        return (
            rng.choice(malformed_bodies)
            if rng.random() < 0.05
            else (text + rng.choice(["", "", "\n"])).encode()
        )

    def generate_timestamp() -> object:
        minutes = rng.choice(
            [
                0,
                10,
                15,
                20,
                60,
                70,
                120,
                360,
                370,
                rng.randrange(600),
                rng.randrange(3000),
            ]
        )
        return timestamp_at(minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1]))

    bodies = [generate_body() for _ in range(450)]
    bodies += rng.choices(bodies, k=50)
    offsets = rng.sample(range(3_000_000_000, 3_000_000_560), len(bodies))
    return [
        {
            "msg_offset": offset,
            "msg_partition": rng.choice([0, 0, 0, 0, 1, 5]),
            "sent_at": generate_timestamp(),
            "body": body,
        }
        for offset, body in zip(offsets, bodies)
    ]


def _generate_transactions(rng: Random) -> list[dict]:
    def generate_payment() -> dict:
        return {
            "transaction_time": rng.choice([1.0, 2.0, 3.0, 4.0, None, math.nan]),
            "transaction_amount": _amount(rng),
            "is_fraud": rng.choice(LABELS + [1] * 8),
            "data_source": rng.choice(TAGS),
        }

    batches = [
        [generate_payment() for _ in range(size)]
        for size in (200, 40, 30, 20, 12, 8, 5, 3, 2, 1)
    ]
    first, second = batches[0][:2]
    batches += [
        rng.sample(batch, len(batch))
        for batch in (batches[1], batches[1], batches[4], batches[9])
    ]
    batches += [batches[2][1:], [first, first, second], [first, second, second]]
    batches += [[{"transaction_time": 1.0}], [{"transaction_amount": 1.0}]]
    day_offsets = [-9, -8, -7, -1, 0, 1, 6, 7, 12]
    timestamps = rng.sample(
        [
            timestamp_at(days=days, seconds=seconds)
            for days in day_offsets
            for seconds in (-1, 0, 3600)
        ],
        len(batches),
    )
    rows = [
        {**row, "processed_timestamp": timestamp}
        for timestamp, batch in zip(timestamps, batches)
        for row in batch
    ]
    rows += batches[5] * 2
    stale_values = {"fraud_score": 0.5, "processed_hour": 99}
    return [
        {"id": row_id, **stale_values, **row}
        for row_id, row in zip(_ids(rng, len(rows)), rows)
    ]


def _generate_summaries(rng: Random, transactions: list[dict]) -> list[dict]:
    rows = [
        {
            **row,
            "total_amount": row.get("transaction_amount"),
            "transaction_count": rng.choice([1] * 8 + [0, None]),
            "batch_id": rng.randrange(2),
        }
        for row in rng.sample(transactions, 300)
    ]
    rows += [
        *rows[:10],
        {
            "is_fraud": 1,
            "data_source": "lost",
            "processed_timestamp": timestamp_at(days=30),
        },
    ]
    return [{**row, "id": row_id} for row_id, row in zip(_ids(rng, len(rows)), rows)]
