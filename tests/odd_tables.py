"""Generate small input tables of edge-case rows. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.sources.inputs import INPUT_SCHEMAS

START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"

_HISTORY_LOAD_DAYS = (1, 2, 3, 5, 7, 8, 20, 21, 22, 38, 39, 40)
_REQUEST_DAYS = (40, 41, 42, 43, 44, 46, 47, 50)
_STRING_VALUES = {
    "customer_id": ["guest"] * 14
    + [" guest", "guest\t", "", "Ünï", "😀", "～", *(f"c{n}" for n in range(22))],
    "device_id": ["kiosk"] * 12
    + [None] * 6
    + ["", " kiosk", *(f"d{n}" for n in range(25))],
    "ip_address": ["192.0.2.1"] * 5
    + [None, "None", "192.0.2.66", "192.0.2.66 ", "2001:db8::1"],
    "shipping_address": [
        None,
        "1 Drop Lane",
        "1 drop lane",
        '"B",\r\n2\rElm Rd\\',
        "x" * 3000,
        *["3 Oak Way"] * 20,
    ],
    "billing_zip": [None, "", "N/A", *["01234"] * 9],
    "shipping_zip": [None, "", " null", "99999", *["01234"] * 12],
    "card_bin": [None, "400000", "511111", "511111"],
    "user_agent": [
        None,
        "python-requests/2.26.0",
        "Python-requests/2.26.0",
        *["Browser/1.0"] * 20,
    ],
    "merchant_name": [
        None,
        "Shop",
        "Shop",
        "Shop",
        "SHOP *WEB",
        "FIRST_TXN",
        "A -> B",
        "A",
        "B -> Shop",
        "",
    ],
    "merchant_category_code": [None, "5411", "5411", "5812", "7995", "FIRST_TXN"],
    "merchant_country": [
        None,
        "USA",
        "RU",
        "CH",
        " russia\xa0",
        "U.S.A",
        "U.S.A.",
        "gb",
        "None",
    ],
    "currency_code": [None, "USD", " eur", "None", ""],
    "channel": [None, "web", "\tPOS "],
    "auth_response_code": [None, "00", " 05\u3000"],
    "email_address": [
        None,
        "",
        " N/A",
        "NONE",
        "Ann@Post.example ",
        "@x",
        "😀b@c@d",
        "k***@post.example",
    ],
    "phone_number": [
        None,
        "",
        "n/a ",
        "N/A",
        "null",
        "+1 (555) 01-42",
        "123",
        "****0142",
        "４５６７",
    ],
    "attack_type": [None, "NORMAL", "NORMAL", "BIN_ATTACK"],
}
_RAW_STRING_VALUES = {
    "first_name": [
        None,
        "",
        " mary-jane",
        "D'UL-VA",
        "ÉLOÏSE\xa0",
        "a`b=c_d",
        "жанна  ли",
        "x1y",
    ],
    "last_name": [None, "\t", "n/a", "None", "o.k.", "van der (berg)"],
    "amount_raw": [
        None,
        "N/A",
        ".",
        "Rs. 4.20",
        "9" * 400,
        "-5",
        "1e3",
        "7.",
        ".5",
        *["$1,234.50", "USD 3.00"] * 9,
    ],
    "current_balance_raw": [None, "", "0", "12,50", " 7000.25"],
    "is_fraud": [None, "0", "0", "0", "1", " 1\t", "+1", "0.0", "False", "9" * 20],
}
_TIMESTAMP_FORMATS = [
    TIMESTAMP_FORMAT,
    " %m/%d/%Y %H:%M\xa0",
    "%d-%b-%Y %I:%M %p",
    "%FT%T",
    "%FT%T.%f99",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-02-01 24:00:00",
    "01-Feb-2025 00:30 AM",
    "2025-02-01T10:00:00Z",
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet and return the directory. Tables not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    watchlist_entries = [
        ("bad_ip", "192.0.2.66"),
        ("drop_address", "1 Drop Lane"),
        ("target_bin", "400000"),
        ("other", "511111"),
    ]
    return {
        "raw_transactions": _with_duplicates(
            [_generate_raw_row(rng) for _ in range(260)], rng
        ),
        "silver_history": _with_duplicates(
            [_generate_history_row(rng) for _ in range(260)]
            + _generate_device_chain(rng),
            rng,
        ),
        "scored_transactions": _with_duplicates(
            [_generate_scored_row(rng) for _ in range(260)], rng
        ),
        "watchlists": [
            {"kind": kind, "listed_value": value}
            for kind, value in [*watchlist_entries * 2, ("bad_ip", "unseen")]
        ],
        "load_runs": _generate_run_requests(),
        "scored_feed": _with_duplicates(
            [_generate_scored_row(rng) for _ in range(60)], rng
        ),
    }


def _with_duplicates(rows: list[dict], rng: random.Random) -> list[dict]:
    """Duplicate 20 random rows, add 100 copies of the first row, and shuffle the result."""
    rows = rows + rng.sample(rows, 20) + rows[:1] * 100
    rng.shuffle(rows)
    return rows


def _generate_typed_row(rng: random.Random, load_day: int) -> dict:
    """Generate a row with timestamps on or near a coarse grid, so ties and exact hour and day boundaries are common."""
    ingested_at = START_TIME + timedelta(days=load_day)
    event_time = ingested_at - timedelta(
        days=rng.choice([0, 0, 0, 1, 2, 15]),
        hours=rng.choice([-1, 0, 0, 1, 9]),
        microseconds=rng.choice([0, 0, 0, 1, -1, 1_000_000, -59_999_999]),
    )
    return {name: rng.choice(values) for name, values in _STRING_VALUES.items()} | {
        "transaction_id": f"{rng.getrandbits(48):x}",
        "ingested_at": ingested_at,
        "transaction_timestamp": event_time,
        "account_creation_date": rng.choice(
            [
                None,
                START_TIME.replace(year=1965),
                ingested_at,
                event_time - timedelta(days=3),
            ]
        ),
        "amount_clean": rng.choice(
            [None, 0.0, 0.07, 5.0, 489.5, 499.5, 2500.0, 7e6, *[rng.random() * 99] * 9]
        ),
        "balance_clean": rng.choice([None, 0.0, 100.0, round(rng.random() * 9000, 2)]),
        "is_fraud": rng.choice([None, 0, 0, 0, 0, 1]),
    }


def _generate_history_row(rng: random.Random) -> dict:
    row = _generate_typed_row(rng, rng.choice(_HISTORY_LOAD_DAYS))
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    event_time = rng.choice(
        [None, pre_epoch_time, *[row["transaction_timestamp"]] * 20]
    )
    return row | {"transaction_timestamp": event_time}


def _generate_device_chain(rng: random.Random) -> list[dict]:
    """Generate two isolated customers and a chain linked by shared devices, with a drop address at both ends."""
    usages = [("loner0", None, None), ("loner1", "own", None)]
    for index in range(31):
        address = "1 Drop Lane" if index in (0, 30) else None
        usages += [(f"p{index}", f"hop{hop}", address) for hop in (index, index + 1)]
    return [
        _generate_history_row(rng)
        | dict(zip(("customer_id", "device_id", "shipping_address"), usage))
        for usage in usages
    ]


def _generate_scored_row(rng: random.Random) -> dict:
    score = rng.choice([0.0, 0.1, 0.1, 0.1, 0.75, 0.875, 1.0, *[rng.random() ** 3] * 9])
    fraud = {"label": 1, "prob": score}
    non_fraud = {"label": 0, "prob": 1 - score}
    malformed_probs = [
        None,
        [],
        [non_fraud],
        [{"label": 1, "prob": None}, fraud],
        [None, {"label": None, "prob": 0.5}, fraud],
    ]
    class_probs = rng.choice(
        [*malformed_probs, *[[fraud, non_fraud], [non_fraud, fraud]] * 15]
    )
    return _generate_typed_row(rng, rng.randrange(60, 64)) | {
        "predicted_is_fraud_probs": class_probs
    }


def _generate_raw_row(rng: random.Random) -> dict:
    row = _generate_typed_row(rng, rng.choice([*_REQUEST_DAYS, 45]))
    formatted_time = row["transaction_timestamp"].strftime(
        rng.choice(_TIMESTAMP_FORMATS)
    )
    timestamp_fields = {
        "transaction_timestamp": rng.choice(
            [*_INVALID_TIMESTAMPS, *[formatted_time, formatted_time.upper()] * 20]
        ),
        "account_creation_date": rng.choice(
            [None, "01/01/2025 00:00", f" {START_TIME:{TIMESTAMP_FORMAT}}"]
        ),
        "ingested_at": row["ingested_at"].strftime(TIMESTAMP_FORMAT),
    }
    return (
        row
        | {name: rng.choice(values) for name, values in _RAW_STRING_VALUES.items()}
        | timestamp_fields
    )


def _generate_run_requests() -> list[dict]:
    """Generate run requests, including resets with and without records and two requests in the same second."""
    schedule = [
        (timedelta(days=day), {41: True, 44: False}.get(day)) for day in _REQUEST_DAYS
    ]
    schedule += [
        (timedelta(days=42, hours=1), True),
        (timedelta(days=46, milliseconds=300), None),
    ]
    return [
        {"run_id": 100 - index, "started_at": START_TIME + offset, "reset_data": reset}
        for index, (offset, reset) in enumerate(schedule)
    ]
