"""Small synthetic tables with full schemas, covering the edge cases the inputs allow.

A third of the payments belong to one customer, timestamps tie and fall on interval boundaries,
train and test IDs overlap, zeros are signed, any optional column may be null, and CSV lines are
deliberately malformed.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwatch import schema

DAY = 86_400
TEXTS = [
    "a",
    "a",
    "a",
    "A",
    "a ",
    " a",
    "a_b",
    "b_c",
    "c",
    "",
    "null",
    "-1",
    "\\N",
    "T",
    "F",
    "it's",
    "zü",
    "zü",
    "～",
    "\U0001f4f1",
    'say "hi", twice',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#hash",
    "${user}",
    "prepaid",
    "x" * 600,
]
AMOUNTS = [59.95, 9.95, 0.1, 0.1, 0.1, -1.0, -1.25, 0.0, 20.0, 14.712, 250_000.125]
NUMBERS = [0.0, -0.0, 1.0, 1.0, 2.0, 3.5, -1.0, -7.0, 40.0]
NUMBER_FIELDS = [
    "1",
    "1.5",
    " 2 ",
    "+3",
    "-0",
    "1.2e3",
    "1E-2",
    ".5",
    "5.",
    '"7"',
    '""',
    "",
    "",
    "n/a",
    "NaN",
    "inf",
    '"12,50"',
    "1e999",
    "9223372036854775808",
    "3000000000",
    "1d",
    "0x10",
    "\t1",
    " ",
    "٣",
]
TEXT_FIELDS = [
    "plain",
    " padded ",
    '"a,b"',
    '"say ""hi"""',
    '""""',
    '""',
    "",
    "null",
    "back\\",
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[dict]], files: int = 1
) -> str:
    """Append each table's rows round-robin across new Parquet files; missing fields are null."""
    for name, rows in tables.items():
        arrow_schema = pa.schema(
            [(c, _ARROW_TYPES[t]) for c, t in schema.TABLE_TYPES[name].items()]
        )
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
            pq.write_table(
                pa.Table.from_pylist(list(rows[part::files]), arrow_schema), path
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    train = [
        _generate_payment(rng, 2**33 + n) | {"isfraud": int(rng.random() < 0.15)}
        for n in range(240)
    ]
    test = [_generate_payment(rng, 2**33 + n) for n in range(220, 380)]
    return {
        "train_transaction": train,
        "test_transaction": test,
        "train_identity": _generate_identities(rng, train),
        "test_identity": _generate_identities(rng, test),
        "transaction_feed": _generate_deliveries(rng, test),
        "label_reports": _generate_reports(rng, train),
        "domain_groups": [
            {"emaildomain": domain, "provider": provider}
            for domain, provider in [
                ("a", "c"),
                ("c", "d"),
                ("", "blank"),
                ("null", None),
            ]
        ],
        "transaction_lines": _lines(rng, _transaction_headers()),
        "identity_lines": _lines(rng, _identity_headers()),
        "line_labels": [
            {"transactionid": key, "isfraud": key % 2} for key in (11, 12, 99)
        ],
        **{f"{name}_csv": [] for name in schema.WIDE_INPUTS},
    }


def _values(rng: random.Random, types: Mapping[str, str]) -> dict:
    pools = {"string": TEXTS, "double": NUMBERS}
    return {
        n: rng.choice(pools[t])
        for n, t in types.items()
        if t in pools and rng.random() < 0.8
    }


def _generate_payment(rng: random.Random, key: int) -> dict:
    day = rng.choice([-40, -1, 0, 1, 2, 3, 31, 32, 33, 101, 102, 400])
    is_hot_customer = rng.random() < 1 / 3
    row = _values(rng, schema.TRANSACTION_TYPES) | {
        "transactionid": key,
        "transactiondt": day * DAY + rng.choice([0, 0, 1, 9_000, DAY - 1]),
        "transactionamt": rng.choice(AMOUNTS),
        "card1": (
            7
            if is_hot_customer
            else rng.choice([None, -3, 0, 7, 2**24, 2**24 + 1, key // 40])
        ),
        "addr1": rng.choice(
            [0.0, -0.0] if is_hot_customer else [None, 0.0, -1.0, 10.0, 9.5]
        ),
        "d1": (
            float(day)
            if is_hot_customer
            else rng.choice([None, -1.0, day - 5.0, day - 5.0])
        ),
    }
    v1 = row.get("v1")
    return row | {
        "v2": None if v1 is None else 1e6 - 3 * v1,
        "v3": 0.1 if v1 is not None else rng.choice(NUMBERS),
        "v4": None,
        "v305": 1.0,
        "m9": None,
        "d7": None,
    }


def _generate_identities(rng: random.Random, payments: Sequence[dict]) -> list[dict]:
    keys = [payment["transactionid"] for payment in payments if rng.random() < 0.5] + [
        1,
        2,
    ]
    records = [
        _values(rng, schema.IDENTITY_TYPES)
        | {
            "transactionid": key,
            "id_02": rng.choice([None, 0.0, -0.0, *map(float, range(90))]),
        }
        for key in keys[1:]
    ]
    return [{"transactionid": keys[0]}, *records, *records[:5], *[records[7]] * 60]


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2019, 3, 10, 1, 30) + timedelta(hours=rng.randrange(4))


def _generate_deliveries(rng: random.Random, existing: Sequence[dict]) -> list[dict]:
    keys = (
        [5] * 40
        + [*range(10, 40)] * 2
        + [payment["transactionid"] for payment in existing[:15]]
    )
    payments = [_generate_payment(rng, key) for key in keys]
    payments += [
        payment | {"addr1": -0.0} for payment in payments if payment["addr1"] == 0
    ]
    rng.shuffle(payments)
    return [
        p | {"delivery_id": n, "arrived_at": _random_timestamp(rng)}
        for n, p in enumerate(payments)
    ]


def _generate_reports(rng: random.Random, payments: Sequence[dict]) -> list[dict]:
    keys = [payment["transactionid"] for payment in payments[:20]] + [3]
    reports = [
        {
            "report_id": report_id,
            "transactionid": rng.choice(keys),
            "reported_at": _random_timestamp(rng),
            "isfraud": rng.choice([0, 1, None]),
        }
        for report_id in range(70)
    ]
    return reports + reports[:10]


def _transaction_headers() -> dict[str, list[str]]:
    standard = [
        "TransactionID",
        *(name.upper() for name in list(schema.BASE_TYPES)[1:]),
    ]
    quoted = ['"TransactionID"', *standard[1:]]
    return {
        "a": standard,
        "b": quoted,
        "narrow": ["x", "", "x"],
        "blank": [""],
        "broken": ['"x', "y"],
    }


def _identity_headers() -> dict[str, list[str]]:
    standard = ["TransactionID", *schema.IDENTITY_FIELDS]
    return {
        "a": standard,
        "reversed": [name.replace("_", "-").upper() for name in reversed(standard)],
        "partial": ["id_02", "extra", '"TransactionID"', "ID-02", "DeviceInfo"],
        "keyless": ["id_01", "id_12"],
        "broken": ["TransactionID", 'id"01'],
    }


def _lines(rng: random.Random, headers: Mapping[str, Sequence[str]]) -> list[dict]:
    types = schema.BASE_TYPES | schema.IDENTITY_TYPES
    lines = []
    for file, header in headers.items():
        columns = [name.strip('"').lower().replace("-", "_") for name in header]
        pools = [
            TEXT_FIELDS if types.get(name) == "string" else rng.sample(NUMBER_FIELDS, 2)
            for name in columns
        ]
        if "transactionid" in columns:
            pools[columns.index("transactionid")] = [
                "11",
                "12",
                "-13",
            ] * 8 + NUMBER_FIELDS
        valid = [",".join(map(rng.choice, pools)) for _ in range(40)]
        edge_cases = [
            "",
            " ",
            ",".join(header),
            valid[0],
            valid[1] + ",",
            valid[2][:9],
            valid[3] + '"',
        ]
        edge_cases += [
            '"' + valid[4],
            'TransactionID,"cut',
            '"1"x,' + valid[5].partition(",")[2],
        ]
        texts = [",".join(header), *valid, *edge_cases]
        lines += [
            {"file_name": file, "line_no": n, "line_text": t}
            for n, t in enumerate(texts, 3)
        ]
    rng.shuffle(lines)
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]
