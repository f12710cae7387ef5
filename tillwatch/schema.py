"""Column names and data types of the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

ID = "transactionid"
TIME = "transactiondt"
AMOUNT = "transactionamt"
CARD = "card1"
ADDRESS = "addr1"
DOMAIN = "p_emaildomain"
DEVICE = "id_02"
LABEL = "isfraud"

# Distinguishes labelled (train) rows from unlabelled (test) rows in a unioned table.
SPLIT_TAG = "train_label"
TRAIN, TEST = 1, 0
SPLIT_NAMES = {TRAIN: "train", TEST: "test"}

# There is no customer ID, so card, billing region and the card's first day of use act as a proxy.
ANCHOR_DAY = "anchor_day"
ENTITY_KEY = (CARD, ADDRESS, ANCHOR_DAY)


def numbered_columns(pattern: str, numbers: Iterable[int]) -> tuple[str, ...]:
    """Build column names: ``numbered_columns("id_{:02}", [1, 2])`` returns id_01 and id_02."""
    return tuple(pattern.format(number) for number in numbers)


C_COLUMNS = numbered_columns("c{}", range(1, 15))
D_COLUMNS = numbered_columns("d{}", range(1, 16))
M_COLUMNS = numbered_columns("m{}", range(1, 10))
V_COLUMNS = numbered_columns("v{}", range(1, 340))

# "Days since" columns that drift upward over time unless the elapsed days are subtracted.
DRIFTING_DELTAS = numbered_columns("d{}", (4, 6, 7, 8, 10, 11, 12, 13, 14, 15))

# Inclusive bounds of each block of v columns that are populated or missing together.
_V_BLOCK_BOUNDS = (
    (1, 11),
    (12, 34),
    (35, 52),
    (53, 74),
    (75, 94),
    (95, 137),
    (138, 166),
    (167, 216),
    (217, 278),
    (279, 321),
    (322, 339),
)
V_BLOCKS = tuple(
    numbered_columns("v{}", range(first, last + 1)) for first, last in _V_BLOCK_BOUNDS
)

# Suffixes of the v columns that the model uses; the others are near-duplicates of these.
_KEPT_V_NUMBERS = (
    1,
    3,
    4,
    6,
    8,
    11,
    13,
    14,
    17,
    20,
    23,
    26,
    27,
    30,
    36,
    37,
    40,
    41,
    44,
    47,
    48,
    54,
    56,
    59,
    62,
    65,
    67,
    68,
    70,
    76,
    78,
    80,
    82,
    86,
    88,
    89,
    91,
    107,
    108,
    111,
    115,
    117,
    120,
    121,
    123,
    124,
    127,
    129,
    130,
    136,
    138,
    139,
    142,
    147,
    156,
    160,
    162,
    165,
    166,
    169,
    171,
    173,
    175,
    176,
    178,
    180,
    182,
    185,
    187,
    188,
    198,
    203,
    205,
    207,
    209,
    210,
    215,
    218,
    220,
    221,
    223,
    224,
    226,
    228,
    229,
    234,
    235,
    238,
    240,
    250,
    252,
    253,
    257,
    258,
    260,
    261,
    264,
    266,
    267,
    271,
    274,
    277,
    281,
    283,
    284,
    285,
    286,
    289,
    291,
    294,
    296,
    297,
    301,
    303,
    305,
    307,
    309,
    310,
    314,
    320,
)

# Suffixes of the string-typed id columns; the others are numeric.
_TEXT_ID_NUMBERS = (12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38)

BASE_TYPES = {
    ID: "bigint",
    TIME: "bigint",
    AMOUNT: "double",
    "productcd": "string",
    CARD: "bigint",
    "card2": "double",
    "card3": "double",
    "card4": "string",
    "card5": "double",
    "card6": "string",
    ADDRESS: "double",
    "addr2": "double",
    "dist1": "double",
    "dist2": "double",
    DOMAIN: "string",
    "r_emaildomain": "string",
    **dict.fromkeys(C_COLUMNS + D_COLUMNS, "double"),
    **dict.fromkeys(M_COLUMNS, "string"),
}
TRANSACTION_TYPES = BASE_TYPES | dict.fromkeys(V_COLUMNS, "double")
KEPT_TYPES = BASE_TYPES | dict.fromkeys(
    numbered_columns("v{}", _KEPT_V_NUMBERS), "double"
)

IDENTITY_FIELD_TYPES = {
    **{
        f"id_{n:02}": "string" if n in _TEXT_ID_NUMBERS else "double"
        for n in range(1, 39)
    },
    "devicetype": "string",
    "deviceinfo": "string",
}
IDENTITY_TYPES = {ID: "bigint"} | IDENTITY_FIELD_TYPES

KEPT_COLUMNS = tuple(KEPT_TYPES)
IDENTITY_FIELDS = tuple(IDENTITY_FIELD_TYPES)

# Payment columns available in the live feed.
FEED_PAYMENT_COLUMNS = (
    ID,
    TIME,
    AMOUNT,
    "productcd",
    CARD,
    ADDRESS,
    DOMAIN,
    "c1",
    "c2",
    "c5",
    "c11",
    "c13",
    "d1",
    "d15",
)

_LINE_TYPES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

WIDE_INPUTS = (
    "train_transaction",
    "train_identity",
    "test_transaction",
    "test_identity",
)

TABLE_TYPES = {
    "train_transaction": {ID: "bigint", LABEL: "int"} | TRANSACTION_TYPES,
    "test_transaction": TRANSACTION_TYPES,
    "train_identity": IDENTITY_TYPES,
    "test_identity": IDENTITY_TYPES,
    "transaction_lines": _LINE_TYPES,
    "identity_lines": _LINE_TYPES,
    **{f"{name}_csv": _LINE_TYPES for name in WIDE_INPUTS},
    "line_labels": {ID: "bigint", LABEL: "int"},
    "transaction_feed": {
        "delivery_id": "bigint",
        "arrived_at": "timestamp_ntz",
        **{name: BASE_TYPES[name] for name in FEED_PAYMENT_COLUMNS},
    },
    "label_reports": {
        "report_id": "bigint",
        ID: "bigint",
        "reported_at": "timestamp_ntz",
        LABEL: "int",
    },
    "domain_groups": {"emaildomain": "string", "provider": "string"},
}


def text_columns(types: Mapping[str, str]) -> list[str]:
    """Return the string columns of a name-to-type mapping, in order."""
    return [name for name, dtype in types.items() if dtype == "string"]


def numeric_columns(
    types: Mapping[str, str], *, without: Iterable[str] = ()
) -> list[str]:
    """Return the numeric columns of a name-to-type mapping, in order, excluding ``without``."""
    excluded = set(without)
    numeric_types = ("int", "bigint", "float", "double")
    return [
        name
        for name, dtype in types.items()
        if dtype in numeric_types and name not in excluded
    ]
