"""Tests for batch parsing of numeric CSV fields. The malformed lines are synthetic."""

import pytest

from tests.support import physical_plan, tuples
from tillwatch.functions.csv_fields import Dialect
from tillwatch.sources.csv_lines import extract_file_headers, parse_by_header
from tillwatch.sources.workspace import create_small_dataframe

TYPES = {
    "id": "bigint",
    "x": "double",
    "absent": "double",
    "y": "double",
    "note": "string",
}
NUMBERS = [
    "0",
    "-0.0",
    "+1.",
    " .5 ",
    "1E-3",
    "1e-999",
    "4.9e-324",
    "9007199254740993",
    '"7"',
]
INVALID_NUMBERS = [
    " ",
    "-",
    ".",
    "1e",
    "1d",
    "1_0",
    "0x1",
    "NaN",
    "inf",
    "1e999",
    "\t1",
    "\u0663",
    '"1,5"',
]


@pytest.mark.parametrize("empty_text", [False, True])
def test_batch_parsing_matches_per_field_parsing(spark, empty_text):
    fields = [*NUMBERS, *INVALID_NUMBERS, "", '""'] * 100
    texts = [
        "y,note,id,x",
        *(f"{n / 7},a,{n},{field}" for n, field in enumerate(fields)),
    ]
    records = [
        ("a.csv", *line)
        for line in enumerate([*texts, '1,"a,b",-1,2', '1,a",2,3', "1"])
    ]
    lines_df = create_small_dataframe(
        spark, records, "file_name string, line_no bigint, line_text string"
    )
    dialect = Dialect(empty_text=empty_text)
    parsed = parse_by_header(
        lines_df.coalesce(1), extract_file_headers(lines_df), TYPES, "id", dialect
    )
    accepted_df = parsed.outcomes().filter("status = 'accepted'")
    typed_df = accepted_df.selectExpr(*parsed.columns_of("values"))
    assert "MapInArrow" in physical_plan(typed_df)
    assert repr(tuples(typed_df)) == repr(tuples(parsed.accepted([])))
    nulled_df = accepted_df.filter("size(nulled) > 0").select("key", "nulled")
    assert tuples(nulled_df) == [
        (n, ["x"]) for n, field in enumerate(fields) if field in INVALID_NUMBERS
    ]
