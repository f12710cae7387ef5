"""Test reading the wide input tables from CSV. The malformed lines are synthetic test data."""

import csv
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import configured, sample_dir, tuples
from tillwatch.functions.csv_fields import Dialect
from tillwatch.operators.columns import SchemaError
from tillwatch.plans.features import csv_feature_run
from tillwatch.schema import TABLE_TYPES, WIDE_INPUTS
from tillwatch.sources.csv_lines import (
    extract_file_headers,
    parse_by_header,
    read_records,
)
from tillwatch.sources.tables import read_table, read_unchecked
from tillwatch.sources.workspace import create_small_dataframe

VALID_CSV_RECORD = re.compile(r'(("([^"]|"")*"|[^",]*),)+')
DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def reference_parse_value(field, dtype):
    if dtype == "string":
        return field or None
    if dtype == "double":
        return (
            float(field)
            if DECIMAL.fullmatch(field) and math.isfinite(float(field))
            else None
        )
    integer_match = re.fullmatch(r" *([+-]?[0-9]+)(\.0*)? *", field)
    return integer_match and int(integer_match[1])


def reference_parse_table(name):
    """Return the last valid row per ID, the rejected line count and null coercions per column."""
    lines = pq.read_table(f"{sample_dir('sf0.001')}/{name}_csv.parquet").to_pylist()
    types = TABLE_TYPES[name]
    headers = {}
    rows = {}
    rejected_count = 0
    nulled_counts = Counter()
    for line in sorted(lines, key=lambda line: (line["file_name"], line["line_no"])):
        text = line["line_text"]
        header = headers.setdefault(line["file_name"], text)
        if text in ("", header):
            continue
        names, fields = header.lower().replace("-", "_").split(","), next(
            csv.reader([text])
        )
        raw = {name: field for name, field in zip(names, fields) if name in types}
        row = {
            name: reference_parse_value(field, types[name])
            for name, field in raw.items()
        }
        is_well_formed = VALID_CSV_RECORD.fullmatch(text + ",") and len(fields) == len(
            names
        )
        required_values = [
            value for name, value in row.items() if name.startswith("transaction")
        ]
        if (
            is_well_formed
            and None not in required_values
            and row.get("isfraud", 0) in (0, 1)
        ):
            rows[row["transactionid"]] = row
            nulled_counts.update(
                name for name, field in raw.items() if field and row[name] is None
            )
        else:
            rejected_count += 1
    return list(rows.values()), rejected_count, nulled_counts


def write_csv(folder, name, rows, junk="", columns=None):
    with (folder / f"{name}.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, columns or list(TABLE_TYPES[name]))
        writer.writeheader()
        writer.writerows(rows)
        file.write(junk)


def test_nulled_values_and_rejected_lines_are_logged(spark, tmp_path, caplog):
    cards = ["4242.0", "17", "", "4242.5"]
    rows = [
        {"transactionid": key, "transactiondt": 1, "transactionamt": 2, "card1": card}
        for key, card in enumerate(cards)
    ]
    write_csv(tmp_path, "test_transaction", rows, junk="9,1,2.5,cut o")
    result_df = read_table(
        spark, str(tmp_path), "test_transaction", ["transactionid", "card1"]
    )
    assert tuples(result_df) == [(0, 4242), (1, 17), (2, None), (3, None)]
    assert "1 values read as null in card1" in caplog.text
    assert "1 lines rejected for wrong field count" in caplog.text


def test_multiline_values_are_preserved_across_input_splits(spark, tmp_path):
    texts = ["plain", "two\nlines", 'say "\r\n" twice\n\n', "", "lone\rcr"] * 40
    rows = [
        {"transactionid": key, "deviceinfo": text} for key, text in enumerate(texts)
    ]
    write_csv(tmp_path, "test_identity", rows)
    expected = [(key, text or None) for key, text in enumerate(texts)]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        for read in (read_table, read_unchecked):
            result_df = read(spark, str(tmp_path), "test_identity")
            assert tuples(result_df.select("transactionid", "deviceinfo")) == expected


def test_unclosed_quotes_do_not_consume_valid_lines(spark, tmp_path):
    lines = ["id,note", '1,"open', "2,good", '3,"open too', '4,"two', 'lines"']
    (tmp_path / "t.csv").write_text("\n".join(lines))
    records = read_records(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [record.line_text for record in records] == [*lines[:4], '4,"two\nlines"']


def test_schema_error_lists_missing_and_unknown_columns(spark, tmp_path):
    write_csv(tmp_path, "test_transaction", [], columns=["TransactionID", "surprise"])
    with pytest.raises(SchemaError, match="card1 is absent.*surprise is unknown"):
        read_table(spark, str(tmp_path), "test_transaction", ["transactionid", "card1"])


@pytest.mark.parametrize(
    ("junk", "complaint"),
    [("2,n/a", "line_labels.isfraud is no int"), ("2", "MALFORMED")],
)
def test_malformed_record_in_narrow_table_raises(spark, tmp_path, junk, complaint):
    write_csv(tmp_path, "line_labels", [{"transactionid": "1.0", "isfraud": ""}])
    assert tuples(read_table(spark, str(tmp_path), "line_labels")) == [(1, None)]
    write_csv(tmp_path, "line_labels", [], junk)
    with pytest.raises(Exception, match=complaint):
        read_table(spark, str(tmp_path), "line_labels").collect()


@pytest.mark.parametrize("empty_text", [False, True])
def test_parser_reports_columns_coerced_to_null(spark, empty_text):
    texts = [
        "id,x,note,extra",
        "1,-2.5,a,",
        "2,,,b",
        '3,oops,"",',
        f"4,{'9' * 400},a,",
        "5,1e3,,",
    ]
    numbered_lines = [("a.csv", *line) for line in enumerate(texts)]
    lines_df = create_small_dataframe(
        spark, numbered_lines, "file_name string, line_no bigint, line_text string"
    )
    types = {"id": "bigint", "x": "double", "note": "string"}
    dialect = Dialect(empty_text=empty_text)
    parsed = parse_by_header(
        lines_df, extract_file_headers(lines_df), types, "id", dialect
    )
    result_df = (
        parsed.outcomes()
        .selectExpr(*parsed.columns_of("values"), "nulled")
        .drop("note")
    )
    expected = [
        (1, -2.5, []),
        (2, None, []),
        (3, None, ["x"]),
        (4, None, ["x"]),
        (5, 1e3, []),
    ]
    assert tuples(result_df) == expected
