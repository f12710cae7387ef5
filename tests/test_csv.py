"""Tests for strict CSV parsing and lossless round trips. The malformed lines are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from tests.support import configured, tuples
from tests.tables import TEXTS
from tillwatch.plans import ingest
from tillwatch.sources import csv_lines
from tillwatch.sources.csv_folders import read_csv, read_csv_with_schema, write_csv
from tillwatch.sources.workspace import create_small_dataframe

TYPES = {"id": "bigint", "x": "double", "note": "string"}


def create_lines_df(spark, **files):
    records = [
        (name, *line) for name, texts in files.items() for line in enumerate(texts, 1)
    ]
    return create_small_dataframe(
        spark, records, "file_name string, line_no bigint, line_text string"
    )


def test_every_line_is_accepted_skipped_or_rejected(spark):
    accepted = {
        '1,1.2e3,"a, ""b"""': (1, 1200.0, 'a, "b"'),
        ' +2 ,"12,50", null ': (2, None, " null "),
        '"3",1e999,""': (3, None, None),
        "4,NaN,back\\": (4, None, "back\\"),
    }
    rejected = {
        '5,1,a"b': "broken quoting",
        '6,1,"a"b': "broken quoting",
        '7,1,"open': "broken quoting",
        "8,1": "wrong field count",
        "9.0,1,a": "no valid id",
        "9223372036854775808,1,a": "no valid id",
    }
    skipped = ["", "ID,x,note", '"ID",x']
    lines_df = create_lines_df(spark, f=[*accepted, *rejected, *skipped])
    parsed = csv_lines.parse_by_position(lines_df, TYPES, "id", header_start="ID")
    assert tuples(parsed.accepted().drop("file_name")) == list(accepted.values())
    assert dict(parsed.rejected().select("line_text", "reason").collect()) == rejected
    assert tuples(parsed.tally()) == [("f", 4, 6, 3, 1, 4)]


def test_long_quoted_field_is_not_truncated(spark):
    lines_df = create_lines_df(
        spark, f=['1,2,"' + 'a"",' * 200_000 + '"', '2,2,"' + '""' * 200_000]
    )
    parsed = csv_lines.parse_by_position(lines_df, TYPES, "id", header_start="ID")
    assert [row.note for row in parsed.accepted().collect()] == ['a",' * 200_000]


def test_each_file_is_parsed_with_its_own_header(spark, either_size):
    lines_df = create_lines_df(
        spark, a=["Note,ID", "n,1", "Note,ID"], b=["id,other,X,x", "2,?,3,4"]
    )
    headers = csv_lines.extract_file_headers(lines_df)
    parsed = csv_lines.parse_by_header(lines_df, headers, TYPES, "id")
    assert tuples(parsed.accepted()) == [("a", 1, None, "n"), ("b", 2, 3.0, None)]
    assert tuples(csv_lines.header_faults(headers, list(TYPES))) == [
        ("a", "absent", "x"),
        ("b", "absent", "note"),
        ("b", "unknown", "other"),
    ]


def test_single_incompatible_value_widens_inferred_type(spark):
    lines_df = create_lines_df(
        spark, f=["a,b,c,d,e", "1,1,1,1,", " -2 ,3000000000,NaN,n/a,", "x,x"]
    )
    inferred = csv_lines.infer_types(lines_df).orderBy("column_no").collect()
    assert [row.data_type for row in inferred] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert [row.empty_count for row in inferred] == [0, 0, 0, 0, 2]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    for name, count in [("long", 2_000), ("short", 3)]:
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{n + 1}\n" for n in range(count))
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = csv_lines.read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 2_003
    assert all(line.line_no == int(line.line_text) for line in lines)


@given(extra=st.lists(st.tuples(st.text(), st.floats(allow_nan=False)), min_size=10))
def test_csv_round_trip_is_lossless(spark, tmp_path, extra):
    texts = [*TEXTS, '"', '""', 'nul\0"', '\0\0"",\0']
    values = [*((text, 0.1 + 0.2) for text in texts), (None, None), *extra]
    df = create_small_dataframe(
        spark, [(n, *v) for n, v in enumerate(values)], "id int, t string, x double"
    )
    write_csv(df, str(tmp_path))
    assert tuples(read_csv_with_schema(spark, str(tmp_path), df.schema)) == tuples(df)


def test_rejects_header_that_does_not_match_schema(spark, tmp_path):
    write_csv(spark.range(1).selectExpr("1 AS a", "2 AS b"), str(tmp_path))
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv_with_schema(spark, str(tmp_path), "b int, a int").collect()


def test_type_inference_is_opt_in(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n1,x\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [("a", "string"), ("b", "string")]
    inferred_df = read_csv(spark, str(tmp_path), infer_types=True)
    assert inferred_df.dtypes == [("a", "int"), ("b", "string")]


@pytest.mark.parametrize("job", [ingest.load_transaction_csv, ingest.load_identity_csv])
def test_reload_overwrites_table_and_quarantine(spark, awkward_dir, tmp_path, job):
    def load_and_count():
        accepted_df = job(spark, awkward_dir, tmp_path)
        return accepted_df.count(), spark.read.parquet(f"{tmp_path}/rejected").count()

    row_counts = load_and_count()
    assert min(row_counts) > 0
    assert load_and_count() == row_counts
