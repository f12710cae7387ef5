"""CSV folder readers and writers that round-trip data losslessly.

By default, Spark trims whitespace, escapes quotes with a backslash and reads empty strings as null.
Here quotes are doubled as in RFC 4180, null is an empty field and an empty string is ``""``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, substr, to_csv
from pyspark.sql.types import StructType

from tillwatch.functions.sql_text import quote
from tillwatch.sources.workspace import checkpoint

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is NUL, which would make the reader drop a NUL that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit the file size: multiline CSV files are not splittable, so each is read by a single task.
_RECORDS_PER_FILE = 500_000

# Gzip files are not splittable either. The fastest level already gives most of the size reduction.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}

# Write each line as one unquoted field: no line contains this separator or starts with this quote.
_VERBATIM_OPTIONS = {
    "sep": f"\x1f{uuid.uuid4().hex}",
    "quote": "\n",
    "escapeQuotes": False,
}


def write_csv(df: DataFrame, folder: str, *, compressed: bool = False) -> None:
    """Overwrite ``folder`` with CSV files, each starting with a header."""
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer = writer.options(lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE)
    writer.options(**(_COMPRESSION_OPTIONS if compressed else {})).csv(folder)


def format_csv_columns(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` to a CSV line in the format used by ``write_csv``."""
    return _to_csv_line([col(quote(name)) for name in columns])


def write_preformatted_csv(df: DataFrame, header: Sequence[str], folder: str) -> None:
    """Overwrite ``folder`` with compressed CSV built by concatenating preformatted columns.

    The columns come from ``format_csv_columns``. Formatting is the most expensive part of writing,
    so this lets tables with common columns reuse it. Values must not contain line breaks.
    """
    header_line = (
        df.sparkSession.range(0, 1, 1, 1)
        .select(_to_csv_line([*map(lit, header)]))
        .first()[0]
    )
    lines = df.select(concat_ws(",", *df.columns).alias(header_line))
    writer = (
        lines.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .options(**_VERBATIM_OPTIONS, **_COMPRESSION_OPTIONS)
    )
    writer.csv(folder, lineSep="\n")


def _to_csv_line(fields: Sequence[Column]) -> Column:
    # Spark fails on a record of a single null, so prepend a dummy field and strip it afterwards.
    return substr(to_csv(struct(lit(0), *fields), _CSV_OPTIONS), lit(3))


def read_csv_with_schema(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read ``write_csv`` output, failing on a header or record that does not match ``schema``.

    If no value contains a line break, disable ``multiline`` to make uncompressed files splittable.
    """
    reader = _build_csv_reader(spark).schema(schema)
    return reader.options(mode="FAILFAST", lineSep="\n", multiLine=multiline).csv(
        folder
    )


def read_csv(
    spark: SparkSession, path: str, *, infer_types: bool = False, strict: bool = True
) -> DataFrame:
    """Read a CSV file or folder, taking column names from the header.

    Columns are strings unless ``infer_types`` is set, which costs a pass over the data. A file
    whose header differs from the first file's raises an error instead of misaligning columns.
    If ``strict``, so does a line with the wrong field count. That check needs an eager full scan,
    because Spark does not validate field counts when columns are pruned.
    """
    mode = "FAILFAST" if strict else "PERMISSIVE"
    df = _build_csv_reader(spark).options(inferSchema=infer_types, mode=mode).csv(path)
    return checkpoint(df) if strict else df


def _build_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Use a unique sentinel for nullValue; otherwise the reader would also parse "" as null.
    return spark.read.options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, enforceSchema=False
    )
