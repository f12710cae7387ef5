"""Convert wide CSV inputs to Parquet, so each is parsed once no matter how often it is scanned.

No data is dropped silently: rejected lines, header errors and values that fail to cast are all
recorded alongside the table and logged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tillwatch.functions.csv_fields import Dialect
from tillwatch.operators.aggregates import value_counts
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.versions import newest_per_key
from tillwatch.schema import AMOUNT, ID, LABEL, TABLE_TYPES, TIME
from tillwatch.session import run_concurrently
from tillwatch.sources import csv_lines
from tillwatch.sources.csv_lines import ACCEPTED
from tillwatch.sources.storage import join_path
from tillwatch.sources.workspace import checkpoint, store

_LINE_ORDER = ("file_name", "line_no", "line_id")

# Constraints that parsed values must satisfy for a line to be accepted, if the table has the column.
_COLUMN_CONSTRAINTS = {TIME: "IS NOT NULL", AMOUNT: "IS NOT NULL", LABEL: "IN (0, 1)"}

log = logging.getLogger(__name__)


def convert_lines_to_parquet(
    lines_df: DataFrame,
    headers: Lookup,
    name: str,
    folder: str,
    *,
    empty_text: bool = False,
) -> DataFrame:
    """Parse the lines of table ``name``, write ``<name>.parquet`` to ``folder`` and return it.

    Each file is parsed using its own header, and ``4242.0`` is accepted as an integer. Valid lines
    are deduplicated by ID, keeping the last by file name and line. With ``empty_text``, a quoted
    empty field is read as an empty string instead of null. Also writes ``<name>_rejected`` (lines
    and reasons), ``<name>_header_faults`` and ``<name>_nulled`` (per-column counts of non-empty
    values read as null).
    """
    column_types = TABLE_TYPES[name]
    constraints = {
        column: predicate
        for column, predicate in _COLUMN_CONSTRAINTS.items()
        if column in column_types
    }
    dialect = Dialect(whole_decimals=True, empty_text=empty_text)
    parsed = csv_lines.parse_by_header(
        lines_df, headers, column_types, ID, dialect, constraints
    )
    order_columns = [column for column in _LINE_ORDER if column in lines_df.columns]
    results_df = checkpoint(parsed.outcomes(*order_columns))
    accepted_df = results_df.filter(col("status") == ACCEPTED)

    def write_table() -> DataFrame:
        latest_df = newest_per_key(
            accepted_df.select("key", *order_columns, "values"), ["key"], order_columns
        )
        typed_df = latest_df.selectExpr(*parsed.columns_of("values"))
        return store(typed_df, join_path(folder, f"{name}.parquet"))

    def write_rejected_lines() -> None:
        rejected_df = results_df.filter(col("status") != ACCEPTED).select(
            *order_columns, "line_text", "reason"
        )
        stored_df = store(rejected_df, join_path(folder, f"{name}_rejected"))
        _log_warnings(value_counts(stored_df, ["reason"]), name, "lines rejected for")

    def write_header_faults() -> None:
        faults_df = csv_lines.header_faults(headers, list(column_types))
        stored_df = store(faults_df, join_path(folder, f"{name}_header_faults"))
        _log_warnings(value_counts(stored_df, ["fault"]), name, "header columns are")

    def write_nulled_counts() -> None:
        nulled_df = accepted_df.select(explode("nulled").alias("column_name"))
        stored_df = store(
            value_counts(nulled_df, ["column_name"]),
            join_path(folder, f"{name}_nulled"),
        )
        _log_warnings(stored_df, name, "values read as null in")

    writers = (
        write_table,
        write_rejected_lines,
        write_header_faults,
        write_nulled_counts,
    )
    return run_concurrently(lines_df.sparkSession, *writers)[0]


def _log_warnings(counts_df: DataFrame, table_name: str, message: str) -> None:
    for value, count in sorted(counts_df.collect()):
        log.warning("%s: %d %s %s", table_name, count, message, value)
