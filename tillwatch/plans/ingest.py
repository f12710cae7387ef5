"""CSV ingestion and export jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schema
from tillwatch.jobs import job
from tillwatch.operators.aggregates import value_counts
from tillwatch.schema import ID, LABEL, TRAIN
from tillwatch.session import run_concurrently
from tillwatch.sources import csv_lines
from tillwatch.sources.csv_folders import read_csv_with_schema, write_csv
from tillwatch.sources.storage import join_path
from tillwatch.sources.tables import read_side, read_table
from tillwatch.sources.workspace import resolve_output_folder, store

_EXPORT_PREVIEW_COLUMNS = (
    ID,
    "transactiondt",
    "transactionamt",
    "productcd",
    "card1",
    "card4",
    "card6",
    "addr1",
    "dist1",
    "p_emaildomain",
    "r_emaildomain",
    "c1",
    "d1",
    "d8",
    "d9",
    *schema.M_COLUMNS,
    "v1",
    "v127",
    "v320",
    LABEL,
    "id_01",
    "id_02",
    "id_11",
    "id_12",
    "id_15",
    "id_16",
    "id_23",
    "id_24",
    "id_27",
    "id_28",
    "id_29",
    "id_30",
    "id_31",
    "id_33",
    "id_34",
    "id_35",
    "id_36",
    "id_37",
    "id_38",
    "devicetype",
    "deviceinfo",
)

log = logging.getLogger(__name__)


def parse_transaction_lines(lines_df: DataFrame) -> csv_lines.ParsedLines:
    """Validate and parse transaction CSV lines, mapping fields to the base schema by position."""
    return csv_lines.parse_by_position(
        lines_df, schema.BASE_TYPES, ID, header_start="TransactionID"
    )


@job
def load_transaction_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid transaction CSV lines into a typed table and quarantine malformed lines."""
    parsed = parse_transaction_lines(read_table(spark, data_dir, "transaction_lines"))
    return _write_parsed_lines(
        parsed, resolve_output_folder(spark, "transactions", out_dir)
    )


@job
def load_identity_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load identity CSV files into one typed table, normalizing header names and column order.

    Malformed lines are quarantined. Each header's missing and extra columns are recorded separately.
    """
    folder = resolve_output_folder(spark, "identities", out_dir)
    lines_df = read_table(spark, data_dir, "identity_lines")
    headers = csv_lines.extract_file_headers(lines_df)

    def report_header_errors() -> None:
        errors_df = csv_lines.header_faults(headers, list(schema.IDENTITY_TYPES))
        _log_counts(
            store(errors_df, join_path(folder, "header_faults")),
            "fault",
            "header columns",
        )

    def parse_and_write_lines() -> DataFrame:
        parsed = csv_lines.parse_by_header(lines_df, headers, schema.IDENTITY_TYPES, ID)
        return _write_parsed_lines(parsed, folder)

    return run_concurrently(spark, parse_and_write_lines, report_header_errors)[0]


@job
def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each transaction file's schema, showing where bad values make numeric columns strings."""
    lines_df = read_table(spark, data_dir, "transaction_lines", spread_by="line_id")
    return csv_lines.infer_types(lines_df)


@job
def export_joined_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the labelled, joined train table to CSV losslessly and read back the preview columns."""
    folder = join_path(resolve_output_folder(spark, "export", out_dir), "train_joined")
    columns = [*schema.KEPT_COLUMNS, LABEL]
    joined_df = read_side(
        spark, data_dir, TRAIN, columns, schema.IDENTITY_FIELDS, spread=True
    )
    write_csv(joined_df, folder)
    return read_csv_with_schema(spark, folder, joined_df.schema).select(
        *_EXPORT_PREVIEW_COLUMNS
    )


def _write_parsed_lines(parsed: csv_lines.ParsedLines, folder: str) -> DataFrame:
    parsed = parsed.computed()

    def write_rejected() -> None:
        _log_counts(
            store(parsed.rejected(), join_path(folder, "rejected")),
            "reason",
            "lines rejected",
        )

    def write_accepted() -> DataFrame:
        return store(parsed.accepted(), join_path(folder, "accepted"))

    return run_concurrently(parsed.lines.sparkSession, write_accepted, write_rejected)[
        0
    ]


def _log_counts(df: DataFrame, group_col: str, description: str) -> None:
    for value, count in value_counts(df, [group_col]).collect():
        log.info("%d %s: %s", count, description, value)
