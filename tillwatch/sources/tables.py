"""Read the input tables from a folder and conform them to their declared schemas.

A table is read from ``<name>.parquet``, falling back to ``<name>.csv``; either may be a file or a
folder. Wide CSV inputs are converted to Parquet in the shared folder on read, with reports on any
rejected data. In all other CSV tables, a malformed line or value raises an error.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.operators.columns import (
    SchemaError,
    normalize_column_name,
    conform_to_schema,
)
from tillwatch.operators.enrichment import enrich
from tillwatch.operators.reshaping import tagged_union
from tillwatch.schema import (
    ID,
    LABEL,
    SPLIT_TAG,
    SPLIT_NAMES,
    TABLE_TYPES,
    TRAIN,
    WIDE_INPUTS,
)
from tillwatch.session import map_concurrently, run_concurrently
from tillwatch.sources import csv_lines, storage
from tillwatch.sources.csv_folders import read_csv
from tillwatch.sources.wide_csv import convert_lines_to_parquet
from tillwatch.sources.workspace import resolve_output_folder

FILES_PER_BATCH = 1_000

_SMALL_INPUT_BYTES_PER_CORE = 128 * 1024**2
_MAX_REPORTED_ERRORS = 20

log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Read some or all columns of a table. A missing or undeclared column raises an error naming it.

    A single small file is read by one task. For expensive per-row work, ``spread_by`` names a key
    used to repartition such a table across all cores. Other tables are not repartitioned.
    """
    path = _resolve_table_path(spark, data_dir, name)
    if path.endswith(".csv") and name in WIDE_INPUTS:
        source_df = _convert_csv_table(spark, path, name, columns)
    else:
        source_df = _read_raw_table(spark, path, strict=True)
    df = conform_to_schema(source_df, TABLE_TYPES[name], columns, name, strict=True)
    if spread_by and storage.is_file(spark, path):
        num_cores = spark.sparkContext.defaultParallelism
        if storage.size_bytes(spark, path) <= num_cores * _SMALL_INPUT_BYTES_PER_CORE:
            return df.repartition(num_cores, spread_by)
    return df


def read_unchecked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all available columns of a table, for reports that must also handle malformed input."""
    path = _resolve_table_path(spark, data_dir, name)
    source_df = _read_raw_table(spark, path, strict=False)
    source_types = {
        normalize_column_name(column): dtype for column, dtype in source_df.dtypes
    }
    target_types = {
        column: TABLE_TYPES[name].get(column, dtype)
        for column, dtype in source_types.items()
    }
    return conform_to_schema(source_df, target_types, table=name)


def read_side(
    spark: SparkSession,
    data_dir: str,
    side: int,
    columns: Sequence[str],
    identity: Sequence[str] = (),
    *,
    spread: bool = False,
) -> DataFrame:
    """Read one row per transaction in a split, with its ID, ``columns`` and ``identity`` columns.

    ``spread`` repartitions a small table across all cores, as described in ``read_table``.
    """
    split_name = SPLIT_NAMES[side]

    def read_transactions() -> DataFrame:
        selected_columns = [
            c for c in dict.fromkeys([ID, *columns]) if c != LABEL or side == TRAIN
        ]
        partition_key = ID if spread else None
        return read_table(
            spark,
            data_dir,
            f"{split_name}_transaction",
            selected_columns,
            spread_by=partition_key,
        )

    def read_identity() -> DataFrame:
        return read_table(spark, data_dir, f"{split_name}_identity", [ID, *identity])

    if not identity:
        return read_transactions()
    return enrich(*run_concurrently(spark, read_transactions, read_identity), ID)


def read_splits(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    identity: Sequence[str] = (),
    *,
    spread: bool = False,
) -> DataFrame:
    """Union train and test rows, tagged by split. The label, if requested, is null for test rows."""
    read_split = partial(
        read_side, spark, data_dir, columns=columns, identity=identity, spread=spread
    )
    return tagged_union(
        dict(zip(SPLIT_NAMES, map_concurrently(spark, read_split, SPLIT_NAMES))),
        SPLIT_TAG,
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet table as a file stream, including files that arrive later."""
    path = storage.join_path(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    if storage.is_file(spark, path):
        # The file stream source requires a folder or a glob, so pass a single file as a glob.
        path = storage.join_path(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return conform_to_schema(reader.parquet(path), TABLE_TYPES[name], columns, name)


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    parquet_path, csv_path = (
        storage.join_path(data_dir, f"{name}.{ext}") for ext in ("parquet", "csv")
    )
    return (
        csv_path
        if not storage.exists(spark, parquet_path) and storage.exists(spark, csv_path)
        else parquet_path
    )


def _read_raw_table(spark: SparkSession, path: str, *, strict: bool) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    if path.endswith("_identity.csv"):
        # Only the device descriptions in identity records can contain line breaks.
        return csv_lines.parse_as_strings(csv_lines.read_records(spark, path))
    return read_csv(spark, path, strict=strict)


def _convert_csv_table(
    spark: SparkSession, path: str, name: str, columns: Sequence[str] | None
) -> DataFrame:
    read_fn = (
        csv_lines.read_records if name.endswith("_identity") else csv_lines.read_lines
    )
    lines_df = read_fn(spark, path)
    headers = csv_lines.extract_file_headers(lines_df)
    declared_columns = list(TABLE_TYPES[name])
    faults_df = csv_lines.header_faults(headers, declared_columns)
    is_fatal = (col("fault") == "unknown") | col("column_name").isin(
        list(columns or declared_columns)
    )
    if fatal_faults := faults_df.filter(is_fatal).take(_MAX_REPORTED_ERRORS):
        raise SchemaError(
            "; ".join(f"{c} is {fault} in {file}" for file, fault, c in fatal_faults)
        )
    folder = resolve_output_folder(spark, "converted")
    log.info("converting %s; what is set aside is kept in %s", path, folder)
    return convert_lines_to_parquet(lines_df, headers, name, folder, empty_text=True)
