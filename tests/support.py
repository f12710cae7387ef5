"""Shared test helpers."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillwatch.definitions import sql_definitions
from tillwatch.schema import TABLE_TYPES
from tillwatch.sources.workspace import ensure_shared_folder

# Disable auto-broadcast joins and partition coalescing so small tables get large-table plans.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

FORBIDDEN_OPERATORS = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def frees_earlier_checkpoints(
    spark: SparkSession, action: Callable[[], object]
) -> bool:
    """Return whether an action's checkpoints are cleaned up within three reruns."""
    ensure_shared_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    action()
    new_paths = set(checkpoint_dir.iterdir()) - existing_paths
    for _ in range(3):
        # Python releases JVM references and Spark deletes checkpoint files asynchronously.
        time.sleep(1.5)
        action()
        if not any(path.exists() for path in new_paths):
            return True
    return False


def run_sql_definition(job_name: str, data_dir: str | Path) -> pa.Table:
    """Run a job's SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_TYPES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql_definitions()[job_name]))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable = [field for field in expected.schema if not pa.types.is_list(field.type)]
    floats_last = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(expected_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name}: nulls differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def tuples(rows: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def brute_force_auc(scores: Iterable[float], labels: Iterable[int]) -> float | None:
    """Compute ROC AUC by comparing all (positive, negative) pairs, counting ties as 0.5."""
    scores = np.array(list(scores))
    labels = np.array(list(labels))
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)
