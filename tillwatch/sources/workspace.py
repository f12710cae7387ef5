"""Manage the shared folder that holds job checkpoints and default outputs.

The folder is set by ``spark.checkpoint.dir``. Data written there survives the loss of the executor
that wrote it.
"""

from __future__ import annotations

import gc
import tempfile
import threading
import time
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources.storage import join_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SETUP_LOCK = threading.Lock()

# For tables with fewer values, the space reclaimed does not justify a garbage collection pause.
_MIN_RELEASED_VALUES = 25_000_000

# Python notifies the JVM of released references only once per second.
_REPORTING_SECONDS = 1.2

_SECONDS_BETWEEN_RELEASES = 15


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, setting the checkpoint directory if needed.

    Only a local session may leave it unconfigured, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_temp_folder(sc.master))
        return configured_dir or sc.getCheckpointDir()


def _create_local_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="tillwatch-")


def resolve_output_folder(
    spark: SparkSession, purpose: str, chosen: str | None = None
) -> str:
    """Return ``chosen`` if given, otherwise a unique path under the shared folder."""
    return (
        str(chosen)
        if chosen
        else join_path(ensure_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")
    )


def store(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and return a DataFrame with truncated lineage."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows``, and evaluate the named SQL aggregates over them in the same pass."""
    observation = Observation()
    metric_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return checkpoint(rows.observe(observation, *metric_exprs)), observation.get


def release_unused_storage(spark: SparkSession, values: int) -> None:
    """Trigger cleanup of unreferenced shuffles and checkpoints before a large write.

    ``values`` is the number of values about to be written. Spark cleans up only after garbage
    collection on the driver, which may not run for half an hour on an idle driver.
    """
    if values >= _MIN_RELEASED_VALUES:
        gc.collect()
        time.sleep(_REPORTING_SECONDS)
        spark._jvm.System.gc()


@contextmanager
def releasing_unused(spark: SparkSession, values: int) -> Iterator[None]:
    """Call ``release_unused_storage`` periodically during a long operation with many shuffles."""
    stop_event = threading.Event()

    def run_cleanup_loop() -> None:
        while not stop_event.is_set():
            release_unused_storage(spark, values)
            stop_event.wait(_SECONDS_BETWEEN_RELEASES)

    cleanup_thread = threading.Thread(target=run_cleanup_loop, daemon=True)
    cleanup_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        cleanup_thread.join()


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, such as model settings, without Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
