"""Track which input files have been ingested into a table, so late-arriving files are not missed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwatch.operators.reshaping import union_all
from tillwatch.sources import storage

_INTAKES = "_intakes"
_BEGUN = "begun"
_FINISHED = "finished"


@dataclass(frozen=True)
class IngestBatch:
    """A set of files that are ingested together.

    ``generation`` is incremented when a previously ingested file is modified or deleted. That
    batch contains all files, and a table whose writes are not idempotent must be rebuilt from it.
    """

    number: int
    generation: int
    files: list[str]

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows in this batch's files. Other files are not opened."""
        return df.filter(_file_version().isin(self.files))


def iter_pending_batches(folder: str, *dfs: DataFrame) -> Iterator[IngestBatch]:
    """Yield any batch left incomplete by an interrupted run, then a batch of new files, if any.

    A batch is marked complete when the caller requests the next one. Only file listings are
    collected, which Spark already holds in order to plan a scan.
    """
    spark = dfs[0].sparkSession
    versions_df = union_all(df.select(_file_version()) for df in dfs)
    current_files = {version for (version,) in versions_df.distinct().collect()}

    def metadata_path(*parts: str) -> str:
        return storage.join_path(folder, _INTAKES, *parts)

    num_started = len(storage.list_names(spark, metadata_path(_BEGUN)))
    history = [
        IngestBatch(**storage.read_json(spark, metadata_path(f"{n}.json")))
        for n in range(num_started)
    ]
    generation = history[-1].generation if history else 0
    batches = [batch for batch in history if batch.generation == generation]
    seen_files = {file for batch in batches for file in batch.files}
    if not seen_files <= current_files:
        generation, batches, seen_files = generation + 1, [], set()
    if current_files - seen_files or not batches:
        batches.append(
            IngestBatch(num_started, generation, sorted(current_files - seen_files))
        )
        storage.write_json(
            spark, metadata_path(f"{num_started}.json"), asdict(batches[-1])
        )
        storage.create_marker(spark, metadata_path(_BEGUN, str(num_started)))

    completed_markers = storage.list_names(spark, metadata_path(_FINISHED))
    for batch in batches:
        if (marker := f"{batch.generation}-{batch.number}") not in completed_markers:
            yield batch
            storage.create_marker(spark, metadata_path(_FINISHED, marker))


def get_last_completed_generation(spark: SparkSession, folder: str) -> int:
    """Return the latest generation that has a completed batch."""
    markers = storage.list_names(spark, storage.join_path(folder, _INTAKES, _FINISHED))
    return max((int(marker.partition("-")[0]) for marker in markers), default=0)


def _file_version() -> Column:
    return expr(
        "concat_ws(' ', _metadata.file_path, _metadata.file_size,"
        " unix_millis(_metadata.file_modification_time))"
    )
