"""Streaming jobs that ingest raw records into tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillwatch.jobs import job
from tillwatch.operators.reshaping import union_all
from tillwatch.operators.versions import newest_per_key
from tillwatch.plans.ingest import parse_transaction_lines
from tillwatch.schema import AMOUNT, CARD, DEVICE, ID, TIME
from tillwatch.session import run_concurrently
from tillwatch.sources.batch_table import BatchTable
from tillwatch.sources.csv_lines import merge_tallies
from tillwatch.sources.storage import join_path
from tillwatch.sources.tables import FILES_PER_BATCH, stream_table
from tillwatch.sources.workspace import resolve_output_folder
from tillwatch.streaming.runner import run_stateless_stream, run_stateful_stream


@job
def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Route transaction lines to a typed table or a quarantine table; return per-file counts."""
    folder = resolve_output_folder(spark, "ingest", out_dir)
    lines_df = stream_table(
        spark, data_dir, "transaction_lines", files_per_batch=files_per_batch
    )
    parsed = parse_transaction_lines(lines_df)
    accepted_table = BatchTable(
        spark, join_path(folder, "accepted"), parsed.accepted().schema
    )
    rejected_table = BatchTable(
        spark, join_path(folder, "rejected"), parsed.rejected().schema
    )
    counts_table = BatchTable(
        spark, join_path(folder, "tallies"), parsed.tally().schema, merge_tallies
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = replace(parsed, lines=batch_df).computed()
        run_concurrently(
            spark,
            lambda: accepted_table.merge(batch.accepted(), batch_id),
            lambda: rejected_table.merge(batch.rejected(), batch_id),
            lambda: counts_table.merge(batch.tally(), batch_id, folded=True),
        )

    run_stateless_stream(parsed.lines, folder, write_batch)
    return counts_table.read()


@job
def stream_identity_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join test transactions to their identity records, regardless of arrival order or delay.

    A stream-stream outer join would require a watermark. Instead, both streams are unioned and
    grouped by transaction ID: a transaction is written immediately, then upserted when its
    identity record arrives.
    """
    sources = {
        "payment": ("test_transaction", [TIME, AMOUNT, CARD]),
        "record": ("test_identity", [DEVICE, "devicetype", "deviceinfo"]),
    }
    events_df = union_all(
        stream_table(
            spark, data_dir, table_name, [ID, *columns], files_per_batch
        ).select(ID, struct(*columns).alias(source))
        for source, (table_name, columns) in sources.items()
    )
    merged_df = events_df.groupBy(ID).agg(
        *(F.max(source).alias(source) for source in sources)
    )
    joined_df = merged_df.filter("payment IS NOT NULL").selectExpr(
        ID, "payment.*", "record IS NOT NULL AS has_identity", "record.*"
    )

    folder = resolve_output_folder(spark, "identity-join", out_dir)
    deduplicate = partial(newest_per_key, keys=[ID], order=["has_identity"])
    table = BatchTable(
        spark, join_path(folder, "joined"), joined_df.schema, deduplicate
    )
    run_stateful_stream(joined_df, folder, partial(table.merge, folded=True))
    return table.read()
