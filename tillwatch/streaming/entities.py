"""Streaming statistics for entities (inferred customers)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr, isnull

from tillwatch.jobs import job
from tillwatch.operators.aggregates import statistic_sql
from tillwatch.operators.reshaping import union_all
from tillwatch.operators.versions import deduplicate_rows, newest_per_key
from tillwatch.plans.entities import ENTITY_INPUTS, with_entity_key
from tillwatch.schema import AMOUNT, DOMAIN, ENTITY_KEY, TIME
from tillwatch.sources.batch_table import BatchTable
from tillwatch.sources.storage import join_path
from tillwatch.sources.tables import FILES_PER_BATCH, stream_table
from tillwatch.sources.workspace import resolve_output_folder
from tillwatch.streaming.runner import run_stateful_stream


@job
def stream_entity_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each entity's row count, amount statistics and exact distinct email domain count.

    To keep state rows a fixed size, the job counts deduplicated (entity, domain) pairs instead of
    storing a set of domains per entity. Each micro-batch upserts the entities that it changed.
    """
    columns = [*ENTITY_INPUTS, AMOUNT, DOMAIN]
    transactions_df = with_entity_key(
        stream_table(spark, data_dir, "test_transaction", columns, files_per_batch)
    )
    distinct_domains_df = deduplicate_rows(
        transactions_df.dropna(subset=[DOMAIN]).select(*ENTITY_KEY, DOMAIN)
    )
    events_df = union_all(
        [transactions_df.select(*ENTITY_KEY, TIME, AMOUNT), distinct_domains_df]
    )
    stats_df = events_df.groupBy(*ENTITY_KEY).agg(
        count_if(isnull(DOMAIN)).alias("row_count"),
        F.max(TIME).alias("last_dt"),
        avg(AMOUNT).alias("amount_mean"),
        expr(statistic_sql("std", AMOUNT)).alias("amount_std"),
        count(DOMAIN).alias("domain_count"),
    )

    folder = resolve_output_folder(spark, "entity-stats", out_dir)
    deduplicate = partial(newest_per_key, keys=ENTITY_KEY, order=["row_count"])
    table = BatchTable(
        spark, join_path(folder, "entities"), stats_df.schema, deduplicate
    )
    run_stateful_stream(stats_df, folder, partial(table.merge, folded=True))
    return table.read()
