"""Link entities through shared devices to identify households and fraud rings.

The graph is bipartite: entities and devices are nodes, and an edge means an entity used a device.
A device shared by a million entities therefore adds a million edges, not one per entity pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    when,
)

from tillwatch.jobs import job
from tillwatch.operators.graph import connected_components, find_nearest_sources
from tillwatch.operators.lookups import Lookup, join_lookups, inner_join_lookup
from tillwatch.operators.reshaping import filter_by_tag
from tillwatch.plans.entities import read_entity_rows
from tillwatch.schema import DEVICE, ENTITY_KEY, ID, LABEL, SPLIT_TAG, TEST
from tillwatch.session import run_concurrently
from tillwatch.sources.workspace import checkpoint


@job
def link_entities_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity with the ID, size and fraud count of its device graph component."""
    entity_lookup, edges_df = _build_device_graph(
        read_entity_rows(spark, data_dir, [LABEL], [DEVICE])
    )
    members_df = join_lookups(entity_lookup.table, connected_components(edges_df))
    members_df = members_df.withColumn("component", coalesce("component", "node"))
    component_stats_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("group_id"),
        count("*").alias("group_entities"),
        F.sum("row_count").alias("group_rows"),
        F.sum("fraud_count").alias("group_frauds"),
    )
    enriched_df = join_lookups(members_df, Lookup.of(component_stats_df, ["component"]))
    return enriched_df.select(
        *ENTITY_KEY, "group_id", "group_entities", "group_rows", "group_frauds"
    )


@job
def hops_to_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-device hops from each test transaction to the nearest known-fraud entity."""
    df = read_entity_rows(spark, data_dir, [LABEL], [DEVICE])
    entity_lookup, edges_df = _build_device_graph(df)
    fraud_nodes_df = entity_lookup.table.filter("fraud_count > 0").selectExpr(
        "node", "first_fraud_id AS origin"
    )
    # One hop spans two edges: entity -> device -> entity.
    reachable_df = inner_join_lookup(
        entity_lookup.table,
        Lookup.of(find_nearest_sources(edges_df, fraud_nodes_df), ["node"]),
    )
    hops_df = reachable_df.selectExpr(
        *ENTITY_KEY, "int(distance div 2) AS hops", "origin AS fraud_transactionid"
    )
    enriched_df = join_lookups(
        filter_by_tag(df, SPLIT_TAG, TEST), Lookup.of(hops_df, ENTITY_KEY)
    )
    return enriched_df.select(ID, "hops", "fraud_transactionid")


def _build_device_graph(df: DataFrame) -> tuple[Lookup, DataFrame]:
    """Return an entity lookup with node IDs, and the edges from entities to shared devices.

    Entity node IDs are non-negative and device node IDs are negative. Checkpointing keeps the
    generated IDs stable.
    """
    fraud_id = when(col(LABEL) == 1, col(ID))
    entity_stats_df = df.groupBy(*ENTITY_KEY).agg(
        F.min(ID).alias("first_id"),
        count("*").alias("row_count"),
        count(fraud_id).alias("fraud_count"),
        F.min(fraud_id).alias("first_fraud_id"),
    )
    entity_lookup, entity_devices_df = run_concurrently(
        df.sparkSession,
        lambda: Lookup.of(
            entity_stats_df.withColumn("node", monotonically_increasing_id()),
            ENTITY_KEY,
        ),
        lambda: checkpoint(
            df.dropna(subset=[DEVICE]).select(*ENTITY_KEY, DEVICE).distinct()
        ),
    )
    shared_devices_df = entity_devices_df.groupBy(DEVICE).count().filter("count > 1")
    device_nodes_df = shared_devices_df.select(
        DEVICE, (-1 - monotonically_increasing_id()).alias("dst")
    )
    edges_df = join_lookups(
        inner_join_lookup(entity_devices_df, Lookup.of(device_nodes_df, [DEVICE])),
        entity_lookup,
    )
    return entity_lookup, edges_df.selectExpr("node AS src", "dst")
