"""Test how many times expensive jobs scan their input, summed across all their Spark jobs."""

from datetime import datetime

import pytest

from tests.events import recorded
from tests.support import FORBIDDEN_OPERATORS, sample_dir
from tillwatch.operators import graph
from tillwatch.plans.encoding import frequency_encode
from tillwatch.plans.entities import (
    point_in_time_entity_features,
    trailing_card_features,
)
from tillwatch.plans.ingest import load_transaction_csv
from tillwatch.sources.tables import read_table
from tillwatch.sources.workspace import create_small_dataframe
from tillwatch.streaming.payments import DailyTotals

TRAIN_ROWS = 520


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (frequency_encode, 2),
        (trailing_card_features, 3),
        (point_in_time_entity_features, 3),
    ],
)
def test_input_scan_count_is_bounded(spark, tmp_path, job, scans):
    with recorded(spark, tmp_path / "log") as activity:
        job(spark, sample_dir("sf0.001")).collect()
    assert 0 < activity.rows_scanned("train_transaction") <= scans * TRAIN_ROWS
    assert not activity.operators() & FORBIDDEN_OPERATORS


def test_valid_and_malformed_lines_are_written_in_one_scan(spark, tmp_path):
    line_count = read_table(spark, sample_dir("sf0.001"), "transaction_lines").count()
    with recorded(spark, tmp_path / "log") as activity:
        load_transaction_csv(spark, sample_dir("sf0.001")).collect()
    assert activity.rows_scanned("transaction_lines") == line_count


def test_small_batch_merge_avoids_full_table_scan(spark, tmp_path):
    def create_deliveries(start_id, count):
        return spark.range(start_id, start_id + count, 1, 1).selectExpr(
            "id AS transactionid",
            f"TIMESTAMP_NTZ '{datetime(2019, 1, 1)}' AS arrived_at",
            f"id + {start_id} AS delivery_id",
            "id % 500 AS card1",
            "id div 1000 * 86400 AS transactiondt",
            "1.5D AS transactionamt",
        )

    totals = DailyTotals(spark, f"{tmp_path}/store")
    for day in range(5):
        totals.merge(create_deliveries(1_000 * day, 1_000), day)
    with recorded(spark, tmp_path / "log") as activity:
        totals.merge(create_deliveries(4_990, 20), 5)
    assert 0 < activity.rows_scanned("store") <= 1_500
    assert totals.read().groupBy().sum("payment_count").first()[0] == 5_010


def test_edges_are_pruned_as_bfs_progresses(spark, monkeypatch):
    edge_counts = []
    original_next_level = graph._next_level

    def next_level_spy(edges, *levels):
        edge_counts.append(edges.count())
        return original_next_level(edges, *levels)

    monkeypatch.setattr(graph, "_next_level", next_level_spy)
    chains = spark.range(300).selectExpr("id AS src", "id + 50 AS dst")
    sources = create_small_dataframe(
        spark, [(node, 0) for node in range(50)], "node bigint, origin bigint"
    )
    assert (
        graph.find_nearest_sources(chains, sources)
        .filter("distance = node div 50")
        .count()
        == 350
    )
    assert (
        edge_counts == sorted(edge_counts, reverse=True)
        and edge_counts[-1] < edge_counts[0] / 4
    )
