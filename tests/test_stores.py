"""Test that persisted tables stay consistent across failures, retries and replayed batches."""

import gzip
from functools import partial
from types import SimpleNamespace

import pyarrow.csv
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_table, run_sql_definition, tuples
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.versions import newest_per_key
from tillwatch.plans.incremental import StoredGroupStatistics, StoredLabels
from tillwatch.schema import TRAIN
from tillwatch.sources.batch_table import BatchTable
from tillwatch.sources.tables import read_side, read_table
from tillwatch.sources.workspace import (
    resolve_output_folder,
    ensure_shared_folder,
    create_small_dataframe,
)

VERSIONED_SCHEMA = "k int, at int"


def inject_failure(df):
    return df.repartition(1).filter(
        expr("assert_true(rand() > 1, 'power cut') IS NULL")
    )


def session_without_checkpoints(master, settings):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_checkpoint_dir():
    configured_session = session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert ensure_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(session_without_checkpoints("yarn", {}))


def test_default_output_folders_are_unique_under_shared_folder(spark):
    first, second = (resolve_output_folder(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(ensure_shared_folder(spark))


def test_merge_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), VERSIONED_SCHEMA)
    assert tuples(table.read()) == []
    df = create_small_dataframe(spark, [(1, 1)], VERSIONED_SCHEMA)
    assert [table.merge(df, batch_id) for batch_id in (0, "a-b", 0)] == [
        True,
        True,
        False,
    ]
    assert tuples(table.read()) == [(1, 1), (1, 1)]


def test_upserts_remain_correct_across_compactions(spark, tmp_path):
    keep_latest = partial(newest_per_key, keys=["k"], order=["at"])
    table = BatchTable(
        spark,
        str(tmp_path),
        VERSIONED_SCHEMA,
        keep_latest,
        rewrite_every=2,
        sorted_by="k",
    )
    expected = {}
    for batch_id, (key, version) in enumerate(
        [(1, 5), (2, 1), (1, 3), (2, 7), (3, 0), (1, 9)]
    ):
        table.merge(
            create_small_dataframe(
                spark, [(key, version), (key, version - 1)], VERSIONED_SCHEMA
            ),
            batch_id,
        )
        expected[key] = max(version, expected.get(key, version))
        assert tuples(table.read()) == sorted(expected.items())
    assert len(table.superseded_folders()) == 4
    key_lookup = Lookup.of(create_small_dataframe(spark, [(2,)], "k int"), ["k"])
    assert tuples(table.read(keys=key_lookup)) == [(2, 7)]


def test_failed_merge_leaves_statistics_readable(spark, tmp_path):
    ddl = "k int, x double, c string"
    first_df = create_small_dataframe(spark, [(1, 1.0, "a"), (None, 5.0, None)], ddl)
    second_df = create_small_dataframe(spark, [(1, 3.0, "a"), (2, 4.0, "b")], ddl)
    stats_store = StoredGroupStatistics(first_df, str(tmp_path), ["k"], "x", "c")
    stats_store.merge(first_df, "january")
    before = tuples(stats_store.read())
    with pytest.raises(Exception, match="power cut"):
        stats_store.merge(inject_failure(second_df), "february")
    assert tuples(stats_store.read()) == before

    assert [stats_store.merge(second_df, "february") for _ in range(2)] == [True, False]
    assert tuples(stats_store.read()) == [
        (None, 1, 0.25, 5.0, None, 0),
        (1, 2, 0.5, 2.0, 2**0.5, 1),
        (2, 1, 0.25, 4.0, None, 1),
    ]


def test_merge_reports_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    label_store = StoredLabels(spark, str(tmp_path))
    label_store.add_transactions(read_side(spark, awkward_dir, TRAIN, ["isfraud"]))
    reports_df = read_table(spark, awkward_dir, "label_reports")
    for predicate in ("report_id >= 30", "report_id < 50", "report_id >= 30"):
        label_store.merge_reports(reports_df.filter(predicate))
    current_df = label_store.current()
    expected = run_sql_definition("merge_label_reports", awkward_dir).select(
        current_df.columns
    )
    assert_same_table(current_df, expected)
    unmatched_df = reports_df.filter("transactionid = 3").distinct()
    assert_same_table(
        label_store.unmatched_reports().select(*unmatched_df.columns), unmatched_df
    )


@pytest.fixture
def feature_rows(spark):
    records = [(1, 0.5, 1), (0, 1.5, None)]
    return create_small_dataframe(
        spark, records, "train_label int, x double, isfraud int"
    )


def wide_features(spark):
    feature_exprs = (f"id % {index + 2} / 7 AS x{index}" for index in range(30))
    label_exprs = "int(id % 2) AS train_label", "int(id % 5 = 0) AS isfraud"
    return spark.range(0, 2_000, 1, 2).selectExpr("id", *label_exprs, *feature_exprs)
