"""Test that streaming results are consistent across batch sizes, restarts and late-arriving files."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_table, run_sql_definition, sample_dir, tuples
from tests.tables import generate_edge_case_tables, write_tables
from tillwatch.definitions import sql_definitions
from tillwatch.jobs import all_jobs
from tillwatch.models.boosting import BoostingSettings
from tillwatch.sources.batch_table import BatchTable
from tillwatch.sources.tables import read_table
from tillwatch.streaming.ingest import stream_csv_ingest, stream_identity_join
from tillwatch.streaming.serving import FeedScorer, stream_score_feed

STREAMS = [name for name in sql_definitions() if name.startswith("stream_")]


def run_with_restart(monkeypatch, run):
    """Fail right after the first table merge of the second micro-batch, then restart the stream."""
    original_merge = BatchTable.merge

    def merge_then_fail(table, df, batch, **options):
        original_merge(table, df, batch, **options)
        if batch == 1:
            raise InterruptedError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "merge", merge_then_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run()
    return run()


@pytest.mark.parametrize("name", STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = all_jobs()[name]
    result_df = run_with_restart(
        monkeypatch, lambda: job(spark, awkward_dir, tmp_path, 1)
    )
    assert_same_table(result_df, run_sql_definition(name, awkward_dir))


def test_ingest_output_matches_reported_counts(spark, awkward_dir, tmp_path):
    file_counts = stream_csv_ingest(
        spark, awkward_dir, tmp_path, files_per_batch=2
    ).collect()
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted/0*")
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected/0*")
    assert_same_table(
        accepted_df, run_sql_definition("load_transaction_csv", awkward_dir)
    )
    assert rejected_df.dropna(subset="reason").count() == sum(
        row.rejected_lines for row in file_counts
    )


@pytest.mark.parametrize("late", ["test_identity", "test_transaction"])
def test_identity_join_handles_late_data_on_either_side(spark, tmp_path, late):
    tables = generate_edge_case_tables()
    data_dir = write_tables(tmp_path / "in", tables | {late: []})
    initial_df = stream_identity_join(spark, data_dir, tmp_path / "out")
    assert initial_df.filter("has_identity").count() == 0
    write_tables(tmp_path / "in", {late: tables[late]})
    result_df = stream_identity_join(spark, data_dir, tmp_path / "out")
    assert_same_table(result_df, run_sql_definition("stream_identity_join", data_dir))


def test_streaming_scores_match_saved_model_batch_scores(
    spark, awkward_dir, tmp_path, monkeypatch
):
    settings = BoostingSettings(trees=3, max_leaves=4)
    stream_scores_df = run_with_restart(
        monkeypatch,
        lambda: stream_score_feed(spark, awkward_dir, tmp_path, 1, settings),
    ).drop("holdout_auc")
    feed_df = read_table(spark, awkward_dir, "transaction_feed")
    batch_scores_df = FeedScorer.load(spark, str(tmp_path)).score(feed_df)
    assert tuples(stream_scores_df) == tuples(
        batch_scores_df.select(*stream_scores_df.columns)
    )


def test_feed_model_meets_holdout_auc_threshold(spark):
    assert stream_score_feed(spark, sample_dir("sf0.01")).first().holdout_auc >= 0.7
