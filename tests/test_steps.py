"""End-to-end tests for the feature recipe and the two production steps."""

import logging
from dataclasses import replace

import pyarrow.csv
import pyarrow.parquet
import pytest
from pyspark.sql.functions import lit
from tests.support import assert_same_table, run_sql_definition, sample_dir, tuples
from tillwatch.__main__ import main
from tillwatch.operators.columns import SchemaError
from tillwatch.plans.features import build_feature_tables, preprocess_transactions
from tillwatch.plans.recipe import FeatureRecipe, feature_columns
from tillwatch.plans.shaping import conform_and_stack
from tillwatch.plans.training import LIGHT_MODEL
from tillwatch.schema import IDENTITY_FIELDS, KEPT_COLUMNS, TEST, TRAIN
from tillwatch.sources.tables import read_side

INPUTS = ["train_transaction", "train_identity", "test_transaction", "test_identity"]
LINE_COLUMNS = ["line_id", "file_name", "line_no", "line_text"]
TWO_TREE_MODEL = replace(LIGHT_MODEL, trees=2)


def read_sample_table(name, scale="sf0.001"):
    return pyarrow.parquet.read_table(f"{sample_dir(scale)}/{name}.parquet")


def test_cli_runs_job_by_name(spark, tmp_path, capsys):
    main(["job", "value_shares", sample_dir("sf0.001")])
    assert "cumulative_share" in capsys.readouterr().out
    main(
        ["job", "value_shares", sample_dir("sf0.001"), "--result", f"{tmp_path}/shares"]
    )
    expected = run_sql_definition("value_shares", sample_dir("sf0.001"))
    assert_same_table(spark.read.parquet(f"{tmp_path}/shares"), expected)


@pytest.mark.parametrize("job", [preprocess_transactions, conform_and_stack])
def test_labels_are_written_to_separate_table(spark, tmp_path, job):
    job(spark, sample_dir("sf0.001"), tmp_path)
    expected = read_sample_table("train_transaction").select(
        ["transactionid", "isfraud"]
    )
    labels_df = spark.read.parquet(f"{tmp_path}/labels")
    assert_same_table(labels_df.withColumnRenamed("txn_id", "transactionid"), expected)


@pytest.mark.parametrize("job", [build_feature_tables, conform_and_stack])
def test_schema_drift_error_lists_mismatched_columns(spark, tmp_path, job):
    for name in INPUTS:
        table = read_sample_table(name)
        renamed = [
            "surprise" if column == "card2" else column for column in table.column_names
        ]
        pyarrow.parquet.write_table(
            table.rename_columns(renamed), tmp_path / f"{name}.parquet"
        )
    with pytest.raises(
        SchemaError, match="lacks columns: card2; has undeclared columns: surprise"
    ):
        job(spark, str(tmp_path))


def test_reloaded_recipe_produces_same_features_on_new_data(spark, tmp_path):
    train_df, test_df = (
        read_side(spark, sample_dir("sf0.001"), split, KEPT_COLUMNS, IDENTITY_FIELDS)
        for split in (TRAIN, TEST)
    )
    new_df = test_df.withColumn("note", lit("kept"))
    recipe = FeatureRecipe.fit(train_df)
    recipe.save(spark, str(tmp_path))
    features_df = FeatureRecipe.load(spark, str(tmp_path)).transform(new_df)
    assert set(features_df.columns) ^ set(feature_columns()) == {"note", "train_label"}
    assert_same_table(features_df, recipe.transform(new_df))
