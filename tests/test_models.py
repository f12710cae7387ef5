"""Test the boosted model on a small dataset with a single informative feature."""

import math
import time
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.support import assert_same_table, frees_earlier_checkpoints, tuples
from tillwatch.models import boosting, inspection
from tillwatch.models.boosting import BoostedModel, BoostingSettings, feature_array
from tillwatch.operators.columns import SchemaError
from tillwatch.operators.metrics import compute_auc_value
from tillwatch.operators.sampling import count_class_sizes, sample_balanced_classes
from tillwatch.sources import workspace
from tillwatch.sources.workspace import checkpoint, create_small_dataframe

FEATURES = ["noise", "signal", "constant"]
SMALL_MODEL = BoostingSettings(trees=4, learning_rate=0.3, max_leaves=4)


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(0, 1_500, 1, 3).selectExpr(
        "id",
        "if(id % 11 = 0, NULL, pmod(hash(id, 1), 50)) AS noise",
        "pmod(hash(id, 2), 100) AS signal",
        "1D AS constant",
        "int(signal + pmod(hash(id, 3), 20) > 105) AS label",
    )
    return checkpoint(df)


@pytest.fixture(scope="module")
def model(rows):
    return BoostedModel.fit(
        rows.filter("id < 1000"), FEATURES, "label", "id", SMALL_MODEL
    )


def test_missing_features_are_filled_with_zero(spark):
    df = create_small_dataframe(
        spark, [(None, math.nan, -1)], "a double, b double, c int"
    )
    assert df.select(feature_array(["c", "b", "a"])).first()[0] == [-1.0, 0.0, 0.0]


def test_holdout_auc_and_minority_class_recall_are_high(rows, model):
    scored = model.score(rows.filter("id >= 1000"))
    assert compute_auc_value(scored, "probability", "label") > 0.9
    assert scored.filter("label = 1").agg(avg("prediction")).first()[0] > 0.8
    assert scored.filter("prediction = int(probability > 0.5)").count() == 500


def test_probability_matches_spark_ml(rows, model):
    spark_model = (
        model.ensemble.copy().setProbabilityCol("both").setFeaturesCol("packed")
    )
    feature_vector = array_to_vector(feature_array(FEATURES))
    scored = spark_model.transform(
        model.score(rows).withColumn("packed", feature_vector)
    )
    abs_error = F.abs(vector_to_array("both")[1] - col("probability"))
    assert scored.agg(F.max(abs_error)).first()[0] < 1e-12


def test_model_is_independent_of_row_order(rows, model):
    shuffled = rows.filter("id < 1000").repartition(5).sortWithinPartitions("noise")
    refitted = BoostedModel.fit(shuffled, FEATURES, "label", "id", SMALL_MODEL)
    assert tuples(refitted.score(rows)) == tuples(model.score(rows))


@pytest.fixture(scope="module")
def many_rows(spark):
    feature_exprs = (f"double(hash(id, {i})) AS x{i}" for i in range(40))
    df = spark.range(30_000).selectExpr(
        "id", *feature_exprs, "int(x0 + x1 / 4 > 2e9) AS label"
    )
    return checkpoint(df)


def test_model_is_independent_of_core_count(many_rows, monkeypatch):
    def fit_and_score(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        repartitioned = many_rows.repartition(num_cores)
        fitted = BoostedModel.fit(
            repartitioned, many_rows.columns[1:-1], "label", "id", SMALL_MODEL
        )
        return fitted.score(many_rows).select("id", "probability")

    assert_same_table(fit_and_score(1), fit_and_score(16))


def test_downsampled_fit_keeps_minority_class_and_scores_all_rows(many_rows):
    sizes = count_class_sizes(many_rows, "label")
    majority, minority = count_class_sizes(
        sample_balanced_classes(many_rows, "id", "label", sizes, 5_000, 1), "label"
    )
    assert minority == sizes[1] and majority + minority == pytest.approx(
        5_000, rel=0.05
    )

    settings = replace(SMALL_MODEL, max_fit_rows=1_000)
    fitted = BoostedModel.fit(many_rows, ["x0", "x1"], "label", "id", settings)
    train_row_count = (
        fitted.ensemble.trees[0]._java_obj.rootNode().impurityStats().rawCount()
    )
    assert train_row_count == pytest.approx(1_000, rel=0.1)
    assert fitted.score(many_rows).dropna().count() == 30_000
    assert compute_auc_value(fitted.score(many_rows), "probability", "label") > 0.9


def test_save_and_load_preserves_scores(spark, rows, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = BoostedModel.load(spark, str(tmp_path))
    assert (loaded.features, loaded.settings) == (tuple(FEATURES), SMALL_MODEL)
    assert tuples(loaded.score(rows)) == tuples(model.score(rows))


@pytest.mark.parametrize(
    ("kept", "label"), [("label = 1", 1), ("label = 0", 0), ("false", 0)]
)
def test_single_class_or_empty_input_produces_constant_model(
    spark, rows, tmp_path, kept, label
):
    BoostedModel.fit(rows.filter(kept), FEATURES, "label", "id", SMALL_MODEL).save(
        spark, str(tmp_path)
    )
    constant_model = BoostedModel.load(spark, str(tmp_path))
    scores = constant_model.score(rows).select("probability", "prediction").distinct()
    assert tuples(scores) == [(label, label)]
    assert {
        row.importance
        for row in inspection.rank_features(spark, constant_model).collect()
    } == {0}
    assert (
        inspection.compute_staged_scores(constant_model, rows, [1, 2], ["id"]).count()
        == 3_000
    )
    assert inspection.get_top_reasons(constant_model, rows, ["id"], 3).count() == 0


def test_rejects_invalid_or_missing_features(rows, model):
    with pytest.raises(ValueError, match="cannot be a feature"):
        BoostedModel.fit(rows, ["label"], "label", "id", SMALL_MODEL)
    with pytest.raises(SchemaError, match="signal"):
        model.score(rows.drop("signal"))


def test_trees_respect_max_leaves(spark, model):
    trees = inspection.read_trees(spark, model)
    assert len(trees) == SMALL_MODEL.trees
    assert max(len(list(tree.paths())) for tree in trees) <= SMALL_MODEL.max_leaves
    assert [BoostingSettings(max_leaves=leaves).depth for leaves in (8, 31, 32)] == [
        3,
        5,
        5,
    ]


def test_signal_feature_has_highest_importance(spark, model):
    ranked = inspection.rank_features(spark, model).collect()
    assert ranked[0].feature_name == "signal"
    assert ("constant", 0, 0.0) in [row[:3] for row in ranked]
    importances = {row.feature_name: row.importance for row in ranked}
    expected = model.ensemble.featureImportances.toArray()
    assert [importances[name] for name in FEATURES] == pytest.approx(expected)


def test_staged_scores_match_models_with_same_tree_count(rows, model):
    settings = replace(SMALL_MODEL, trees=2)
    two_tree_model = BoostedModel.fit(
        rows.filter("id < 1000"), FEATURES, "label", "id", settings
    )
    staged = inspection.compute_staged_scores(model, rows, [4, 2], ["id"])
    for fitted in (two_tree_model, model):
        stage = staged.filter(col("tree_count") == fitted.settings.trees).drop(
            "tree_count"
        )
        assert_same_table(stage, fitted.score(rows).select("id", "raw_score"))


def test_contributions_sum_to_raw_score(rows, model):
    contributions = inspection.compute_feature_contributions(model, rows, ["id"])
    total = (F.max("base_score") + F.sum("contribution")).alias("raw_score")
    assert_same_table(
        contributions.groupBy("id").agg(total),
        model.score(rows).select("id", "raw_score"),
    )


def test_top_reason_reports_signal_feature_and_value(rows, model):
    high_signal_df = rows.filter("signal > 95")
    reasons = inspection.get_top_reasons(model, high_signal_df, ["id"], 1)
    expected = high_signal_df.selectExpr("id", "'signal'", "double(signal)")
    assert tuples(reasons.select("id", "feature_name", "feature_value")) == tuples(
        expected
    )


def test_training_task_count_scales_with_input_size():
    sizes = (500, 50_000, 1_000_000, 5_000_000, 50_000_000)
    assert [boosting._num_training_tasks(262 * size) for size in sizes] == [
        1,
        9,
        24,
        24,
        216,
    ]


def test_downsampled_fit_checkpoints_once(rows, monkeypatch):
    monkeypatch.setattr(
        boosting, "checkpoint", checkpoint_spy := Mock(wraps=checkpoint)
    )
    BoostedModel.fit(
        rows, FEATURES, "label", "id", replace(SMALL_MODEL, max_fit_rows=500)
    )
    assert checkpoint_spy.call_count == 1


def test_large_fit_cleans_up_unused_checkpoints_while_running(spark, rows, monkeypatch):
    def fake_fit(_):
        return frees_earlier_checkpoints(spark, lambda: checkpoint(spark.range(5)))

    monkeypatch.setattr(workspace, "_MIN_RELEASED_VALUES", 0)
    monkeypatch.setattr(workspace, "_SECONDS_BETWEEN_RELEASES", 0, raising=False)
    monkeypatch.setattr(workspace, "_REPORTING_SECONDS", 0.3, raising=False)
    monkeypatch.setattr(boosting, "_estimator", lambda _: Mock(fit=fake_fit))
    assert BoostedModel.fit(rows, FEATURES, "label", "id", SMALL_MODEL).ensemble is True
