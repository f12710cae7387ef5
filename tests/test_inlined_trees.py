"""Test that small models are inlined as SQL expressions for scoring."""

from tests.support import assert_same_table, physical_plan
from tillwatch.models import boosting
from tillwatch.models.boosting import BoostedModel, BoostingSettings


def test_inlined_model_avoids_udfs_and_matches_vector_scoring(spark, monkeypatch):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "id",
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE id % 10 * 2 - 9 END AS `a b`",
        "hash(id) * 1e-20 AS tiny",
        "int(id % 10 > 6 OR tiny > 1e-11) AS label",
    )
    settings = BoostingSettings(trees=3, max_leaves=8, min_leaf_rows=5)
    model = BoostedModel.fit(df, ["a b", "tiny"], "label", "id", settings)
    boundary_df = df.selectExpr(
        "id + 600", "`a b` + 1", "tiny * double('inf')", "label"
    )
    inlined_scores = model.score(df.union(boundary_df))
    monkeypatch.setattr(boosting, "_MAX_INLINED_NODES", 0, raising=False)
    vector_scores = model.score(df.union(boundary_df))
    assert "UDF" in physical_plan(vector_scores) and "UDF" not in physical_plan(
        inlined_scores
    )
    assert_same_table(inlined_scores, vector_scores)
