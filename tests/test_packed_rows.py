"""Test column packing and pruning in the feature pipeline's joins."""

from tests.support import assert_same_table, configured, physical_plan
from tillwatch.plans.features import compute_features, fit_features
from tillwatch.schema import IDENTITY_FIELDS, KEPT_COLUMNS, LABEL
from tillwatch.sources.tables import read_splits


def test_passthrough_columns_stay_packed_when_one_is_dropped(spark, awkward_dir):
    features = compute_features(spark, awkward_dir).drop("v3")
    with configured(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        assert "_extract_v1#" not in physical_plan(features)


def test_excluding_columns_leaves_other_columns_unchanged(spark, awkward_dir):
    recipe, features = fit_features(spark, awkward_dir, legacy=True)
    df = read_splits(spark, awkward_dir, [LABEL, *KEPT_COLUMNS], IDENTITY_FIELDS)
    excluded_columns = [
        "transactiondt",
        "card1",
        "d9",
        "m5",
        "v307",
        "id_02",
        "uid_v307_ct",
    ]
    assert_same_table(
        recipe.transform(df, excluded_columns), features.drop(*excluded_columns)
    )
