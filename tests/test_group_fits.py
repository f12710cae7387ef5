"""Test that generated code for group statistics stays JIT-compilable in any session."""

from tests.events import recorded
from tests.support import configured, tuples
from tillwatch.operators.encoders import Key, fit_group_features, groups, statistics
from tillwatch.session import short_methods

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
FEATURES = statistics(["x"], [Key.of("k")], ["mean", "std"])


def values(spark):
    return spark.range(-1, 3).selectExpr("id div 10 AS k", "double(id) AS x")


def test_values_are_masked_before_aggregation(spark, tmp_path):
    with recorded(spark, tmp_path / "log") as activity:
        encoder = fit_group_features(values(spark), FEATURES)
    aggregates = activity.described("HashAggregate")
    assert aggregates and not any("nanvl" in description for description in aggregates)
    assert tuples(encoder.transform(values(spark)).drop("x").distinct()) == [
        (0, 1.0, 1.0)
    ]


def test_unset_method_limit_is_overridden_only_during_fit(spark, monkeypatch):
    limits, original_fit_key = [], groups._fit_key

    def fit_key_spy(*args):
        limits.append(spark.conf.get(METHOD_LIMIT))
        return original_fit_key(*args)

    monkeypatch.setattr(groups, "_fit_key", fit_key_spy)
    with configured(spark, {METHOD_LIMIT: "1"}):
        spark.conf.unset(METHOD_LIMIT)
        fit_group_features(values(spark), FEATURES)
        assert limits == ["8000"] and spark.conf.get(METHOD_LIMIT, None) is None


def test_explicit_method_limit_is_preserved(spark):
    with configured(spark, {METHOD_LIMIT: "9000"}):
        with short_methods(spark):
            assert spark.conf.get(METHOD_LIMIT) == "9000"
        assert spark.conf.get(METHOD_LIMIT) == "9000"
