"""Test ROC AUC, sketches and correlations against brute-force results."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.support import (
    brute_force_auc,
    run_sql_definition,
    configured,
    sample_dir,
    tuples,
)
from tillwatch.operators.correlation import (
    compute_block_correlations,
    group_correlated_columns,
)
from tillwatch.operators.metrics import compute_auc_value, compute_binned_auc, with_auc
from tillwatch.operators.sketches import CountMinSketch, approx_distinct
from tillwatch.plans import estimates
from tillwatch.schema import TRAIN
from tillwatch.sources.tables import read_side, read_splits
from tillwatch.sources.workspace import create_small_dataframe

SCORED_SCHEMA = "score double, label int"


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    data_dirs = {
        "sample": sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def test_auc_counts_ties_as_half(spark):
    df = create_small_dataframe(
        spark, zip([0.1, 0.4, 0.4, 0.8], [0, 0, 1, 1]), SCORED_SCHEMA
    )
    assert compute_auc_value(df, "score", "label") == 0.875
    assert compute_auc_value(df.where("label = 1"), "score", "label") is None


@given(
    records=st.lists(
        st.tuples(st.integers(-9, 9).map(float), st.integers(0, 1)), min_size=30
    )
)
def test_auc_matches_brute_force(spark, as_if_large, records):
    auc = compute_auc_value(
        create_small_dataframe(spark, records, SCORED_SCHEMA), "score", "label"
    )
    assert auc == pytest.approx(brute_force_auc(*zip(*records)))


def test_with_auc_adds_group_auc_to_each_row(spark):
    records = [
        (1.0, 0, "up"),
        (2.0, 1, "up"),
        (1.0, 1, None),
        (2.0, 0, None),
        (1.0, 1, "one"),
    ]
    df = create_small_dataframe(spark, records, f"{SCORED_SCHEMA}, g string")
    auc_df = with_auc(df, {"auc": "score"}, "label", by=["g"]).select("g", "auc")
    assert tuples(auc_df) == [
        (None, 0.0),
        (None, 0.0),
        ("one", None),
        ("up", 1.0),
        ("up", 1.0),
    ]


def test_binned_auc_is_robust_to_outliers_and_ties(spark):
    rng = np.random.default_rng(1)
    label = (rng.random(20_000) < 0.1).astype("int32")
    base_scores = rng.normal(label, 1.0)
    scores = {
        "outliers": np.where(rng.random(20_000) < 0.01, 1e200, base_scores * 1e-9),
        "tied": np.where(base_scores < 1, np.where(label, 0.0, -0.0), base_scores),
    }
    df = spark.createDataFrame(pd.DataFrame({"label": label, **scores}))
    for row in compute_binned_auc(df, list(scores), "label").collect():
        assert row.auc == pytest.approx(
            brute_force_auc(scores[row.column_name], label), abs=0.0025
        )


def test_approx_auc_is_within_tolerance(spark, data_dir):
    auc_rows = estimates.approx_roc_auc(spark, data_dir).collect()
    score_columns = [row.column_name for row in auc_rows]
    pdf = read_side(spark, data_dir, TRAIN, ["isfraud", *score_columns]).toPandas()
    assert len(auc_rows) == 6
    for name, positives, negatives, auc in auc_rows:
        scored = pdf.dropna(subset=name)
        assert (positives, negatives) == (
            scored.isfraud.sum(),
            len(scored) - scored.isfraud.sum(),
        )
        assert auc == pytest.approx(
            brute_force_auc(scored[name], scored.isfraud), abs=0.005
        )


def test_approx_quantiles_are_within_tolerance(spark, data_dir):
    quantiles = estimates.approx_feature_quantiles(spark, data_dir).collect()
    pdf = read_splits(spark, data_dir, [q.column_name for q in quantiles]).toPandas()
    assert len(quantiles) == 158 * 5
    for name, percentile, count, estimate in quantiles:
        values = pdf[name].dropna().to_numpy()
        assert count == len(values)
        assert estimate in values if count else estimate is None
        if count:
            assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
            assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    columns = ["transactionamt", "p_emaildomain", "id_02"]
    by_card = read_splits(
        spark, data_dir, ["card1", *columns[:2]], columns[2:]
    ).groupBy("card1")
    exact_rows = tuples(by_card.agg(F.count("*"), *map(count_distinct, columns)))
    estimated_rows = tuples(estimates.approx_group_distinct(spark, data_dir))
    for estimated, exact in zip(estimated_rows, exact_rows, strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
        assert [count == 0 for count in estimated] == [count == 0 for count in exact]


def test_approx_distinct_is_accurate_at_high_cardinality(spark):
    estimate = spark.range(500_000).agg(approx_distinct("id")).first()[0]
    assert estimate == pytest.approx(500_000, rel=0.03)


def test_approx_entity_frequencies_are_within_tolerance(spark, data_dir):
    exact = run_sql_definition("entity_comparison", data_dir).to_pandas()
    joined = exact.merge(
        estimates.approx_frequency_encode(spark, data_dir).toPandas(), how="outer"
    )
    assert len(joined) == len(exact)
    assert (joined.uid_fe - joined.entity_share).between(0, 0.0001).all()


def test_saturated_count_min_sketch_has_fixed_size_and_never_underestimates(spark):
    df = spark.range(6_000).selectExpr("if(id % 3 = 0, NULL, id) AS k")
    sketch = CountMinSketch.fit(df, ["k"], width=64, depth=3)
    assert sketch.counters.count() == 64 * 3
    for key, frequency in sketch.with_share(df, "share").collect():
        assert 0 <= frequency - (1 / 3 if key is None else 1 / 6_000) < 0.4


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=600)
    pdf = pd.DataFrame(
        {"a": base, "far": 1e8 + base + rng.normal(size=600), "noise": base[::-1]}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf["flat_beside_a"] = np.where(pdf.a.notna(), 0.1, rng.normal(size=600))
    pdf["nothing"] = np.nan
    df = spark.createDataFrame(pdf).repartition(5)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        actual = compute_block_correlations(df, [df.columns]).collect()
    assert len(actual) == 10
    for a, b, pair_count, correlation in actual:
        complete_rows = pdf[[a, b]].dropna()
        expected = (
            np.corrcoef(complete_rows.T)[0, 1]
            if complete_rows.nunique().min() > 1
            else None
        )
        assert (pair_count, correlation) == pytest.approx(
            (len(complete_rows), expected), abs=1e-7
        )


def test_correlated_columns_are_grouped_transitively(spark):
    x, y, z = np.random.default_rng(3).normal(size=(3, 400))
    df = spark.createDataFrame(pd.DataFrame({"x": x, "z": z, "y": -y, "both": x + y}))
    groups = group_correlated_columns(df, [df.columns], threshold=0.6)
    assert groups == {"x": "x", "z": "z", "y": "x", "both": "x"}
