"""Test the intermediate data materialized and computed when fitting on raw transactions."""

import math
from dataclasses import replace
from unittest.mock import Mock

import pytest

from tests.support import assert_same_table, physical_plan, tuples
from tillwatch.functions.keys import hash_bucket
from tillwatch.models import boosting
from tillwatch.operators import encoders
from tillwatch.operators.sampling import in_sample_range
from tillwatch.plans import recipe, training
from tillwatch.plans.features import fit_recipe
from tillwatch.schema import DEVICE, ID, IDENTITY_FIELDS
from tillwatch.sources.workspace import checkpoint, create_small_dataframe


@pytest.fixture(scope="module")
def fitted(spark, awkward_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(recipe, "store", store_spy := Mock(wraps=recipe.store))
        encoding, df = fit_recipe(spark, awkward_dir)
    return encoding, df, [call.args[0] for call in store_spy.call_args_list]


def test_stored_identity_table_excludes_all_null_rows(fitted):
    _, df, stored_tables = fitted
    (identities,) = (table for table in stored_tables if DEVICE in table.columns)
    joined = tuples(df.select(ID, *IDENTITY_FIELDS))
    ids_with_identity = [
        (key,) for key, *fields in joined if any(field is not None for field in fields)
    ]
    assert 0 < len(ids_with_identity) < len(joined)
    assert tuples(identities.select(ID)) == ids_with_identity


def test_fit_on_raw_checkpoints_once_and_produces_same_trees(fitted, monkeypatch):
    encoding, df, _ = fitted
    settings = replace(training.LIGHT_MODEL, trees=2, min_leaf_rows=2)
    baseline = training.build_fraud_learner(settings).fit(
        training.build_model_table(encoding.transform(df))
    )
    checkpoint_spy = Mock(wraps=checkpoint)
    for module in (boosting, training):
        monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    model = training.fit_on_raw(encoding, df, settings)
    assert checkpoint_spy.call_count == 1
    actual, expected = (
        m.ensemble.toDebugString.splitlines()[1:] for m in (model, baseline)
    )
    assert actual == expected and model.ensemble.totalNumNodes > settings.trees


@pytest.mark.parametrize(
    ("count_missing", "counts"), [(True, [2, 2, 1, 2]), (False, [2, 1, 0, 1])]
)
def test_sparse_distinct_count_accounts_for_filtered_null_rows(
    spark, count_missing, counts
):
    groups = {
        1: [5.0, 5.0, 6.0],
        2: [5.0, None, None],
        3: [None],
        None: [math.nan, None],
    }
    df = create_small_dataframe(
        spark, [(k, v) for k in groups for v in groups[k]], "k int, v double"
    )
    key = encoders.Key.of("k")
    feature = encoders.DistinctCount("v", key, count_missing)
    frequency_encoder = encoders.fit_group_features(df, [encoders.Frequency(key)])
    encoder = frequency_encoder + encoders.fit_sparse_distinct(
        df.filter("v IS NOT NULL"), feature
    )
    keys_df = create_small_dataframe(spark, [(k,) for k in [*groups, 9]], "k int")
    actual = dict(encoder.without(["k_fe"]).transform(keys_df).collect())
    assert actual == {**dict(zip(groups, counts)), 9: None}


@pytest.mark.parametrize(("first", "beyond"), [(0, 6_000), (8_000, 10_000)])
def test_one_sided_sample_range_computes_hash_once(spark, first, beyond):
    keys_df = spark.range(50_000)
    sampled = keys_df.filter(in_sample_range("id", first / 10_000, beyond / 10_000, 1))
    assert physical_plan(sampled).count("md5(") == 1
    assert_same_table(
        sampled, keys_df.filter(hash_bucket("id", 1).between(first, beyond - 1))
    )
