"""Test column pruning in the identity join when fitting the feature recipe."""

from unittest.mock import Mock

from tests.support import physical_plan
from tillwatch.plans import recipe
from tillwatch.plans.features import fit_features
from tillwatch.schema import KEPT_COLUMNS


def test_fit_joins_only_entity_key_source_columns(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(recipe, "store", store_spy := Mock(wraps=recipe.store))
    fit_features(spark, awkward_dir)
    tables = [call.args[0] for call in store_spy.call_args_list]
    joined_columns = {
        name
        for table in tables
        if "Join" in physical_plan(table)
        for name in table.columns
    }
    assert joined_columns & {*KEPT_COLUMNS} == {
        "transactionid",
        "transactiondt",
        "card1",
        "addr1",
        "d1",
    }
