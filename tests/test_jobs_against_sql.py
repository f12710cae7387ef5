"""Test that every job with a SQL definition matches DuckDB's result for that query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    FORBIDDEN_OPERATORS,
    assert_same_table,
    run_sql_definition,
    configured,
    physical_plan,
    sample_dir,
)
from tillwatch.definitions import sql_definitions
from tillwatch.jobs import all_jobs

JOBS = sorted(sql_definitions())

# These jobs report column-level statistics, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "anchor_stability": 15,
    "feature_auc_ranking": 378,
    "time_consistency_check": 212,
    "train_test_drift": 212,
    "v_column_correlation": 6363,
    "v_column_reduction": 339,
    "v_missing_groups": 339,
}


def assert_no_forbidden_operators(df):
    plan = physical_plan(df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@contextmanager
def stored_plans_checked(spark):
    """Check the physical plan of every checkpoint and write, since a job's final plan omits them."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: assert_no_forbidden_operators(df) or checkpoint(df),
        )
        patch.setattr(
            df_class,
            "write",
            property(lambda df: assert_no_forbidden_operators(df) or write(df)),
        )
        yield


def compare(spark, name, data_dir, is_empty):
    result = all_jobs()[name](spark, data_dir)
    assert_no_forbidden_operators(result)
    if is_empty and name in EMPTY_INPUT_ROW_COUNTS:
        assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS[name]
    else:
        assert_same_table(result, run_sql_definition(name, data_dir))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, awkward_dir, empty_dir):
    """Return a completed comparison future for each selected job.

    Small jobs spend most of their time waiting, so they run concurrently.
    The edge-case ("awkward") dataset is forced through the large-data code paths.
    """
    dataset = request.param
    data_dir = {
        "sample": sample_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[dataset]
    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    }
    spark_conf = LARGE_DATA_CONF if dataset == "awkward" else {}
    # On empty input a fitted key is constant, so Spark plans a nested loop join over zero rows.
    plan_checks = nullcontext() if dataset == "empty" else stored_plans_checked(spark)
    with configured(spark, spark_conf), plan_checks, ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(compare, spark, name, data_dir, dataset == "empty")
            for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
