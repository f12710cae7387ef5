"""Test the output structure and holdout accuracy of the model training jobs."""

import hashlib
from dataclasses import replace

import numpy as np
import pytest

from tests.support import assert_same_table, brute_force_auc, sample_dir
from tillwatch.plans import features, training
from tillwatch.plans.entities import entity_id
from tillwatch.plans.evaluation import holdout_split
from tillwatch.plans.recipe import NON_FEATURE_COLUMNS
from tillwatch.plans.training import LIGHT_MODEL, MODEL_FEATURES
from tillwatch.sources.csv_folders import read_csv
from tillwatch.sources.tables import read_splits
from tillwatch.sources.workspace import checkpoint

SMALL_MODEL = replace(LIGHT_MODEL, trees=8)


def bucket(key):
    return int(hashlib.md5(f"2019:{key}".encode()).hexdigest()[:8], 16) % 10_000


@pytest.fixture(scope="module")
def run(spark):
    return lambda job, **options: job(spark, sample_dir("sf0.01"), **options).toPandas()


@pytest.fixture(scope="module")
def payments(spark):
    pdf = read_splits(spark, sample_dir("sf0.01"), ["isfraud"]).toPandas()
    return pdf.assign(bucket=pdf.transactionid.map(bucket))


def ids(pdf):
    return sorted(pdf.transactionid)


def assert_auc(pdf, auc_col, score_col, min_auc=0.0, label_col="isfraud"):
    (reported_auc,) = set(pdf[auc_col])
    assert reported_auc == pytest.approx(
        brute_force_auc(pdf[score_col], pdf[label_col])
    )
    assert reported_auc >= min_auc


def test_model_uses_262_features():
    assert len(set(MODEL_FEATURES)) == 262
    assert len([name for name in MODEL_FEATURES if "uid" not in name]) == 216


def test_known_labels_and_scores_are_pooled_by_entity(spark, run):
    scored = run(training.pool_scores_by_entity, settings=SMALL_MODEL)
    train = (
        run(entity_id)
        .merge(run(holdout_split))
        .query("train_label == 1 and piece == 'train'")
    )
    scored = scored.merge(run(entity_id)[["train_label", "transactionid", "uid"]])
    known_rows, known_frauds = (
        scored.uid.map(train.groupby("uid").isfraud.agg(agg_func)).fillna(0)
        for agg_func in ("count", "sum")
    )
    entity_scores = scored.groupby("uid").probability
    assert list(scored.known_rows) == list(known_rows) and list(
        scored.known_frauds
    ) == list(known_frauds)
    assert list(scored.scored_rows) == list(entity_scores.transform("count"))
    expected = (known_frauds + entity_scores.transform("sum")) / (
        known_rows + scored.scored_rows
    )
    assert list(scored.pooled_probability) == pytest.approx(list(expected))
    holdout = scored.query("train_label == 1")
    assert brute_force_auc(holdout.pooled_probability, holdout.isfraud) >= 0.8


def test_exports_test_set_scores(spark, run, payments, tmp_path):
    scored = run(
        training.score_test_transactions, out_dir=tmp_path, settings=SMALL_MODEL
    )
    assert ids(scored) == ids(payments.query("train_label == 0 or bucket >= 8000"))
    holdout = scored.query("train_label == 1")
    test = scored.query("train_label == 0")
    assert brute_force_auc(holdout.probability, holdout.isfraud) >= 0.8
    exported = read_csv(spark, f"{tmp_path}/scores", infer_types=True)
    assert dict(exported.collect()) == dict(zip(test.transactionid, test.probability))


def test_each_flagged_transaction_has_ranked_reasons(run, payments):
    reasons = run(training.explain_scores, settings=SMALL_MODEL).sort_values(
        "reason_rank"
    )
    assert set() < set(ids(reasons)) < set(ids(payments.query("train_label == 0")))
    assert (reasons.probability > 0.5).all() and (reasons.contribution > 0).all()
    assert set(reasons.feature_name) <= set(MODEL_FEATURES)
    for _, group in reasons.groupby("transactionid"):
        assert list(group.reason_rank) == [1, 2, 3][: len(group)]
        assert group.contribution.is_monotonic_decreasing


def test_model_table_keeps_only_required_columns(spark):
    columns = [*MODEL_FEATURES, *NON_FEATURE_COLUMNS]
    df = spark.range(3).selectExpr(
        *(f"id + {i} AS {name}" for i, name in enumerate(columns))
    )
    expected = df.selectExpr("transactionid", "isfraud", *MODEL_FEATURES, "dt_m")
    assert_same_table(training.build_model_table(df, "dt_m"), expected)
