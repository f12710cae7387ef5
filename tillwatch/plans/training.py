"""Model training, scoring, calibration and explanation jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, isnull, lit, when

from tillwatch.jobs import job
from tillwatch.models.boosting import BoostedModel, BoostingSettings
from tillwatch.models.calibration import Calibration
from tillwatch.models.inspection import get_top_reasons
from tillwatch.models.validation import Learner
from tillwatch.operators.columns import columns_except, require_columns
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.operators.metrics import compute_auc
from tillwatch.operators.reshaping import filter_by_tag
from tillwatch.operators.sampling import (
    SPLIT_SEED,
    in_sample_range,
    is_held_out,
    split_holdout,
)
from tillwatch.plans.entities import read_entity_rows
from tillwatch.plans.features import compute_features, fit_recipe
from tillwatch.plans.recipe import NON_FEATURE_COLUMNS, FeatureRecipe, feature_columns
from tillwatch.schema import ENTITY_KEY, ID, LABEL, SPLIT_TAG, TEST, TRAIN
from tillwatch.session import short_methods
from tillwatch.sources.csv_folders import write_csv
from tillwatch.sources.feature_store import XY_TRAIN, FeatureStore
from tillwatch.sources.storage import join_path
from tillwatch.sources.workspace import checkpoint, resolve_output_folder

MODEL_FEATURES = tuple(columns_except([*feature_columns(), LABEL], NON_FEATURE_COLUMNS))

FULL_MODEL = BoostingSettings(trees=200, learning_rate=0.05, max_leaves=32)
# For experiments that fit several models: fewer, shallower trees and a higher learning rate.
LIGHT_MODEL = BoostingSettings(trees=25, learning_rate=0.2, max_leaves=8)

# Subfolders of a job's output folder for the fitted recipe and the model.
RECIPE, MODEL = "recipe", "model"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A trained model with its holdout scores, row and fraud counts, and ROC AUC."""

    model: BoostedModel
    holdout: DataFrame
    holdout_rows: int
    holdout_frauds: int
    auc: float | None


def build_fraud_learner(settings: BoostingSettings) -> Learner:
    """Return a learner that predicts the fraud label from all model features."""
    return Learner(MODEL_FEATURES, LABEL, ID, settings)


def build_model_table(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Select and checkpoint the ID, label, model features and ``extra_columns``."""
    with short_methods(features.sparkSession):
        return checkpoint(
            features.selectExpr(ID, LABEL, *MODEL_FEATURES, *extra_columns)
        )


def fit_on_raw(
    recipe: FeatureRecipe, rows: DataFrame, settings: BoostingSettings
) -> BoostedModel:
    """Compute all model features for joined transactions and fit a fraud model on them."""
    with short_methods(rows.sparkSession):
        return build_fraud_learner(settings).fit(
            rows, partial(_build_model_inputs, recipe)
        )


def score_raw(
    recipe: FeatureRecipe, model: BoostedModel, rows: DataFrame, *output_columns: str
) -> DataFrame:
    """Score joined transactions and return a checkpoint of ``output_columns``.

    A small model splits on only a fraction of its features. Unused features cannot affect a score,
    so they are neither read nor carried through the joins.
    """
    unused = model.idle_features
    with short_methods(rows.sparkSession):
        inputs = _build_model_inputs(recipe, rows, unused).selectExpr(
            "*", *(f"NULL AS {name}" for name in unused)
        )
        return checkpoint(model.score(inputs).select(*output_columns))


def _build_model_inputs(
    recipe: FeatureRecipe, rows: DataFrame, idle: Sequence[str] = ()
) -> DataFrame:
    return recipe.transform(
        rows, without={*NON_FEATURE_COLUMNS, *idle} - {ID, LABEL, SPLIT_TAG}
    )


def train_on(
    labelled_df: DataFrame, settings: BoostingSettings = FULL_MODEL
) -> TrainingResult:
    """Train on 80% of a labelled feature table and evaluate on the 20% holdout."""
    require_columns(
        labelled_df.columns, [*MODEL_FEATURES, *NON_FEATURE_COLUMNS], "feature table"
    )
    train_df, holdout_df = split_holdout(build_model_table(labelled_df), ID)
    model = build_fraud_learner(settings).fit(train_df)
    scored_df = checkpoint(
        model.score(holdout_df).select(
            ID, LABEL, "raw_score", "probability", "prediction"
        )
    )
    metrics = compute_auc(scored_df, "probability", LABEL).first()
    row_count = metrics.positives + metrics.negatives
    log.info(
        "%d features, %d hold-out rows, AUC %s",
        len(model.features),
        row_count,
        metrics.auc,
    )
    return TrainingResult(model, scored_df, row_count, metrics.positives, metrics.auc)


@job
def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = FULL_MODEL,
) -> DataFrame:
    """Write the feature tables, train on the reloaded labelled table, and score the holdout."""
    store = FeatureStore(spark, resolve_output_folder(spark, "features", out_dir))
    store.write(compute_features(spark, data_dir))
    result = train_on(store.read(XY_TRAIN), settings)
    return result.holdout.withColumn("auc", lit(result.auc).cast("double"))


@job
def score_test_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = LIGHT_MODEL,
) -> DataFrame:
    """Train, save and reload a model, then score the test split with the holdout as a control.

    The test IDs and probabilities are also written as CSV.
    """
    folder = resolve_output_folder(spark, "scoring", out_dir)
    scores = _score_holdout(spark, data_dir, folder, settings)
    write_csv(
        filter_by_tag(scores, SPLIT_TAG, TEST).select(ID, "probability"),
        join_path(folder, "scores"),
    )
    return scores


def _score_holdout(
    spark: SparkSession, data_dir: str, folder: str, settings: BoostingSettings
) -> DataFrame:
    recipe, rows = fit_recipe(spark, data_dir)
    is_unseen = (col(SPLIT_TAG) == TEST) | is_held_out(ID)
    fit_on_raw(recipe, rows.filter(~is_unseen), settings).save(
        spark, join_path(folder, MODEL)
    )
    model = BoostedModel.load(spark, join_path(folder, MODEL))
    output_columns = SPLIT_TAG, ID, LABEL, "probability", "prediction"
    return score_raw(recipe, model, rows.filter(is_unseen), *output_columns)


@job
def pool_scores_by_entity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = LIGHT_MODEL,
) -> DataFrame:
    """Add an entity-level (customer) risk score to each test and holdout row.

    The score is the mean over the entity's transactions, using the label for training rows and the
    predicted probability for all others.
    """
    scores = _score_holdout(
        spark, data_dir, resolve_output_folder(spark, "pooling", out_dir), settings
    )
    payments = read_entity_rows(spark, data_dir, [LABEL]).select(
        SPLIT_TAG, ID, LABEL, *ENTITY_KEY
    )
    joined_df = checkpoint(
        payments.join(
            scores.select(SPLIT_TAG, ID, "probability"), [SPLIT_TAG, ID], "left"
        )
    )
    is_training_row = isnull("probability")
    count_exprs = {
        "known_rows": count_if(is_training_row),
        "known_frauds": count_if(is_training_row & (col(LABEL) == 1)),
        "scored_rows": count("probability"),
    }
    entity_scores = joined_df.groupBy(*ENTITY_KEY).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        avg(coalesce("probability", LABEL)).alias("pooled_probability"),
    )
    entity_lookup = Lookup.of(entity_scores.filter("scored_rows > 0"), ENTITY_KEY)
    enriched_df = join_lookups(
        joined_df.filter(~is_training_row), entity_lookup, row_id=ID
    )
    return enriched_df.select(
        *payments.columns, *count_exprs, "probability", "pooled_probability"
    )


@job
def calibrate_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostingSettings = LIGHT_MODEL,
) -> DataFrame:
    """Calibrate the inflated scores of a class-balanced model into fraud probabilities.

    The labelled data is split 60/20/20 into training, calibration and holdout sets. The model and
    the calibration are both saved, and applied to all rows outside the training set.
    """
    folder = join_path(resolve_output_folder(spark, "calibration", out_dir), MODEL)
    is_test = col(SPLIT_TAG) == TEST
    is_unseen = is_test | ~in_sample_range(ID, 0, 0.6, SPLIT_SEED)
    split_name = (
        when(is_test, "test").when(is_held_out(ID), "holdout").otherwise("calibration")
    )
    recipe, rows = fit_recipe(spark, data_dir)
    model = fit_on_raw(recipe, rows.filter(~is_unseen.eqNullSafe(True)), settings)
    unseen_df = rows.filter(is_unseen).withColumn("piece", split_name)
    scores = score_raw(recipe, model, unseen_df, "piece", ID, LABEL, "probability")
    calibration = Calibration.fit(
        scores.filter("piece = 'calibration'"), "probability", LABEL
    )
    model.save(spark, folder)
    calibration.save(spark, folder)
    return scores.withColumn("calibrated", calibration.apply(col("probability")))


@job
def explain_scores(
    spark: SparkSession,
    data_dir: str,
    settings: BoostingSettings = LIGHT_MODEL,
    reasons: int = 3,
) -> DataFrame:
    """Return the features that most increased each flagged test transaction's score.

    The result has one row per reason, with the feature's value and log-odds contribution. A
    transaction with no positive contribution has a single row without a reason.
    """
    features = build_model_table(compute_features(spark, data_dir), SPLIT_TAG)
    model = build_fraud_learner(settings).fit(filter_by_tag(features, SPLIT_TAG, TRAIN))
    flagged_df = checkpoint(
        model.score(filter_by_tag(features, SPLIT_TAG, TEST)).filter("prediction = 1")
    )
    return get_top_reasons(model, flagged_df, [ID, "probability"], reasons, outer=True)
