"""Apply encoders and models fitted on the train split to live payments.

Fitting happens once, before the stream first starts. A restart loads the saved artifacts, so every
row of an output table comes from the same encoders and the same model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.jobs import job
from tillwatch.models.boosting import BoostedModel, BoostingSettings
from tillwatch.operators.encoders import (
    Encoder,
    Frequency,
    Statistic,
    fit_group_features,
    fit_label_codes,
    fit_together,
)
from tillwatch.operators.metrics import compute_auc_value
from tillwatch.operators.sampling import split_holdout
from tillwatch.operators.versions import deduplicate_rows
from tillwatch.plans.recipe import BY_CARD, BY_CARD_ADDRESS
from tillwatch.plans.training import LIGHT_MODEL
from tillwatch.schema import (
    ADDRESS,
    AMOUNT,
    CARD,
    DOMAIN,
    FEED_PAYMENT_COLUMNS,
    ID,
    LABEL,
    TIME,
    TRAIN,
)
from tillwatch.session import run_concurrently
from tillwatch.sources import storage
from tillwatch.sources.batch_table import BatchTable
from tillwatch.sources.storage import join_path
from tillwatch.sources.tables import FILES_PER_BATCH, read_side, stream_table
from tillwatch.sources.workspace import resolve_output_folder
from tillwatch.streaming.runner import run_stateless_stream, run_stateful_stream

_CARD_FEATURES = (
    Frequency(BY_CARD),
    Frequency(BY_CARD_ADDRESS),
    Statistic(AMOUNT, BY_CARD),
)
_MODEL_INPUTS = tuple(name for name in FEED_PAYMENT_COLUMNS if name not in (ID, TIME))


@job
def stream_apply_encoders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Encode live payments. Unchanged redeliveries are deduplicated; a correction appends a row."""
    folder = resolve_output_folder(spark, "encoded-feed", out_dir)
    columns = [ID, AMOUNT, CARD, ADDRESS, DOMAIN]

    def fit_and_save() -> dict[str, Any]:
        train_df = read_side(spark, data_dir, TRAIN, columns)
        fitted_encoder = _fit_encoders(train_df, [DOMAIN], suffix="_code")
        fitted_encoder.save(spark, join_path(folder, "encoders"))
        return {"schema": fitted_encoder.output_schema(train_df).toDDL()}

    schema = _fit_once(spark, folder, fit_and_save)["schema"]
    encoder = Encoder.load(spark, join_path(folder, "encoders"))
    encoded_table = BatchTable(spark, join_path(folder, "encoded"), schema)
    feed_df = stream_table(
        spark, data_dir, "transaction_feed", columns, files_per_batch
    )

    def encode_batch(batch_df: DataFrame, batch_id: int) -> None:
        encoded_table.merge(encoder.transform(batch_df), batch_id)

    run_stateful_stream(deduplicate_rows(feed_df), folder, encode_batch)
    return encoded_table.read()


@job
def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: BoostingSettings = LIGHT_MODEL,
) -> DataFrame:
    """Score every delivery with a saved model that uses only the feed's columns."""
    folder = resolve_output_folder(spark, "scored-feed", out_dir)

    def fit_and_save() -> dict[str, Any]:
        labelled_df = read_side(spark, data_dir, TRAIN, [*_MODEL_INPUTS, LABEL])
        train_df, holdout_df = split_holdout(labelled_df, ID)
        fitted_scorer = FeedScorer.fit(train_df, settings)
        auc, _ = run_concurrently(
            spark,
            lambda: compute_auc_value(
                fitted_scorer.score(holdout_df), "probability", LABEL
            ),
            lambda: fitted_scorer.save(spark, folder),
        )
        return {"holdout_auc": auc}

    holdout_auc = _fit_once(spark, folder, fit_and_save)["holdout_auc"]
    scorer = FeedScorer.load(spark, folder)
    schema = f"delivery_id bigint, {ID} bigint, probability double, prediction int"
    scores_table = BatchTable(spark, join_path(folder, "scores"), schema)
    columns = ["delivery_id", ID, *_MODEL_INPUTS]
    feed_df = stream_table(
        spark, data_dir, "transaction_feed", columns, files_per_batch
    )
    run_stateless_stream(
        feed_df,
        folder,
        lambda batch_df, batch_id: scores_table.merge(scorer.score(batch_df), batch_id),
    )
    return scores_table.read().withColumn(
        "holdout_auc", lit(holdout_auc).cast("double")
    )


@dataclass(frozen=True)
class FeedScorer:
    """Encoders and a model that score payments using only the feed's columns."""

    encoder: Encoder
    model: BoostedModel

    @classmethod
    def fit(cls, labelled_df: DataFrame, settings: BoostingSettings) -> FeedScorer:
        """Fit the encoders and the model on the same labelled payments."""
        encoder = _fit_encoders(labelled_df, ["productcd", DOMAIN])
        features = [*_MODEL_INPUTS, *(feature.name for feature in _CARD_FEATURES)]
        encoded_df = encoder.transform(labelled_df)
        return cls(encoder, BoostedModel.fit(encoded_df, features, LABEL, ID, settings))

    def score(self, payments_df: DataFrame) -> DataFrame:
        """Encode raw payments and add their scores."""
        return self.model.score(self.encoder.transform(payments_df))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the encoders and the model."""
        self.encoder.save(spark, join_path(folder, "encoders"))
        self.model.save(spark, join_path(folder, "model"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeedScorer:
        """Load a saved scorer."""
        encoder = Encoder.load(spark, join_path(folder, "encoders"))
        return cls(encoder, BoostedModel.load(spark, join_path(folder, "model")))


def _fit_encoders(
    df: DataFrame, categorical_columns: Sequence[str], suffix: str = ""
) -> Encoder:
    return fit_together(
        df.sparkSession,
        lambda: fit_label_codes(df, categorical_columns, suffix=suffix),
        lambda: fit_group_features(df, _CARD_FEATURES),
    )


def _fit_once(
    spark: SparkSession, folder: str, fit_fn: Callable[[], dict[str, Any]]
) -> dict[str, Any]:
    """Call ``fit_fn`` unless a previous run completed it, and return its saved result."""
    result_path = join_path(folder, "fit.json")
    marker_path = join_path(folder, "_fitted")
    if not storage.exists(spark, marker_path):
        storage.write_json(spark, result_path, fit_fn())
        storage.create_marker(spark, marker_path)
    return storage.read_json(spark, result_path)
