"""The fraud feature recipe: which encoders are applied to which columns, and in what order.

The recipe infers a customer key from the card, billing region and day of the card's first use,
then enriches each transaction with that customer's aggregate statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schema
from tillwatch.functions.amounts import AMOUNT_DECIMALS, cents
from tillwatch.functions.missing import SENTINEL, mask_sentinel
from tillwatch.functions.sql_text import number, quote, with_expressions
from tillwatch.functions.timeline import (
    anchor_delta,
    elapsed_days,
    first_use_day,
    gap_flag,
    month_index,
)
from tillwatch.operators.columns import pack_columns, unpack_without_pruning
from tillwatch.operators.encoders import (
    DistinctCount,
    Encoder,
    Frequency,
    GroupFeature,
    Key,
    Statistic,
    fit_cross_codes,
    fit_group_features,
    fit_label_codes,
    fit_min_shift,
    fit_sparse_distinct,
    fit_together,
    statistics,
)
from tillwatch.schema import (
    ADDRESS,
    AMOUNT,
    CARD,
    DEVICE,
    DOMAIN,
    ID,
    LABEL,
    SPLIT_TAG,
    TIME,
)
from tillwatch.session import map_concurrently, run_concurrently, short_methods
from tillwatch.sources import storage
from tillwatch.sources.workspace import (
    resolve_output_folder,
    release_unused_storage,
    store,
)

INPUT_TYPES = schema.KEPT_TYPES | schema.IDENTITY_FIELD_TYPES

BY_CARD = Key.of(CARD)
BY_CARD_ADDRESS = Key.of(CARD, ADDRESS)
BY_CARD_ADDRESS_DOMAIN = Key.of(CARD, ADDRESS, DOMAIN)
CARD_KEYS = (BY_CARD, BY_CARD_ADDRESS, BY_CARD_ADDRESS_DOMAIN)
BY_ENTITY = Key("uid", schema.ENTITY_KEY)

# Feature table columns that must be excluded from the model input.
NON_FEATURE_COLUMNS = (
    # Keys, the label, the product code and columns that leak transaction time.
    ID,
    LABEL,
    SPLIT_TAG,
    "uid",
    "productcd",
    TIME,
    "dt_m",
    "day",
    "d6",
    "d7",
    "d8",
    "d9",
    "d12",
    "d13",
    "d14",
    # Columns whose relationship with fraud is unstable across months.
    "card4",
    "c3",
    "m5",
    "id_07",
    "id_08",
    "id_14",
    "id_21",
    "id_22",
    "id_23",
    "id_24",
    "id_25",
    "id_26",
    "id_27",
    "id_30",
    "id_32",
    "id_33",
    "id_34",
)

_UNSHIFTED_COLUMNS = (ID, TIME, AMOUNT)
_COUNTED_V_COLUMNS = ("v314", "v127", "v136", "v309", "v307", "v320")

# Fitted separately, because only the identity fields require the join.
_INPUT_TYPE_GROUPS = (schema.KEPT_TYPES, schema.IDENTITY_FIELD_TYPES)

_V_TYPES = {
    name: dtype for name, dtype in INPUT_TYPES.items() if name in schema.V_COLUMNS
}
_ENTITY_SOURCES = (ID, TIME, CARD, ADDRESS, "d1")
_ROW_WISE_SOURCES = (TIME, AMOUNT, "d1", "d15")

_STAGES = ("cleaning", "groups")
_SETTINGS_FILE = "recipe.json"


def card_features(missing: str = "skip") -> list[GroupFeature]:
    """Return feature definitions for the card and its combinations with region and email domain."""
    single_column_keys = [
        Key.of(name) for name in (ADDRESS, CARD, "card2", "card3", DOMAIN)
    ]
    return [
        *map(Frequency, [*single_column_keys, BY_CARD_ADDRESS, BY_CARD_ADDRESS_DOMAIN]),
        *statistics([AMOUNT, "d9", "d11"], CARD_KEYS, ["mean", "std"], missing=missing),
    ]


def entity_features(missing: str = "skip") -> list[GroupFeature]:
    """Return feature definitions for the inferred customer."""
    entity_stats = partial(statistics, keys=[BY_ENTITY], missing=missing)
    mean_cols = [name for name in schema.C_COLUMNS + schema.M_COLUMNS if name != "c3"]
    behavior_cols = (DOMAIN, "dist1", "dt_m", DEVICE, "cents")
    counter_cols = ("c13", *_COUNTED_V_COLUMNS)
    return [
        Frequency(BY_ENTITY),
        *entity_stats([AMOUNT, "d4", "d9", "d10", "d15"], names=["mean", "std"]),
        *entity_stats(mean_cols, names=["mean"]),
        *(DistinctCount(name, BY_ENTITY, count_missing=True) for name in behavior_cols),
        *entity_stats(["c14"], names=["std"]),
        *(DistinctCount(name, BY_ENTITY, count_missing=True) for name in counter_cols),
    ]


def feature_columns() -> list[str]:
    """Return the 293 column names of the feature table, in order."""
    return [
        *INPUT_TYPES,
        SPLIT_TAG,
        "cents",
        BY_CARD_ADDRESS.name,
        BY_CARD_ADDRESS_DOMAIN.name,
        *(feature.name for feature in card_features()),
        "dt_m",
        "day",
        "uid",
        *(feature.name for feature in entity_features()),
        "outsider15",
    ]


def fit_cleaning(
    rows: DataFrame, type_groups: Sequence[Mapping[str, str]] = _INPUT_TYPE_GROUPS
) -> Encoder:
    """Fit the string label encodings and numeric min shifts used by ``clean``.

    Each of the ``type_groups`` takes one scan for its string columns and one for its numeric columns.
    """
    anchored_df = _anchor_deltas(
        rows, [name for group in type_groups for name in group]
    )
    string_groups = [schema.text_columns(group) for group in type_groups]
    numeric_groups = [
        schema.numeric_columns(group, without=_UNSHIFTED_COLUMNS)
        for group in type_groups
    ]
    return fit_together(
        rows.sparkSession,
        *(
            partial(fit_label_codes, anchored_df, names)
            for names in string_groups
            if names
        ),
        *(partial(fit_min_shift, anchored_df, names) for names in numeric_groups),
    )


def clean(
    rows: DataFrame,
    encoder: Encoder,
    columns: Collection[str] = INPUT_TYPES,
    legacy: bool = False,
) -> DataFrame:
    """Make input columns numeric and non-null: anchor the day deltas, then label-encode and shift."""
    if legacy:
        return _round_to_float32(
            clean(_round_to_float32(rows, columns), encoder, columns), columns
        )
    return encoder.only(columns).transform(_anchor_deltas(rows, columns), ID)


@dataclass(frozen=True)
class FeatureRecipe:
    """A fitted feature pipeline that transforms joined transactions into feature rows.

    With ``legacy``, the output matches tables produced by older tooling: inputs, frequencies and
    statistics are rounded to float32, cents are not rounded, a missing value propagates to its
    group's mean and standard deviation and is stored as NaN, and a missing d15 sets the gap flag.

    Label encodings are rank-based, so they are not comparable across fits. ``recipe_id``
    identifies this fit and is propagated to the tables and models derived from it.
    """

    cleaning: Encoder
    groups: Encoder
    recipe_id: str
    legacy: bool = False

    @classmethod
    def fit(cls, rows: DataFrame, *, legacy: bool = False) -> FeatureRecipe:
        """Fit the recipe in three scans of ``rows``.

        One scan computes the minimum of each numeric transaction column, which is all that most of
        them need. The other two write the remaining transaction columns and the identity fields to
        Parquet, so each encoder reads only the columns it uses. The transaction columns skip the
        identity join and its shuffle, which keeps a customer's transactions close enough for
        map-side aggregation. Identity fields are written only for transactions that have any.
        """
        spark = rows.sparkSession
        missing = "propagate" if legacy else "skip"
        features = card_features(missing) + entity_features(missing)
        if legacy:
            rows = _round_to_float32(rows, INPUT_TYPES)

        string_types = dict.fromkeys(schema.text_columns(schema.KEPT_TYPES), "string")
        numeric_types = {
            name: dtype
            for name, dtype in schema.KEPT_TYPES.items()
            if name not in string_types
        }
        source_cols = [
            name for name in numeric_types if name in _get_source_columns(features)
        ]
        with_identity_df = rows.filter(
            " OR ".join(f"{name} IS NOT NULL" for name in schema.IDENTITY_FIELDS)
        )

        def materialize_and_fit(
            df: DataFrame, types: Mapping[str, str], extra_cols: Sequence[str]
        ) -> tuple[DataFrame, Encoder]:
            stored_df = store(
                df.selectExpr(*types, *extra_cols), resolve_output_folder(spark, "base")
            )
            return stored_df, fit_cleaning(stored_df, [types])

        with short_methods(spark):
            (
                (payments, label_encoder),
                (identity_df, identity_encoder),
                shift_encoder,
            ) = run_concurrently(
                spark,
                lambda: materialize_and_fit(rows, string_types, [ID, *source_cols]),
                lambda: materialize_and_fit(
                    with_identity_df, schema.IDENTITY_FIELD_TYPES, _ENTITY_SOURCES
                ),
                lambda: fit_cleaning(rows, [numeric_types]),
            )
            transaction_encoder = label_encoder + shift_encoder
            group_encoder = _fit_group_encoder(
                payments, identity_df, transaction_encoder, features, legacy
            )
        release_unused_storage(spark, payments.count() * len(rows.columns))
        if legacy:
            float_cols = (
                feature.name
                for feature in features
                if not isinstance(feature, DistinctCount)
            )
            rounded_exprs = {
                name: f"double(float({group_encoder.outputs[name]}))"
                for name in float_cols
            }
            group_encoder = replace(
                group_encoder, outputs={**group_encoder.outputs, **rounded_exprs}
            )
        uid_expr = f"concat_ws('_', {group_encoder.outputs[BY_CARD_ADDRESS.name]}, {schema.ANCHOR_DAY})"
        return cls(
            transaction_encoder + identity_encoder,
            group_encoder + Encoder({"uid": uid_expr}),
            uuid.uuid4().hex,
            legacy,
        )

    def transform(self, rows: DataFrame, without: Collection[str] = ()) -> DataFrame:
        """Return the feature columns, followed by passthrough columns such as the label.

        List unneeded columns in ``without`` so that they are pruned early.
        """
        cleaning_encoder = self.cleaning.without(without)
        group_encoder = self.groups.without(without)
        # Only keys and their sources stay unpacked for the joins. The rest are cleaned after unpacking.
        join_keys = {
            key
            for lookup in (cleaning_encoder + group_encoder).lookups
            for key in lookup.keys
        }
        pre_join_cols = [
            name
            for name in rows.columns
            if name in {*join_keys, ID, SPLIT_TAG, *_ROW_WISE_SOURCES}
        ]
        packed_df = pack_columns(
            rows.drop(*{*without}.difference(pre_join_cols)), pre_join_cols, "_rest"
        )
        narrow_df = _derive_row_features(
            clean(packed_df, self.cleaning, pre_join_cols, self.legacy), self.legacy
        )
        enriched_df = unpack_without_pruning(
            group_encoder.transform(narrow_df, ID), "_rest"
        )
        post_join_cols = INPUT_TYPES.keys() - {*pre_join_cols, *without}
        features_df = clean(enriched_df, self.cleaning, post_join_cols, self.legacy)
        if self.legacy:
            features_df = _replace_missing_with_nan(features_df)
        feature_cols = [
            name
            for name in feature_columns()
            if name != SPLIT_TAG or SPLIT_TAG in rows.columns
        ]
        output_cols = dict.fromkeys([*feature_cols, *rows.columns])
        return features_df.selectExpr(
            *(quote(name) for name in output_cols if name not in without)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the recipe so that the same features can be computed for new transactions."""

        def save_stage(stage: str) -> None:
            getattr(self, stage).save(spark, storage.join_path(folder, stage))

        settings_path = storage.join_path(folder, _SETTINGS_FILE)
        storage.write_json(spark, settings_path, {})
        map_concurrently(spark, save_stage, _STAGES)
        storage.write_json(
            spark, settings_path, {"recipe_id": self.recipe_id, "legacy": self.legacy}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureRecipe:
        """Load a saved recipe, raising ``ValueError`` if it was only partially written."""
        settings = storage.read_json(spark, storage.join_path(folder, _SETTINGS_FILE))
        if not settings:
            raise ValueError(f"the recipe in {folder} was not saved completely")
        stages = {
            stage: Encoder.load(spark, storage.join_path(folder, stage))
            for stage in _STAGES
        }
        return cls(**stages, **settings)


def needs_v_columns(feature_name: str) -> bool:
    """Return whether a feature is a v column or is derived from one."""
    return any(part in _V_TYPES for part in feature_name.split("_"))


def _get_source_columns(features: Sequence[GroupFeature]) -> set[str]:
    """Return the key and value columns of ``features``, plus the inputs of the row-wise features."""
    key_cols = (name for feature in features for name in feature.key.columns)
    value_cols = (
        feature.value for feature in features if not isinstance(feature, Frequency)
    )
    return {*key_cols, *value_cols, *_ROW_WISE_SOURCES}


def _fit_group_encoder(
    payments: DataFrame,
    identity_df: DataFrame,
    cleaning_encoder: Encoder,
    features: Sequence[GroupFeature],
    legacy: bool,
) -> Encoder:
    """Fit the feature-cross encodings and ``features``. Only device counts use ``identity_df``."""
    cleaned_df = clean(
        payments, cleaning_encoder, schema.BASE_TYPES.keys() & payments.columns, legacy
    )
    base_df = _derive_row_features(cleaned_df, legacy)
    device_inputs_df = clean(
        identity_df.select(*_ENTITY_SOURCES, DEVICE),
        cleaning_encoder,
        _ENTITY_SOURCES,
        legacy,
    )
    devices_df = device_inputs_df.withColumn(
        schema.ANCHOR_DAY, first_use_day(TIME, "d1")
    )
    device_features = [
        f for f in features if isinstance(f, DistinctCount) and f.value == DEVICE
    ]
    return fit_together(
        payments.sparkSession,
        lambda: fit_cross_codes(base_df, BY_CARD_ADDRESS_DOMAIN.columns),
        lambda: fit_group_features(
            base_df, [f for f in features if f not in device_features]
        ),
        *(
            partial(fit_sparse_distinct, devices_df, feature)
            for feature in device_features
        ),
    )


def _anchor_deltas(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    drifting_cols = [name for name in schema.DRIFTING_DELTAS if name in columns]
    return rows.withColumns({name: anchor_delta(name, TIME) for name in drifting_cols})


def _derive_row_features(cleaned_df: DataFrame, legacy: bool) -> DataFrame:
    """Add the row-wise features to cleaned transactions."""
    if legacy:
        gap_flag_expr = gap_flag("d1", mask_sentinel("d15"), missing_flag=1)
    else:
        gap_flag_expr = gap_flag(mask_sentinel("d1"), mask_sentinel("d15"))
    return cleaned_df.withColumns(
        {
            "cents": cents(AMOUNT, None if legacy else AMOUNT_DECIMALS),
            "dt_m": month_index(TIME),
            "day": elapsed_days(TIME),
            schema.ANCHOR_DAY: first_use_day(TIME, "d1"),
            "outsider15": gap_flag_expr,
        }
    )


def _round_to_float32(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    dtypes = dict(rows.dtypes)
    numeric_cols = [
        name
        for name in schema.numeric_columns(INPUT_TYPES, without=[ID])
        if name in columns
    ]
    return with_expressions(
        rows, {name: f"CAST(float({name}) AS {dtypes[name]})" for name in numeric_cols}
    )


def _replace_missing_with_nan(features: DataFrame) -> DataFrame:
    aggregated_cols = {
        f.value for f in card_features() + entity_features() if isinstance(f, Statistic)
    }
    double_cols = [
        name
        for name in features.columns
        if name in aggregated_cols and INPUT_TYPES[name] == "double"
    ]
    nan_exprs = {
        name: f"if({name} = {number(SENTINEL)}, double('nan'), {name})"
        for name in double_cols
    }
    return with_expressions(features, nan_exprs)
