"""Compare every column of the feature table against a pandas reference implementation."""

import numpy as np
import pandas as pd
import pytest

from tillwatch.plans.features import compute_features
from tillwatch.plans.recipe import INPUT_TYPES
from tillwatch.schema import DRIFTING_DELTAS, KEPT_COLUMNS

ROW_KEY = ["train_label", "transactionid"]
PAIR = "card1_addr1"
TRIPLE = "card1_addr1_p_emaildomain"


def load_joined_inputs(data_dir):
    def load_split(name, tag):
        transactions = pd.read_parquet(f"{data_dir}/{name}_transaction.parquet")[
            list(KEPT_COLUMNS)
        ]
        identities = pd.read_parquet(
            f"{data_dir}/{name}_identity.parquet"
        ).drop_duplicates()
        return transactions.merge(identities, how="left").assign(train_label=tag)

    return pd.concat([load_split("train", 1), load_split("test", 0)]).sort_values(
        ROW_KEY, ignore_index=True
    )


def ranks(values):
    values = list(values)
    ranked = sorted(
        set(values) - {None}, key=lambda value: (-values.count(value), value)
    )
    return pd.Series(
        [len(ranked) if value is None else ranked.index(value) for value in values]
    )


def clean_columns(raw, legacy):
    def apply_precision(name, values):
        full_precision = not legacy or name == "transactionid"
        return values if full_precision else values.astype("float32").astype("float64")

    columns = {"day": apply_precision("transactiondt", raw.transactiondt) / 86_400}
    for name, dtype in INPUT_TYPES.items():
        if dtype == "string":
            columns[name] = ranks(
                None if pd.isna(text) else text.encode() for text in raw[name]
            )
        elif name.startswith("transaction"):
            columns[name] = apply_precision(name, raw[name])
        else:
            values = apply_precision(name, raw[name]) - (
                columns["day"] if name in DRIFTING_DELTAS else 0
            )
            columns[name] = apply_precision(name, values - values.min()).fillna(-1)
    return columns


def expected_features(raw, legacy):
    cols = clean_columns(raw, legacy) | {"train_label": raw.train_label}
    cols["cents"] = (
        cols["transactionamt"] % 1 if legacy else (cols["transactionamt"] % 1).round(3)
    )
    cols[PAIR] = ranks(zip(cols["card1"], cols["addr1"]))
    cols[TRIPLE] = ranks(zip(cols[PAIR], cols["p_emaildomain"]))
    paid_at = pd.Timestamp("2017-11-30") + pd.to_timedelta(
        cols["transactiondt"], unit="s"
    )
    cols["dt_m"] = (paid_at.dt.year - 2017) * 12 + paid_at.dt.month
    cols["uid"] = (
        cols[PAIR].astype(str)
        + "_"
        + np.floor(cols["day"] - cols["d1"]).astype(int).astype(str)
    )
    large_gap = (cols["d1"] - cols["d15"]).abs() > 3
    has_d15 = cols["d15"] != -1
    cols["outsider15"] = (
        large_gap | ~has_d15 if legacy else large_gap & has_d15 & (cols["d1"] != -1)
    ).astype(int)

    for key in (
        "addr1",
        "card1",
        "card2",
        "card3",
        "p_emaildomain",
        PAIR,
        TRIPLE,
        "uid",
    ):
        cols[f"{key}_fe"] = cols[key].map(cols[key].value_counts(normalize=True))
    for (
        name
    ) in (
        "p_emaildomain dist1 dt_m id_02 cents c13 v127 v136 v307 v309 v314 v320".split()
    ):
        cols[f"uid_{name}_ct"] = cols[name].groupby(cols["uid"]).transform("nunique")

    mean_std_pairs = [
        (v, k) for v in ("transactionamt", "d9", "d11") for k in ("card1", PAIR, TRIPLE)
    ]
    mean_std_pairs += [
        (v, "uid") for v in ("transactionamt", "d4", "d9", "d10", "d15", "c14")
    ]
    mean_only_columns = [f"c{n}" for n in range(1, 14) if n != 3] + [
        f"m{n}" for n in range(1, 10)
    ]
    for name, key in mean_std_pairs + [(name, "uid") for name in mean_only_columns]:
        masked = cols[name].where(cols[name] != -1)
        propagate_null = masked.isna().groupby(cols[key]).transform("any") & legacy
        for statistic in (
            ("mean", "std") if (name, key) in mean_std_pairs else ("mean",)
        ):
            values = masked.groupby(cols[key]).transform(statistic)
            cols[f"{name}_{key}_{statistic}"] = values.mask(propagate_null).fillna(-1)
        if legacy:
            cols[name] = masked
    float32_columns = [
        name for name in cols if legacy and name.endswith(("_fe", "_mean", "_std"))
    ]
    return pd.DataFrame(
        cols
        | {
            name: cols[name].astype("float32").astype("float64")
            for name in float32_columns
        }
    )


@pytest.mark.parametrize("legacy", [False, True], ids=["current", "legacy"])
def test_all_293_columns_match_pandas_reference(spark, awkward_dir, legacy):
    actual = (
        compute_features(spark, awkward_dir, legacy=legacy)
        .toPandas()
        .drop(columns="isfraud")
    )
    assert actual.shape[1] == 293
    pd.testing.assert_frame_equal(
        actual.sort_values(ROW_KEY, ignore_index=True),
        expected_features(load_joined_inputs(awkward_dir), legacy),
        check_like=True,
        check_dtype=False,
        rtol=1e-9,
        atol=1e-9,
    )
