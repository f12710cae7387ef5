"""Feature encoders that can be fitted on one table, saved, loaded and applied to another.

Each ``fit_*`` function returns an ``Encoder``. Applying one never adds, drops or merges rows.
"""

from tillwatch.operators.encoders.codes import (
    count_categories,
    fit_cross_codes,
    fit_label_codes,
    label_encoder,
)
from tillwatch.operators.encoders.encoder import Encoder, fit_together
from tillwatch.operators.encoders.groups import (
    DistinctCount,
    Frequency,
    GroupFeature,
    Key,
    Statistic,
    fit_group_features,
    fit_sparse_distinct,
    statistics,
)
from tillwatch.operators.encoders.shift import fit_min_shift

__all__ = [
    "DistinctCount",
    "Encoder",
    "Frequency",
    "GroupFeature",
    "Key",
    "Statistic",
    "count_categories",
    "fit_cross_codes",
    "fit_group_features",
    "fit_label_codes",
    "fit_min_shift",
    "fit_sparse_distinct",
    "fit_together",
    "label_encoder",
    "statistics",
]
