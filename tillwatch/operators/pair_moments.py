"""Executor-side pairwise moments for correlations, using matrix products over Arrow batches.

This module is shipped to the executors with the task, so it imports nothing from the library.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

FIELDS = ("n", "mean_a", "mean_b", "m2_a", "m2_b", "co")

# Below this ratio of centred to raw sum of squares, cancellation loses too much precision.
_CANCELLATION_THRESHOLD = 1e-5


def summarize_pairs(
    names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition to one row of ``FIELDS`` per column pair, with ``a`` before ``b``.

    The fields are the count, means, and centred sums of squares and cross products, over rows where
    neither value is missing. Each input row is a single array with a value for each of ``names``.
    """
    moments = None
    for batch in batches:
        if batch.num_rows:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            batch_moments = _compute_batch_moments(values.reshape(-1, len(names)).T)
            moments = (
                batch_moments
                if moments is None
                else _merge_moments(moments, batch_moments)
            )
    if moments is not None:
        names_a, names_b = (
            pa.array(names).take(indices) for indices in np.triu_indices(len(names), 1)
        )
        yield pa.record_batch([names_a, names_b, *moments], names=["a", "b", *FIELDS])


def _compute_batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute ``FIELDS`` per pair from a matrix with one row per column and NaN for missing data."""
    is_present = ~np.isnan(values)
    # Shifting each column by one of its values keeps the sums small, and zero for a constant column.
    shifts = np.nan_to_num(values[np.arange(len(values)), is_present.argmax(axis=1)])
    shifted = np.where(is_present, values - shifts[:, None], 0.0)
    weights = is_present.astype(np.float64)

    counts = weights @ weights.T
    sums = shifted @ weights.T
    sum_squares = (shifted * shifted) @ weights.T
    shifted_means = sums / np.maximum(counts, 1)
    means = shifts[:, None] + shifted_means
    m2 = sum_squares - sums * shifted_means
    comoments = shifted @ shifted.T - sums * shifted_means.T

    a, b = np.triu_indices(len(values), 1)
    moments = np.array(
        [counts[a, b], means[a, b], means[b, a], m2[a, b], m2[b, a], comoments[a, b]]
    )
    is_unstable = m2 < _CANCELLATION_THRESHOLD * sum_squares
    for pair in np.flatnonzero(is_unstable[a, b] | is_unstable[b, a]):
        both_present = is_present[a[pair]] & is_present[b[pair]]
        moments[1:, pair] = _compute_two_pass_moments(
            values[[a[pair], b[pair]]][:, both_present]
        )
    return moments


def _compute_two_pass_moments(pair: np.ndarray) -> list[float]:
    shifted = pair - pair[:, :1]
    shifted_means = shifted.mean(axis=1)
    x, y = shifted - shifted_means[:, None]
    return [*(pair[:, 0] + shifted_means), x @ x, y @ y, x @ y]


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    delta_a, delta_b = deltas = right[1:3] - left[1:3]
    correction = (
        np.array([delta_a * delta_a, delta_b * delta_b, delta_a * delta_b])
        * left[0]
        * right_weight
    )
    merged = np.vstack(
        [n, left[1:3] + deltas * right_weight, left[3:] + right[3:] + correction]
    )
    return np.where(left[0] == 0, right, merged)
