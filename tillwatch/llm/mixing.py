"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document gets a sampling hash. A source is repeated in full as many times as fit within its
target, and documents whose hash is below the source's threshold are sampled once more. The
threshold comes from a histogram of document sizes bucketed by the leading hash bits: only the
bucket that exhausts the budget is refined with the next bits, until it holds a single document.
Samples with the same seed are nested: a larger budget yields a superset of a smaller one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from tillwatch.llm.documents import unpack_rows, text_or_empty
from tillwatch.operators.lookups import (
    Lookup,
    join_lookups,
    inner_join_lookup,
    null_safe_join,
)
from tillwatch.operators.reshaping import union_all
from tillwatch.operators.running import Sum, with_running_aggregates
from tillwatch.sources.workspace import checkpoint

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLING_HASH_BITS = 60
_BITS_PER_LEVEL = 10


@dataclass(frozen=True)
class Mix:
    """Sampling plan per ``source``: ``source_size``, ``target``, full ``passes`` and ``threshold``.

    Document size is the word count, or 0 for null text. A null source is treated as its own source.
    Documents are never split, so a source misses its target by at most half a document. Duplicate
    rows all count and are included or excluded together, as are rows with colliding hashes. IDs may
    be null. Other columns pass through unless they share a name with an output column. Empty input
    produces an empty mix.
    """

    quotas: Lookup
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_repeats: int = 1,
        seed: int = 0,
    ) -> Mix:
        """Allocate ``budget_share`` times the word count of ``docs`` across sources by weight.

        ``weights`` has ``source`` and ``weight`` columns. Each target is capped at ``max_repeats``
        times the source size, and the excess is redistributed to the other sources by weight.
        Sources with no positive weight or no words get a target of zero.
        """
        sizes = checkpoint(docs.select("source", _word_count(), _sampling_hash(seed)))
        targets = checkpoint(
            _compute_targets(sizes, weights, budget_share, max_repeats)
        )
        thresholds = _compute_thresholds(sizes.filter("size > 0"), targets)
        return cls(
            Lookup.of(null_safe_join(targets, thresholds, ["source"]), ["source"]), seed
        )

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled)."""
        outputs = {
            name: col(name) for name in ("size", "source_size", "target", "copies")
        }
        return unpack_rows(
            self._decide(docs), **outputs, taken=col("copies") * col("size")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with one row per sampled copy of each row in ``docs``."""
        copies = explode(array_repeat(lit(True), col("copies").cast("int")))
        return unpack_rows(self._decide(docs).select("row", copies))

    def _decide(self, docs: DataFrame) -> DataFrame:
        hashed = docs.select(
            _sampling_hash(self.seed), "source", _word_count(), struct("*").alias("row")
        )
        copies = expr("coalesce(passes, 0) + if(draw < threshold, 1, 0)")
        return join_lookups(hashed, self.quotas).withColumn("copies", copies)


def assign_round_robin_weights(docs: DataFrame, *weights: float) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_running_aggregates(
        sources, [asc_nulls_last("source")], before={"place": Sum(lit(1))}
    )
    weight_array = lit([float(weight) for weight in weights])
    return numbered.select(
        "source", weight_array[col("place") % len(weights)].alias("weight")
    )


def _word_count() -> Column:
    return (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint").alias("size")
    )


def _sampling_hash(seed: int) -> Column:
    hashed = xxhash64(lit(seed), col("doc_id").cast("bigint"), text_or_empty())
    return shiftrightunsigned(hashed, 64 - _SAMPLING_HASH_BITS).alias("draw")


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling.

    Every source gets the same number of words per unit of weight (the fill level), up to its cap.
    Sources reach their caps in order of cap / weight. Each source yields a candidate level by
    assuming that exactly the preceding sources are capped; the true level is the maximum of these.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    sources = null_safe_join(source_sizes, source_weights, ["source"]).selectExpr(
        "source",
        "source_size",
        "greatest(double(weight), 0D) AS weight",
        f"double(source_size) * {max_repeats} AS cap",
    )
    running_totals = with_running_aggregates(
        checkpoint(sources),
        [try_divide("cap", "weight").asc_nulls_last(), "source"],
        before={"capped_words": Sum("cap"), "capped_weight": Sum("weight")},
        overall={"all_words": Sum("source_size"), "all_weight": Sum("weight")},
    )
    remaining_words = col("all_words") * float(budget_share) - col("capped_words")
    candidate_levels = try_divide(
        remaining_words, col("all_weight") - col("capped_weight")
    )
    fill_level = (
        running_totals.filter("weight > 0").agg(F.max(candidate_levels)).first()[0]
        or 0.0
    )
    targets = running_totals.select(
        "source",
        "source_size",
        least("cap", col("weight") * fill_level).alias("target"),
    )
    return targets.selectExpr(
        "*", "coalesce(floor(try_divide(target, source_size)), 0) AS passes"
    )


def _compute_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the hash ``threshold`` for each source whose target requires a partial pass."""
    pending_buckets = targets.selectExpr(
        "source", "0L AS bucket", "target - passes * source_size AS budget"
    ).filter("budget > 0")
    thresholds = []
    for low_bits in range(_SAMPLING_HASH_BITS, 0, -_BITS_PER_LEVEL):
        bucket_lookup = Lookup.of(pending_buckets, ["source", "bucket"])
        if thresholds and not bucket_lookup.row_count:
            break
        bucketed = sizes.select("draw", "source", "size", _bucket(low_bits))
        sizes = inner_join_lookup(bucketed, bucket_lookup)
        if thresholds:
            sizes = checkpoint(sizes)
        boundaries = checkpoint(_boundary_buckets(sizes, low_bits - _BITS_PER_LEVEL))
        threshold_expr = "least_draw + if(2 * budget >= size, 1, 0) AS threshold"
        thresholds.append(
            boundaries.filter("settled").selectExpr("source", threshold_expr)
        )
        pending_buckets = boundaries.filter("NOT settled").select(
            "source", "bucket", "budget"
        )
    return union_all(thresholds)


def _bucket(low_bits: int) -> Column:
    return shiftright("draw", low_bits).alias("bucket")


def _boundary_buckets(sizes: DataFrame, low_bits: int) -> DataFrame:
    """Return the bucket that exhausts each source's budget, with the ``budget`` left for it."""
    histogram = sizes.groupBy("source", _bucket(low_bits)).agg(
        F.sum("size").alias("size"),
        F.max("budget").alias("budget"),
        F.min("draw").alias("least_draw"),
        (F.min("draw") == F.max("draw")).alias("settled"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - col("size")
    remaining_budgets = histogram.withColumn("budget", col("budget") - preceding_size)
    return remaining_budgets.filter("budget >= 0 AND budget < size")
