"""Train a PII classifier on candidate spans and apply it as a SQL expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    exists,
    exp,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.functions.arrays import let
from tillwatch.llm.pii.candidates import find_candidates
from tillwatch.llm.pii.features import features
from tillwatch.llm.pii.spans import redact, drop_nested_spans
from tillwatch.models.boosting import BoostedModel, BoostingSettings
from tillwatch.models.inspection import Tree, read_trees
from tillwatch.sources.workspace import checkpoint

MAX_EXAMPLES = 200_000
SETTINGS = BoostingSettings(trees=12, learning_rate=0.5, max_leaves=32, min_leaf_rows=5)

_CALIBRATION_SHARE = 4
_MIN_PROBABILITY = 0.5
# Minimum intersection over union (IoU) for a candidate to match a labelled span.
_MIN_OVERLAP = 0.8


@dataclass(frozen=True)
class PiiModel:
    """Boosted-tree PII classifier with Platt scaling and a probability threshold per kind."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        precision: float = 0.98,
        max_examples: int = MAX_EXAMPLES,
        settings: BoostingSettings = SETTINGS,
    ) -> PiiModel:
        """Train on rows of ``text`` with labelled PII ``spans`` (``kind``, ``start``, ``end``).

        At most ``max_examples`` candidates are used, sampled by hash. A quarter are held out to
        calibrate the scores and select the lowest threshold that achieves ``precision`` for each
        kind. If no threshold does, all loose spans of that kind are rejected.
        """
        examples = checkpoint(
            _build_training_examples(labelled).orderBy("key").limit(max_examples)
        )
        is_holdout = pmod("key", lit(_CALIBRATION_SHARE)) == 0
        feature_names = examples.drop("key", "kind", "label").columns
        model = BoostedModel.fit(
            examples.filter(~is_holdout), feature_names, "label", "key", settings
        )
        if model.ensemble is None:
            raise ValueError(
                "the texts must give both personal and harmless candidates"
            )

        scored = model.score(examples.filter(is_holdout)).select(
            "kind", "label", "raw_score"
        )
        vectors = checkpoint(
            scored.withColumn("features", array_to_vector(array("raw_score")))
        )
        calibrator = LogisticRegression(regParam=1e-4, tol=1e-4).fit(vectors)
        slope = float(calibrator.coefficients[0])
        intercept = calibrator.intercept
        probability = _logistic(col("raw_score") * slope + intercept)
        thresholds = _select_thresholds(
            vectors.withColumn("probability", probability), precision
        )
        return cls(
            read_trees(labelled.sparkSession, model), slope, intercept, thresholds
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add the PII ``spans`` detected in each ``text``, and the ``redacted`` text.

        Each span has ``kind``, ``start`` and ``end`` (code points, end-exclusive), a ``strict``
        flag and a ``probability``. Strict spans are always kept. A loose span is kept if it meets
        its threshold and is not nested in another span; for equal ranges, the higher probability
        is kept. Null text has no spans and stays null. Each row is scanned independently and in
        full, regardless of ID or length. Other columns pass through unless they share a name with
        an output column. Empty input produces empty output.
        """
        scored_spans = transform(find_candidates(col("text")), self._judge)
        selected_spans = F.filter(
            scored_spans, lambda span: span.strict | self._reaches_threshold(span)
        )
        annotated = docs.withColumn("spans", drop_nested_spans(selected_spans))
        return annotated.withColumn("redacted", redact(col("text"), col("spans")))

    def _judge(self, candidate: Column) -> Column:
        raw_score = let(array(*features(candidate).values()), self._raw_score)
        probability = _logistic(raw_score * self.slope + self.intercept)
        return struct(
            *(
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "strict")
            ),
            when(candidate.strict, 1.0).otherwise(probability).alias("probability"),
        )

    def _raw_score(self, feature_values: Column) -> Column:
        return sum((tree.expression(feature_values) for tree in self.trees), lit(0.0))

    def _reaches_threshold(self, span: Column) -> Column:
        threshold_checks = (
            when(span.kind == kind, span.probability >= threshold)
            for kind, threshold in self.thresholds.items()
        )
        return coalesce(*threshold_checks, lit(False))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _build_training_examples(labelled: DataFrame) -> DataFrame:
    """Return ``key``, ``kind``, ``label`` and features for each distinct loose candidate."""
    candidate = col("candidate")

    def matches_candidate(span: Column) -> Column:
        intersection = least(span.end, candidate.end) - greatest(
            span.start, candidate.start
        )
        union = greatest(span.end, candidate.end) - least(span.start, candidate.start)
        return (span.kind == candidate.kind) & (intersection >= union * _MIN_OVERLAP)

    candidates = labelled.select(
        "spans", explode(find_candidates(col("text"))).alias("candidate")
    )
    label = (
        coalesce(exists("spans", matches_candidate), lit(False))
        .cast("int")
        .alias("label")
    )
    deduplicated = (
        candidates.filter(~candidate.strict).select(candidate, label).distinct()
    )
    return deduplicated.select(
        xxhash64(candidate, "label").alias("key"),
        candidate.kind.alias("kind"),
        "label",
        *(feature.alias(name) for name, feature in features(candidate).items()),
    )


def _select_thresholds(calibrated: DataFrame, precision: float) -> dict[str, float]:
    """Select the probability threshold for each kind.

    The threshold is the midpoint between the lowest probability that achieves ``precision`` and
    the next lower one, with a minimum of ``_MIN_PROBABILITY``.
    """
    window = Window.partitionBy("kind").orderBy(desc("probability"))
    next_probability = lead("probability", default=0.0).over(window)
    cutoffs = calibrated.select(
        "kind",
        avg("label").over(window).alias("precision"),
        greatest(
            (col("probability") + next_probability) / 2, lit(_MIN_PROBABILITY)
        ).alias("cut"),
    )
    valid_cutoffs = cutoffs.filter(col("precision") >= precision)
    return dict(valid_cutoffs.groupBy("kind").agg(F.min("cut")).collect())
