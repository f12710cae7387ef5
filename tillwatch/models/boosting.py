"""A class-balanced gradient-boosted tree binary classifier, trained with Spark ML."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit, pmod

from tillwatch.functions.sql_text import number, quote
from tillwatch.operators.columns import require_columns
from tillwatch.operators.sampling import (
    count_class_sizes,
    sample_balanced_classes,
    with_class_weights,
)
from tillwatch.sources import storage
from tillwatch.sources.workspace import (
    checkpoint,
    release_unused_storage,
    releasing_unused,
)

_VECTOR = "_vector"
_MARGINS = "_margins"
_LEAVES = "_leaves"
_MANIFEST, _TREES = "model.json", "trees"
_SINGLE_TASK_MAX_VALUES = 200_000

# The wave size is a multiple of common core counts. The value limit caps how much one task
# caches, at four bytes per value.
_TASKS_PER_WAVE = 24
_MAX_VALUES_PER_TASK = 64_000_000

# Spark's GBT margin (the weighted sum of the trees) is half the log-odds.
LOG_ODDS_PER_MARGIN = 2.0

# Above this size, planning and compiling the SQL takes longer than building feature vectors.
_MAX_INLINED_NODES = 500
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# Adds feature columns. Must return each input row exactly once, with its key and label.
Featurizer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for model size and training.

    Each level of each tree takes a pass over the training data, so it is capped at roughly
    ``max_fit_rows``. Rows are sampled by key within each class, with up to half of the cap going
    to the minority class.
    """

    trees: int = 200
    learning_rate: float = 0.05
    max_leaves: int = 32
    min_leaf_rows: int = 20
    feature_fraction: float = 1.0
    bins: int = 32
    seed: int = 2019
    max_fit_rows: int = 5_000_000

    @property
    def depth(self) -> int:
        """The depth that best matches ``max_leaves``, since Spark grows trees level by level."""
        return round(math.log2(self.max_leaves))


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles, replacing null and NaN with 0."""
    return expr(f"array({', '.join(map(_filled, features))})")


def _filled(feature: str) -> str:
    return f"nanvl(coalesce(double({quote(feature)}), 0D), 0D)"


@dataclass(frozen=True)
class TrainingSet:
    """Weighted feature vectors, reusable across model sizes and learning rates.

    Empty or single-class input produces no vectors and sets ``sole_label`` instead.
    """

    features: tuple[str, ...]
    weighted: DataFrame | None
    sole_label: int | None = None
    value_count: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        key: str,
        settings: BoostingSettings,
        featurize: Featurizer | None = None,
    ) -> TrainingSet:
        """Build a training set from the labelled ``rows``.

        Only ``max_fit_rows`` and ``seed`` are read from ``settings``.

        Spark samples split candidates per partition, so rows are repartitioned and sorted based
        only on the row count and the unique ``key``. This balances the tasks and makes the model
        independent of the cluster and of the input's ordering and partitioning.

        If given, ``featurize`` runs after the rows are counted. The wide rows are then evaluated
        only once and do not need to be persisted before repartitioning.
        """
        required_cols = [*features, label, key]
        require_columns(
            rows.columns, [label, key] if featurize else required_cols, "training table"
        )
        if label in features:
            raise ValueError(f"the label {label} cannot be a feature")
        negatives, positives = count_class_sizes(rows, label)
        if negatives + positives > settings.max_fit_rows:
            class_sizes = (negatives, positives)
            max_rows = settings.max_fit_rows
            rows = sample_balanced_classes(
                rows, key, label, class_sizes, max_rows, settings.seed
            )
            negatives, positives = count_class_sizes(rows, label)
        if not (negatives and positives):
            return cls(tuple(features), None, int(positives > 0))

        labelled = rows.dropna(subset=[label])
        if featurize:
            labelled = featurize(labelled)
            require_columns(labelled.columns, required_cols, "training table")
        value_count = (negatives + positives) * len(features)
        release_unused_storage(rows.sparkSession, value_count)
        num_tasks = _num_training_tasks(value_count)
        vector = array_to_vector(feature_array(features)).alias(_VECTOR)
        examples = labelled.select(key, vector, col(label).alias("label"))
        partitioned_df = examples.repartitionById(
            num_tasks, pmod(F.hash(key), lit(num_tasks))
        )
        sorted_df = partitioned_df.sortWithinPartitions(key).drop(key)
        # Truncate the lineage, which the Spark job for each level of each tree would inherit.
        weighted = checkpoint(
            with_class_weights(sorted_df, "label", (negatives, positives))
        )
        return cls(tuple(features), weighted, value_count=value_count)


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble and its ordered feature names.

    If the training data is empty or single-class, the model has no ``ensemble`` and gives every
    row a raw score of 0 and ``sole_label`` as its probability.
    ``recipe_id`` identifies the fitted encoders that produced the training features, if known.
    """

    features: tuple[str, ...]
    settings: BoostingSettings
    ensemble: GBTClassificationModel | None
    sole_label: int | None = None
    recipe_id: str | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        key: str,
        settings: BoostingSettings,
        featurize: Featurizer | None = None,
    ) -> BoostedModel:
        """Fit on the labelled ``rows``, capped by ``max_fit_rows``, with balanced class weights."""
        return cls.fit_on(
            TrainingSet.of(rows, features, label, key, settings, featurize), settings
        )

    @classmethod
    def fit_on(
        cls, training_set: TrainingSet, settings: BoostingSettings
    ) -> BoostedModel:
        """Fit on a prepared training set."""
        if training_set.weighted is None:
            return cls(training_set.features, settings, None, training_set.sole_label)
        # Each level of each tree leaves behind shuffle files that are never read again.
        with releasing_unused(
            training_set.weighted.sparkSession, training_set.value_count
        ):
            return cls(
                training_set.features,
                settings,
                _estimator(settings).fit(training_set.weighted),
            )

    @property
    def idle_features(self) -> list[str]:
        """Features that ``score`` never reads: those with no splits, if the model is inlined."""
        nodes = self._inlined_nodes()
        used_features = {
            self.features[int(feature)] for feature, _, _ in nodes if feature
        }
        return (
            [name for name in self.features if name not in used_features]
            if nodes
            else []
        )

    def score(self, rows: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``raw_score`` (the log-odds), ``probability`` and the 0/1 ``prediction``."""
        require_columns(rows.columns, self.features, "table to score")
        if self.ensemble is None:
            transformed = rows
            raw_score = lit(0.0)
            probability = lit(float(self.sole_label))
        else:
            transformed = self._with_margin(rows)
            raw_score = LOG_ODDS_PER_MARGIN * col(_MARGINS)
            probability = 1 / (1 + exp(-raw_score))
        scored = transformed.select(
            "*",
            raw_score.alias(f"{prefix}raw_score"),
            probability.alias(f"{prefix}probability"),
            (probability > 0.5).cast("int").alias(f"{prefix}prediction"),
        )
        return scored.drop(_VECTOR, _MARGINS, _LEAVES)

    def with_leaves(self, rows: DataFrame, name: str) -> DataFrame:
        """Add an array column with the row's leaf index in each tree, numbered left to right."""
        if self.ensemble is None:
            return rows.withColumn(name, array().cast("array<int>"))
        leaf_indices = vector_to_array(_LEAVES).cast("array<int>")
        return (
            self._apply(rows)
            .withColumn(name, leaf_indices)
            .drop(_VECTOR, _MARGINS, _LEAVES)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees, then the manifest with the feature names and settings."""
        manifest_path = storage.join_path(folder, _MANIFEST)
        storage.write_json(spark, manifest_path, {"complete": False})
        if self.ensemble is not None:
            self.ensemble.write().overwrite().save(storage.join_path(folder, _TREES))
        manifest = {
            "complete": True,
            "features": self.features,
            "settings": asdict(self.settings),
            "sole_label": self.sole_label,
            "recipe_id": self.recipe_id,
        }
        storage.write_json(spark, manifest_path, manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedModel:
        """Load a saved model."""
        manifest = storage.read_json(spark, storage.join_path(folder, _MANIFEST))
        if not manifest["complete"]:
            raise ValueError(f"the model in {folder} was not saved completely")
        ensemble = None
        if manifest["sole_label"] is None:
            ensemble = GBTClassificationModel.load(storage.join_path(folder, _TREES))
        settings = BoostingSettings(**manifest["settings"])
        features = tuple(manifest["features"])
        return cls(
            features,
            settings,
            ensemble,
            manifest["sole_label"],
            manifest.get("recipe_id"),
        )

    def _inlined_nodes(self) -> list[tuple[str, str, str]]:
        """Return (feature, threshold, prediction) per node in preorder, or [] if not inlinable."""
        if (
            self.ensemble is None
            or (num_nodes := self.ensemble.totalNumNodes) > _MAX_INLINED_NODES
        ):
            return []
        nodes = _TREE_NODE_PATTERN.findall(self.ensemble.toDebugString)
        return nodes if len(nodes) == num_nodes else []

    def _with_margin(self, rows: DataFrame) -> DataFrame:
        """Add the margin, the weighted sum of the tree predictions.

        Small models are inlined as a SQL expression, which reads only the features on a row's
        decision paths instead of copying every feature into a vector.
        """
        nodes = self._inlined_nodes()
        if not nodes:
            return self._apply(rows).withColumn(_MARGINS, vector_to_array(_MARGINS)[1])

        def build_tree_sql(weight: float) -> str:
            feature, threshold, prediction = nodes.pop(0)
            if prediction:
                return number(weight * float(prediction))
            condition = (
                f"{_filled(self.features[int(feature)])} <= {number(float(threshold))}"
            )
            return (
                f"if({condition}, {build_tree_sql(weight)}, {build_tree_sql(weight)})"
            )

        return rows.withColumn(
            _MARGINS, expr(" + ".join(map(build_tree_sql, self.ensemble.treeWeights)))
        )

    def _apply(self, rows: DataFrame) -> DataFrame:
        require_columns(rows.columns, self.features, "table to score")
        vector = array_to_vector(feature_array(self.features))
        return self.ensemble.transform(rows.withColumn(_VECTOR, vector))


def _num_training_tasks(values: int) -> int:
    """Choose the number of training tasks for the given number of feature values.

    Task count and task size grow at the same rate up to one wave. Beyond that, tasks are added only
    as memory requires, because each task shuffles a full set of histograms for every level of
    every tree, regardless of its size.
    """
    waves = math.ceil(values / (_TASKS_PER_WAVE * _MAX_VALUES_PER_TASK))
    return min(
        math.ceil(math.sqrt(values / _SINGLE_TASK_MAX_VALUES)), waves * _TASKS_PER_WAVE
    )


def _estimator(settings: BoostingSettings) -> GBTClassifier:
    estimator = GBTClassifier(
        featuresCol=_VECTOR,
        weightCol="weight",
        predictionCol="",
        leafCol=_LEAVES,
        maxIter=settings.trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        maxBins=settings.bins,
        seed=settings.seed,
    )
    return estimator.setRawPredictionCol(_MARGINS).setProbabilityCol("")
