"""Language identification for multilingual text (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed byte n-grams, estimated from all labelled
texts. Each text is modelled as a mixture of languages: expectation-maximisation estimates the
proportions, and a language is added only if it improves the log-likelihood by more than a penalty.
Prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    lit,
    sort_array,
    struct,
    when,
)

from tillwatch.functions.arrays import let
from tillwatch.llm.documents import unpack_rows, text_or_empty
from tillwatch.llm.kernels.ngrams import BUCKETS, count_ngrams, infer_mixtures

UNDETERMINED = "und"

# The model takes half a megabyte per language, so this bounds what is collected and broadcast.
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is spread uniformly over all n-grams.
_SMOOTHING = 0.05

_PROPORTIONS_TYPE = "array<struct<share: double, lang: string>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language identification model holding n-gram ``counts`` by language and hash bucket.

    A language is added to a text's mixture only if it improves the log-likelihood by ``penalty``
    plus half the log of the text's segment count.
    """

    languages: tuple[str, ...]
    counts: np.ndarray
    penalty: float = 20.0

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Fit n-gram counts on rows with a non-null ``lang`` and at least one letter in ``text``.

        Texts are neither truncated nor deduplicated.
        """
        labelled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
            "lang", "text"
        )
        lang_rows = (
            labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        languages = tuple(sorted(row.lang for row in lang_rows))

        partial = labelled.mapInArrow(
            count_ngrams, "lang string, bucket bigint, count bigint"
        )
        totals = (
            partial.groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        lang_indices = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts = np.zeros((len(languages), BUCKETS), np.float32)
        counts[lang_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        return cls(languages, counts)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``proportions`` to each row, based only on its ``text``.

        ``proportions`` lists the selected languages by descending share, and ``lang_pred`` is the
        top one, with ties broken alphabetically. ``score`` is its share times the confidence that
        this part of the text is in no other language. Text in an unseen script is not attributed
        to any language, which lowers the score. The result is ``und`` with score 0 and empty
        proportions if the text is null or has no letters, or if the model has no languages.

        Texts are never truncated, and duplicate rows each get a prediction. Other columns are
        preserved unless they share a name with an output column. Empty input gives empty output.
        """
        predictions = docs.select(
            struct("*").alias("row"), self._verdict(docs.sparkSession)
        )
        output_columns = ("lang_pred", "score", "proportions")
        return unpack_rows(
            predictions, **{name: col("verdict")[name] for name in output_columns}
        )

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score`` in one of ``languages`` (default: any).

        If the model has no languages, only texts without letters are dropped.
        """
        if not self.languages:
            return docs.filter(_has_letter())
        allowed_languages = list(self.languages if languages is None else languages)
        return docs.filter(
            let(
                self._verdict(docs.sparkSession),
                lambda pred: pred.lang_pred.isin(allowed_languages)
                & (pred.score >= min_score),
            )
        )

    def _verdict(self, spark: SparkSession) -> Column:
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"),
            lit(0.0).alias("score"),
            array().cast(_PROPORTIONS_TYPE).alias("proportions"),
        )
        if not self.languages:
            return undetermined.alias("verdict")
        bc_log_probs = spark.sparkContext.broadcast(self._log_probabilities())
        penalty = self.penalty

        @arrow_udf("main int, score double, shares array<double>")
        def infer(texts: pa.Array) -> pa.Array:
            return infer_mixtures(texts, bc_log_probs.value, penalty)

        prediction = let(infer(text_or_empty()), self._with_names)
        return when(_has_letter(), prediction).otherwise(undetermined).alias("verdict")

    def _with_names(self, mixture: Column) -> Column:
        names = lit(list(self.languages))
        shares = arrays_zip(mixture.shares, names).cast(_PROPORTIONS_TYPE)
        selected = sort_array(
            F.filter(shares, lambda entry: entry.share > 0), asc=False
        )
        return struct(
            names[mixture.main].alias("lang_pred"),
            mixture.score.alias("score"),
            selected.alias("proportions"),
        )

    def _log_probabilities(self) -> np.ndarray:
        frequencies = self.counts / self.counts.sum(axis=1, keepdims=True)
        smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / BUCKETS
        unknown = np.full(BUCKETS, 1 / BUCKETS, np.float32)
        return np.pad(np.log(np.vstack([smoothed, unknown])), [(0, 0), (0, 1)])


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")
