"""Incremental jobs that merge new batches into persisted tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillwatch.functions import moments
from tillwatch.functions.sql_text import quote_all
from tillwatch.functions.timeline import month_index
from tillwatch.jobs import job
from tillwatch.operators.lookups import Lookup, join_lookups, anti_join_lookup
from tillwatch.operators.reshaping import union_all
from tillwatch.schema import ADDRESS, AMOUNT, CARD, DOMAIN, ID, LABEL, TEST, TIME, TRAIN
from tillwatch.session import run_concurrently
from tillwatch.sources.batch_table import BatchTable
from tillwatch.sources.intakes import (
    get_last_completed_generation,
    iter_pending_batches,
)
from tillwatch.sources.storage import join_path
from tillwatch.sources.tables import read_side, read_table
from tillwatch.sources.workspace import checkpoint_with_metrics, resolve_output_folder


class StoredGroupStatistics:
    """Persisted per-group row counts, moments of a value column and distinct categories.

    The table has one summary row per group, with a null category, and one row per distinct
    category in that group. Row size is independent of group size. Both row types are updated in
    a single commit, which writes only the incoming batch's aggregates.
    """

    def __init__(
        self,
        template_df: DataFrame,
        folder: str,
        keys: Sequence[str],
        value_col: str,
        category_col: str,
    ) -> None:
        """``template_df`` is any DataFrame with the same schema as the incoming batches."""
        self._keys = list(keys)
        self._category = category_col
        self._merged = [
            F.sum("size").alias("size"),
            moments.merge_moments("summary").alias("summary"),
        ]
        self._summarized = [
            count("*").alias("size"),
            moments.compute_moments(value_col).alias("summary"),
        ]
        schema = self._summarize(template_df).schema
        self._table = BatchTable(template_df.sparkSession, folder, schema, self._fold)

    def merge(self, rows: DataFrame, batch_id: str) -> bool:
        """Upsert group statistics from a batch. An already merged ``batch_id`` is a no-op."""
        return self._table.merge(self._summarize(rows), batch_id, folded=True)

    def read(self) -> DataFrame:
        """Return row_count, share, mean, std and distinct_count for each group."""
        stored_df = self._table.read()
        grouped_df = stored_df.groupBy(*self._keys).agg(
            *self._merged, count(self._category).alias("distinct_count")
        )
        return grouped_df.select(
            *self._keys,
            col("size").alias("row_count"),
            (col("size") / stored_df.agg(F.sum("size")).scalar()).alias("share"),
            col("summary")["mean"].alias("mean"),
            moments.sample_stddev(col("summary")).alias("std"),
            "distinct_count",
        )

    def _summarize(self, rows: DataFrame) -> DataFrame:
        categories_df = (
            rows.dropna(subset=[self._category])
            .select(*self._keys, self._category)
            .distinct()
        )
        return union_all(
            [categories_df, rows.groupBy(*self._keys).agg(*self._summarized)]
        )

    def _fold(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._keys, self._category).agg(*self._merged)


@job
def merge_encoder_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize card and region statistics from the train split, then merge test data by month.

    The last month is submitted twice to simulate a retry, but is only counted once. Later runs
    with the same ``out_dir`` merge only newly arrived files, regardless of month. If a previously
    merged file was modified or deleted, the statistics are rebuilt in a new generation alongside
    the old one.
    """
    columns = [CARD, ADDRESS, AMOUNT, DOMAIN, TIME]
    train_df, test_df = (
        read_side(spark, data_dir, split, columns) for split in (TRAIN, TEST)
    )
    folder = resolve_output_folder(spark, "group-statistics", out_dir)

    def open_statistics(generation: int) -> StoredGroupStatistics:
        generation_dir = join_path(folder, f"generation_{generation}")
        return StoredGroupStatistics(
            train_df, generation_dir, [CARD, ADDRESS], AMOUNT, DOMAIN
        )

    for batch in iter_pending_batches(folder, train_df, test_df):
        statistics = open_statistics(batch.generation)
        new_test_df = batch.of(test_df)
        statistics.merge(batch.of(train_df), f"intake_{batch.number}_train")
        month_ranges = sorted(
            new_test_df.groupBy(month_index(TIME))
            .agg(F.min(TIME), F.max(TIME))
            .collect()
        )
        for month, min_time, max_time in month_ranges + month_ranges[-1:]:
            # A range filter on the raw column is pushed down, so the scan can skip other months' files.
            month_df = new_test_df.filter(col(TIME).between(min_time, max_time))
            statistics.merge(month_df, f"intake_{batch.number}_month_{month}")
    renames = {
        "mean": "amount_mean",
        "std": "amount_std",
        "distinct_count": "domain_count",
    }
    return (
        open_statistics(get_last_completed_generation(spark, folder))
        .read()
        .withColumnsRenamed(renames)
    )


class StoredLabels:
    """Persisted label history: each transaction's initial label and all subsequent reports.

    Records are deduplicated, so merging reports is idempotent and order-independent.
    """

    _VERDICT = f"{ID} bigint, report_id bigint, reported_at timestamp_ntz, {LABEL} int"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._verdicts, self._unmatched = (
            BatchTable(
                spark,
                join_path(folder, name),
                self._VERDICT,
                lambda rows: rows.distinct(),
            )
            for name in ("labels", "unmatched_reports")
        )

    def add_transactions(self, labelled_df: DataFrame) -> None:
        """Store the initial label of each new transaction, ordered before any report."""
        initial_labels_df = labelled_df.join(self._known(), ID, "anti").selectExpr(
            ID,
            "bigint(NULL) AS report_id",
            "CAST(NULL AS timestamp_ntz) AS reported_at",
            LABEL,
        )
        initial_labels_df, fingerprint = _deduplicate_and_fingerprint(initial_labels_df)
        self._verdicts.merge(
            initial_labels_df, f"transactions_{fingerprint}", folded=True
        )

    def merge_reports(self, reports_df: DataFrame) -> None:
        """Merge labelled reports for known transactions and store unmatched reports separately.

        Previously unmatched reports are retried, since their transactions may have arrived late.
        """
        unmatched_df = self._unmatched.read()
        candidates_df = unmatched_df.unionByName(
            reports_df.select(*unmatched_df.columns)
        ).distinct()
        joined_df, fingerprint = _deduplicate_and_fingerprint(
            join_lookups(candidates_df, Lookup.of(self._known(), [ID]))
        )
        batch_id = f"reports_{fingerprint}"
        labelled_df = joined_df.filter(f"known AND {LABEL} IS NOT NULL")
        run_concurrently(
            reports_df.sparkSession,
            lambda: self._verdicts.merge(labelled_df, batch_id, folded=True),
            lambda: self._unmatched.merge(
                joined_df.filter("known IS NULL"), batch_id, folded=True
            ),
        )

    def current(self) -> DataFrame:
        """Return first_label, the latest label and its report_id, and report_count per transaction."""
        sort_key = "struct(reported_at, report_id)"
        labels_df = (
            self._verdicts.read()
            .groupBy(ID)
            .agg(
                expr(f"max({LABEL}) FILTER (WHERE report_id IS NULL) AS first_label"),
                expr(f"max_by(struct({LABEL}, report_id), {sort_key}) AS deciding"),
                count("report_id").alias("report_count"),
            )
        )
        return labels_df.select(ID, "first_label", "deciding.*", "report_count")

    def unmatched_reports(self) -> DataFrame:
        """Return the reports that do not match any known transaction."""
        return anti_join_lookup(self._unmatched.read(), Lookup.of(self._known(), [ID]))

    def _known(self) -> DataFrame:
        return (
            self._verdicts.read()
            .filter("report_id IS NULL")
            .selectExpr(ID, "true AS known")
        )


def _deduplicate_and_fingerprint(rows: DataFrame) -> tuple[DataFrame, str]:
    """Checkpoint ``rows`` and return them with a content fingerprint for use in a batch ID.

    The input rows are expected to be distinct.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(
        rows, size="count(*)", digest=f"bit_xor(xxhash64({quote_all(rows.columns)}))"
    )
    return checkpointed_df, "{size}_{digest}".format(**metrics)


@job
def merge_label_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving label reports and join the latest labels to the train split."""
    transactions_df = read_side(spark, data_dir, TRAIN, [AMOUNT, LABEL])
    label_store = StoredLabels(spark, resolve_output_folder(spark, "labels", out_dir))
    label_store.add_transactions(transactions_df)
    label_store.merge_reports(read_table(spark, data_dir, "label_reports"))
    relabelled_df = transactions_df.drop(LABEL).join(label_store.current(), ID, "left")
    return relabelled_df.withColumn("changed", col(LABEL) != col("first_label"))
