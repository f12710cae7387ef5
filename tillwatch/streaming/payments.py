"""Streaming jobs that maintain payments and their totals, handling redeliveries and corrections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from tillwatch.functions.amounts import AMOUNT_PARTS, split_amount, combine_amount_parts
from tillwatch.functions.timeline import offset_timestamp
from tillwatch.jobs import job
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.versions import newest_per_key
from tillwatch.schema import AMOUNT, CARD, FEED_PAYMENT_COLUMNS, ID, TEST, TIME
from tillwatch.sources.batch_table import BatchTable
from tillwatch.sources.intakes import iter_pending_batches
from tillwatch.sources.storage import join_path
from tillwatch.sources.tables import FILES_PER_BATCH, read_side, stream_table
from tillwatch.sources.workspace import checkpoint, resolve_output_folder
from tillwatch.streaming.runner import run_stateless_stream

DELIVERY_ORDER = ("arrived_at", "delivery_id")

_CARD_DAY_KEY = (CARD, "day")
_SUM_COLUMN_TYPES = {"payments": "bigint", **AMOUNT_PARTS}


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each payment, regardless of the order they were read in."""
    return newest_per_key(deliveries, [ID], DELIVERY_ORDER)


@job
def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the feed into the table of unlabelled payments, seeded from the test split."""
    folder = resolve_output_folder(spark, "payments", out_dir)
    columns = [*FEED_PAYMENT_COLUMNS, *DELIVERY_ORDER]
    feed_df = stream_table(
        spark, data_dir, "transaction_feed", columns, files_per_batch
    )
    payments_table = BatchTable(
        spark, join_path(folder, "payments"), feed_df.schema, latest_deliveries
    )

    null_delivery_columns = {
        c: lit(None).cast(feed_df.schema[c].dataType) for c in DELIVERY_ORDER
    }
    test_df = read_side(spark, data_dir, TEST, FEED_PAYMENT_COLUMNS)
    for batch in iter_pending_batches(folder, test_df):
        seed_df = batch.of(test_df).withColumns(null_delivery_columns)
        payments_table.merge(seed_df, f"intake_{batch.number}", folded=True)
    run_stateless_stream(feed_df, folder, payments_table.merge)
    return payments_table.read().drop("arrived_at")


class DailyTotals:
    """Payment counts and amounts per card and day, where a correction replaces the original.

    The latest version of each payment is stored so that its contribution can be retracted when a
    newer one arrives. Each batch upserts the totals that it changed, with a count of 0 for a day
    with no payments left. A batch reads only the stored payments near its own IDs and the totals
    for the days it affects.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._payments = BatchTable(
            spark,
            join_path(folder, "payments"),
            f"{ID} bigint, arrived_at timestamp_ntz, delivery_id bigint,"
            f" {CARD} bigint, day int, {AMOUNT} double",
            latest_deliveries,
            sorted_by=ID,
        )
        sum_columns_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in _SUM_COLUMN_TYPES.items()
        )
        self._totals = BatchTable(
            spark,
            join_path(folder, "totals"),
            f"{CARD} bigint, day int, {sum_columns_ddl}, batch bigint",
            partial(newest_per_key, keys=_CARD_DAY_KEY, order=["batch"]),
            sorted_by="day",
        )

    def merge(self, deliveries: DataFrame, batch_id: int) -> None:
        """Merge a batch of deliveries. Idempotent for a given ``batch_id``."""
        day = unix_date(offset_timestamp(TIME).cast("date")).alias("day")
        dated_df = deliveries.select(ID, *DELIVERY_ORDER, CARD, day, AMOUNT)
        updates = Lookup.of(latest_deliveries(dated_df), [ID])
        # Write totals first: until they are committed, a retry needs the pre-merge payments.
        if not self._totals.has(batch_id):
            changed_totals_df = self._changed_totals(updates).selectExpr(
                "*", f"{batch_id}L AS batch"
            )
            self._totals.merge(changed_totals_df, batch_id, folded=True)
        self._payments.merge(updates.table, batch_id, folded=True)

    def read(self) -> DataFrame:
        """Return payment_count and amount_total for each card and day with at least one payment."""
        return (
            self._totals.read()
            .filter("payments > 0")
            .select(
                CARD,
                date_from_unix_date("day").alias("pay_date"),
                col("payments").alias("payment_count"),
                combine_amount_parts(col).alias("amount_total"),
            )
        )

    def _changed_totals(self, updates: Lookup) -> DataFrame:
        before_df = checkpoint(self._payments.read(keys=updates))
        after_df = latest_deliveries(before_df.unionByName(updates.table))
        measures = [lit(1), *split_amount(AMOUNT).values()]
        additions_df = after_df.select(*_CARD_DAY_KEY, *measures)
        retractions_df = before_df.select(
            *_CARD_DAY_KEY, *(-measure for measure in measures)
        )
        deltas_df = _sum_by_card_day(
            additions_df.union(retractions_df).toDF(*_CARD_DAY_KEY, *_SUM_COLUMN_TYPES)
        )
        changes = Lookup.of(
            deltas_df.filter(" OR ".join(f"{name} <> 0" for name in _SUM_COLUMN_TYPES)),
            _CARD_DAY_KEY,
        )
        return _sum_by_card_day(
            self._totals.read(keys=changes).drop("batch").unionByName(changes.table)
        )


def _sum_by_card_day(df: DataFrame) -> DataFrame:
    return df.groupBy(*_CARD_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES)
    )


@job
def stream_card_daily_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily payment counts and amounts per card from the live feed, by event time."""
    folder = resolve_output_folder(spark, "daily-totals", out_dir)
    columns = [ID, *DELIVERY_ORDER, CARD, TIME, AMOUNT]
    feed_df = stream_table(
        spark, data_dir, "transaction_feed", columns, files_per_batch
    )
    totals = DailyTotals(spark, folder)
    run_stateless_stream(feed_df, folder, totals.merge)
    return totals.read()
