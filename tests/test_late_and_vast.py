"""Test persisted tables with late-arriving data and totals with extremely large amounts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_table, run_sql_definition, tuples
from tests.tables import DAY, generate_edge_case_tables, write_tables
from tillwatch.jobs import all_jobs
from tillwatch.plans.entities import entity_profiles, trailing_card_features
from tillwatch.plans.incremental import merge_encoder_statistics
from tillwatch.plans.reports import monthly_fraud_report
from tillwatch.sources.batch_table import BatchTable
from tillwatch.streaming.payments import stream_card_daily_totals

TRANSACTION_TABLES = ("train_transaction", "test_transaction")


def generate_two_month_tables():
    tables = generate_edge_case_tables()
    recent_rows = [
        row for row in tables["test_transaction"] if row["transactiondt"] > 100 * DAY
    ]
    return tables | {"test_transaction": recent_rows}


@pytest.mark.parametrize(
    "name", ["merge_encoder_statistics", "merge_label_reports", "stream_feed_upsert"]
)
def test_late_rows_are_included_and_replay_is_idempotent(spark, tmp_path, name):
    tables = generate_two_month_tables()
    job = all_jobs()[name]
    data_dir = write_tables(
        tmp_path / "in",
        tables | {table: tables[table][10:] for table in TRANSACTION_TABLES},
    )
    job(spark, data_dir, tmp_path / "out")
    write_tables(
        tmp_path / "in", {table: tables[table][:10] for table in TRANSACTION_TABLES}
    )
    for _ in range(2):
        assert_same_table(
            job(spark, data_dir, tmp_path / "out"), run_sql_definition(name, data_dir)
        )


def test_statistics_are_correct_after_interruption_and_file_rewrite(
    spark, tmp_path, monkeypatch
):
    tables = generate_two_month_tables()
    original_merge = BatchTable.merge
    data_dir = write_tables(tmp_path / "in", tables)

    def assert_merge_matches_sql():
        actual = merge_encoder_statistics(spark, data_dir, tmp_path / "out")
        assert_same_table(
            actual, run_sql_definition("merge_encoder_statistics", data_dir)
        )

    def merge_then_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise InterruptedError("power cut")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "merge", merge_then_fail)
        assert_merge_matches_sql()
    write_tables(tmp_path / "in", {"test_transaction": tables["train_transaction"][:1]})
    assert_merge_matches_sql()

    parquet_path = tmp_path / "in/train_transaction.parquet/part-000.parquet"
    pq.write_table(pq.read_table(parquet_path)[20:], parquet_path)
    assert_merge_matches_sql()


def payment(transaction_id, day, amount):
    base_fields = {
        "card1": 1,
        "d1": float(day),
        "isfraud": 0,
        "arrived_at": datetime(2019, 1, 1),
    }
    return base_fields | {
        "transactionid": transaction_id,
        "transactiondt": day * DAY,
        "transactionamt": amount,
    }


def test_extreme_amount_is_aggregated_without_precision_loss_in_later_windows(
    spark, tmp_path
):
    amounts = {2: 1e30, 3: 3e17, 40: 0.125, 41: 0.25, 42: 1.0}
    train = [payment(day, day, amount) for day, amount in amounts.items()]
    tables = {"train_transaction": train, "test_transaction": [], "train_identity": []}
    data_dir = write_tables(tmp_path, tables)
    monthly_totals = monthly_fraud_report(spark, data_dir).select(
        "dt_m", "amount_total"
    )
    assert tuples(monthly_totals) == [(12, 1e30 + 3e17), (13, 1.375)]
    assert entity_profiles(spark, data_dir).first().amount_total == 1e30 + 3e17
    means = trailing_card_features(spark, data_dir).select(
        "transactionid", "amount_mean_30d"
    )
    assert dict(means.collect()) == {2: None, 3: 1e30, 40: None, 41: 0.125, 42: 0.1875}


def test_total_is_exact_after_extreme_amounts_are_corrected(spark, tmp_path):
    def ingest_and_get_total(first_delivery_id, *payments):
        feed = [
            row | {"delivery_id": n}
            for n, row in enumerate(payments, first_delivery_id)
        ]
        data_dir = write_tables(tmp_path / "in", {"transaction_feed": feed})
        return (
            stream_card_daily_totals(spark, data_dir, tmp_path / "out")
            .first()
            .amount_total
        )

    assert (
        ingest_and_get_total(
            0, payment(1, 0, 0.1), payment(2, 0, 1e30), payment(3, 0, 7e300)
        )
        == 7e300
    )
    assert ingest_and_get_total(3, payment(2, 0, 0.2), payment(3, 0, 5.0)) == 5.3
