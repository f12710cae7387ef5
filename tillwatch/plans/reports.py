"""Data quality and profiling reports for reviewing the inputs before an expensive run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull, when

from tillwatch.functions.amounts import amount_total
from tillwatch.functions.sql_text import number
from tillwatch.functions.timeline import month_index
from tillwatch.jobs import job
from tillwatch.operators.enrichment import enrich
from tillwatch.operators.ordering import get_first_rows
from tillwatch.operators.profiling import count_key_occurrences, profile_columns
from tillwatch.operators.reshaping import tagged_union
from tillwatch.schema import AMOUNT, BASE_TYPES, CARD, ID, LABEL, TIME, TRAIN
from tillwatch.session import map_concurrently
from tillwatch.sources.tables import read_side, read_table, read_unchecked

# Maps each input table to (the table it joins to, its counterpart in the other split).
_RELATED_TABLES = {
    "train_transaction": ("train_identity", "test_transaction"),
    "train_identity": ("train_transaction", "test_identity"),
    "test_transaction": ("test_identity", "train_transaction"),
    "test_identity": ("test_transaction", "train_identity"),
}


@job
def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input's shape and any join key issues that would drop or duplicate rows."""
    tables = _read_inputs(spark, data_dir)

    def count_null_cards(df: DataFrame) -> int | None:
        return df.filter(isnull(CARD)).count() if CARD in df.columns else None

    def build_metrics_expr(name: str, null_card_rows: int | None) -> str:
        join_table, other_split_table = _RELATED_TABLES[name]
        row_count_expr = f"coalesce(sum({name}), 0)"
        id_count_expr = f"count_if({name} > 0 AND {ID} IS NOT NULL)"
        return f"""struct(
            '{name}' AS table_name,
            {row_count_expr} AS row_count,
            {len(tables[name].columns)} AS column_count,
            {id_count_expr} AS id_count,
            {row_count_expr} - {id_count_expr} AS repeated_rows,
            coalesce(sum({name}) FILTER (WHERE {join_table} = 0), 0) AS unmatched_rows,
            coalesce(sum({name}) FILTER (WHERE {other_split_table} > 0), 0) AS cross_side_rows,
            bigint({number(null_card_rows)}) AS null_card_rows)"""

    metrics_sql = ", ".join(
        map(
            build_metrics_expr,
            tables,
            map_concurrently(spark, count_null_cards, tables.values()),
        )
    )
    report_df = count_key_occurrences(tables, ID).selectExpr(
        f"array({metrics_sql}) AS report"
    )
    return report_df.selectExpr("inline(report)")


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, missing values and range of every column in the four wide input tables."""
    tables = _read_inputs(spark, data_dir)
    profiles = map_concurrently(spark, profile_columns, tables.values())
    return tagged_union(dict(zip(tables, profiles)), "table_name")


@job
def preview_rows(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the earliest labelled transactions as a deterministic preview."""
    return get_first_rows(
        read_side(spark, data_dir, TRAIN, [LABEL, *BASE_TYPES]), [TIME, ID], count
    )


@job
def monthly_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, fraud and identity coverage metrics by month and product."""
    transactions_df = read_side(
        spark, data_dir, TRAIN, [TIME, "productcd", AMOUNT, CARD, LABEL]
    )
    identity_df = read_table(spark, data_dir, "train_identity", [ID])
    enriched_df = enrich(transactions_df, identity_df, ID, flag="has_identity")
    is_fraud = col(LABEL) == 1
    return enriched_df.groupBy(month_index(TIME).alias("dt_m"), "productcd").agg(
        F.count("*").alias("row_count"),
        count_if(is_fraud).alias("fraud_count"),
        (count_if(is_fraud) / F.count("*")).alias("fraud_rate"),
        amount_total(AMOUNT).alias("amount_total"),
        amount_total(when(is_fraud, col(AMOUNT))).alias("fraud_amount"),
        count_distinct(CARD).alias("card_count"),
        (count_if("has_identity") / F.count("*")).alias("identity_share"),
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = map_concurrently(
        spark, lambda name: read_unchecked(spark, data_dir, name), _RELATED_TABLES
    )
    return dict(zip(_RELATED_TABLES, tables))
