"""Corpus table readers and document key helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tillwatch.sources.storage import join_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(join_path(data_dir, "conversations.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build ``doc_key``, a composite key of the document id and a hash of the text.

    Rows with null or duplicate ids get distinct keys as long as their texts differ. Rows with the
    same id and text are called *repeated rows* throughout this package.
    """
    fields = col("doc_id").cast("bigint").alias("doc_id"), xxhash64(
        text_or_empty()
    ).alias("hash")
    return struct(*fields).alias("doc_key")


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` and a ``row`` struct of all columns, which avoids name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or overwriting the columns given in ``outputs``."""
    row = col("row")
    for name, output in outputs.items():
        row = row.withField(name, output)
    return rows.select(row.alias("row")).select("row.*")


def filter_documents_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by ``doc_key`` and keep the rows whose key is in ``keys``."""
    deduped_df = pack_keyed_rows(docs).dropDuplicates(["doc_key"])
    return unpack_rows(deduped_df.join(keys.select("doc_key"), "doc_key", "left_semi"))
