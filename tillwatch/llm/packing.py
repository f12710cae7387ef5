"""Hierarchical multi-length packing of documents into training sequences (after Yao et al., 2025).

Documents are hash-partitioned into pools of bounded size. To avoid skew, heavily duplicated rows
are first counted and split into bundles of copies, which are hashed separately. Within a pool,
documents are routed to tiers with different context lengths. Each tier uses best-fit packing, and
unused space in its windows is filled from the shorter tiers. Windows with similar attention cost
are grouped into steps to avoid stragglers. Every window in a pool is full except the last.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.kernels.windows import Tiers, pack_pool
from tillwatch.llm.tokenizer import broadcast_tokenizer
from tillwatch.operators.lookups import (
    Lookup,
    inner_join_lookup,
    anti_join_lookup,
    get_shuffle_partitions,
)
from tillwatch.sources.workspace import checkpoint_with_metrics

POOL_BYTES = 8 * 1024**2

# Per-row overhead added to the text size. This bounds the row count of a pool of very short texts.
_ROW_OVERHEAD_BYTES = 256

# Duplicates of a row stay together only up to 1 / _BUNDLES_PER_POOL of the pool size.
_BUNDLES_PER_POOL = 64

_PIECE_SCHEMA = """
    doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary,
    sequence_id bigint, offset bigint, tier bigint, step_id bigint, rank bigint
"""


def pack_documents(
    docs: DataFrame,
    end_id: int,
    tiers: Tiers = Tiers(),
    tokenizer_path: str | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its sequence and step.

    A document is encoded as its token IDs followed by ``end_id``, for a total of ``doc_tokens``
    tokens (one for null or empty text). A piece covers ``length`` tokens from ``start``, stored in
    ``token_ids`` as little-endian 32-bit integers. It is placed at ``offset`` in ``sequence_id``, a
    window of ``tier`` tokens that device ``rank`` trains on in ``step_id``.

    ``doc_id`` may be null. Duplicate rows are all packed and are distinguished by a zero-based
    ``copy`` index. The result does not depend on input order or partitioning.
    """
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    hashed = texts.withColumn("hash", xxhash64("doc_id", "text"))
    grouped = hashed.groupBy("hash").agg(
        count("*").alias("n"), F.sum(_estimate_row_bytes()).alias("bytes")
    )
    hash_stats, metrics = checkpoint_with_metrics(grouped, total_bytes="sum(bytes)")
    num_pools = math.ceil((metrics["total_bytes"] or 1) / pool_bytes)
    bundle_bytes = pool_bytes // _BUNDLES_PER_POOL
    hot_keys = Lookup.of(
        hash_stats.filter(f"n > 1 AND bytes > {bundle_bytes}").select("hash"), ["hash"]
    )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack(pool: pa.Table) -> pa.Table:
        return pack_pool(pool, tokenizer.loaded, end_id, tiers)

    pooled = _bundle_duplicates(hashed, hot_keys, bundle_bytes).withColumn(
        "pool", pmod("hash", lit(num_pools))
    )
    # Assign partitions explicitly: hashing so few pools would spread them unevenly across tasks.
    num_tasks = min(num_pools, get_shuffle_partitions(docs.sparkSession))
    assigned = pooled.withColumn("task", (col("pool") % num_tasks).cast("int"))
    exploded_copies = explode(sequence(lit(1), "copies"))
    expanded = (
        assigned.repartitionById(num_tasks, "task")
        .withColumn("copies", exploded_copies)
        .drop("copies")
    )
    return expanded.groupBy("task", "pool").applyInArrow(pack, _PIECE_SCHEMA)


def _estimate_row_bytes() -> Column:
    return octet_length("text").cast("bigint") + _ROW_OVERHEAD_BYTES


def _bundle_duplicates(
    docs: DataFrame, hot_keys: Lookup, bundle_bytes: int
) -> DataFrame:
    """Return bundle rows, each representing ``copies`` duplicates starting at ``first_copy``.

    Rows whose hash is in ``hot_keys`` are counted and split into bundles with salted hashes.
    """
    single_copy_cols = {
        "first_copy": lit(0).cast("bigint"),
        "copies": lit(1).cast("bigint"),
    }
    if not hot_keys.row_count:
        return docs.withColumns(single_copy_cols)
    duplicate_counts = (
        inner_join_lookup(docs, hot_keys).groupBy("doc_id", "text").count()
    )
    copies_per_bundle = greatest(floor(bundle_bytes / _estimate_row_bytes()), lit(1))
    bundle_starts = explode(sequence(lit(0), col("count") - 1, copies_per_bundle))
    bundles = duplicate_counts.withColumn("first_copy", bundle_starts).select(
        *("doc_id", "text", "first_copy"),
        xxhash64("doc_id", "text", "first_copy").alias("hash"),
        least(copies_per_bundle, col("count") - col("first_copy")).alias("copies"),
    )
    return (
        anti_join_lookup(docs, hot_keys)
        .withColumns(single_copy_cols)
        .unionByName(bundles)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``piece_lengths`` and ``token_ids`` padded to its tier."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = pieces.groupBy("sequence_id", "tier", "step_id", "rank").agg(
        sorted_pieces.alias("own")
    )
    token_ids = aggregate("own.token_ids", lit(b""), lambda acc, ids: concat(acc, ids))
    pad_bytes = pad_id.to_bytes(4, "little")
    padded_ids = rpad(
        token_ids, (col("tier") * len(pad_bytes)).cast("int"), lit(pad_bytes)
    )
    assembled = sequences.withColumns(
        {"token_ids": padded_ids, "piece_lengths": col("own.length")}
    )
    return assembled.drop("own")
