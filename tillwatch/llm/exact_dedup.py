"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns each distinct block a unique integer id
(the ``name`` column). Adjacent ids are then paired and the pairs assigned ids the same way, level
by level, until each text has a single id. Equality never relies on a hash, and no sort key is
longer than a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    dense_rank,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    substring,
    transform,
    xxhash64,
)

from tillwatch.functions.arrays import indices, let
from tillwatch.llm.documents import (
    document_key,
    filter_documents_by_keys,
    text_or_empty,
)
from tillwatch.llm.skew import with_group_aggregates, split_hot_keys
from tillwatch.operators.lookups import Lookup, join_lookups
from tillwatch.operators.reshaping import union_all
from tillwatch.sources.workspace import checkpoint, checkpoint_with_metrics

BLOCK_BYTES = 2048
SORT_BUCKETS = 2**20


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = SORT_BUCKETS
) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group.

    Returns ``doc_key``, ``doc_id``, ``keep_id``, ``group_size`` and ``kept``; other columns are
    dropped. Texts of any length are compared in full, byte for byte, with null treated as empty.
    The largest id in each group is kept, and null ids rank lowest. Repeated rows count as one
    document and produce one row. Empty input produces empty output.
    """
    grouped_df = with_group_aggregates(
        assign_content_ids(docs, block_bytes, buckets),
        ["name", "level"],
        keep_id=F.max("doc_key.doc_id"),
        group_size=F.count("*"),
    )
    is_kept = col("doc_key.doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return grouped_df.select(
        "doc_key", "doc_key.doc_id", "keep_id", "group_size", is_kept
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` flags as kept, with all their columns."""
    return filter_documents_by_keys(docs, find_exact_duplicates(docs).filter("kept"))


def assign_content_ids(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = SORT_BUCKETS
) -> DataFrame:
    """Assign each ``doc_key`` a content id made up of ``level`` and ``name``.

    Within ``docs``, only identical texts share a content id. At each level, the values are hashed
    into ``buckets`` partitions that are sorted independently.
    """
    pending_df = _split_into_blocks(docs, block_bytes)
    content_cols = ["block"]
    content_id_dfs = []
    for level in count():
        ids_df, metrics = checkpoint_with_metrics(
            _assign_ids_by_rank(pending_df, content_cols, buckets),
            unfinished="count_if(width > 1)",
        )
        finished_df = ids_df.filter("width = 1")
        content_id_dfs.append(
            finished_df.select("doc_key", lit(level).alias("level"), "name")
        )
        if not metrics["unfinished"]:
            break
        pending_df = _pair_adjacent_blocks(ids_df.filter("width > 1"))
        content_cols = ["left", "right"]
    return checkpoint(union_all(content_id_dfs).distinct())


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into one row per block, with its ``position`` and the block count ``width``."""
    num_blocks = greatest(ceil(octet_length(text_or_empty()) / block_bytes), lit(1))
    blocks = let(
        text_or_empty().cast("binary"),
        lambda data: transform(
            indices(num_blocks),
            lambda i: substring(data, i * block_bytes + 1, block_bytes),
        ),
    )
    exploded_blocks = posexplode(blocks).alias("position", "block")
    return docs.select(document_key(), num_blocks.alias("width"), "text").select(
        "doc_key", "width", exploded_blocks
    )


def _pair_adjacent_blocks(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent block ids. If the count is odd, the last pair has a null ``right``."""
    pairs = ids_df.groupBy("doc_key", shiftright("position", 1).alias("position"))
    return pairs.agg(
        shiftright(F.max("width") + 1, 1).alias("width"),
        expr("max(name) FILTER (WHERE position % 2 = 0)").alias("left"),
        expr("max(name) FILTER (WHERE position % 2 = 1)").alias("right"),
    )


def _assign_ids_by_rank(
    df: DataFrame, content_cols: Sequence[str], buckets: int
) -> DataFrame:
    """Replace ``content_cols`` with an id, ``name``, built from their hash bucket and rank in it."""
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy(*content_cols))
    content_id = rank.cast("bigint") * buckets + col("bucket")
    bucketed_df = df.withColumn("bucket", pmod(xxhash64(*content_cols), lit(buckets)))
    regular_df, hot_df = split_hot_keys(bucketed_df, ["bucket"])
    ids_df = regular_df.withColumn("name", content_id)
    if hot_df is not None:
        keys = ["bucket", *content_cols]
        id_lookup = Lookup.of(
            hot_df.select(*keys).distinct().withColumn("name", content_id), keys
        )
        ids_df = ids_df.unionByName(join_lookups(hot_df, id_lookup))
    return ids_df.drop("bucket", *content_cols)
