"""Deduplicate runs of lines across the corpus using content-defined chunking.

Each text is split at the local minima of a rolling hash over its line hashes. A boundary depends
only on nearby lines, so a shared passage is chunked the same way wherever it appears. Minima are
never adjacent, so they are at least two lines apart, and three on average.

When lines are whole paragraphs, a passage may be too short to contain two minima. Chunks therefore
also have a size limit: a long line forms its own chunk. Chunks are grouped by hash, but count as
duplicates only if they are byte-identical.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    collect_set,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwatch.functions.arrays import indices, let
from tillwatch.llm.documents import document_key, pack_keyed_rows, unpack_rows
from tillwatch.llm.skew import with_group_aggregates
from tillwatch.operators.lookups import Lookup, join_lookups

WINDOW_LINES = 2
MIN_CHUNK_BYTES = 32

# A little under fifty words of prose.
LONG_LINE_BYTES = 256

# Blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[ \t\r]*+\S)"


@dataclass(frozen=True)
class Chunking:
    """Configuration for chunk boundaries and the minimum size of a removable chunk.

    The rolling hash spans ``window_lines`` lines, and a line of at least ``long_line_bytes`` forms
    its own chunk. A single shorter line or a chunk under ``min_chunk_bytes`` may repeat by chance,
    so it is too small to be removed on its own.
    """

    window_lines: int = WINDOW_LINES
    min_chunk_bytes: int = MIN_CHUNK_BYTES
    long_line_bytes: int = LONG_LINE_BYTES


def remove_repeated_chunks(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add removal counts, keeping every row.

    Adds ``removed_chunks``, ``removed_lines`` and ``removed_chars``. The first occurrence of a
    chunk is kept, ordered by ``doc_id`` (nulls first) and then by position. All others are removed,
    including those in the same text. A small chunk is removed only if it is adjacent to a duplicate
    that is removable on its own. A duplicate long line is removed even if it is the entire text;
    null, empty and shorter single-line texts are never changed.

    Duplicate rows count as one document and get the same result. Texts are never truncated. Other
    columns are preserved unless they share a name with a count column. Empty input gives empty
    output.
    """
    original = F.col("row.text")
    deduped = F.col("after")
    metrics = {
        "removed_chunks": F.size("repeats"),
        "removed_lines": _line_count(original) - _line_count(deduped),
        "removed_chars": length(original) - length(deduped),
    }
    counts = {
        name: when(isnull("repeats"), 0).otherwise(metric).cast("bigint")
        for name, metric in metrics.items()
    }
    return unpack_rows(_strip_repeats(docs, chunking), text=deduped, **counts)


def drop_repeated_chunks(docs: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Like ``remove_repeated_chunks``, but omit the counts and drop rows with no chunks left."""
    remaining = _strip_repeats(docs, chunking).filter(
        "repeats IS NULL OR size(repeats) < chunks"
    )
    return unpack_rows(remaining, text=F.col("after"))


def split_into_chunks(text: Column, chunking: Chunking = Chunking()) -> Column:
    """Split text into an array of chunks. Joining them with newlines restores the text."""

    def chunk_lines(lines: Column) -> Column:
        hashes = transform(lines, lambda line: xxhash64(line))
        rolling = let(hashes, lambda col: _rolling_hashes(col, chunking.window_lines))
        starts = let(
            rolling, lambda col: _chunk_starts(lines, col, chunking.long_line_bytes)
        )
        return let(starts, lambda col: _join_lines(lines, col))

    return let(split(text, _LINE_BREAK), chunk_lines)


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """Compute the cyclic polynomial hash (buzhash) of the window ending at each line."""

    def rotate_xor(acc: Column, line_hash: Column) -> Column:
        rotated = shiftleft(acc, 1).bitwiseOR(shiftrightunsigned(acc, 63))
        return rotated.bitwiseXOR(line_hash)

    def get_window(i: Column) -> list[Column]:
        lags = reversed(range(window_lines))
        return [coalesce(get(hashes, i - lag), lit(0)) for lag in lags]

    return transform(hashes, lambda _, i: reduce(rotate_xor, get_window(i)))


def _chunk_starts(lines: Column, hashes: Column, long_line_bytes: int) -> Column:
    """Return the indices of the lines that start a chunk.

    These are the first line, each local minimum of the rolling hash from the third line on, each
    long line and the line after it.
    """

    def is_long(i: Column) -> Column:
        return octet_length(get(lines, i)) >= long_line_bytes

    def is_chunk_start(i: Column) -> Column:
        is_local_min = (hashes[i] < get(hashes, i - 1)) & (
            hashes[i] <= get(hashes, i + 1)
        )
        return (i == 0) | ((i >= 2) & is_local_min) | is_long(i) | is_long(i - 1)

    return F.filter(indices(F.size(hashes)), is_chunk_start)


def _join_lines(lines: Column, starts: Column) -> Column:
    def build_chunk(start: Column, i: Column) -> Column:
        end = coalesce(get(starts, i + 1), F.size(lines))
        return array_join(F.slice(lines, start + 1, end - start), "\n")

    return transform(starts, build_chunk)


def _find_repeated_chunks(docs: DataFrame, chunking: Chunking) -> Lookup:
    """Return a lookup by ``doc_key`` of the documents with duplicate chunks to remove.

    ``repeats`` holds their positions, and ``chunks`` is the document's total chunk count.
    """
    indexed_chunks = let(
        split_into_chunks(F.col("text"), chunking),
        lambda col: transform(col, lambda chunk, i: struct(chunk, i, F.size(col))),
    )
    chunks = docs.select(document_key(), "text").select(
        "doc_key", inline(indexed_chunks).alias("chunk", "place", "chunks")
    )
    hashed = chunks.select(
        xxhash64("chunk").alias("hash"),
        "chunk",
        "chunks",
        struct("doc_key", "place").alias("occurrence"),
    )
    with_first = with_group_aggregates(
        hashed, ["hash", "chunk"], first=F.min("occurrence")
    )
    duplicates = with_first.filter("occurrence > first").select(
        "occurrence.*", "chunk", "chunks"
    )
    positions = duplicates.groupBy("doc_key", "chunks").agg(
        collect_set("place").alias("seen"),
        collect_set(when(_is_removable_chunk(chunking), F.col("place"))).alias(
            "passages"
        ),
    )
    eligible_positions = flatten(
        transform("passages", lambda i: sequence(i - 1, i + 1))
    )
    repeats = positions.filter("size(passages) > 0").select(
        "doc_key",
        "chunks",
        array_intersect("seen", eligible_positions).alias("repeats"),
    )
    return Lookup.of(repeats, ["doc_key"])


def _is_removable_chunk(chunking: Chunking) -> Column:
    """Check whether a duplicate ``chunk`` is large enough to be removed on its own."""
    size = octet_length("chunk")
    is_long = size >= chunking.long_line_bytes
    return is_long | (
        (size >= chunking.min_chunk_bytes) & F.col("chunk").rlike(_LINE_BREAK)
    )


def _strip_repeats(docs: DataFrame, chunking: Chunking) -> DataFrame:
    """Return each ``row`` with its ``repeats``, if any, and its deduplicated text in ``after``."""

    def remove_duplicates(chunks: Column) -> Column:
        retained_indices = array_except(indices(F.size(chunks)), "repeats")
        return array_join(transform(retained_indices, lambda i: chunks[i]), "\n")

    joined = join_lookups(pack_keyed_rows(docs), _find_repeated_chunks(docs, chunking))
    text = F.col("row.text")
    deduped = let(split_into_chunks(text, chunking), remove_duplicates)
    return joined.withColumn("after", when(isnull("repeats"), text).otherwise(deduped))


def _line_count(text: Column) -> Column:
    return when(text == "", 0).otherwise(regexp_count(text, lit("\n")) + 1)
