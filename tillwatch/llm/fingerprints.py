"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019).

A text is treated as a sequence of k-mers (word n-grams), each tagged with its occurrence index.
For each of several random permutations, the smallest few k-mers are selected, sorted by position
and hashed as a tuple. Two texts match on a tuple only if they share its k-mers *and* have them in
the same order, so similarity decreases with edit distance even if the k-mer sets are equal.

The permutations are rotations of a single hash order, so only one sort is needed. All expressions
are row-level: there is no shuffle, and ids and repeated rows do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    expr,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillwatch.functions.arrays import count_below, indices, let
from tillwatch.functions.sql_text import as_column

# A run of non-whitespace, or one character of a script written without spaces (Thai, CJK).
_WORD_PATTERN = r"[^\s\x{0E00}-\x{0E7F}\x{2E80}-\x{9FFF}]+|\S"

# A k-mer is packed into one bigint: its hash in the high 32 bits, its position in the low 32 bits.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_HASH_MASK = ~_POSITION_MASK

_TUPLE_BYTES = 2


def fingerprint(
    text: Column | str, kmer_words: int = 3, tuple_size: int = 2, tuples: int = 64
) -> Column:
    """Compute the fingerprint of a whole text, encoded as four hex digits per tuple.

    Whitespace only separates words, so null, empty and blank texts have the same fingerprint. A
    text with fewer than ``kmer_words`` words is a single k-mer. Hash ties are broken by position.
    Runs in O(n log n) for n words and reads no other column.
    """
    words = regexp_extract_all(
        coalesce(as_column(text), lit("")), lit(_WORD_PATTERN), 0
    )
    kmers = let(words, lambda word_array: _hash_kmers(word_array, kmer_words))
    rehashed = let(sort_array(kmers), _rehash_repeated_kmers)
    hashes = let(
        sort_array(rehashed), lambda ring: _tuple_hashes(ring, tuple_size, tuples)
    )
    hex_hashes = transform(
        hashes, lambda h: lpad(F.hex(pmod(h, 256**_TUPLE_BYTES)), 2 * _TUPLE_BYTES, "0")
    )
    return lower(array_join(hex_hashes, ""))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching tuples in two fingerprints built with the same settings."""

    def compute_match_ratio(pair: Column) -> Column:
        def tuple_matches(i: Column) -> Column:
            left_hash, right_hash = (
                substring(pair[side], i * _TUPLE_BYTES + 1, _TUPLE_BYTES)
                for side in (0, 1)
            )
            return left_hash == right_hash

        num_tuples = octet_length(pair[0]) / _TUPLE_BYTES
        return size(F.filter(indices(num_tuples), tuple_matches)) / num_tuples

    return let(array(unhex(left), unhex(right)), compute_match_ratio)


def _pack_kmer(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(_HASH_MASK).bitwiseOR(position.cast("bigint"))


def _hash_kmers(words: Column, kmer_words: int) -> Column:
    def hash_kmer_at(i: Column) -> Column:
        return _pack_kmer(xxhash64(*(get(words, i + j) for j in range(kmer_words))), i)

    return transform(indices(size(words) - kmer_words + 1), hash_kmer_at)


def _rehash_repeated_kmers(ordered: Column) -> Column:
    """Rehash repeated k-mers with their occurrence index, leaving first occurrences unchanged."""

    def rehash_if_repeated(kmer: Column, i: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(_HASH_MASK)
        occurrence = i - count_below(ordered, kmer_hash)
        rehashed = _pack_kmer(
            xxhash64(kmer_hash, occurrence), kmer.bitwiseAND(_POSITION_MASK)
        )
        return when(get(ordered, i - 1) >= kmer_hash, rehashed).otherwise(kmer)

    return transform(ordered, rehash_if_repeated)


def _tuple_hashes(ring: Column, tuple_size: int, tuples: int) -> Column:
    """Compute one tuple hash per permutation, each starting at its own point on the hash ring."""

    def select_in_text_order(start: Column) -> Column:
        selected = (ring[(start + offset) % size(ring)] for offset in range(tuple_size))
        swapped = (
            shiftleft(k, _POSITION_BITS).bitwiseOR(
                shiftrightunsigned(k, _POSITION_BITS)
            )
            for k in selected
        )
        return transform(
            sort_array(array(*swapped)), lambda k: shiftleft(k, _POSITION_BITS)
        )

    origins = ", ".join(f"{2**64 * i // tuples - 2**63}L" for i in range(tuples))
    return transform(
        expr(f"array({origins})"),
        lambda origin: xxhash64(
            origin, let(count_below(ring, origin), select_in_text_order)
        ),
    )
