"""Test Order MinHash against a brute-force reference and check its sensitivity to edits."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    documents,
    random_text,
)
from tillwatch.llm.fingerprints import fingerprint, fingerprint_similarity
from tillwatch.sources.workspace import create_small_dataframe


def spark_hash(*parts):
    """Reproduce Spark's ``xxhash64``, where the hash of each part seeds the next."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state - 2**64 * (state >= 2**63)


def as_bytes(number, size=8):
    return number.to_bytes(size, "little", signed=True)


def brute_force_fingerprint(text, tuple_size):
    words = [word.encode() for word in text.split()]
    counts = Counter()
    kmers = []
    for pos in range(max(len(words) - 2, 1)):
        kmer_hash = spark_hash(*words[pos : pos + 3]) >> 32 << 32
        salted_hash = (
            spark_hash(as_bytes(kmer_hash), as_bytes(counts[kmer_hash], 4)) >> 32 << 32
        )
        kmers.append((pos, salted_hash if counts[kmer_hash] else kmer_hash))
        counts[kmer_hash] += 1
    hex_parts = []
    for origin in range(-(2**63), 2**63, 2**58):
        ranked = sorted(kmers, key=lambda kmer: (kmer[1] - origin) % 2**64) * tuple_size
        ordered_hashes = (
            as_bytes(kmer_hash) for _, kmer_hash in sorted(ranked[:tuple_size])
        )
        hex_parts.append(f"{spark_hash(as_bytes(origin), *ordered_hashes) % 2**16:04x}")
    return "".join(hex_parts)


def compute_similarities(spark, pairs, **options):
    pairs_df = create_small_dataframe(spark, pairs, "a string, b string")
    similarity = fingerprint_similarity(
        fingerprint("a", **options), fingerprint("b", **options)
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize("tuple_size", [2, 3])
def test_fingerprint_matches_brute_force(spark, tuple_size):
    texts = ["", "one", "one two three four", random_text(1, 300), "la la la li " * 40]
    actual_df = documents(spark, enumerate(texts)).select(
        fingerprint("text", tuple_size=tuple_size)
    )
    assert [row[0] for row in actual_df.collect()] == [
        brute_force_fingerprint(t, tuple_size) for t in texts
    ]
    assert_runs_in_the_jvm(actual_df)


def test_similarity_decreases_with_more_edits(spark):
    words = random_text(2, 2_000).split()

    def edit_every(step):
        return " ".join(
            "edit" if i % step == 1 else word for i, word in enumerate(words)
        )

    texts = [
        " ".join(words),
        edit_every(100),
        edit_every(20),
        edit_every(8),
        random_text(3, 2_000),
    ]
    similarities = compute_similarities(
        spark, [(texts[0], text) for text in texts], tuples=256
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.8 and similarities[-1] < 0.01


def test_similarity_depends_on_word_order_and_frequency(spark):
    words = random_text(4, 500).split()
    text = " ".join(words)
    shuffled = " ".join(random.Random(1).sample(words, len(words)))
    pairs = [(text, shuffled), (text, " ".join(reversed(words))), ("a b", "a b " * 100)]
    shuffled_score, reversed_score, repeated_score = compute_similarities(
        spark, pairs, kmer_words=1, tuples=256
    )
    assert (
        0.35 < shuffled_score < 0.65 and reversed_score < 0.1 and repeated_score < 0.05
    )


def test_suffix_of_long_repetitive_text_affects_similarity(spark):
    prefix = "again and " * 50_000
    (similarity,) = compute_similarities(
        spark, [(prefix + random_text(5, 30_000), prefix + random_text(6, 30_000))]
    )
    assert 0.1 < similarity < 0.7


def test_handles_edge_case_rows(spark):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    actual = [row[0] for row in docs.select(fingerprint(col("text"))).collect()]
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :]
    assert len(set(actual[:3])) == 1 and len(set(actual)) == len(EDGE_CASE_TEXTS) - 2
    assert documents(spark, []).select(fingerprint("text")).count() == 0


def test_scripts_without_spaces_are_compared_by_character(spark):
    text = "".join(chr(0x4E00 + offset) for offset in range(400))
    assert compute_similarities(spark, [(text, "丁" + text)])[0] > 0.9
