"""Tests for LSH forest near-duplicate detection against a brute-force reference."""

import random
from itertools import combinations

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import tuples
from tillwatch.llm import near_duplicates
from tillwatch.llm.near_duplicates import LshForest, drop_near_duplicates, jaccard_join


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_clusters(texts):
    shingle_sets = list(map(shingles, texts))
    degrees = [0] * len(texts)
    clusters = [{doc_id} for doc_id in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged if clusters[a] is not clusters[b] else ():
                clusters[member] = merged
    return [
        (n, min(ids), len(ids), degrees[n], n == min(ids))
        for n, ids in enumerate(clusters)
    ]


def generate_near_duplicates(seed, num_words, num_docs):
    """Generate texts by replacing one word of an earlier text, so many pairs are borderline."""
    rng = random.Random(seed)
    variants = [random_text(seed, num_words).split()]
    while len(variants) < num_docs:
        variants.append(list(rng.choice(variants)))
        variants[-1][rng.randrange(num_words)] = f"edit{len(variants)}"
    return [" ".join(variant) for variant in variants]


@pytest.fixture(scope="module")
def texts():
    passage = random_text(1, 60)
    boundary_words = random_text(2, 14).split()
    corpus = [
        *(
            text
            for seed in range(10, 25)
            for text in generate_near_duplicates(seed, 10 * seed, 5)
        ),
        *generate_near_duplicates(3, 150, 120) * 2,
        *(f"{passage} {random_text(seed, seed % 30)}" for seed in range(100, 200)),
        *(random_text(seed, 40) for seed in range(300, 350)),
        *(" ".join(boundary_words[:length]) for length in (14, 12, 10)),
        random_text(4, 12_000),
        random_text(4, 11_000),
        random_text(4, 6_000) + " " + random_text(5, 6_000),
        *EDGE_CASE_TEXTS,
    ]
    return random.Random(0).sample(corpus, len(corpus))


def test_jaccard_join_matches_brute_force(spark, texts):
    result_df = jaccard_join(documents(spark, enumerate(texts)))
    assert tuples(result_df.drop("doc_key")) == brute_force_clusters(texts)


def test_small_tiles_do_not_change_results(spark, texts, as_if_large):
    docs_df = documents(spark, enumerate(texts))
    expected = brute_force_clusters(texts)
    small_tile_forest = LshForest(block_texts=16, block_bytes=50_000)
    assert tuples(jaccard_join(docs_df, small_tile_forest).drop("doc_key")) == expected
    deduplicated_df = drop_near_duplicates(docs_df, small_tile_forest).select("doc_id")
    assert tuples(deduplicated_df) == [row[:1] for row in expected if row[-1]]


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of rows each join sends to tiled pairwise comparison."""
    row_counts = []
    verified_links = near_duplicates._verified_links

    def verified_links_spy(candidates, places, forest):
        row_counts.append(places.groupBy().sum("meet").first()[0])
        return verified_links(candidates, places, forest)

    monkeypatch.setattr(near_duplicates, "_verified_links", verified_links_spy)
    return row_counts


def test_large_cluster_is_linked_without_all_pairs_comparison(spark, tiled):
    docs_df = documents(
        spark, [(doc_id, f"{random_text(9, 60)} no{doc_id}") for doc_id in range(3_000)]
    )
    counts_df = (
        jaccard_join(docs_df, LshForest(block_texts=32))
        .groupBy("class_id", "n_links")
        .count()
    )
    assert tuples(counts_df) == [(0, 2_999, 3_000)] and tiled[0] < 3_000


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, tiled):
    texts = [
        f"{random_text(9, 80)} {random_text(seed, 22)}" for seed in range(1_000, 4_000)
    ]
    docs_df = documents(
        spark, enumerate([*texts, *(f"{text} more" for text in texts[:10])])
    )
    linked_df = jaccard_join(docs_df, LshForest(block_texts=32)).filter("n_links > 0")
    expected = [
        (doc_id, doc_id % 3_000, 1) for doc_id in [*range(10), *range(3_000, 3_010)]
    ]
    assert tuples(linked_df.select("doc_id", "class_id", "n_links")) == expected
    assert tiled[0] < 3_000


def test_prefix_depth_decreases_until_target_recall_is_met():
    strict = LshForest()
    lenient = LshForest(target_recall=0.9)
    assert strict.depths[-1] < lenient.depths[-1]
    for forest in (strict, lenient):
        depth = forest.depths[-1]
        assert forest.recall(depth) >= forest.target_recall > forest.recall(depth + 1)
    with pytest.raises(ValueError, match="cannot reach"):
        list(LshForest(trees=1).depths)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (random_text(seed, 100) for seed in (6, 7, 8))
    rows = [
        (5, text_a),
        (2, text_a + " more"),
        (2, text_a + " more"),
        (2, text_b),
        (None, text_c),
    ]
    docs_df = documents(spark, [*rows, (9, text_c), (7, None), (8, "")])
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    expected = {(2, text_a + " more"), (2, text_b), (None, text_c), (7, None)}
    assert (
        result_df.count() == 4
        and set(tuples(result_df.select("doc_id", "text"))) == expected
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
