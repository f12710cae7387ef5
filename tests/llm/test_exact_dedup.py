"""Test block-based exact deduplication against a reference that groups by full text."""

import random
from collections import defaultdict

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, assert_runs_in_the_jvm, documents
from tests.support import tuples
from tillwatch.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    assign_content_ids,
)


def brute_force_duplicates(rows):
    ids_by_text = defaultdict(set)
    for doc_id, text in rows:
        ids_by_text[text or ""].add(doc_id)
    for ids in ids_by_text.values():
        keep_id = max(ids - {None}, default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


def assert_matches_brute_force(actual_df, rows):
    assert sorted(tuples(actual_df.drop("doc_key")), key=repr) == sorted(
        brute_force_duplicates(rows), key=repr
    )


@pytest.mark.parametrize("buckets", [1, 2**20], ids=["all hashes collide", "spread"])
def test_distinct_texts_with_shared_blocks_are_not_merged(spark, buckets):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["ab", "ba", "é", "a"], k=rng.randrange(7)))
        for _ in range(400)
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        find_exact_duplicates(documents(spark, rows), block_bytes=2, buckets=buckets),
        rows,
    )


def test_handles_edge_case_rows(spark):
    padding = "b" * 15_000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        padding + "x" + padding,
        padding + "y" + padding,
        "X",
        "x ",
    ]
    rows = [
        *enumerate(texts),
        (None, "x"),
        (None, "no id"),
        (3, "x"),
        (3, "the same id"),
    ]
    docs = documents(spark, rows)
    actual_df = find_exact_duplicates(docs)
    assert_matches_brute_force(actual_df, rows)
    assert_runs_in_the_jvm(actual_df)

    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.text or "" for row in deduped_df.collect()) == sorted(
        {t or "" for _, t in rows}
    )


def test_handles_skewed_duplicates(spark, as_if_large):
    rows = [
        (n, "the same again" if n % 3 == 0 else f"the same{n // 2}")
        for n in range(9_000)
    ]
    assert_matches_brute_force(
        find_exact_duplicates(documents(spark, rows), block_bytes=8), rows
    )


def test_content_ids_are_independent_of_partitioning(spark):
    docs = documents(spark, [(n, str(n % 50) * 3) for n in range(200)])
    baseline_df, repartitioned_df = (
        assign_content_ids(df, 4, 3) for df in (docs, docs.repartition(5))
    )
    assert tuples(baseline_df) == tuples(repartitioned_df)


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
