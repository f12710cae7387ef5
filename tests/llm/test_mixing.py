"""Test source mixing against reference budget redistribution and hash-ordered sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tests.llm.support import documents
from tests.support import tuples
from tillwatch.llm.mixing import Mix, assign_round_robin_weights
from tillwatch.sources.workspace import checkpoint, create_small_dataframe

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"B": 5, "a": 2, "b": 1, "empty": 5, "é": 2, None: 1}


def expected_targets(sizes, budget, max_repeats):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_repeats * sizes[s]
            for s in uncapped
            if shares[s] > max_repeats * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["a"] * 12 + ["b"] * 5 + ["B", "é", "é", None, None]
    rows = [
        (n, "word\t" * (n * 7 % 41), sources[n % len(sources)]) for n in range(12_000)
    ]
    edge_case_rows = [
        (None, "no id", "a"),
        (None, None, "empty"),
        (-1, "long " * 20_000, "b"),
        *rows[:30],
    ]
    return checkpoint(documents(spark, rows + edge_case_rows, SCHEMA))


@pytest.fixture(scope="module")
def weights(docs):
    return checkpoint(assign_round_robin_weights(docs, 5, 2, 1))


@pytest.fixture(scope="module")
def mix(docs, weights):
    return Mix.plan(docs, weights, 1.5, 2)


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(weights):
    assert dict(weights.collect()) == WEIGHTS


def test_samples_hash_ordered_prefix_closest_to_source_target(docs, mix):
    sampling_hash = expr(
        "shiftrightunsigned(xxhash64(0, doc_id, coalesce(text, '')), 4)"
    )
    annotated_rows = mix.annotate(docs).withColumn("draw", sampling_hash).collect()
    assert all(row.size == len((row.text or "").split()) for row in annotated_rows)
    sizes = Counter()
    for row in annotated_rows:
        sizes[row.source] += row.size
    for source, target in expected_targets(sizes, 1.5 * sizes.total(), 2).items():
        source_rows = [row for row in annotated_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        size_by_hash, prefix_sums = Counter(), [0]
        for row in source_rows:
            size_by_hash[row.draw] += row.size
        for _, size in sorted(size_by_hash.items()) * 2:
            prefix_sums.append(prefix_sums[-1] + size)
        min_error = min(abs(total - target) for total in prefix_sums)
        assert abs(sum(row.taken for row in source_rows) - target) == pytest.approx(
            min_error
        )
        copies = [row.copies for row in sorted(source_rows, key=lambda row: row.draw)]
        assert copies == sorted(copies, reverse=True) and copies[0] <= 2


def test_apply_replicates_rows_by_copy_count(docs, mix):
    mixed_df = mix.apply(docs)
    annotated_df = mix.annotate(docs)
    assert mixed_df.columns == docs.columns
    expected_df = (
        annotated_df.groupBy("doc_id")
        .agg(F.sum("copies").alias("count"))
        .filter("count > 0")
    )
    assert tuples(mixed_df.groupBy("doc_id").count()) == tuples(expected_df)


def test_samples_are_nested_and_deterministic(docs, weights, mix, as_if_large):
    def get_copy_counts(plan):
        return dict(
            plan.annotate(docs).select(struct("doc_id", "size"), "copies").collect()
        )

    baseline = get_copy_counts(mix)
    smaller = get_copy_counts(Mix.plan(docs, weights, 0.4, 2))
    assert (
        all(smaller[key] <= baseline[key] for key in baseline) and smaller != baseline
    )
    assert get_copy_counts(Mix.plan(docs.repartition(5), weights, 1.5, 2)) == baseline


def test_excess_budget_caps_weighted_sources_at_max_repeats(spark, docs):
    weights_df = create_small_dataframe(
        spark, [("a", 1), ("b", 0), ("gone", 9)], "source string, weight int"
    )
    copies_df = (
        Mix.plan(docs, weights_df, 5.0, 3)
        .annotate(docs)
        .select("source", "copies")
        .distinct()
    )
    assert dict(copies_df.collect()) == dict.fromkeys(WEIGHTS, 0) | {"a": 3}


def test_empty_table(spark):
    empty_df = documents(spark, [], SCHEMA)
    assert (
        Mix.plan(empty_df, assign_round_robin_weights(empty_df, 1))
        .apply(empty_df)
        .count()
        == 0
    )
