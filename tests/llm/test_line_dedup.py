"""Test content-defined line chunking and compare deduplication with a sequential reference."""

import random

from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    documents,
    random_text,
)
from tests.support import tuples
from tillwatch.llm import line_dedup
from tillwatch.llm.line_dedup import (
    drop_repeated_chunks,
    split_into_chunks,
    remove_repeated_chunks,
)


def lines(start_seed, count):
    return [random_text(seed, 8) for seed in range(start_seed, start_seed + count)]


def collect_chunks(docs):
    return [row[0] for row in docs.select(split_into_chunks(col("text"))).collect()]


def test_chunks_are_multiline_and_shift_resistant(spark):
    passage = lines(0, 300)
    texts = [
        "\n".join(doc_lines)
        for doc_lines in (passage, lines(500, 1) + passage, lines(600, 8) + passage)
    ]
    texts.append("\n\n".join(passage) + "\n")
    chunks_by_doc = collect_chunks(documents(spark, enumerate(texts)))
    assert ["\n".join(chunks) for chunks in chunks_by_doc] == texts
    assert all("\n" in chunk.strip() for chunks in chunks_by_doc for chunk in chunks)
    assert 80 < len(chunks_by_doc[0]) < 120
    assert set(chunks_by_doc[0][2:]) <= set(chunks_by_doc[1]) & set(chunks_by_doc[2])


def test_matches_sequential_deduplication(spark, either_size):
    rng = random.Random(2)
    passages = [lines(0, 12)] * 10 + [lines(100 * n, n) for n in range(1, 15)]
    texts = [
        "\n".join(
            line for part in rng.choices(passages, k=rng.randint(1, 3)) for line in part
        )
        + f"\n{random_text(-i, 3)}" * (i % 3)
        for i in range(1_500)
    ]
    docs = documents(spark, enumerate(texts))
    seen, expected = set(), []
    for doc_id, chunks in enumerate(collect_chunks(docs)):
        retained_chunks = []
        for chunk in chunks:
            if (
                chunk not in seen
                or "\n" not in chunk
                or len(chunk) < line_dedup.MIN_CHUNK_BYTES
            ):
                retained_chunks.append(chunk)
            seen.add(chunk)
        before = texts[doc_id]
        after = "\n".join(retained_chunks)
        removed_lines = len(before.splitlines()) - len(after.splitlines())
        expected.append(
            (
                doc_id,
                after,
                len(chunks) - len(retained_chunks),
                removed_lines,
                len(before) - len(after),
            )
        )
    actual_df = remove_repeated_chunks(docs)
    count_cols = ["removed_chunks", "removed_lines", "removed_chars"]
    assert tuples(actual_df.select("doc_id", "text", *count_cols)) == expected
    assert_runs_in_the_jvm(actual_df)


def test_removes_shared_passage_and_keeps_unique_lines(spark):
    passage = lines(0, 40)
    unique_parts = [(lines(100 * n, n), lines(100 * n + 50, 3)) for n in range(1, 9)]
    texts = ["\n".join(head + passage + tail) for head, tail in unique_parts]
    actual = tuples(remove_repeated_chunks(documents(spark, enumerate(texts))))
    assert actual[0][1] == texts[0]
    for (head, tail), row in zip(unique_parts[1:], actual[1:]):
        retained_lines = row[1].split("\n")
        assert [line for line in retained_lines if line not in passage] == head + tail
        assert len(set(retained_lines) & set(passage)) <= 10


def test_removes_duplicate_paragraphs_entirely(spark):
    first = random_text(1, 60)
    second = random_text(2, 70)
    heading = "Part two"
    passages = [[first, heading, second]] * 3 + [[first], [second, first]]
    unique_parts = [(lines(100 * n, n), lines(100 * n + 50, 2)) for n in range(1, 6)]
    texts = [
        "\n".join(head + passage + tail)
        for passage, (head, tail) in zip(passages, unique_parts)
    ]
    deduped_df = drop_repeated_chunks(documents(spark, enumerate([*texts, texts[0]])))
    expected = [texts[0], *("\n".join(head + tail) for head, tail in unique_parts[1:])]
    assert tuples(deduped_df.select("doc_id", "text")) == list(enumerate(expected))


def test_removes_short_line_only_when_adjacent_to_duplicate_passage(spark):
    shared = random_text(0, 60)
    footer = random_text(1, 10)
    unique = [random_text(seed, 60) for seed in range(2, 7)]
    unchanged = [
        shared,
        f"{unique[0]}\n{footer}",
        f"{unique[1]}\n{footer}\n{unique[2]}",
    ]
    changed = {
        f"{unique[3]}\n{shared}\n{footer}": unique[3],
        f"{shared}\n{unique[4]}\n{footer}": f"{unique[4]}\n{footer}",
    }
    deduped_df = drop_repeated_chunks(
        documents(spark, enumerate([*unchanged, *changed, shared]))
    )
    assert tuples(deduped_df.select("doc_id", "text")) == list(
        enumerate([*unchanged, *changed.values()])
    )


def test_removes_long_duplicate_line_from_single_line_document(spark):
    size = line_dedup.LONG_LINE_BYTES
    long_line = random_text(0, 99)[:size]
    short_line = random_text(1, 99)[: size - 1]
    actual_df = remove_repeated_chunks(
        documents(spark, enumerate([long_line, long_line, short_line, short_line]))
    )
    counts_df = actual_df.select("doc_id", "text", "removed_lines", "removed_chars")
    expected = [
        (0, long_line, 0, 0),
        (1, "", 1, size),
        (2, short_line, 0, 0),
        (3, short_line, 0, 0),
    ]
    assert tuples(counts_df) == expected


def test_handles_edge_case_rows(spark):
    text = "\n".join(lines(0, 9))
    other_text = "\n".join(lines(50, 9))
    repetitive_text = "the same line again and again\n" * 20_000
    edge_cases = [*EDGE_CASE_TEXTS, "}\n}"]
    duplicates = list(enumerate(edge_cases, start=len(edge_cases)))
    short_duplicates = [
        row for row in duplicates if len(row[1] or "") < line_dedup.LONG_LINE_BYTES
    ]
    long_duplicates = [row for row in duplicates if row not in short_duplicates]
    unchanged = [
        *enumerate(edge_cases),
        *short_duplicates,
        (None, text),
        (50, repetitive_text),
    ]
    unchanged += [(60, other_text), (60, other_text)]
    docs = documents(
        spark, [*unchanged, *long_duplicates, (60, text), (70, repetitive_text)]
    )
    deduped_df = drop_repeated_chunks(docs)
    assert deduped_df.columns == docs.columns
    assert tuples(deduped_df) == tuples(documents(spark, unchanged))
    assert remove_repeated_chunks(documents(spark, [])).count() == 0
