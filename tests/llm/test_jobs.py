"""Test the corpus jobs on sample documents and run the pipeline end to end."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)
from tests.support import assert_same_table, sample_dir, tuples
from tillwatch.llm import queries
from tillwatch.llm.documents import read_documents

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_exact_copies_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir('sf0.001')}/documents.parquet").to_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries.EXACT_COPIES_SQL))
    assert_same_table(queries.exact_copies(spark, sample_dir("sf0.001")), expected)


def test_language_predictions_are_accurate_on_held_out_set(spark):
    predictions_df = queries.predicted_languages(spark, sample_dir("sf0.01"))
    labelled = predictions_df.join(
        read_documents(spark, sample_dir("sf0.01")), "doc_id"
    ).toPandas()
    held_out = labelled[labelled.held_out]
    assert (
        0.2 < len(held_out) / len(labelled) < 0.3 and labelled.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98


def run_pipeline(spark, folder, rows):
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    return {
        name: spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    passage = "\n".join(random_text(seed, 8) for seed in range(500, 530))
    texts = {
        **{doc_id: random_text(doc_id, 200) for doc_id in range(60)},
        100: random_text(0, 200) + " more",
        101: random_text(1, 200),
        110: passage,
        111: passage,
        112: f"{random_text(600, 300)}\n{passage}",
        **dict(enumerate(EDGE_CASE_TEXTS, start=200)),
    }
    sources = ["a", "b", "b", None]
    rows = [
        (n, text, "en" if n % 9 else None, sources[n % 4], None)
        for n, text in texts.items()
    ]
    edge_case_rows = [rows[5], (None, random_text(700, 50), None, None, None)]
    return run_pipeline(spark, tmp_path_factory.mktemp("corpus"), rows + edge_case_rows)


def test_filters_drop_expected_rows_and_keep_clean_documents(stages):
    language_ids, line_dedup_ids, near_dedup_ids = (
        [row.doc_id for row in stages[name].collect()]
        for name in ("language_id", "line_dedup", "near_dedup")
    )
    assert not {200, 201, 202} & set(language_ids)
    assert set(language_ids) - set(line_dedup_ids) == {101, 111}
    assert set(line_dedup_ids) - set(near_dedup_ids) == {100}
    assert {None, 110, 112, *range(60)} <= set(near_dedup_ids) and near_dedup_ids.count(
        5
    ) == 1
    (trimmed_doc,) = stages["line_dedup"].where("doc_id = 112").collect()
    assert trimmed_doc.text.count("\n") < 8 and trimmed_doc.n_chars == len(
        trimmed_doc.text
    )


def test_stages_before_packing_preserve_schema(spark, stages):
    for stage_df in list(stages.values())[:-1]:
        assert stage_df.dtypes == documents(spark, [], SCHEMA).dtypes


def test_every_sampled_copy_is_packed(stages):
    copy_counts = stages["source_mix"].groupBy("doc_id", "text").count().collect()
    assert {row["count"] for row in copy_counts} == {1, 2}
    expected = {
        row.doc_id: row["count"] * (len(reference_token_ids(row.text)) + 1)
        for row in copy_counts
    }
    assert (
        dict(stages["packing"].groupBy("doc_id").agg(F.sum("length")).collect())
        == expected
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert [
        tuples(stage_df) for stage_df in run_pipeline(spark, tmp_path, []).values()
    ] == [[]] * 5
