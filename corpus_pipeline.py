"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input schema, including extra columns with any name. Every stage processes text without truncation,
accepts null IDs, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwatch.llm.documents import read_documents
from tillwatch.llm.language import LanguageModel
from tillwatch.llm.line_dedup import drop_repeated_chunks
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.queries import END_OF_DOCUMENT, production_mix
from tillwatch.session import build_session
from tillwatch.sources.storage import join_path
from tillwatch.sources.workspace import resolve_output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labels and keep documents mostly in one known language.

    Texts with no letters, including null and empty ones, are dropped. A null label only excludes
    its row from training.
    """
    return LanguageModel.fit(docs).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks and drop documents that contain nothing else.

    Null, empty and short single-line texts are unchanged. Duplicate rows get identical edits.
    """
    deduped_df = drop_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Null and blank texts form a single cluster. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting one row per sampled copy.

    Null is treated as a separate source, and null text counts as zero words. Duplicate rows are
    sampled the same number of times.
    """
    return production_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and assign its segments, with their token IDs, to sequences and steps.

    Null or empty text yields only the end-of-document token. ``copy`` numbers duplicate rows.
    """
    return pack_documents(docs, END_OF_DOCUMENT)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage writes Parquet to ``out_dir/<stage name>``, which must not already exist.
    """
    output_root = resolve_output_folder(spark, "corpus", out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(output_root, name))
        docs = spark.read.parquet(join_path(output_root, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="where the stages are stored")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.out_dir)
