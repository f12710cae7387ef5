"""Jobs that run the operators on the full ``documents`` table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from tillwatch.llm.documents import document_key, read_documents, text_or_empty
from tillwatch.llm.exact_dedup import find_exact_duplicates
from tillwatch.llm.language import LanguageModel
from tillwatch.llm.line_dedup import remove_repeated_chunks
from tillwatch.llm.mixing import Mix, assign_round_robin_weights
from tillwatch.llm.near_duplicates import jaccard_join
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.pii.candidates import KINDS
from tillwatch.llm.pii.examples import generate_examples
from tillwatch.llm.pii.model import PiiModel
from tillwatch.llm.pii.spans import format_spans

END_OF_DOCUMENT = 1

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group's retained ID, size and text hash."""
    docs = read_documents(spark, data_dir)
    digests = docs.select(
        document_key(), sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return (
        find_exact_duplicates(docs).join(digests.distinct(), "doc_key").drop("doc_key")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard 0.8, 5-word shingles)."""
    return jaccard_join(read_documents(spark, data_dir)).drop("doc_key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in sequences of up to 2048 tokens."""
    chunks = pack_documents(read_documents(spark, data_dir), END_OF_DOCUMENT)
    return chunks.select(
        *("doc_id", "start", "length"),
        crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "tier", "step_id", "rank"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the strict (well-formed) ones."""
    detections = PiiModel.fit(generate_examples(spark)).scan(
        read_documents(spark, data_dir)
    )
    strict_spans = F.filter("spans", lambda span: span.strict)

    def count_spans(kind: str) -> Column:
        return size(F.filter(strict_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).identify(docs)
    mixture = transform(
        "proportions", lambda entry: format_string("%s:%.3f", entry.lang, entry.share)
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        array_join(mixture, ",").alias("mixture"),
    )


def production_mix(docs: DataFrame) -> Mix:
    """Plan a mix with round-robin source weights 5/2/1, a 150% word budget and at most 2 epochs."""
    return Mix.plan(
        docs, assign_round_robin_weights(docs, 5, 2, 1), budget_share=1.5, max_repeats=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the production mix, along with its source's target."""
    docs = read_documents(spark, data_dir)
    annotated = production_mix(docs).annotate(docs)
    return annotated.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, plus removal statistics."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
