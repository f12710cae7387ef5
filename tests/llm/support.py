"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import physical_plan
from tillwatch.llm.tokenizer import DEFAULT_FILE
from tillwatch.sources.workspace import create_small_dataframe

# Output and intermediate column names used by the transformations under test.
CONFLICTING_COLUMN_NAMES = """
    doc_key row hash name level block position width keep_id kept digest signature class_id size
    draw copies target taken pool start length offset spans redacted score verdict lang_pred after
    repeats chunk chunks place removed_lines license directory passages turn_range part first
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "zü 😀 中文\r\n\x00",
    "a " * 5_000,
    "b" * 30_000,
]


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate reproducible random words, giving a different text for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to expose column name collisions."""
    df = create_small_dataframe(spark, rows, schema)
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    """Assert that the plan has no Python operators, Cartesian products or nested loop joins."""
    for operator in ("Python", "Arrow", "Pandas", "CartesianProduct", "NestedLoopJoin"):
        assert operator not in physical_plan(df)


def tokenizer_file() -> Path:
    """Return the path to the default tokenizer definition."""
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@cache
def _load_reference_tokenizer(special_as_text: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


def reference_token_ids(text: str | None, special_as_text: bool = False) -> list[int]:
    """Encode the full text with the ``tokenizers`` package and return its token IDs."""
    return (
        _load_reference_tokenizer(special_as_text)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
