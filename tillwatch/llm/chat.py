"""Token-level formatting of conversations for fine-tuning.

Roles and texts are escaped and encoded separately, with reserved token ids inserted between them.
The loss mask is a prefix sum over the start and end markers of the trainable spans. The formatted
string is never tokenised, so no token spans a boundary and message text cannot inject a turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, coalesce, col, expr, lit

from tillwatch.llm.documents import text_or_empty
from tillwatch.llm.kernels.turns import ChatTemplate, assemble_examples, decode_batch
from tillwatch.llm.tokenizer import broadcast_tokenizer

MAX_TURNS = 1024

_EXAMPLE_SCHEMA = """
    conv_id bigint, turn_range bigint, part bigint, n_turns bigint,
    input_ids array<int>, loss_mask array<boolean>
"""


def turn_range(max_turns: int = MAX_TURNS) -> Column:
    """Bucket ``turn`` into ranges of ``max_turns`` consecutive turn numbers."""
    return expr(f"coalesce(bigint(turn), 0) div {max_turns}").alias("turn_range")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Build training examples with ``input_ids`` and ``loss_mask`` from conversation turns.

    The input columns are ``conv_id``, ``turn``, ``role`` and ``text``. Each conversation produces
    one example, unless its turn numbers reach ``max_turns``. It is then distributed across tasks
    and split into several examples, ordered by ``turn_range`` and ``part``. No example has more
    than ``max_turns`` turns, and no turn is dropped or truncated.

    Turns are sorted by ``turn``, then by role and text. Duplicate rows are kept, and rows with a
    null ``turn`` sort last in the first range. A null role or text is treated as empty, and rows
    with a null ``conv_id`` form one conversation. Other columns are dropped. Empty input produces
    empty output.
    """
    tokenizer = broadcast_tokenizer(
        turns.sparkSession, tokenizer_path, special_as_text=True
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return assemble_examples(batches, tokenizer, template, max_turns)

    normalised_df = turns.select(
        col("conv_id").cast("bigint").alias("conv_id"),
        turn_range(max_turns),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    shuffled_df = normalised_df.repartition("conv_id", "turn_range")
    sort_keys = "conv_id", "turn_range", asc_nulls_last("turn"), "role", "text"
    return shuffled_df.sortWithinPartitions(*sort_keys).mapInArrow(
        build_examples, _EXAMPLE_SCHEMA
    )


def decode_examples(
    examples: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Add a ``decoded`` struct column for inspecting what a model would be trained on.

    Its fields are ``formatted`` (the full string, including control strings and escapes), ``turns``
    (the original turns) and ``loss_text`` (all unescaped text selected by the loss mask).
    """
    tokenizer = broadcast_tokenizer(
        examples.sparkSession, tokenizer_path, special_as_text=True
    )

    @arrow_udf(
        "formatted string, turns array<struct<role: string, text: string>>, loss_text string"
    )
    def decode(input_ids: pa.Array, loss_masks: pa.Array) -> pa.Array:
        return decode_batch(input_ids, loss_masks, tokenizer.loaded, template)

    return examples.withColumn("decoded", decode("input_ids", "loss_mask"))
