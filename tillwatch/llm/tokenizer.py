"""Broadcast a tokenizer definition so that executors do not need access to its file."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tillwatch.llm.kernels.tokens import BroadcastTokenizer

DEFAULT_FILE = "byte_bpe_50k.json"


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None, *, special_as_text: bool = False
) -> BroadcastTokenizer:
    """Broadcast a byte-level BPE file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

    If ``special_as_text`` is set, special token strings are encoded as ordinary text.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    definition = spark.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )
    return BroadcastTokenizer(definition, special_as_text)
