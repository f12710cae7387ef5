"""Encode chat turns and special tokens into training examples, and decode them back to text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa

from tillwatch.llm.kernels.batches import lengths_to_offsets
from tillwatch.llm.kernels.tokens import ByteBpe, BroadcastTokenizer

Turn = dict[str, Any]
# An example's key (``conv_id``, ``turn_range``, ``part``) and its turns.
Example = tuple[tuple[int | None, int | None, int], Sequence[Turn]]

_KEYS = ("conv_id", "turn_range", "part")
_CHARS_PER_BATCH = 2**21
_DECODED_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    The three control strings use the first ids after the vocabulary, so content can never encode
    to them. The loss mask covers the text of ``trained_roles``, plus their end-of-turn tokens if
    ``train_on_end`` is set.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self) -> None:
        if len(set(self.controls)) < 3 or not all(
            re.fullmatch(r"<[^<>\\]+>", control) for control in self.controls
        ):
            raise ValueError("the control strings must be three different <names>")

    @property
    def controls(self) -> tuple[str, str, str]:
        """The control strings in token id order."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, content: str) -> str:
        """Double each backslash and insert one after the ``<`` of each control string."""
        content = content.replace("\\", "\\\\")
        for control in self.controls:
            content = content.replace(control, f"<\\{control[1:]}")
        return content

    def unescape(self, content: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"\\(.)", r"\1", content, flags=re.DOTALL)


def assemble_examples(
    batches: Iterable[pa.RecordBatch],
    tokenizer: BroadcastTokenizer,
    template: ChatTemplate,
    max_turns: int,
) -> Iterator[pa.RecordBatch]:
    """Build examples from a partition's sorted turns, buffering only a few megabytes at a time."""
    turns = (turn for batch in batches for turn in batch.to_pylist())
    buffer, buffered_chars = [], 0
    for key, group in groupby(turns, itemgetter("conv_id", "turn_range")):
        for part, part_turns in enumerate(batched(group, max_turns)):
            buffer.append(((*key, part), part_turns))
            buffered_chars += sum(
                len(turn["role"]) + len(turn["text"]) + 1 for turn in part_turns
            )
            if buffered_chars >= _CHARS_PER_BATCH:
                yield _encode_batch(buffer, tokenizer.loaded, template)
                buffer, buffered_chars = [], 0
    if buffer:
        yield _encode_batch(buffer, tokenizer.loaded, template)


def _encode_batch(
    examples: list[Example], tokenizer: ByteBpe, template: ChatTemplate
) -> pa.RecordBatch:
    turns = [turn for _, example_turns in examples for turn in example_turns]
    segments = [
        template.escape(turn[field]) for turn in turns for field in ("role", "text")
    ]
    ids, offsets = tokenizer.encode(pa.array(segments, pa.large_string()))

    # Insert each turn's special tokens before its role, before its text and after its text.
    insert_at = np.column_stack([offsets[:-1:2], offsets[1::2], offsets[2::2]])
    special_ids = np.tile(tokenizer.size + np.arange(3), len(turns))
    ids = np.insert(ids, insert_at.ravel(), special_ids).astype(np.int32)
    turn_starts, text_starts, turn_ends = (
        insert_at + np.arange(insert_at.size).reshape(-1, 3)
    ).T

    is_trained = np.array([turn["role"] in template.trained_roles for turn in turns])
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[text_starts[is_trained] + 1] += 1
    mask_deltas[turn_ends[is_trained] + template.train_on_end] -= 1
    mask = np.cumsum(mask_deltas[:-1]) > 0

    turn_counts = [len(example_turns) for _, example_turns in examples]
    example_offsets = np.append(turn_starts, len(ids))[lengths_to_offsets(turn_counts)]
    keys = zip(*(key for key, _ in examples))
    return pa.record_batch(
        {
            **{name: pa.array(values, pa.int64()) for name, values in zip(_KEYS, keys)},
            "n_turns": pa.array(turn_counts, pa.int64()),
            "input_ids": pa.ListArray.from_arrays(example_offsets, ids),
            "loss_mask": pa.ListArray.from_arrays(example_offsets, mask),
        }
    )


def decode_batch(
    input_ids: pa.Array,
    loss_masks: pa.Array,
    tokenizer: ByteBpe,
    template: ChatTemplate,
) -> pa.StructArray:
    """Decode a batch of examples using only their token ids and loss masks."""
    examples = [
        _decode_example(
            ids.values.to_numpy(), np.asarray(mask.values), tokenizer, template
        )
        for ids, mask in zip(input_ids, loss_masks)
    ]
    return pa.array(examples, _DECODED_TYPE)


def _decode_example(
    ids: np.ndarray, mask: np.ndarray, tokenizer: ByteBpe, template: ChatTemplate
) -> dict[str, Any]:
    special_positions = np.flatnonzero(ids >= tokenizer.size).tolist()
    formatted, contents, loss_texts = [], [], []
    for start, end in pairwise([*special_positions, len(ids)]):
        segment = slice(start + 1, end)
        escaped = tokenizer.decode(ids[segment])
        formatted.append(template.controls[ids[start] - tokenizer.size] + escaped)
        contents.append(template.unescape(escaped))
        loss_texts.append(
            template.unescape(tokenizer.decode(ids[segment][mask[segment]]))
        )
    return {
        "formatted": "".join(formatted),
        "turns": list(zip(contents[0::3], contents[1::3])),
        "loss_text": "".join(loss_texts),
    }
