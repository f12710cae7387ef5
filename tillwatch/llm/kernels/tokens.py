"""Batch byte-level BPE tokenisation that encodes each distinct word only once."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from tokenizers import Tokenizer

from tillwatch.llm.kernels.batches import lengths_to_offsets

# The split pattern of the byte-level pre-tokenizer.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space followed by a short word in Latin, Greek or Cyrillic script, which may contain newlines.
_SIMPLE_WORD_PATTERN = r"^ [!-~\x{C0}-\x{52F}][\n!-~\x{C0}-\x{52F}]{0,63}$"

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class ByteBpe:
    """Byte-level BPE tokenizer built from a ``tokenizers`` definition with ids in merge order.

    Tokens never cross the boundary before a word's leading space, so texts are split there and each
    distinct word is encoded once. Simple words take a fast path through ``tiktoken`` with the same
    vocabulary, which is three times faster; all others fall back to ``tokenizers``.
    """

    def __init__(self, definition: str, special_as_text: bool = False) -> None:
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer["use_regex"]
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                "the tokenizer must be byte-level BPE that leaves its input unchanged"
            )
        self._general = Tokenizer.from_str(definition)
        self._general.encode_special_tokens = special_as_text
        self._specials = [token["content"] for token in config["added_tokens"]]
        self.size = self._general.get_vocab_size()

        byte_decoder = _byte_alphabet()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
        }
        self._plain = tiktoken.Encoding(
            "plain",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts`` into a flat array of token ids and per-text offsets."""
        words, word_offsets = _split_before_words(texts)
        dict_encoded = words.dictionary_encode()
        is_plain = pc.match_substring_regex(
            dict_encoded.dictionary, _SIMPLE_WORD_PATTERN
        )
        for special in self._specials:
            is_plain = pc.and_not(
                is_plain, pc.match_substring(dict_encoded.dictionary, special)
            )
        plain_mask = is_plain.to_numpy(zero_copy_only=False)
        encodings = pa.concat_arrays(
            [
                self._encode_plain(dict_encoded.dictionary.filter(plain_mask)),
                self._encode_general(dict_encoded.dictionary.filter(~plain_mask)),
            ]
        )
        positions = (
            np.where(
                plain_mask,
                np.cumsum(plain_mask),
                plain_mask.sum() + np.cumsum(~plain_mask),
            )
            - 1
        )
        ids_by_word = encodings.take(positions[dict_encoded.indices.to_numpy()])
        return (
            ids_by_word.values.to_numpy(),
            ids_by_word.offsets.to_numpy()[word_offsets],
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode the token ids of one complete text."""
        return self._plain.decode(ids.tolist(), errors="strict")

    def _encode_plain(self, words: pa.Array) -> pa.LargeListArray:
        ids = np.array(
            self._plain.encode_ordinary("".join(words.to_pylist())), np.uint32
        )
        byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_general(self, words: pa.Array) -> pa.LargeListArray:
        encodings = (
            self._general.encode(w, add_special_tokens=False) for w in words.to_pylist()
        )
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )


@dataclass
class BroadcastTokenizer:
    """A broadcast tokenizer definition that each task parses lazily."""

    definition: Broadcast
    special_as_text: bool

    @cached_property
    def loaded(self) -> ByteBpe:
        """The tokenizer, parsed on first access and then cached."""
        return ByteBpe(self.definition.value, self.special_as_text)


def _byte_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholder characters to the unprintable bytes they represent."""
    unprintable = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    return {256 + i: byte for i, byte in enumerate(unprintable)}


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space and return the words and per-text offsets."""
    _, offsets, buffer = (
        texts.cast(pa.large_string()).take(np.arange(len(texts))).buffers()
    )
    text_offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    data = np.frombuffer(buffer, np.uint8)[: text_offsets[-1]]
    split_mask = np.append(data == ord(" "), False)
    split_mask[text_offsets - 1] = False
    space_idx = np.flatnonzero(split_mask)
    split_mask[space_idx[_IS_WHITESPACE_LEAD_BYTE[data[space_idx + 1]]]] = False
    split_mask[text_offsets] = True
    starts = np.flatnonzero(split_mask)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), buffer
    )
    return words, np.searchsorted(starts, text_offsets)
