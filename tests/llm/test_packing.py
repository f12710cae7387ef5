"""Exact round-trip tests for tokenization and sequence packing."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    tokenizer_file,
)
from tests.support import physical_plan, tuples
from tillwatch.llm.kernels.tokens import ByteBpe
from tillwatch.llm.packing import Tiers, assemble_sequences, pack_documents

TIERS = Tiers(sizes=(64, 128, 256), ranks=2, rank_tokens=512, min_cut=4)
FRAGMENTS = [*" \n\t\xa0\x85　\x1c'.1é中😀", "  ", " the", "'s", "ing", "<|endoftext|>"]


@pytest.fixture(
    scope="module", params=[False, True], ids=["special ids", "specials as text"]
)
def encoder(request):
    return ByteBpe(tokenizer_file().read_text(), request.param), request.param


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    tokenizer, special_as_text = encoder
    ids, offsets = tokenizer.encode(pa.array(["cut off", *texts])[1:])
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_token_ids(text, special_as_text) for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(tokenizer_file().with_name("word_bpe_49k.json").read_text())


@pytest.fixture(scope="module")
def rows():
    texts = [
        *(random_text(seed, 1 + seed % 7 * seed % 45) for seed in range(600)),
        *EDGE_CASE_TEXTS,
    ]
    return [*enumerate(texts), (3, texts[3]), (3, texts[3]), (None, "without an id")]


@pytest.fixture(scope="module")
def packed(spark, rows):
    return pack_documents(documents(spark, rows), 1, TIERS, pool_bytes=150_000)


def group_pieces(pieces, key_fn, order):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order]):
        groups[key_fn(piece)].append(piece)
    return groups


def test_pieces_concatenate_to_original_token_ids(rows, packed):
    by_row = group_pieces(
        packed.collect(), lambda piece: (piece.doc_id, piece["copy"]), "start"
    )
    assert Counter(doc_id for doc_id, _ in by_row) == Counter(
        doc_id for doc_id, _ in rows
    )
    for (doc_id, _), pieces in by_row.items():
        expected = [*reference_token_ids(dict(rows)[doc_id]), 1]
        assert (
            sum(piece.length for piece in pieces)
            == pieces[0].doc_tokens
            == len(expected)
        )
        assert [piece.start for piece in pieces] == [
            0,
            *np.cumsum([p.length for p in pieces[:-1]]),
        ]
        assert (
            np.frombuffer(b"".join(p.token_ids for p in pieces), "<u4").tolist()
            == expected
        )


def test_sequences_are_contiguous_with_at_most_one_partial_per_pool(packed):
    sequences = group_pieces(
        packed.collect(), lambda piece: piece.sequence_id, "offset"
    ).values()
    for pieces in sequences:
        assert [piece.offset for piece in pieces] == [
            0,
            *np.cumsum([p.length for p in pieces[:-1]]),
        ]
    padding = [
        pieces[0].tier - sum(piece.length for piece in pieces) for pieces in sequences
    ]
    assert min(padding) == 0 and np.count_nonzero(padding) <= 2
    assert {pieces[0].tier for pieces in sequences} == set(TIERS.sizes)
    assert any(
        pieces[0].tier == 256 and pieces[-1].doc_tokens <= 64 for pieces in sequences
    )


def test_documents_that_fit_one_sequence_are_rarely_split(packed):
    short_docs_df = packed.filter("doc_tokens <= 256 AND start = 0")
    assert (
        short_docs_df.filter("length < doc_tokens").count()
        < 0.1 * short_docs_df.count()
    )


def test_steps_use_one_tier_and_are_balanced_across_ranks(packed):
    steps = group_pieces(
        packed.collect(), lambda piece: piece.step_id, "offset"
    ).values()
    full_steps = [
        pieces for pieces in steps if sum(piece.length for piece in pieces) == 1024
    ]
    assert len(full_steps) >= len(steps) - 2
    idle_fractions = []
    for pieces in full_steps:
        assert len({piece.tier for piece in pieces}) == 1
        rank_lengths = [
            np.array([p.length for p in pieces if p.rank == rank]) for rank in (0, 1)
        ]
        assert [lengths.sum() for lengths in rank_lengths] == [512, 512]
        costs = [(lengths**2).sum() for lengths in rank_lengths]
        idle_fractions.append(1 - min(costs) / max(costs))
    assert np.mean(idle_fractions) < 0.03


def test_packing_is_independent_of_row_order(spark, rows, packed):
    shuffled_df = documents(spark, reversed(rows)).repartition(5)
    assert tuples(pack_documents(shuffled_df, 1, TIERS, pool_bytes=150_000)) == tuples(
        packed
    )


def test_duplicate_rows_are_distributed_across_pools(spark):
    text = random_text(0, 20)
    unique_rows = [(seed, random_text(seed, 20)) for seed in range(10, 1_010)]
    rows = [(7, text), (None, text)] * 1_001 + unique_rows
    pieces_df = pack_documents(documents(spark, rows), 1, TIERS, pool_bytes=75_000)
    first_pieces = pieces_df.filter("start = 0").collect()
    expected = [(doc_id, copy) for doc_id in (7, None) for copy in range(1_001)]
    expected += [(doc_id, 0) for doc_id, _ in unique_rows]
    assert Counter((piece.doc_id, piece["copy"]) for piece in first_pieces) == Counter(
        expected
    )
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values()) < 400
    )


def test_packing_uses_single_shuffle(packed):
    assert physical_plan(packed.select("tier")).count("Exchange") == 1


def test_assembled_sequences_are_padded_to_tier_size(spark):
    pieces_df = pack_documents(
        documents(spark, [(1, "one two three"), (2, None)]), 1, TIERS
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=7).collect()
    assert sequence.piece_lengths == [4, 1]
    expected = [*reference_token_ids("one two three"), 1, 1, *[7] * 59]
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == expected


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), 1).count() == 0


def test_tier_sizes_must_divide_step_size():
    with pytest.raises(ValueError, match="divide"):
        Tiers(sizes=(300, 2048))
