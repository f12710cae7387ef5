"""Pack a document pool into context windows of several sizes, grouped into training steps."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa

from tillwatch.llm.kernels.tokens import ByteBpe

# A slice of one document's token ids: (length, document's row in the pool, start offset).
Piece = tuple[int, int, int]
Window = list[Piece]

_LAYOUT_COLUMNS = (
    "row",
    "start",
    "length",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "rank",
)


@dataclass(frozen=True)
class Tiers:
    """Packing configuration: context ``sizes`` in ascending order and the training step shape.

    In each step, each of ``ranks`` devices gets ``rank_tokens`` tokens in windows of a single size.
    Splitting a piece to fill a gap creates a piece shorter than ``min_cut`` only as a last resort.
    """

    sizes: tuple[int, ...] = (512, 1024, 2048)
    ranks: int = 8
    rank_tokens: int = 4096
    min_cut: int = 16

    def __post_init__(self) -> None:
        if list(self.sizes) != sorted(set(self.sizes)):
            raise ValueError(f"the sizes must ascend, unlike {self.sizes}")
        if any(self.rank_tokens % size for size in self.sizes):
            raise ValueError(
                f"each of {self.sizes} must divide {self.rank_tokens} tokens per rank"
            )


def pack_pool(
    pool: pa.Table, tokenizer: ByteBpe, end_id: int, tiers: Tiers
) -> pa.Table:
    """Tokenize and pack a pool, returning one row per piece, independent of input row order."""
    pool = pool.sort_by([("hash", "ascending"), ("doc_id", "ascending")])
    ids, offsets = tokenizer.encode(pool["text"].combine_chunks())
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    offsets = offsets + np.arange(len(offsets))
    lengths = np.diff(offsets)

    layout = np.array(sorted(_compute_layout(lengths.tolist(), tiers)), np.int64)
    columns = dict(zip(_LAYOUT_COLUMNS, layout.T))
    rows = columns.pop("row")
    for name in ("sequence_id", "step_id"):
        columns[name] = columns[name] + (pool["pool"][0].as_py() << 32)
    hashes = pool["hash"].to_numpy()
    first_copies = pool["first_copy"].to_numpy()
    byte_offsets = np.append(offsets[rows] + columns["start"], len(ids)) * ids.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    columns |= {
        "doc_id": pool["doc_id"].take(rows),
        "copy": first_copies[rows] + rows - np.searchsorted(hashes, hashes[rows]),
        "doc_tokens": lengths[rows],
        "token_ids": pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
            pa.binary()
        ),
    }
    return pa.table(columns)


def _compute_layout(lengths: Iterable[int], tiers: Tiers) -> Iterator[tuple[int, ...]]:
    """Yield a ``_LAYOUT_COLUMNS`` record per piece, assigning windows to ranks in snake order."""
    snake_order = [*range(tiers.ranks), *reversed(range(tiers.ranks))]
    sequence_id = 0
    for step_id, (size, windows) in enumerate(_pack_steps(lengths, tiers)):
        for index, window in enumerate(windows):
            offset = 0
            rank = snake_order[index % len(snake_order)]
            for length, row, start in window:
                yield row, start, length, sequence_id, offset, size, step_id, rank
                offset += length
            sequence_id += 1


def _pack_steps(
    lengths: Iterable[int], tiers: Tiers
) -> Iterator[tuple[int, tuple[Window, ...]]]:
    """Pack the tiers largest first, and group windows with similar attention cost into steps.

    A piece belongs to the smallest tier it fits in, so each tier is a contiguous range of the
    length-sorted pieces. A tier adds windows until all its pieces are packed and its last step
    is full.
    """
    max_size = tiers.sizes[-1]
    pieces = sorted(
        (min(max_size, length - start), row, start)
        for row, length in enumerate(lengths)
        for start in range(0, length, max_size)
    )
    for size, smaller_size in reversed(list(zip(tiers.sizes, (0, *tiers.sizes)))):
        windows_per_step = tiers.ranks * tiers.rank_tokens // size
        windows = []
        while pieces and (
            pieces[-1][0] > smaller_size or len(windows) % windows_per_step
        ):
            windows.append(_fill_window(pieces, size, tiers.min_cut))
        windows.sort(key=lambda window: sum(length**2 for length, _, _ in window))
        yield from ((size, step) for step in batched(windows, windows_per_step))


def _fill_window(pieces: list[Piece], size: int, min_cut: int) -> Window:
    """Start a window with the longest piece and fill the gap from the same or smaller tiers."""
    window = [pieces.pop()]
    gap = size - window[0][0]
    while gap and pieces:
        length, row, start = pieces.pop(_find_best_fit(pieces, gap, min_cut))
        if length > gap:
            insort(pieces, (length - gap, row, start + gap))
        window.append((min(length, gap), row, start))
        gap -= window[-1][0]
    return window


def _find_best_fit(pieces: list[Piece], gap: int, min_cut: int) -> int:
    """Return the index of a piece that fills the gap exactly, alone or paired with another.

    Falls back to the longest piece that leaves a gap of at least ``min_cut``, then to the shortest
    piece that can be split with at least ``min_cut`` left over, and finally to the longest piece.
    """
    if (exact_index := _find_by_length(pieces, gap)) is not None:
        return exact_index
    index = bisect_left(pieces, (gap,)) - 1
    while index >= 0 and 2 * (length := pieces[index][0]) >= gap:
        if _find_by_length(pieces, gap - length) not in (None, index):
            return index
        index = bisect_left(pieces, (length,)) - 1
    if num_fitting := bisect_left(pieces, (gap - min_cut + 1,)):
        return num_fitting - 1
    return min(bisect_left(pieces, (gap + min_cut,)), len(pieces) - 1)


def _find_by_length(pieces: list[Piece], length: int) -> int | None:
    index = bisect_left(pieces, (length,))
    return index if index < len(pieces) and pieces[index][0] == length else None
