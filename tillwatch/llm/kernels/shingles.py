"""Word shingling, MinHash signatures and exact Jaccard verification of candidate pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.kernels.batches import lengths_to_offsets, text_slices

LABEL_BYTES = 2

# Fibonacci hashing multiplier: an odd number close to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_MATMUL = 8192


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all ``width``-word shingles and the count per text (at least 1)."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    dict_encoded = words.flatten().dictionary_encode()
    unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(unique_words, categorize=False)[
        dict_encoded.indices.to_numpy()
    ]

    lengths = words.value_lengths().to_numpy()
    padding = np.maximum(width - lengths, 0)
    hashes = np.insert(hashes, np.repeat(np.cumsum(lengths), padding), 0)
    shingles = np.zeros(len(hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (
            shingles ^ hashes[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    cross_boundary_idx = np.cumsum(lengths + padding)[:-1, None] - np.arange(1, width)
    return (
        np.delete(shingles, cross_boundary_idx.ravel()),
        lengths + padding - width + 1,
    )


def shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return the distinct shingle hashes of each text."""
    sets = []
    for rows in text_slices(texts):
        hashes, counts = shingle_hashes(texts[rows], width)
        sets += map(pd.unique, np.split(hashes.view(np.int64), np.cumsum(counts)[:-1]))
    return pa.array(sets, pa.list_(pa.int64()))


def minhash_signatures(texts: pa.Array, width: int, num_perm: int) -> pa.Array:
    """Compute each text's MinHash signature: the low bytes of its minimum hash per permutation."""
    multipliers = pd.util.hash_array(np.arange(1, num_perm + 1)).astype(
        np.uint32
    ) | np.uint32(1)
    signatures = np.empty((len(texts), num_perm), f"<u{LABEL_BYTES}")
    for rows in text_slices(texts):
        hashes, counts = shingle_hashes(texts[rows], width)
        values = hashes.astype(np.uint32)
        starts = lengths_to_offsets(counts)[:-1]
        permuted = np.empty_like(values)
        for perm_idx, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            signatures[rows, perm_idx] = np.minimum.reduceat(permuted, starts)
    return pa.array([row.tobytes() for row in signatures], pa.binary())


def jaccard_similarities(left: pa.Array, right: pa.Array, width: int) -> pa.Array:
    """Compute the exact row-wise Jaccard similarity of the texts in ``left`` and ``right``."""
    dict_encoded = right.dictionary_encode()
    similarities = np.empty(len(left))
    for code in range(len(dict_encoded.dictionary)):
        right_set = np.unique(
            shingle_hashes(dict_encoded.dictionary[code : code + 1], width)[0]
        )
        row_idx = np.flatnonzero(dict_encoded.indices.to_numpy() == code)
        texts = left.take(row_idx)
        for rows in text_slices(texts):
            hashes, counts = shingle_hashes(texts[rows], width)
            for i, text_hashes in zip(
                row_idx[rows], np.split(hashes, np.cumsum(counts))
            ):
                left_set = np.unique(text_hashes)
                overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
                similarities[i] = overlap / (len(left_set) + len(right_set) - overlap)
    return pa.array(similarities)


def verify_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    """Verify the candidate pairs between a tile's two blocks, or within its single block.

    Returns one row per text with a match: ``text_no``, ``linked`` (the number of matching documents
    in this tile) and ``anchor`` (the representative of its connected component in this tile). Texts
    in the core of the same ``hub`` are already known to match, so those pairs are skipped.
    """
    cell, low, high = (
        tile[name][0].as_py() for name in ("cell", "low_block", "high_block")
    )
    text_ids, copies, blocks = (
        tile[name].to_numpy() for name in ("text_no", "copies", "block")
    )
    leaders = pc.list_flatten(tile["leaders"]).to_numpy().reshape(len(tile), -1)
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    hubs = tile["hub"].to_numpy()
    candidates = _owned_pair_mask(leaders[left], leaders[right], cell)
    candidates &= hubs[left, None] != hubs[None, right]
    src, dst = np.nonzero(np.triu(candidates, 1) if low == high else candidates)
    src, dst = left[src], right[dst]
    if len(src):
        is_match = _jaccard(tile["text"].combine_chunks(), src, dst, width) >= threshold
        src, dst = src[is_match], dst[is_match]

    edge_src = np.concatenate([src, dst])
    edge_dst = np.concatenate([dst, src])
    match_counts = np.bincount(edge_src, copies[edge_dst], len(tile)).astype(np.int64)
    root_ids = text_ids[_connected_components(len(tile), edge_src, edge_dst)]
    return pa.table(
        {"text_no": text_ids, "linked": match_counts, "anchor": root_ids}
    ).filter(match_counts > 0)


def _owned_pair_mask(left: np.ndarray, right: np.ndarray, cell: int) -> np.ndarray:
    """Return a mask of the pairs assigned to ``cell``, i.e. whose smallest shared leader it is."""

    def has_shared_leader(eligible: np.ndarray) -> np.ndarray:
        return (np.where(eligible, left, -1)[:, None, :] == right[None, :, :]).any(
            axis=2
        )

    return has_shared_leader(left == cell) & ~has_shared_leader(left < cell)


def _jaccard(
    texts: pa.Array, src: np.ndarray, dst: np.ndarray, width: int
) -> np.ndarray:
    """Compute each pair's Jaccard similarity by multiplying text-by-shingle incidence matrices."""
    (left, src), (right, dst) = (
        np.unique(side, return_inverse=True) for side in (src, dst)
    )
    row_idx = np.union1d(left, right)
    hashes, counts = shingle_hashes(texts.take(row_idx), width)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_idx = np.repeat(row_idx, counts)[order]
    is_new_hash = np.append(True, hashes[1:] != hashes[:-1])
    is_distinct = is_new_hash | np.append(True, text_idx[1:] != text_idx[:-1])
    is_new_hash = is_new_hash[is_distinct]
    text_idx = text_idx[is_distinct]
    set_sizes = np.bincount(text_idx)

    # Skip shingles that occur in only one text, since they contribute to no intersection.
    is_shared = ~(is_new_hash & np.append(is_new_hash[1:], True))
    column_idx = np.cumsum(is_new_hash[is_shared]) - 1
    text_idx = text_idx[is_shared]
    num_columns = is_new_hash[is_shared].sum()
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, num_columns, _SHINGLES_PER_MATMUL):
        chunk_size = min(_SHINGLES_PER_MATMUL, num_columns - start)
        chunk = slice(*np.searchsorted(column_idx, [start, start + chunk_size]))
        incidence = np.zeros((len(texts), chunk_size), np.float32)
        incidence[text_idx[chunk], column_idx[chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    pair_overlaps = overlaps[src, dst]
    return pair_overlaps / (
        set_sizes[left[src]] + set_sizes[right[dst]] - pair_overlaps
    )


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component. Edges must be given in both directions."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
