"""SimHash fingerprinting and near-duplicate search within tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from tacitrec.llm.kernels.arrays import run_positions, batch_by_cost, spanning_edges

FINGERPRINT_BYTES = 8

# Number of per-pair match counters held in memory at once, one byte each.
_MAX_COUNTERS = 2**21


def simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the SimHash (bitwise majority of shingle hashes) of ``text`` as a signed integer."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 8 * FINGERPRINT_BYTES)
        .sum(0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting each tile's fingerprints within Hamming distance ``max_distance``."""
    for batch in batches:
        sizes = batch["nodes"].value_lengths().to_numpy().astype(np.int64)
        for row_slice in batch_by_cost(sizes * (sizes - 1) // 2, _MAX_COUNTERS):
            fingerprints = batch["nodes"][row_slice].flatten().to_numpy()
            pairs = [np.empty((2, 0), np.int64)]
            for candidates in count_filter(
                fingerprints, sizes[row_slice], FINGERPRINT_BYTES - max_distance
            ):
                diff_bits = np.bitwise_xor(*fingerprints.view(np.uint64)[candidates])
                pairs.append(candidates[:, np.bitwise_count(diff_bits) <= max_distance])
            yield spanning_edges(fingerprints, *np.hstack(pairs))


def count_filter(
    fingerprints: np.ndarray, sizes: np.ndarray, min_matches: int
) -> Iterator[np.ndarray]:
    """Yield index pairs sharing at least ``min_matches`` bytes, within tiles of given ``sizes``.

    For each byte position, an inverted index groups a tile's fingerprints by byte value, and each
    pair in a posting list has its match counter incremented. Bytes that are constant across a tile
    are counted once for the whole tile.
    """
    tile_ids, offsets = run_positions(sizes)
    fp_bytes = fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
    starts = np.cumsum(sizes) - sizes
    is_constant = np.minimum.reduceat(fp_bytes, starts) == np.maximum.reduceat(
        fp_bytes, starts
    )
    is_constant &= np.cumsum(is_constant, axis=1) < min_matches
    required_matches = (min_matches - is_constant.sum(axis=1))[tile_ids]
    # Each fingerprint has a row of counters, one per preceding fingerprint in its tile.
    row_starts = np.cumsum(offsets) - offsets
    match_counts = np.zeros(offsets.sum(), np.uint8)
    for position in range(FINGERPRINT_BYTES):
        members = np.flatnonzero(~is_constant[tile_ids, position])
        for left, right in _posting_list_pairs(
            members, 256 * tile_ids + fp_bytes[:, position]
        ):
            pair_ids = row_starts[right] + offsets[left]
            match_counts[pair_ids] += 1
            reached_threshold = match_counts[pair_ids] == required_matches[right]
            yield np.stack([left[reached_threshold], right[reached_threshold]])


def _posting_list_pairs(
    members: np.ndarray, posting_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of ``members`` that share a posting list, adjacent pairs first."""
    members = members[np.argsort(posting_keys[members], kind="stable")]
    sorted_keys = np.append(posting_keys[members], -1)
    idx = np.arange(len(members))
    for gap in count(1):
        idx = idx[sorted_keys[idx] == sorted_keys[idx + gap]]
        if not len(idx):
            return
        yield members[idx], members[idx + gap]
