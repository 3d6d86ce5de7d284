"""Kernels that hash paragraphs and word windows, compare paragraphs, and remove duplicate spans."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from tacitrec.llm.kernels.arrays import run_positions, batch_by_cost, spanning_edges

# Maximum number of paragraph-by-shingle matrix cells held in memory at once.
_CELLS = 2**21
# Bytes of text hashed per batch.
_BATCH_BYTES = 2**18
_IS_WORD_BYTE = bytes(not bytes([code]).isspace() for code in range(256))

# Columns holding the starting word offsets of shared spans, as first and as later occurrences.
WINDOW_MARKS = ("original_windows", "copied_windows")
PARAGRAPH_MARKS = ("original_paragraphs", "copied_paragraphs")
MARKS = (*WINDOW_MARKS, *PARAGRAPH_MARKS)


class HashingParams(NamedTuple):
    """Minimum match length, shingle size, and an odd multiplier per row of each MinHash band."""

    min_words: int
    shingle_words: int
    multipliers: np.ndarray


class HashedWords:
    """Word hashes for a batch of texts, concatenated into one array.

    ``starts`` and ``ends`` are the paragraph boundaries. For each word, ``text`` is the index of
    its text and ``place`` is its offset within that text.
    """

    def __init__(self, texts: pa.Array, hashing: HashingParams) -> None:
        docs = [
            [line.split() for line in text.lower().split(b"\n")]
            for text in texts.to_pylist()
        ]
        lines = list(chain.from_iterable(docs))
        hashes = np.fromiter(
            map(xxh64_intdigest, chain.from_iterable(lines)), np.uint64
        )
        word_counts = np.fromiter(map(len, lines), np.int64, len(lines))
        word_counts = word_counts[word_counts > 0]
        self.hashing = hashing
        self.hashes = hashes.view(np.int64)
        self.size = len(texts)
        self.text, self.place = run_positions(
            np.array([sum(map(len, doc)) for doc in docs])
        )
        self.ends = word_counts.cumsum()
        self.starts = self.ends - word_counts
        self.shingle_counts = np.maximum(word_counts - hashing.shingle_words + 1, 1)
        paragraph_ids, offsets = run_positions(self.shingle_counts)
        first_words = self.starts[paragraph_ids] + offsets
        lengths = word_counts[paragraph_ids]
        # A paragraph shorter than the shingle size forms a single shingle.
        shingles = self.hashes[first_words]
        for step in range(1, hashing.shingle_words):
            extended = _combine_hashes(
                shingles, self.hashes.take(first_words + step, mode="clip")
            )
            shingles = np.where(step < lengths, extended, shingles)
        self.shingles = _mix_hashes(shingles)

    def band_keys(self) -> np.ndarray:
        """Return an LSH bucket key for each band of each paragraph's MinHash signature."""
        minhashes = (
            self._per_paragraph(np.minimum, band[:, None] * self.shingles)
            for band in self.hashing.multipliers
        )
        return np.column_stack([_mix_hashes(rows).sum(axis=0) for rows in minhashes])

    def paragraph_hashes(self) -> np.ndarray:
        """Return a hash of each paragraph's shingles."""
        return self._per_paragraph(np.add, self.shingles)

    def window_starts(self) -> np.ndarray:
        """Return start indexes of ``min_words`` windows, which may span paragraphs, not texts."""
        end_text_ids = self.text[self.hashing.min_words - 1 :]
        return np.flatnonzero(self.text[: len(end_text_ids)] == end_text_ids)

    def windows(self) -> np.ndarray:
        """Return a hash of the window that starts at each word."""
        return _sliding_reduce(self.hashes, self.hashing.min_words, _combine_hashes)

    def window_keys(self) -> np.ndarray:
        """Return one MinHash value per window. Adjacent windows usually share the same value."""
        width = -(-2 * self.hashing.min_words // 5)
        ngram_hashes = _sliding_reduce(self.hashes, width, _combine_hashes)
        return _sliding_reduce(
            ngram_hashes, self.hashing.min_words - width + 1, np.minimum
        )

    def per_text(
        self, word_indexes: np.ndarray, values: np.ndarray | pa.Array
    ) -> pa.ListArray:
        """Group ``values`` into one list per text, given their ascending ``word_indexes``."""
        return _lists(np.bincount(self.text[word_indexes], minlength=self.size), values)

    def _per_paragraph(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        return combine.reduceat(
            values, self.shingle_counts.cumsum() - self.shingle_counts, axis=-1
        )


def keys_of(docs: pa.RecordBatch, hashing: HashingParams) -> pa.RecordBatch:
    """Return each text's distinct window keys and the band keys of its distinct paragraphs."""
    words = HashedWords(docs["text"], hashing)
    paragraphs = _distinct_in_text(words.text[words.starts], words.paragraph_hashes())
    bands = words.band_keys()[paragraphs]
    starts = words.window_starts()
    window_keys = words.window_keys()[starts]
    windows = _distinct_in_text(words.text[starts], window_keys)
    offsets = np.concatenate(
        [words.starts[paragraphs].repeat(bands.shape[1]), starts[windows]]
    )
    keys = np.concatenate([bands.ravel(), window_keys[windows]])
    order = np.argsort(offsets)
    return docs.select(["doc_id"]).append_column(
        "keys", words.per_text(offsets[order], keys[order])
    )


def candidates_of(docs: pa.RecordBatch, hashing: HashingParams) -> pa.RecordBatch:
    """Return each text's paragraphs and windows that match one of the colliding ``keys``."""
    words = HashedWords(docs["text"], hashing)
    keys = np.sort(docs["keys"].flatten().to_numpy())
    starts = words.window_starts()
    starts = starts[_isin_sorted(words.window_keys()[starts], keys)]
    bands = words.band_keys()
    has_collision = _isin_sorted(bands, keys)
    offsets = words.place.astype(np.int32)
    paragraphs = pa.record_batch(
        {
            "node": words.paragraph_hashes(),
            "start": offsets[words.starts],
            "buckets": _lists(has_collision.sum(axis=1), bands[has_collision]),
            "shingles": _lists(words.shingle_counts, words.shingles),
        }
    ).to_struct_array()
    is_candidate = has_collision.any(axis=1)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "row": docs["row"],
            "starts": words.per_text(starts, offsets[starts]),
            "windows": words.per_text(starts, words.windows()[starts]),
            "paragraphs": words.per_text(
                words.starts[is_candidate], paragraphs.filter(is_candidate)
            ),
        }
    )


def link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting each tile's ``members`` with Jaccard similarity >= ``threshold``."""
    for batch in batches:
        edges = []
        for tile in batch["members"]:
            nodes, shingles = tile.values.flatten()
            is_similar = np.triu(jaccard(shingles) >= threshold, 1)
            edges.append(spanning_edges(nodes.to_numpy(), *np.nonzero(is_similar)))
        yield pa.concat_batches(edges)


def jaccard(sets: pa.ListArray) -> np.ndarray:
    """Return exact pairwise Jaccard similarities for a few ``sets``. Ignore the diagonal."""
    sizes = sets.value_lengths().to_numpy()
    set_ids = run_positions(sizes)[0]
    elements = sets.flatten().to_numpy()
    _, inverse, counts = np.unique(elements, return_inverse=True, return_counts=True)
    # Only elements that occur in multiple sets get a column in the incidence matrix.
    column_ids = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[inverse]
    intersections = np.zeros((len(sizes), len(sizes)))
    num_columns = column_ids.max() + 1
    block_size = max(1, min(num_columns, _CELLS // len(sizes)))
    for start in range(0, num_columns, block_size):
        in_block = (start <= column_ids) & (column_ids < start + block_size)
        incidence = np.zeros((len(sizes), block_size), np.float32)
        incidence[set_ids[in_block], column_ids[in_block] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def cuts_of(docs: pa.RecordBatch, width: int, schema: pa.Schema) -> pa.RecordBatch:
    """Remove duplicate ``width``-word windows and runs of duplicate paragraphs at least as long."""
    columns = docs.select(["doc_id", "text", *MARKS]).columns
    results = []
    for doc_id, text, *offset_lists in zip(*columns):
        starts = [offsets.values.to_numpy() for offsets in offset_lists]
        results.append({"doc_id": doc_id.as_py(), **_cut(text.as_py(), starts, width)})
    return pa.RecordBatch.from_pylist(results, schema)


def by_portion(
    batches: Iterator[pa.RecordBatch],
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``function`` to sub-batches small enough for their hashes to fit in the CPU cache."""
    for batch in batches:
        for row_slice in batch_by_cost(
            pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
        ):
            yield function(batch[row_slice])


def _cut(text: bytes, start_offsets: list[np.ndarray], width: int) -> dict[str, Any]:
    original_windows, copied_windows, original_paragraphs, copied_paragraphs = (
        start_offsets
    )
    data = np.frombuffer(text, np.uint8)
    word_starts, word_ends = _true_runs(
        np.frombuffer(text.translate(_IS_WORD_BYTE), bool)
    )
    line_ids = np.searchsorted(np.flatnonzero(data == ord("\n")), word_starts)
    copied = np.isin(line_ids, line_ids[copied_paragraphs])
    shared = copied | np.isin(line_ids, line_ids[original_paragraphs])
    removed = _coverage_mask(copied_windows, width, len(line_ids)) | _long_run_mask(
        copied, width
    )
    repeated = (
        removed
        | _coverage_mask(original_windows, width, len(line_ids))
        | _long_run_mask(shared, width)
    )
    run_starts, run_ends = _true_runs(removed)
    spans = np.column_stack([word_starts[run_starts], word_ends[run_ends - 1]])
    retained_spans = zip([0, *spans[:, 1]], [*spans[:, 0], len(text)])
    char_spans = spans - np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), spans)
    return {
        "repeated_words": repeated.sum(),
        "removed_words": removed.sum(),
        "removed_spans": list(map(tuple, char_spans.tolist())),
        "cleaned_text": (
            b"".join(text[a:b] for a, b in retained_spans) if len(spans) else None
        ),
    }


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return _mix_hashes(earlier) + later


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    bits = hashes.view(np.uint64)
    return ((bits ^ bits >> 32) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def _distinct_in_text(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return one index for each distinct (text id, hash) pair."""
    pair_hashes = _combine_hashes(hashes, text_ids)
    run_starts = np.flatnonzero(np.diff(pair_hashes, prepend=~pair_hashes[:1]))
    return run_starts[np.unique(pair_hashes[run_starts], return_index=True)[1]]


def _lists(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    offsets = np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
    return pa.ListArray.from_arrays(offsets, values)


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def _long_run_mask(mask: np.ndarray, min_length: int) -> np.ndarray:
    starts, ends = _true_runs(mask)
    is_long = ends - starts >= min_length
    return _coverage_mask(starts[is_long], (ends - starts)[is_long], len(mask))


def _coverage_mask(
    starts: np.ndarray, width: int | np.ndarray, size: int
) -> np.ndarray:
    opened, closed = (
        np.bincount(idx, minlength=size + 1) for idx in (starts, starts + width)
    )
    return np.cumsum(opened - closed)[:size] > 0
