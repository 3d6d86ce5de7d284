"""Tokenize batches of texts and split the token ids into pieces."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tacitrec.llm.kernels.arrays import run_positions, batch_by_cost

_ID_LISTS = pa.list_(pa.uint32())

# Bytes of text per output batch and per tokenizer call, respectively.
# The tokenizer uses about 100x its input size in memory.
_PORTION_BYTES, _CALL_BYTES = 8 * 2**20, 2**16
# Per-worker cache size for words and their ids. Frequent words appear early, so nothing is evicted.
_CACHE_BYTES = 40 * 2**20
# Uncached words are joined into lines for tokenization, delimited by a rare character.
_LINE_BYTES, _SEPARATOR = 2**11, "\x01"


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)

    def whole(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text, bypassing the cache."""
        id_arrays = [pa.array([], _ID_LISTS)]
        for batch_slice in batch_by_cost(
            pc.binary_length(texts).to_numpy(), _CALL_BYTES
        ):
            strings = texts[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LISTS)
            )
        return pa.concat_arrays(id_arrays)

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        """Return the concatenated token ids of each text's words, using the cache."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        dict_indices = pc.index_in(self._words, dict_encoded.dictionary)
        hits = dict_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_encoded.dictionary)), hits)
        new_words = dict_encoded.dictionary.take(misses)
        new_ids = self._new_words(new_words)
        ids = pa.concat_arrays([self._ids.filter(dict_indices.is_valid()), new_ids])
        ids = ids.take(np.argsort(np.concatenate([hits, misses]))).take(
            dict_encoded.indices
        )
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _new_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words as delimited lines, which is twice as fast as encoding them separately.

        Falls back to encoding them separately if the word boundaries can't be recovered.
        """
        line_slices = batch_by_cost(pc.binary_length(words).to_numpy(), _LINE_BYTES)
        lines = [
            f" {_SEPARATOR} ".join([*words[span].to_pylist(), ""])
            for span in line_slices
        ]
        encoded = self.whole(pa.array([_SEPARATOR, *lines]))
        separator_ids = encoded[0].as_py()
        ids = encoded[1:].flatten().to_numpy()
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(word_ends) != len(words):
            return self.whole(words)
        offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))


def tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize batches of ``(doc_id, text)`` into ``(doc_id, piece, start, length, ids)``."""
    for batch in batches:
        for row_slice in batch_by_cost(
            pc.binary_length(batch["text"]).to_numpy(), _PORTION_BYTES
        ):
            docs = batch[row_slice]
            yield _build_piece_batch(
                docs["doc_id"], encode(docs["text"]), end_id, capacity
            )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    ids = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    doc_idx, piece_idx = run_positions(-(-doc_lengths // capacity))
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    byte_offsets = np.cumulative_sum(
        lengths * ids.itemsize, dtype=np.int32, include_initial=True
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )
