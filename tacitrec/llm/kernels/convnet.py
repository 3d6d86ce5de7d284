"""Training and full-text inference for a byte-level convolutional network.

Each text is split into chunks with 50% overlap. Filters are convolved over each chunk's bytes and
max-pooled. A hidden layer maps the pooled features and the chunk length to a logit, and the mean
logit across chunks gives the text's probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tacitrec.llm.kernels.arrays import run_positions

# Filter width, stride between chunks, and chunk size, all in bytes.
WIDTH, STRIDE = 4, 64
CHUNK = 2 * STRIDE

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
# Half-chunks convolved per batch, sized so their activations fit in the CPU cache.
_HALF_CHUNKS_PER_BATCH = 1024
_BATCH_TEXTS = 64
_CHUNKS_PER_TEXT = 2
_CUT_SHARE = 0.2
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.02
# At the other layers' learning rate, the filters overfit to the words of a small sample.
_FILTER_LR_SCALE = 0.15


class Network(NamedTuple):
    """Model weights. ``filters`` is indexed by kernel offset, byte value and filter."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Chunks:
    """Concatenated texts, each padded to whole half-chunks plus one half-chunk of padding."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.counts = np.maximum(-(-self.lengths // STRIDE) - 1, 1)
        half_counts = self.counts + 2
        self.first_half = np.cumsum(half_counts) - half_counts
        padded = (
            text.ljust(STRIDE * n, _PADDING)
            for text, n in zip(texts, half_counts.tolist())
        )
        self.bytes = np.frombuffer(b"".join(padded), np.uint8)

    def draw(
        self, text_ids: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample chunks at random offsets in each given text and return their bytes and lengths.

        Some are truncated so the network learns to score short texts even if the data has none.
        """
        sizes = self.lengths[text_ids, None]
        shape = (len(text_ids), _CHUNKS_PER_TEXT)
        starts = rng.integers(np.maximum(sizes - STRIDE, 1), size=shape)
        truncate = rng.random(sizes.shape) < _CUT_SHARE
        max_len = CHUNK ** rng.random(sizes.shape)
        lengths = np.minimum(
            sizes - starts, np.where(truncate, np.ceil(max_len), np.inf)
        ).ravel()
        offsets = np.arange(CHUNK + WIDTH - 1)
        data = self.bytes[
            (STRIDE * self.first_half[text_ids, None] + starts).reshape(-1, 1) + offsets
        ]
        data[offsets >= lengths[:, None]] = ord(_PADDING)
        return data, lengths


class Scorer:
    """Runs inference on full texts, convolving each byte only once despite chunk overlap."""

    def __init__(self, network: Network) -> None:
        self.network = network
        # Precompute activations for every byte pair to halve the number of lookups.
        pairs = network.filters[0::2, :, None] + network.filters[1::2, None, :]
        self.pair_filters = pairs.reshape(WIDTH // 2, 256 * 256, -1)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's probability, independent of the other texts in the batch."""
        chunks = Chunks(texts)
        text_ids, chunk_ids = run_positions(chunks.counts)
        half_maxima = np.vstack(list(self._largest_responses(chunks.bytes)))
        first_half = chunks.first_half[text_ids] + chunk_ids
        pooled = np.maximum(
            half_maxima[first_half], half_maxima[first_half + 1], dtype=np.float64
        )
        logits = _dense_layers(
            self.network, pooled, chunks.lengths[text_ids] - STRIDE * chunk_ids
        )[-1]
        return _sigmoid(np.bincount(text_ids, logits) / chunks.counts)

    def _largest_responses(self, data: np.ndarray) -> Iterator[np.ndarray]:
        halves = sliding_window_view(data, STRIDE + WIDTH - 1)[::STRIDE]
        for start in range(0, len(halves), _HALF_CHUNKS_PER_BATCH):
            columns = halves[start : start + _HALF_CHUNKS_PER_BATCH].T.astype(
                np.intp, order="C"
            )
            pairs = 256 * columns[:-1] + columns[1:]
            pooled = None
            for offset in range(STRIDE):
                conv_out = self.pair_filters[0].take(pairs[offset], axis=0)
                for step in range(1, WIDTH // 2):
                    conv_out += self.pair_filters[step].take(
                        pairs[offset + 2 * step], axis=0
                    )
                pooled = (
                    conv_out if pooled is None else np.maximum(pooled, conv_out, pooled)
                )
            yield pooled


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    num_filters: int,
    hidden_size: int,
    steps: int,
    seed: int,
) -> Network:
    """Train a network with Adam on random chunks. Boolean ``labels`` must include both classes.

    Batches are class-balanced, and the output bias is shifted by the true log-odds after training.
    """
    rng = np.random.default_rng(seed)
    chunks = Chunks(texts)
    network = init_network(num_filters, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    class_indexes = [np.flatnonzero(labels), np.flatnonzero(~labels)]
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(idx, _BATCH_TEXTS // 2) for idx in class_indexes]
        )
        _, gradients = loss_and_gradients(
            network, *chunks.draw(batch, rng), labels[batch]
        )
        lr = _LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / steps))
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            denom = np.sqrt(v / (1 - 0.99**step)) + 1e-6
            lr_scale = _FILTER_LR_SCALE if weights is network.filters else 1.0
            weights -= (
                lr_scale * lr * (m / (1 - 0.9**step) / denom + _WEIGHT_DECAY * weights)
            )
    log_odds = np.log(len(class_indexes[0]) / len(class_indexes[1]))
    return network._replace(output_bias=network.output_bias + np.float32(log_odds))


def init_network(
    num_filters: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    """Initialize random weights so that max-pooled activations on varied text start near zero."""
    weights = Network(
        filters=rng.normal(0, WIDTH**-0.5, (WIDTH, 256, num_filters)),
        filter_bias=np.full(num_filters, -2.0),
        hidden=rng.normal(0, num_filters**-0.5, (num_filters + 1, hidden_size)),
        hidden_bias=np.zeros(hidden_size),
        output=rng.normal(0, 0.1 * hidden_size**-0.5, hidden_size),
        output_bias=np.zeros(1),
    )
    return Network(*(values.astype(np.float32) for values in weights))


def loss_and_gradients(
    network: Network, data: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Return the cross-entropy loss and gradients, given the same number of chunks per text."""
    columns = data.T.astype(np.intp, order="C")
    conv_out = network.filters[0].take(columns[:CHUNK], axis=0)
    for offset in range(1, WIDTH):
        conv_out += network.filters[offset].take(
            columns[offset : offset + CHUNK], axis=0
        )
    pooled = conv_out.max(axis=0)
    inputs, hidden, logits = _dense_layers(network, pooled, lengths)
    text_logits = logits.reshape(len(labels), -1).mean(axis=1)
    loss = np.logaddexp(0, np.where(labels, -text_logits, text_logits)).mean()

    grad_logits = np.repeat(
        _sigmoid(text_logits) - labels, len(data) // len(labels)
    ) / len(data)
    grad_hidden = np.outer(grad_logits, network.output) * (hidden > 0)
    grad_pooled = np.einsum("ch,fh->cf", grad_hidden, network.hidden[:-1])
    # Max pooling propagates gradients only to the bytes in each filter's argmax window.
    max_idx = (conv_out == pooled).argmax(axis=0)
    grad_filters = np.zeros_like(network.filters)
    for offset in range(WIDTH):
        byte_values = np.take_along_axis(data, max_idx + offset, axis=1)
        np.add.at(
            grad_filters[offset],
            (byte_values, np.arange(byte_values.shape[1])),
            grad_pooled,
        )
    return float(loss), Network(
        filters=grad_filters,
        filter_bias=grad_pooled.sum(axis=0),
        hidden=np.einsum("cf,ch->fh", inputs, grad_hidden),
        hidden_bias=grad_hidden.sum(axis=0),
        output=np.einsum("ch,c->h", hidden, grad_logits),
        output_bias=grad_logits.sum(keepdims=True),
    )


def _dense_layers(
    network: Network, pooled: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    log_length_ratio = np.log(np.clip(lengths, 1, CHUNK) / CHUNK)
    inputs = np.column_stack([pooled + network.filter_bias, log_length_ratio])
    hidden = np.maximum(
        np.einsum("cf,fh->ch", inputs, network.hidden) + network.hidden_bias, 0
    )
    return (
        inputs,
        hidden,
        np.einsum("ch,h->c", hidden, network.output) + network.output_bias,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
