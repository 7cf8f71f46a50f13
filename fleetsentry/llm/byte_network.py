"""A small byte-level convolutional network for document classification.

A document is split into overlapping chunks. Each chunk's bytes are embedded, convolved, max-pooled
and passed through a hidden layer to produce a logit. Max pooling ignores repetition, so the hidden
layer also receives how often the maxima are reached. The document's logit is the mean over all
chunks, so one high-quality line cannot outweigh a low-quality page.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetsentry.llm.arrays import lengths_to_offsets, ranges

CHUNK_BYTES = 128
FILTER_BYTES = 6

_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_PADDING_ID = 256
_EMBEDDING_SIZE = 6
_NUM_FILTERS = 32
_HIDDEN_SIZE = 24
_INFERENCE_BATCH_CHUNKS = 64
_ACTIVATION_TOLERANCE = 1e-5

_BATCH_DOCUMENTS = 32
_BATCH_CHUNKS = 4
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1


class Weights(NamedTuple):
    """The learned parameters, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def compute_chunk_bounds(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk starts, chunk ends and chunk counts of the texts delimited by `offsets`.

    Every window of `FILTER_BYTES` lies inside a chunk. A text's last chunk ends where the text does,
    and an empty text has one empty chunk.
    """
    excess_bytes = (np.diff(offsets) - CHUNK_BYTES).clip(0)
    counts = -(-excess_bytes // _STRIDE) + 1
    shifts = np.minimum(
        ranges(np.zeros_like(counts), counts) * _STRIDE, np.repeat(excess_bytes, counts)
    )
    starts = np.repeat(offsets[:-1], counts) + shifts
    return (
        starts,
        np.minimum(starts + CHUNK_BYTES, np.repeat(offsets[1:], counts)),
        counts,
    )


def read_chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return one row of bytes per chunk, padded with an id outside the byte range."""
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < ends[:, None]
    chunks = np.full(positions.shape, _PADDING_ID, np.uint16)
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks


def predict_probabilities(
    weights: Weights, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Predict the probability of label 1 for each full text delimited by `offsets`."""
    starts, ends, counts = compute_chunk_bounds(offsets)
    logits = np.empty(len(starts))
    for batch_start in range(0, len(starts), _INFERENCE_BATCH_CHUNKS):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_CHUNKS)
        chunks = read_chunks(data, starts[batch], ends[batch])
        activations = _convolve(weights, _embed_windows(weights, chunks))
        logits[batch] = _head(weights, _max_pool(activations, chunks))[1]
    return _sigmoid(np.add.reduceat(logits, lengths_to_offsets(counts)[:-1]) / counts)


def train(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int
) -> Weights:
    """Train the network with Adam. Each document spans `counts` consecutive rows of `chunks`.

    Each step samples a minibatch of documents and a few chunks from each. The minority class is
    oversampled and down-weighted to compensate. With no documents, the model always predicts 0.5.
    """
    rng = np.random.default_rng(0)
    weights = initialize_weights(rng)
    if not len(labels):
        return weights
    sampling_probs = np.bincount(labels)[labels] ** -0.5
    sampling_probs /= sampling_probs.sum()
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    batches = rng.choice(len(labels), (steps, _BATCH_DOCUMENTS), p=sampling_probs)
    doc_offsets = lengths_to_offsets(counts)
    for step, batch in enumerate(batches, 1):
        chunk_indices = rng.integers(
            counts[batch, None], size=(len(batch), _BATCH_CHUNKS)
        )
        sample_weights = 1 / (sampling_probs[batch] * len(labels) * len(batch))
        grads = compute_gradient(
            weights,
            chunks[doc_offsets[batch, None] + chunk_indices],
            labels[batch],
            sample_weights,
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * (m / (np.sqrt(v) + 1e-8) + _WEIGHT_DECAY * param)
    return weights


def initialize_weights(rng: np.random.Generator) -> Weights:
    """Initialize the weights randomly, with the biases and the output layer set to zero."""

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

    params = (
        rng.normal(0, 0.3, (_PADDING_ID + 1, _EMBEDDING_SIZE)),
        init_layer(FILTER_BYTES * _EMBEDDING_SIZE, _NUM_FILTERS),
        init_layer(_NUM_FILTERS + 1, _HIDDEN_SIZE),
        np.zeros(_HIDDEN_SIZE),
        np.zeros(_HIDDEN_SIZE),
        np.zeros(1),
    )
    return Weights(*(param.astype(np.float32) for param in params))


def compute_gradient(
    weights: Weights,
    documents: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> Weights:
    """Compute the gradient of the sample-weighted cross-entropy over documents of equal size."""
    n_chunks = documents.shape[1]
    chunks = documents.reshape(-1, CHUNK_BYTES)
    windows = _embed_windows(weights, chunks)
    activations = _convolve(weights, windows)
    max_positions = activations.argmax(axis=0)
    pooled = _max_pool(activations, chunks)
    hidden, logits = _head(weights, pooled)
    errors = (
        _sigmoid(logits.reshape(-1, n_chunks).mean(axis=1)) - labels
    ) * sample_weights

    grad_logits = np.repeat(errors / n_chunks, n_chunks).astype(pooled.dtype)
    grad_hidden = np.outer(grad_logits, weights.output) * (1 - hidden**2)
    grad_pooled = grad_hidden @ weights.hidden[:_NUM_FILTERS].T
    # Max pooling propagates the gradient only to the window with each filter's highest activation.
    rows = np.arange(len(chunks))[:, None]
    byte_ids = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
        rows, max_positions
    ].ravel()
    grad_embedded = (grad_pooled[:, :, None] * weights.filters.T).reshape(
        -1, _EMBEDDING_SIZE
    )
    return Weights(
        np.column_stack(
            [
                np.bincount(byte_ids, column, _PADDING_ID + 1)
                for column in grad_embedded.T
            ]
        ),
        np.einsum("cfw,cf->wf", windows[max_positions, rows], grad_pooled),
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logits @ hidden,
        grad_logits.sum(keepdims=True),
    )


def _embed_windows(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return the byte embeddings of each convolution window, indexed by position and chunk."""
    embedded = weights.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, len(weights.filters), axis=1)[
        :, ::_EMBEDDING_SIZE
    ]
    return np.ascontiguousarray(windows.swapaxes(0, 1))


def _convolve(weights: Weights, windows: np.ndarray) -> np.ndarray:
    flat = windows.reshape(-1, len(weights.filters)) @ weights.filters
    return flat.reshape(*windows.shape[:2], _NUM_FILTERS)


def _max_pool(activations: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Max-pool each filter over a chunk and append the log of how often the maxima are reached."""
    maxima = activations.max(axis=0)
    peaks = np.bitwise_count(
        (activations >= maxima - _ACTIVATION_TOLERANCE).view(np.uint64)
    )
    in_text = chunks[:, FILTER_BYTES - 1 :].T != _PADDING_ID
    n_peaks = (peaks * in_text[:, :, None]).sum(axis=0).sum(axis=1).clip(_NUM_FILTERS)
    # This feature summarizes all filters, so scale it to weigh as much as their maxima combined.
    repetition_score = _NUM_FILTERS**0.5 * np.log2(n_peaks / _NUM_FILTERS)
    return np.column_stack((maxima, repetition_score.astype(maxima.dtype)))


def _head(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Unlike matmul, einsum rounds a row identically regardless of its position in the batch.
    hidden = np.tanh(
        np.einsum("cf,fh->ch", pooled, weights.hidden) + weights.hidden_bias
    )
    return hidden, np.einsum("ch,h->c", hidden, weights.output) + weights.output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
