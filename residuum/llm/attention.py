"""A small causal self-attention network in NumPy, with its gradients and optimiser.

It has one layer and one head. Each position computes a query from its embedding, attends to itself
and earlier positions with a learned relative position bias, and predicts the next token from its
embedding and the attention output. The key and value matrices of such a layer only ever appear
multiplied by the query and output matrices, so they are folded into those.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from residuum.llm.arrays import lengths_to_offsets, lengths_to_row_indices, runs

# Logits use base 2 because exp2 is cheaper than exp.
_BITS_PER_NAT = math.log2(math.e)

# Blocks of this many windows keep matrix products small enough for BLAS to skip repacking.
_WINDOWS_PER_BLOCK = 16


@dataclass(frozen=True)
class AttentionConfig:
    """Network dimensions and context window settings.

    Only the last ``stride`` of the ``window`` positions make predictions; the rest are context.
    """

    inputs: int = 4096
    outputs: int = 64
    width: int = 16
    window: int = 32
    stride: int = 24

    def __post_init__(self) -> None:
        if self.width % 2 or not 0 < self.stride <= self.window:
            raise ValueError("The width must be even, and the stride within the window")

    @property
    def overlap(self) -> int:
        """The number of positions shared by consecutive windows."""
        return self.window - self.stride

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """The shapes of the embeddings, query matrix, distance bias, and output matrix and bias."""
        return [
            (self.inputs, self.width),
            (self.width, self.width),
            (self.window,),
            (self.outputs, 2 * self.width),
            (self.outputs, 1),
        ]

    def initial_weights(self, output_priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialise a flat weight vector that favours nearby positions and frequent outputs."""
        rng = np.random.default_rng(seed)
        embeddings, query, _, output, _ = (
            rng.normal(size=shape) for shape in self.shapes
        )
        distance_bias = -0.7 * np.abs(np.arange(self.window) - 1).clip(max=8)
        params = [
            0.3 * embeddings,
            0.1 * query,
            distance_bias,
            0.1 * output,
            np.log(output_priors),
        ]
        return np.concatenate([param.ravel() for param in params]).astype(np.float32)


class ContextWindows(NamedTuple):
    """The input ids, target ids, loss mask and source row index of each window."""

    read: np.ndarray
    predicted: np.ndarray
    counted: np.ndarray
    row: np.ndarray


def build_context_windows(
    ids: np.ndarray, offsets: np.ndarray, boundary_id: int, shape: AttentionConfig
) -> ContextWindows:
    """Split texts into overlapping windows in which each token is a target exactly once.

    Each text is left-padded with ``boundary_id`` and has one ``boundary_id`` as its final target.
    """
    lengths = np.diff(offsets)
    window_counts = lengths // shape.stride + 1
    starts = lengths_to_offsets(window_counts * shape.stride + shape.overlap + 1)
    padded = np.full(starts[-1], boundary_id, np.int32)
    padded[runs(starts[:-1] + shape.overlap + 1, lengths)] = ids

    rows = lengths_to_row_indices(window_counts)
    window_offsets = runs(0, window_counts) * shape.stride
    spans = sliding_window_view(padded, shape.window + 1)[starts[rows] + window_offsets]
    loss_mask = np.arange(shape.stride) <= (lengths[rows] - window_offsets)[:, None]
    return ContextWindows(spans[:, :-1], spans[:, shape.overlap + 1 :], loss_mask, rows)


class AttentionNetwork:
    """Attention network whose parameters are views into a flat weight vector."""

    def __init__(self, shape: AttentionConfig, weights: np.ndarray) -> None:
        self.shape = shape
        params = np.split(
            weights, np.cumsum([math.prod(dims) for dims in shape.shapes])[:-1]
        )
        (
            self.embeddings,
            self.query,
            self.distance_bias,
            self.output,
            self.output_bias,
        ) = (param.reshape(dims) for param, dims in zip(params, shape.shapes))
        # Attention matrices have shape (keys, queries).
        self._distances = (
            shape.overlap + np.arange(shape.stride) - np.arange(shape.window)[:, None]
        )
        self._pairs = np.arange(self.embeddings.size // 2).reshape(shape.inputs, -1)

    def _by_window(self, blocks: np.ndarray) -> np.ndarray:
        """View a (blocks, features, positions) array as (blocks, windows, features, stride)."""
        return blocks.reshape(*blocks.shape[:2], -1, self.shape.stride).swapaxes(1, 2)

    def _forward(self, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the activations.

        Per-position values are stored in blocks of long rows, where NumPy's loops are fastest. The
        rows of ``hidden`` are the token embedding, the attention output, and a 1 for the bias.
        The attention and output softmaxes are returned unnormalised, with their denominators.
        """
        width = self.shape.width
        overlap = self.shape.overlap
        tokens = tokens.reshape(
            -1, math.gcd(len(tokens), _WINDOWS_PER_BLOCK), self.shape.window
        )
        keys = self.embeddings.take(tokens, axis=0)
        embeds = self.embeddings.take(
            tokens[..., overlap:].reshape(len(tokens), -1), axis=0
        )
        hidden = np.empty((len(embeds), 2 * width + 1, embeds.shape[1]), keys.dtype)
        hidden[:, :width], hidden[:, -1] = embeds.mT, 1

        scores = keys @ self._by_window(
            _BITS_PER_NAT * self.query.T @ hidden[:, :width]
        )
        mask = np.exp(self.distance_bias)[self._distances] * (self._distances >= 0)
        attention, attention_totals = _softmax_terms(scores, mask)
        attention_totals = attention_totals.reshape(len(embeds), 1, -1)
        np.matmul(keys.mT, attention, out=self._by_window(hidden[:, width:-1]))
        hidden[:, width:-1] *= 1 / attention_totals

        logits = _BITS_PER_NAT * np.hstack([self.output, self.output_bias]) @ hidden
        return (
            keys,
            embeds,
            attention,
            attention_totals,
            hidden,
            *_softmax_terms(logits),
        )

    def log_probabilities(self, tokens: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target in a batch of windows."""
        *_, exp_logits, totals = self._forward(tokens)
        probs = (
            exp_logits.take(_flat_target_indices(targets, exp_logits)) / totals.ravel()
        )
        return np.log(np.maximum(probs, np.finfo(probs.dtype).tiny)).reshape(
            targets.shape
        )

    def gradient(
        self, tokens: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over ``loss_mask``.

        The result has the same layout as the weight vector.
        """
        keys, embeds, attention, attention_totals, hidden, d_logits, totals = (
            self._forward(tokens)
        )
        width = self.shape.width
        loss_mask = loss_mask.reshape(totals.shape).astype(keys.dtype)
        d_logits *= loss_mask / totals
        d_logits.ravel()[_flat_target_indices(targets, d_logits)] -= loss_mask.ravel()
        d_output = (d_logits @ hidden.mT).sum(0)

        d_hidden = self.output.T @ d_logits
        d_context = d_hidden[:, width:] * (1 / attention_totals)
        d_scores = keys @ self._by_window(d_context)
        d_scores -= self._by_window(
            (d_context * hidden[:, width:-1]).sum(1, keepdims=True)
        )
        d_scores *= attention
        d_queries = d_hidden[:, width:]
        np.matmul(keys.mT, d_scores, out=self._by_window(d_queries))

        identity = np.eye(width, dtype=keys.dtype)
        window_shape = (*keys.shape[:2], -1, width)
        d_keys = attention @ (d_context.mT @ identity).reshape(window_shape)
        d_keys += d_scores @ (embeds @ self.query).reshape(window_shape)
        d_embeds = d_hidden.mT @ np.vstack([identity, self.query.T])
        d_keys[..., self.shape.overlap :, :] += d_embeds.reshape(window_shape)
        grads = [
            self._sum_by_symbol(tokens, d_keys),
            (d_queries @ embeds).sum(0).T,
            np.bincount(self._distances.clip(0).ravel(), d_scores.sum((0, 1)).ravel()),
            d_output[:, :-1],
            d_output[:, -1],
        ]
        return np.concatenate([grad.ravel() for grad in grads], dtype=keys.dtype)

    def _sum_by_symbol(self, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum ``rows`` by token id. Viewing float pairs as complex halves the scatter-adds."""
        sums = np.zeros(self._pairs.size, np.result_type(rows, np.complex64))
        np.add.at(
            sums,
            self._pairs.take(tokens, axis=0).ravel(),
            rows.view(sums.dtype).ravel(),
        )
        return sums.view(rows.dtype)


def _flat_target_indices(targets: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return each target's flat index into ``scores``, of shape (blocks, outputs, positions)."""
    num_blocks, num_outputs, length = scores.shape
    rows = (
        targets.reshape(num_blocks, length)
        + num_outputs * np.arange(num_blocks)[:, None]
    )
    return (rows * length + np.arange(length)).ravel()


def _softmax_terms(
    logits: np.ndarray, mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the numerators and denominators of a column-wise softmax over base-2 logits.

    The column maximum is computed and subtracted only if there is a risk of overflow or underflow.
    """
    ones = np.ones((1, logits.shape[-2]), logits.dtype)
    with np.errstate(over="ignore", invalid="ignore"):
        exp_logits = np.exp2(logits)
        totals = ones @ (
            exp_logits
            if mask is None
            else np.multiply(exp_logits, mask, out=exp_logits)
        )
    if not 1e-18 < totals.min() <= totals.max() < 1e18:
        with np.errstate(divide="ignore"):
            masked_logits = logits if mask is None else logits + np.log2(mask)
        exp_logits = np.exp2(masked_logits - masked_logits.max(-2, keepdims=True))
        totals = ones @ exp_logits
    return exp_logits, totals


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._sum = np.zeros_like(weights)
        self._squares = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimisation step, with inverse square root learning rate decay."""
        self._steps += 1
        # The epsilon keeps the moments of unused embeddings from decaying into slow subnormals.
        buffer = gradient + 1e-12
        self._sum *= 0.9
        self._sum += buffer
        self._squares *= 0.99
        self._squares += np.square(buffer, out=buffer)

        # The moments are stored as decayed sums, since their factors 0.1 and sqrt(0.01) cancel.
        bias_correction = math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        np.sqrt(self._squares, out=buffer)
        buffer += 0.1
        np.divide(self._sum, buffer, out=buffer)
        buffer *= self._rate * bias_correction / math.sqrt(1 + self._steps / 200)
        self._weights -= buffer
