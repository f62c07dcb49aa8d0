"""NumPy implementation of a transformer encoder (Vaswani et al., 2017) for small batches of sequences.

Every operation returns its output and a backward function that propagates gradients, so inference and
training share one implementation. Weights are matrices keyed by name; vectors are single-row matrices.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

import numpy as np

# Arrays keyed by column name, with one scalar or one row of per-token values for each sequence.
Sequences = Mapping[str, np.ndarray]
Backward = Callable[[np.ndarray], np.ndarray]
LayerOutput = tuple[np.ndarray, Backward]

MASK_PENALTY = 10_000.0
NORM_EPSILON = 1e-12

# Limit batches to about this many tokens so their activations fit in the CPU cache.
_MAX_GROUP_TOKENS = 1024

# Vocabulary logits per decoding chunk, also sized to fit in the CPU cache.
_DECODED_CELLS = 200_000
_MIN_DECODED_TOKENS = 64

# NumPy has no erf. A cubic Taylor expansion of GELU around the nearest grid point is accurate to 1e-12.
_GRID_DENSITY = 256
_GRID_STEPS = 9 * _GRID_DENSITY


def _gelu_taylor_coefficients() -> np.ndarray:
    """Compute Taylor coefficients in grid-step units, lowest order first. GELU is linear outside the grid."""
    x = np.arange(-_GRID_STEPS, _GRID_STEPS + 1) / _GRID_DENSITY
    cdf = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in x])
    pdf = np.exp(-x * x / 2) / math.sqrt(2 * math.pi)
    cdf[0] = pdf[0] = pdf[-1] = 0
    terms = [x * cdf, cdf + x * pdf, pdf * (2 - x * x) / 2, pdf * x * (x * x - 4) / 6]
    return np.array([term / _GRID_DENSITY**power for power, term in enumerate(terms)])


_GELU = _gelu_taylor_coefficients()


def real_positions(sequences: Sequences) -> np.ndarray:
    """Return a boolean mask of the non-padding positions."""
    return sequences["input_mask"] == 1


def group_by_length(
    sequences: Sequences, mask: np.ndarray, step: int
) -> Iterator[tuple[np.ndarray, Sequences]]:
    """Trim padding after the last true position in ``mask``, and yield equal-length batches with their row indices.

    Padding is masked out of attention, so trimming does not affect results. Each length is rounded up to a multiple
    of ``step`` and is independent of the other sequences.
    """
    ends = mask.shape[1] - mask[:, ::-1].argmax(axis=1)
    lengths = np.minimum(-(-ends // step) * step, mask.shape[1])
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        batch_size = max(1, _MAX_GROUP_TOKENS // length)
        for start in range(0, len(indices), batch_size):
            rows = indices[start : start + batch_size]
            yield rows, {
                k: v[rows, :length] if v.ndim == 2 else v[rows]
                for k, v in sequences.items()
            }


def softmax(logits: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute softmax along the last axis."""
    weights = np.subtract(logits, logits.max(axis=-1, keepdims=True), out=out)
    np.exp(weights, out=weights)
    weights /= weights.sum(axis=-1, keepdims=True)
    return weights


def cross_entropy(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row cross-entropy loss and its gradient with respect to the logits."""
    rows = np.arange(len(labels))
    gradient = logits - logits.max(axis=1, keepdims=True)
    neg_label_logits = -gradient[rows, labels]
    sum_exp = np.exp(gradient, out=gradient).sum(axis=1)
    gradient /= sum_exp[:, None]
    losses = neg_label_logits - np.log(1 / sum_exp)
    gradient[rows, labels] -= 1
    return losses, gradient


def gelu(x: np.ndarray) -> LayerOutput:
    """Apply GELU: ``x`` times the standard normal CDF of ``x``."""
    coeffs, offset = _GELU.astype(x.dtype, copy=False), x * _GRID_DENSITY
    nearest = np.rint(offset).clip(-_GRID_STEPS, _GRID_STEPS)
    offset -= nearest
    index = nearest.astype(np.intp)
    index += _GRID_STEPS
    y = coeffs[3].take(index)
    for coeff in coeffs[2::-1]:
        y *= offset
        y += coeff.take(index)
    return (
        y,
        lambda dy: dy
        * (coeffs[1].take(index) + 2 * offset * coeffs[2].take(index))
        * _GRID_DENSITY,
    )


def relu(x: np.ndarray) -> LayerOutput:
    """Apply ReLU: ``max(x, 0)``."""
    return np.maximum(x, 0), lambda dy: dy * (x > 0)


def swish(x: np.ndarray) -> LayerOutput:
    """Apply Swish: ``x * sigmoid(x)``."""
    sigmoid = 0.5 + 0.5 * np.tanh(x / 2)
    return x * sigmoid, lambda dy: dy * sigmoid * (1 + x * (1 - sigmoid))


ACTIVATIONS = {"gelu": gelu, "relu": relu, "swish": swish}


def chain(
    x: np.ndarray | Sequences, *layers: Callable[..., LayerOutput]
) -> LayerOutput:
    """Apply layers sequentially and compose their backward functions."""
    backward_fns = []
    for layer in layers:
        x, backward = layer(x)
        backward_fns.append(backward)

    def backward(dy: np.ndarray) -> np.ndarray:
        for backward_fn in reversed(backward_fns):
            dy = backward_fn(dy)
        return dy

    return x, backward


class Network:
    """A transformer encoder with output heads. Backward passes accumulate into ``gradients``, keyed by weight name."""

    def __init__(
        self,
        weights: Mapping[str, np.ndarray],
        n_layers: int,
        n_heads: int,
        activation: str = "gelu",
        prefix: str = "",
    ):
        self.weights = weights
        self.gradients: dict[str, np.ndarray] = {}
        self._n_layers = n_layers
        self._n_heads = n_heads
        self._activation = activation
        self._prefix = prefix

    def part(self, prefix: str, trainable: bool) -> "Network":
        """Return a subnetwork that uses the weights under ``prefix``, sharing ``gradients`` if it is trainable."""
        subnetwork = Network(
            self.weights, self._n_layers, self._n_heads, self._activation, prefix
        )
        subnetwork.gradients = self.gradients if trainable else {}
        return subnetwork

    def tokens(self, sequences: Sequences, first_only: bool = False) -> LayerOutput:
        """Compute the final hidden states. With ``first_only``, the last layer computes only position 0.

        The backward function returns the gradient with respect to the summed embeddings.
        """
        return chain(
            sequences,
            self._embed,
            self._norm("embeddings.norm"),
            *self._layers(sequences, first_only),
        )

    def layer_outputs(self, sequences: Sequences) -> Iterator[np.ndarray]:
        """Yield the hidden states after each layer."""
        x, _ = chain(sequences, self._embed, self._norm("embeddings.norm"))
        for layer in self._layers(sequences, first_only=False):
            x, _ = layer(x)
            yield x

    def pooled(self, sequences: Sequences, head: str | None = None) -> LayerOutput:
        """Compute the pooled output for each sequence, or its logits if ``head`` is given."""
        cls_hidden, encoder_backward = self.tokens(sequences, first_only=True)
        y, pooler_backward = self.pool(cls_hidden, head)
        return y[:, 0], lambda dy: encoder_backward(pooler_backward(dy[:, None]))

    def pool(self, cls_hidden: np.ndarray, head: str | None = None) -> LayerOutput:
        """Apply the pooler and optional head to the hidden states at position 0. See :meth:`pooled`."""

        def tanh(x: np.ndarray) -> LayerOutput:
            y = np.tanh(x)
            return y, lambda dy: dy * (1 - y * y)

        return chain(
            cls_hidden,
            self.dense("pooler"),
            tanh,
            *([self.dense(head)] if head else []),
        )

    def vocabulary_logits(self, hidden_states: np.ndarray) -> LayerOutput:
        """Compute logits over the vocabulary using the tied word embedding weights."""
        return chain(
            hidden_states, self._transform, self._linear("embeddings.word", "mlm.bias")
        )

    def best_tokens(self, hidden_states: np.ndarray) -> np.ndarray:
        """Return the argmax of :meth:`vocabulary_logits` for each token, choosing the lowest id on ties.

        Logits are computed in chunks in float32, then recomputed at full precision wherever the margin between the
        top two is within the rounding error bound.
        """
        hidden, (decoder, max_abs) = (
            self._transform(hidden_states)[0],
            self._rough_vocabulary,
        )
        augmented = np.column_stack([hidden, np.ones(len(hidden))]).astype(np.float32)
        best_ids = np.empty(len(hidden), np.intp)
        margins = np.empty(len(hidden))
        size = max(_MIN_DECODED_TOKENS, _DECODED_CELLS // decoder.shape[1])
        for start in range(0, len(hidden), size):
            logits = augmented[start : start + size] @ decoder
            rows = np.arange(len(logits))
            top_ids = logits.argmax(axis=1)
            top_logits, logits[rows, top_ids] = logits[rows, top_ids], -np.inf
            best_ids[start : start + size], margins[start : start + size] = (
                top_ids,
                top_logits - logits.max(axis=1),
            )
        near_ties = ~(
            margins
            > 2
            * (len(decoder) + 2)
            * np.finfo(np.float32).eps
            * (np.abs(augmented) @ max_abs)
        )
        if near_ties.any():
            best_ids[near_ties] = self._linear("embeddings.word", "mlm.bias")(
                hidden[near_ties]
            )[0].argmax(axis=1)
        return best_ids

    def dense(self, name: str) -> Callable[[np.ndarray], LayerOutput]:
        """Build a dense layer from either a weight and bias or the factorisation ``mat1 @ mat2``."""
        if f"{self._prefix}{name}.mat1" in self.weights:
            return lambda x: chain(
                x, self._linear(f"{name}.mat2"), self._linear(f"{name}.mat1")
            )
        return self._linear(f"{name}.weight", f"{name}.bias")

    def _transform(self, hidden_states: np.ndarray) -> LayerOutput:
        return chain(
            hidden_states,
            self.dense("mlm.transform"),
            self._activate,
            self._norm("mlm.norm"),
        )

    @cached_property
    def _rough_vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """The float32 decoder matrix (bias in the last row) and each row's max magnitude. Requires frozen weights."""
        decoder = np.vstack(
            [self._weight("embeddings.word").T, self._weight("mlm.bias")]
        ).astype(np.float32, order="C")
        return decoder, np.abs(decoder).max(axis=1)

    def _activate(self, x: np.ndarray) -> LayerOutput:
        return ACTIVATIONS[self._activation](x)

    def _weight(self, name: str) -> np.ndarray:
        return self.weights[self._prefix + name]

    def _gradient(self, name: str) -> np.ndarray:
        if self._prefix + name not in self.gradients:
            self.gradients[self._prefix + name] = np.zeros_like(
                self._weight(name), order="C"
            )
        return self.gradients[self._prefix + name]

    def _embed(self, sequences: Sequences) -> LayerOutput:
        ids = sequences["input_ids"]
        lookups = {
            "word": ids,
            "position": np.arange(ids.shape[1])[None],
            "segment": sequences["segment_ids"],
        }
        if f"{self._prefix}embeddings.condition" in self.weights:
            lookups["condition"] = sequences["condition"][:, None]

        def backward(dx: np.ndarray) -> np.ndarray:
            for table, rows in lookups.items():
                flat_indices = np.broadcast_to(rows, ids.shape)[..., None] * dx.shape[
                    -1
                ] + np.arange(dx.shape[-1])
                np.add.at(
                    self._gradient(f"embeddings.{table}").reshape(-1),
                    flat_indices.ravel(),
                    dx.ravel(),
                )
            return dx

        return (
            sum(
                self._weight(f"embeddings.{table}")[rows]
                for table, rows in lookups.items()
            ),
            backward,
        )

    def _layers(
        self, sequences: Sequences, first_only: bool
    ) -> list[Callable[[np.ndarray], LayerOutput]]:
        attn_bias = (MASK_PENALTY * (sequences["input_mask"] - 1)).astype(np.float32)[
            :, None, None, :
        ]

        def build_layer(index: int) -> Callable[[np.ndarray], LayerOutput]:
            name = f"layer.{index}"
            n_queries = 1 if first_only and index == self._n_layers - 1 else None
            attn_block = self._attend(name, attn_bias, n_queries), self._norm(
                f"{name}.attn_norm"
            )
            return lambda x: chain(
                x, *attn_block, self._feed_forward(name), self._norm(f"{name}.out_norm")
            )

        return [build_layer(index) for index in range(self._n_layers)]

    def _linear(
        self, weight: str, bias: str | None = None
    ) -> Callable[[np.ndarray], LayerOutput]:
        def forward(x: np.ndarray) -> LayerOutput:
            def backward(dy: np.ndarray) -> np.ndarray:
                self._gradient(weight)[...] += _as_rows(dy).T @ _as_rows(x)
                if bias:
                    self._gradient(bias)[...] += _as_rows(dy).sum(axis=0)
                return dy @ self._weight(weight)

            y = x @ self._weight(weight).T
            return np.add(y, self._weight(bias), out=y) if bias else y, backward

        return forward

    def _norm(self, name: str) -> Callable[[np.ndarray], LayerOutput]:
        def forward(x: np.ndarray) -> LayerOutput:
            centred = x - _mean(x)
            std = np.sqrt(_mean(centred * centred) + NORM_EPSILON)
            x_hat = centred / std

            def backward(dy: np.ndarray) -> np.ndarray:
                self._gradient(f"{name}.weight")[...] += _as_rows(dy * x_hat).sum(
                    axis=0
                )
                self._gradient(f"{name}.bias")[...] += _as_rows(dy).sum(axis=0)
                dx_hat = dy * self._weight(f"{name}.weight")
                return (dx_hat - _mean(dx_hat) - x_hat * _mean(dx_hat * x_hat)) / std

            return (
                x_hat * self._weight(f"{name}.weight") + self._weight(f"{name}.bias"),
                backward,
            )

        return forward

    def _feed_forward(self, layer: str) -> Callable[[np.ndarray], LayerOutput]:
        def forward(x: np.ndarray) -> LayerOutput:
            y, backward = chain(
                x,
                self.dense(f"{layer}.intermediate"),
                self._activate,
                self.dense(f"{layer}.output"),
            )
            return x + y, lambda dy: dy + backward(dy)

        return forward

    def _attend(
        self, layer: str, attn_bias: np.ndarray, n_queries: int | None
    ) -> Callable[[np.ndarray], LayerOutput]:
        def split_heads(x: np.ndarray) -> np.ndarray:
            return x.reshape(*x.shape[:2], self._n_heads, -1).swapaxes(1, 2)

        def merge_heads(x: np.ndarray) -> np.ndarray:
            return x.swapaxes(1, 2).reshape(x.shape[0], x.shape[2], -1)

        def forward(x: np.ndarray) -> LayerOutput:
            query_input = x[:, :n_queries]
            query, q_backward = self.dense(f"{layer}.query")(query_input)
            key, k_backward = self.dense(f"{layer}.key")(x)
            value, v_backward = self.dense(f"{layer}.value")(x)
            scale = math.sqrt(self._n_heads / x.shape[-1])
            query, key, value = (
                split_heads(query * scale),
                split_heads(key),
                split_heads(value),
            )
            scores = query @ key.mT
            scores += attn_bias
            attention = softmax(scores, out=scores)
            y, out_backward = self.dense(f"{layer}.attn_out")(
                merge_heads(attention @ value)
            )

            def backward(dy: np.ndarray) -> np.ndarray:
                d_context = split_heads(out_backward(dy))
                d_attention = d_context @ value.mT
                d_scores = attention * (
                    d_attention - (d_attention * attention).sum(axis=-1, keepdims=True)
                )
                dx = k_backward(merge_heads(d_scores.mT @ query)) + v_backward(
                    merge_heads(attention.mT @ d_context)
                )
                dx[:, :n_queries] += dy + q_backward(
                    merge_heads(d_scores @ key) * scale
                )
                return dx

            return query_input + y, backward

        return forward


def _as_rows(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


def _mean(x: np.ndarray) -> np.ndarray:
    """Compute the mean along the last axis as a matrix product, because NumPy is slow at reducing short rows."""
    return x @ np.full((x.shape[-1], 1), 1 / x.shape[-1], x.dtype)
