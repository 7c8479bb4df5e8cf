"""A character-level bidirectional LSTM in NumPy, with forward and backward passes.

Both directions share one array and the batch is the last axis, so each time step is a few large vectorised operations.
Gates use hard sigmoid and states use softsign, which are much cheaper than sigmoid and tanh.
"""

import io
import string
from typing import NamedTuple

import numpy as np

from newsweir.llm.pii.crf import N_TAGS, OUTSIDE, loss_and_gradients
from newsweir.llm.storage import create_file, open_file

EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12

_GATE_SLOPE = 0.2
# Cap gates below 1 so that cell states in long windows cannot grow beyond the range seen in training.
_MAX_GATE_VALUE = 0.93
# ASCII characters use their code point as the symbol id; all other characters share one id.
_NON_ASCII = 128
_N_SYMBOLS = 129
# Each embedding is the sum of a character and a character-class embedding, so rare letters and digits generalise.
_CHAR_CLASSES = (
    string.ascii_lowercase + chr(_NON_ASCII),
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
)
_CHAR_CLASS_LOOKUP = np.array(
    [
        next((ord(chars[0]) for chars in _CHAR_CLASSES if chr(symbol) in chars), symbol)
        for symbol in range(_N_SYMBOLS)
    ]
)


def to_symbols(text: str) -> np.ndarray:
    """Encode ``text`` as one symbol id per code point."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), _NON_ASCII
    ).astype(np.uint8)


class Network(NamedTuple):
    """Model parameters. ``gates`` maps (hidden state, embedding, 1) to input, forget, output and candidate gates."""

    characters: np.ndarray
    families: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, rng: np.random.Generator, hidden_size: int = HIDDEN_SIZE
    ) -> "Network":
        """Initialise a random network, biased towards retaining cell state and predicting no spans."""
        n_inputs = hidden_size + EMBEDDING_SIZE + 1
        gates = rng.normal(0, n_inputs**-0.5, (2, 4 * hidden_size, n_inputs))
        gates[:, : 3 * hidden_size, -1] = (
            np.repeat([0.5, 0.75, 0.5], hidden_size) / _GATE_SLOPE
        )
        parameters = (
            np.zeros((EMBEDDING_SIZE, _N_SYMBOLS)),
            rng.normal(0, 1, (EMBEDDING_SIZE, _N_SYMBOLS)),
            gates,
            rng.normal(0, 0.1, (2, N_TAGS, hidden_size)),
            3.0 * (np.arange(N_TAGS) == OUTSIDE)[:, None],
            np.zeros((N_TAGS, N_TAGS)),
        )
        return cls(*(values.astype(np.float32) for values in parameters))

    @classmethod
    def load(cls, path: str) -> "Network":
        """Load a network written by :meth:`save`."""
        with open_file(path) as file:
            return cls(**np.load(io.BytesIO(file.read())))

    def save(self, path: str) -> None:
        """Save the parameters as an ``.npz`` file, so later corpora can be tagged consistently without retraining."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        with create_file(path) as file:
            file.write(buffer.getvalue())

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores (position, tag, sequence) for ``symbols`` (position, sequence).

        If ``cache`` is given, each time step's activations are appended to it for the backward pass.
        """
        (length, n_sequences), size = symbols.shape, self.output.shape[2]
        embeddings = self.characters + self.families[:, _CHAR_CLASS_LOOKUP]
        scores = np.tile(self.output_bias, (length, 1, n_sequences))
        inputs = np.zeros((2, self.gates.shape[2], n_sequences), self.gates.dtype)
        inputs[:, -1] = 1
        cell = np.zeros_like(inputs[:, :size])
        weights = self.gates.copy()
        weights[:, : 3 * size] *= _GATE_SLOPE
        for t in range(length):
            for direction, position in enumerate((t, -1 - t)):
                embeddings.take(
                    symbols[position],
                    axis=1,
                    out=inputs[direction, size:-1],
                    mode="clip",
                )
            gates = weights @ inputs
            gates[:, : 3 * size].clip(0, _MAX_GATE_VALUE, out=gates[:, : 3 * size])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            candidate /= 1 + np.abs(candidate)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            cell_activation = cell / (1 + np.abs(cell))
            hidden = output_gate * cell_activation
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell, cell_activation, hidden))
            inputs[:, :size] = hidden
            forward_scores, backward_scores = self.output @ hidden
            scores[t] += forward_scores
            scores[-1 - t] += backward_scores
        return scores

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Network"]:
        """Compute the CRF loss for ``tags`` and all parameter gradients, using backpropagation through time."""
        cache, size = [], self.output.shape[2]
        loss, d_scores, d_transitions = loss_and_gradients(
            self.emissions(symbols, cache), self.transitions, tags
        )
        inputs, gates, prev_cell, cell_activation, hidden = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)

        d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden_from_outputs = self.output.mT @ d_outputs
        d_hidden_d_cell = output_gate * (1 - np.abs(cell_activation)) ** 2
        slopes = ((gates > 0) & (gates < _MAX_GATE_VALUE)) * gates.dtype.type(
            _GATE_SLOPE
        )
        slopes[..., 3 * size :, :] = (1 - np.abs(candidate)) ** 2
        d_gates = slopes * np.concatenate(
            [candidate, prev_cell, cell_activation, input_gate], axis=2
        )
        d_inputs = np.empty_like(inputs)
        d_hidden = 0
        d_cell = 0
        for t in reversed(range(len(symbols))):
            d_hidden = d_hidden + d_hidden_from_outputs[t]
            d_cell = d_cell + d_hidden * d_hidden_d_cell[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_inputs[t] = self.gates.mT @ d_gates[t]
            d_hidden = d_inputs[t, :, :size]
            d_cell = d_cell * forget_gate[t]

        d_embeddings = (
            (d_inputs[:, 0, size:-1] + d_inputs[::-1, 1, size:-1])
            .swapaxes(0, 1)
            .reshape(EMBEDDING_SIZE, -1)
        )
        d_characters, d_char_classes = (
            np.stack(
                [np.bincount(indices.ravel(), row, _N_SYMBOLS) for row in d_embeddings]
            )
            for indices in (symbols, _CHAR_CLASS_LOOKUP[symbols])
        )
        return loss, Network(
            d_characters,
            d_char_classes,
            (d_gates @ inputs.mT).sum(axis=0),
            (d_outputs @ hidden.mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    size = gates.shape[-2] // 4
    return [gates[..., i * size : (i + 1) * size, :] for i in range(4)]
