"""Task-local NumPy implementation of a stacked LSTM with a linear head on the last time step.

Follows Hochreiter and Schmidhuber (1997) with the forget gate of Gers et al. (2000). Activations
passed between layers have shape (step, sample, unit).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle, islice

import numpy as np

_INPUT, _FORGET, _CANDIDATE, _OUTPUT = range(4)
# Gate order within a step. The three sigmoid gates are contiguous so one operation covers them all.
_GATE_ORDER = (_INPUT, _FORGET, _OUTPUT, _CANDIDATE)
# Samples per forward pass at prediction time, few enough for the gates to stay in the CPU cache.
PREDICTION_BATCH_SIZE = 96
# On AVX-512, OpenBLAS only copies matmul operands above a million multiplications. A tile of this
# many rows, weights and units stays just below that threshold.
_TILE_ROWS = 384
_TILE_WEIGHTS = 36
_TILE_UNITS = 64
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


@dataclass(frozen=True)
class Network:
    """LSTM weights, with layers ordered from input to output.

    A layer's rows are its input, forget, candidate and output gates. Its columns are the input
    weights, then the recurrent weights, then the bias. The head's last column is also a bias.
    """

    layers: list[np.ndarray]
    head: np.ndarray

    @classmethod
    def initial(
        cls,
        input_size: int,
        hidden_size: int,
        num_layers: int,
        output_size: int,
        seed: int,
    ) -> "Network":
        """Initialise a network with small uniform weights and a forget gate bias of 1."""
        rng = np.random.default_rng(seed)
        limit = hidden_size**-0.5
        input_sizes = [input_size] + [hidden_size] * (num_layers - 1)
        shapes = [(4 * hidden_size, size + hidden_size + 1) for size in input_sizes] + [
            (output_size, hidden_size + 1)
        ]
        *layers, head = (
            rng.uniform(-limit, limit, shape).astype(np.float32) for shape in shapes
        )
        for layer in layers:
            layer.reshape(4, hidden_size, -1)[_FORGET, :, -1] = 1
        return cls(layers, head)

    @property
    def input_size(self) -> int:
        """Return the number of inputs to the first layer."""
        num_rows, num_cols = self.layers[0].shape
        return num_cols - num_rows // 4 - 1

    @property
    def hidden_size(self) -> int:
        """Return the number of hidden units in the last layer."""
        return self.head.shape[1] - 1

    def flat(self) -> np.ndarray:
        """Copy all weights into one vector."""
        return np.concatenate([matrix.ravel() for matrix in (*self.layers, self.head)])

    def viewing(self, flat: np.ndarray) -> "Network":
        """Return a network of the same shape whose weights are views into `flat`."""
        parts = np.split(flat, np.cumsum([layer.size for layer in self.layers]))
        layers = [part.reshape(layer.shape) for part, layer in zip(parts, self.layers)]
        return Network(layers, parts[-1].reshape(self.head.shape))

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Map windows (sample, step, input) to predictions (sample, output), from zero state."""
        predictions = np.empty((len(windows), len(self.head)), self.head.dtype)
        for start in range(0, len(windows), PREDICTION_BATCH_SIZE):
            batch_slice = slice(start, start + PREDICTION_BATCH_SIZE)
            activations = windows[batch_slice].swapaxes(0, 1)
            for layer in self._runners:
                activations = layer.forward(activations, for_training=False)
            predictions[batch_slice] = self._apply_head(activations[-1])
        return predictions

    def loss_and_gradient(
        self,
        windows: np.ndarray,
        targets: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray]:
        """Return a batch's mean squared error and flat gradient, with dropout between layers."""
        first_layer, *upper_layers = self._runners
        activations = first_layer.forward(windows.swapaxes(0, 1))
        for layer in upper_layers:
            activations = layer.forward(layer.thinned(activations, dropout, rng))
        error = self._apply_head(activations[-1]) - targets

        d_predictions = error * (2 / error.size)
        end = sum(layer.size for layer in self.layers)
        gradient = np.empty(end + self.head.size, self.head.dtype)
        d_head = gradient[end:].reshape(self.head.shape)
        d_head[:, :-1], d_head[:, -1] = d_predictions.T @ activations[
            -1
        ], d_predictions.sum(axis=0)
        d_outputs = (d_predictions @ self.head[:, :-1])[None]
        for layer in reversed(self._runners):
            layer.backward(d_outputs, gradient[end - layer.weights.size : end])
            end -= layer.weights.size
            if layer is not first_layer:
                d_outputs = layer.input_gradient()
        return float(np.mean(error**2)), gradient

    @cached_property
    def _runners(self) -> list["_LayerRunner"]:
        return [_LayerRunner(layer) for layer in self.layers]

    def _apply_head(self, final_output: np.ndarray) -> np.ndarray:
        return final_output @ self.head[:, :-1].T + self.head[:, -1]


def _aligned_zeros(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array for faster SIMD loads."""
    buffer = np.zeros(math.prod(shape) * dtype.itemsize + 64, np.uint8)
    return np.ndarray(shape, dtype, buffer, offset=-buffer.ctypes.data % 64)


class _LayerRunner:
    """Runs one layer over all time steps of a batch, reusing its buffers across batches.

    `fed` holds each step's inputs, previous hidden state and a constant 1 for the bias. Variables
    named `d_x` and attributes named `of_x` hold the loss gradient with respect to x.

    Each step stores six contiguous activation blocks: the input, forget and output gates, then the
    values they multiply (the candidate, the previous cell state and tanh of the new cell state).
    Their products are not stored, because recomputing them is cheaper than a CPU cache miss.
    To stay in cache, `backward` overwrites the blocks, so it can only run once per `forward`.
    """

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights.reshape(4, len(weights) // 4, -1)
        self.hidden = self.weights.shape[1]
        self.width = self.weights.shape[2] - self.hidden - 1
        self.sizes, self.memory = None, {}

    def _buffer(self, name: str, *shape: int) -> np.ndarray:
        """Return a view of the named buffer, reallocating only when it is too small."""
        size = math.prod(shape)
        if name not in self.memory or self.memory[name].size < size:
            self.memory[name] = _aligned_zeros(self.weights.dtype, size)
        return self.memory[name][:size].reshape(shape)

    def _allocate(self, steps: int, kept: int, batch_size: int) -> None:
        if self.sizes == (steps, kept, batch_size):
            return
        self.sizes, hidden_size, get_buffer = (
            (steps, kept, batch_size),
            self.hidden,
            self._buffer,
        )
        self.fed = get_buffer(
            "fed", steps + 1, batch_size, self.width + hidden_size + 1
        )
        self.fed[0] = 0
        self.fed[:, :, -1] = 1
        self.outputs = self.fed[1:, :, self.width : -1]
        activations = get_buffer("stored", kept, 6, batch_size, hidden_size)
        # Safe to alias: writing four blocks per step from the end never overwrites the six blocks
        # of a step that has yet to be read.
        self.of_gates = activations.reshape(3, -1)[1:].reshape(
            kept, batch_size, 4, hidden_size
        )
        self.halved = get_buffer("halved", 4, self.fed.shape[2], hidden_size)
        self.recurrent = get_buffer("recurrent", 4 * hidden_size, hidden_size)
        self.slopes = get_buffer("slopes", 4, batch_size, hidden_size)
        self.carried, self.of_output = get_buffer("carried", 2, batch_size, hidden_size)
        self.mask, self.masked = get_buffer("mask", 2, kept, batch_size, self.width)
        step_buffers = list(islice(cycle(activations), steps))
        self.first_cell, *cells = [buf[4] for buf in step_buffers] + [
            get_buffer("cell", batch_size, hidden_size)
        ]
        # Precompute the views, as slicing overhead is significant for operations this small.
        self.forward_views = [
            (
                step_input,
                buf[:4],
                buf[:3],
                buf[:2],
                buf[3:5],
                cell,
                buf[2],
                buf[5],
                output,
            )
            for step_input, buf, cell, output in zip(
                self.fed, step_buffers, cells, self.outputs
            )
        ]
        self.backward_views = [
            (
                buf[:3],
                buf[3:],
                buf[1],
                buf[3],
                buf[5],
                d_gates,
                d_gates.reshape(batch_size, -1),
            )
            for buf, d_gates in zip(step_buffers, self.of_gates)
        ]

    def thinned(
        self, inputs: np.ndarray, dropout: float, rng: np.random.Generator
    ) -> np.ndarray:
        """Apply inverted dropout: zero a random fraction of the inputs and scale up the rest."""
        self._allocate(len(inputs), *inputs.shape[:2])
        # A uniform float32 is the top 24 of 32 random bits, which are cheaper to compare unscaled.
        random_bits = rng.bit_generator.random_raw(math.ceil(inputs.size / 2)).view(
            np.uint32
        )
        keep_threshold = math.ceil(np.float32(dropout) * 2**24) << 8
        self.mask[:] = (
            random_bits[: inputs.size].reshape(inputs.shape) >= keep_threshold
        )
        self.mask *= 1 / (1 - dropout)
        self.masked[:] = inputs
        self.masked *= self.mask
        return self.masked

    def forward(self, inputs: np.ndarray, for_training: bool = True) -> np.ndarray:
        """Return the outputs, valid until the next call. Training stores every step's gates."""
        steps, batch_size, _ = inputs.shape
        self._allocate(steps, steps if for_training else 1, batch_size)
        self.fed[:-1, :, : self.width] = inputs
        scaled_weights = self.halved
        half = np.array(0.5, self.weights.dtype)
        # sigmoid(z) = tanh(z / 2) / 2 + 1 / 2, so one tanh call computes all four gates.
        for position, gate in enumerate(_GATE_ORDER):
            scaled_weights[position] = self.weights[gate].T
        scaled_weights[:3] *= half
        self.first_cell[:] = 0
        input_term, forget_term = terms = self.slopes[:2]
        for views in self.forward_views:
            (
                step_input,
                gates,
                sigmoids,
                cell_gates,
                values,
                cell,
                output_gate,
                cell_tanh,
                output,
            ) = views
            np.tanh(np.matmul(step_input, scaled_weights, gates), gates)
            sigmoids *= half
            sigmoids += half
            np.multiply(cell_gates, values, terms)
            np.tanh(np.add(input_term, forget_term, cell), cell_tanh)
            output[...] = np.multiply(output_gate, cell_tanh, input_term)
        return self.outputs

    def backward(self, d_outputs: np.ndarray, d_weights: np.ndarray) -> None:
        """Backpropagate gradients of the last `len(d_outputs)` outputs into flat `d_weights`."""
        recurrent_weights = self.recurrent
        d_prev_cell = self.carried
        d_output = self.of_output
        recurrent_weights[:] = self.weights[:, :, self.width : -1].reshape(
            -1, self.hidden
        )
        d_input_gate, d_forget_gate, output_gate_deriv = terms = self.slopes[:3]
        d_candidate, d_output_gate = self.slopes[2:]
        d_gates_by_sample = self.slopes.swapaxes(0, 1)
        one = np.ones((), terms.dtype)
        d_prev_cell[:] = d_output[:] = 0
        for reverse_step, views in enumerate(reversed(self.backward_views), start=1):
            (
                sigmoids,
                values,
                forget_gate,
                candidate_deriv,
                cell_deriv,
                d_gates,
                d_gates_flat,
            ) = views
            if reverse_step <= len(d_outputs):
                d_output += d_outputs[-reverse_step]
            # For a sigmoid s and a tanh v, the derivative of s * v is s - s * v * v with respect to
            # the pre-activation of v, and s * v * (1 - s) with respect to that of s.
            np.multiply(sigmoids, values, terms)
            np.subtract(sigmoids, np.multiply(terms, values, values), values)
            d_cell = np.add(
                d_prev_cell, np.multiply(cell_deriv, d_output, cell_deriv), cell_deriv
            )
            np.multiply(d_cell, forget_gate, d_prev_cell)
            terms *= np.subtract(one, sigmoids, sigmoids)
            d_input_gate *= d_cell
            d_forget_gate *= d_cell
            # `d_candidate` shares memory with `output_gate_deriv`, which must be read first.
            np.multiply(output_gate_deriv, d_output, d_output_gate)
            np.multiply(candidate_deriv, d_cell, d_candidate)
            d_gates[...] = d_gates_by_sample
            if reverse_step < len(self.backward_views):
                np.dot(d_gates_flat, recurrent_weights, d_output)
        self._weight_gradient(d_weights.reshape(self.weights.shape))

    def _weight_gradient(self, d_weights: np.ndarray) -> None:
        """Sum the weight gradient over all steps and samples, tiling when the shapes allow it."""
        num_cols = self.fed.shape[2]
        inputs = self.fed[:-1].reshape(-1, num_cols)
        if len(inputs) % _TILE_ROWS or self.hidden > _TILE_UNITS:
            np.matmul(
                self.of_gates.reshape(len(inputs), -1).T,
                inputs,
                d_weights.reshape(-1, num_cols),
            )
            return
        total, partial_sum = self._buffer("tiles", 2, 4, num_cols, self.hidden)
        d_gate_tiles = self.of_gates.reshape(-1, _TILE_ROWS, 4, self.hidden).swapaxes(
            1, 2
        )
        for tile_idx, rows in enumerate(inputs.reshape(-1, _TILE_ROWS, num_cols)):
            for start in range(0, num_cols, _TILE_WEIGHTS):
                cols = slice(start, start + _TILE_WEIGHTS)
                np.matmul(
                    rows[:, cols].T,
                    d_gate_tiles[tile_idx],
                    (partial_sum if tile_idx else total)[:, cols],
                )
            if tile_idx:
                total += partial_sum
        d_weights[:] = total.swapaxes(1, 2)

    def input_gradient(self) -> np.ndarray:
        """Return the gradient with respect to the pre-dropout inputs. Call after `backward`."""
        weights = self.weights[:, :, : self.width].reshape(-1, self.width)
        d_gates = self.of_gates.reshape(-1, len(weights))
        np.matmul(d_gates, weights, out=self.masked.reshape(-1, self.width))
        self.masked *= self.mask
        return self.masked


@dataclass
class Adam:
    """Model weights and their Adam optimiser state (Kingma and Ba, 2015).

    The rows of `state` are the flat weights and the gradient's first and second moment estimates.
    """

    state: np.ndarray
    steps: int = 0

    @classmethod
    def starting_from(cls, network: Network) -> "Adam":
        """Initialise the optimiser with a network's weights and zero moment estimates."""
        weights = network.flat()
        return cls(np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)]))

    @property
    def weights(self) -> np.ndarray:
        """Return a view of the flat weights, which `step` updates in place."""
        return self.state[0]

    def step(self, gradient: np.ndarray, rate: float) -> None:
        """Apply one Adam update in place, with learning rate `rate`."""
        weights, first_moment, second_moment = self.state
        self.steps += 1
        update, denom = self._spare
        first_moment += np.multiply(
            np.subtract(gradient, first_moment, out=update), 1 - _MEAN_DECAY, out=update
        )
        np.subtract(
            np.multiply(gradient, gradient, out=update), second_moment, out=update
        )
        second_moment += np.multiply(update, 1 - _SQUARE_DECAY, out=update)
        np.sqrt(
            np.divide(second_moment, 1 - _SQUARE_DECAY**self.steps, out=denom),
            out=denom,
        )
        denom += _EPSILON
        np.multiply(first_moment, rate / (1 - _MEAN_DECAY**self.steps), out=update)
        weights -= np.divide(update, denom, out=update)

    @cached_property
    def _spare(self) -> np.ndarray:
        return np.empty_like(self.state[:2])
