"""A small GRU language model (Cho et al., 2014) with a class-factored softmax, in NumPy.

The network predicts a sequence of unit ids in the range [0, `NUM_UNITS`). A unit's probability is
factored as P(class) * P(unit | class) (Goodman, 2001), which replaces one large softmax with two
small ones. `END_UNIT` terminates a sequence. As an input, it resets the hidden state and is used
to predict the first unit of the next sequence.

Sequences are batched into parallel lanes. Arrays have shape (steps, features, lanes).
"""

import math
from dataclasses import dataclass

import numpy as np

from tunemart.llm.words import pack_into_lanes, lengths_to_offsets, parent_indices

NUM_CLASSES = 32
CLASS_SIZE = 32
NUM_UNITS = NUM_CLASSES * CLASS_SIZE
END_UNIT = 0

# Backpropagation is truncated to this many steps. The hidden state carries over between windows.
BPTT_STEPS = 32
_MAX_GRADIENT_NORM = 1.0


class Network:
    """GRU weight matrices, stored as views into one flat parameter or gradient vector.

    The last state feature is always 1, so each matrix applied to the state includes its own bias.
    """

    def __init__(self, parameters: np.ndarray, hidden: int) -> None:
        self.parameters, self.hidden = parameters, hidden
        shapes = self._shapes(hidden)
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_member,
        ) = (part.reshape(shape) for part, shape in zip(parts, shapes))

    @staticmethod
    def _shapes(hidden: int) -> list[tuple[int, ...]]:
        gate_dim, state_dim = 3 * hidden, hidden + 1
        output_shapes = [(NUM_CLASSES, state_dim), (NUM_CLASSES, CLASS_SIZE, state_dim)]
        return [
            (NUM_UNITS, hidden),
            (gate_dim, hidden),
            (gate_dim, state_dim),
            *output_shapes,
        ]

    @classmethod
    def untrained(cls, frequencies: np.ndarray, hidden: int, seed: int) -> "Network":
        """Initialise a network that predicts the unigram distribution given by ``frequencies``."""
        network = cls(
            np.zeros(sum(map(math.prod, cls._shapes(hidden))), np.float32), hidden
        )
        rng = np.random.default_rng(seed)
        for matrix in (network.embeddings, network.from_input, network.from_state):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(hidden), matrix.shape)
        # Spread the update gate biases so features range from short-term to long-term memory.
        network.from_state[hidden : 2 * hidden, -1] = np.linspace(-2, 4, hidden)
        priors = frequencies.reshape(NUM_CLASSES, CLASS_SIZE) / frequencies.sum()
        network.to_class[:, -1] = np.log(priors.sum(axis=1))
        network.to_member[:, :, -1] = np.log(priors / priors.sum(axis=1, keepdims=True))
        return network

    def log_likelihoods(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each sequence. Sequences end in `END_UNIT`."""
        positions, (steps, lanes) = pack_into_lanes(lengths)
        packed = np.full((steps + 1, lanes), END_UNIT, np.uint16)
        packed[1:].ravel()[positions] = units
        log_probs = np.empty((steps, lanes), self.parameters.dtype)
        state = self.empty_state(lanes)
        for start in range(0, steps, BPTT_STEPS):
            window = ForwardPass(self, packed[start : start + BPTT_STEPS + 1], state)
            log_probs[start : start + BPTT_STEPS], state = (
                window.log_likelihoods,
                window.states[-1],
            )
        return np.bincount(
            parent_indices(lengths), log_probs.ravel()[positions], len(lengths)
        )

    def train(self, units: np.ndarray, lanes: int, learning_rate: float) -> None:
        """Train for one epoch on concatenated sequences, using truncated BPTT and Adam.

        The input is split into ``lanes`` equal slices; the last is padded by wrapping around.
        """
        steps = -(-len(units) // lanes)
        stream = np.append(np.uint16(END_UNIT), np.resize(units, steps * lanes))
        packed = np.vstack([stream[:-1].reshape(lanes, steps).T, stream[steps::steps]])
        first_moment, second_moment = np.zeros(
            (2, len(self.parameters)), self.parameters.dtype
        )
        state = self.empty_state(lanes)
        for iteration, start in enumerate(range(0, steps, BPTT_STEPS), 1):
            window = ForwardPass(self, packed[start : start + BPTT_STEPS + 1], state)
            gradient = window.gradient()
            state = window.states[-1]
            gradient /= max(1, np.linalg.norm(gradient) / _MAX_GRADIENT_NORM)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            bias_correction = math.sqrt(1 - 0.99**iteration) / (1 - 0.9**iteration)
            step_size = learning_rate * (1 - start / steps) * bias_correction
            self.parameters -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )

    def empty_state(self, lanes: int) -> np.ndarray:
        """Return the initial hidden state: all zeros except for the bias feature."""
        state = np.zeros((self.hidden + 1, lanes), self.parameters.dtype)
        state[-1] = 1
        return state


@dataclass
class ForwardPass:
    """A forward pass over one window, where row ``i`` of ``units`` predicts row ``i + 1``."""

    network: Network
    units: np.ndarray
    first_state: np.ndarray

    def __post_init__(self) -> None:
        self._recur()
        self._predict()

    def _recur(self) -> None:
        network = self.network
        hidden = self.network.hidden
        self.inputs = network.embeddings.take(self.units[:-1], axis=0)
        self.carries = (self.units[:-1] != END_UNIT).astype(self.inputs.dtype)
        self.gates = network.from_input @ self.inputs.transpose(0, 2, 1)
        self.recalled = np.empty_like(self.gates)
        shape = (len(self.gates), *self.first_state.shape)
        self.earlier, self.states = np.ones((2, *shape), self.inputs.dtype)
        state = self.first_state
        for step, gates in enumerate(self.gates):
            prev_state = np.multiply(
                state[:-1], self.carries[step], out=self.earlier[step, :-1]
            )
            state_proj = np.matmul(
                network.from_state, self.earlier[step], out=self.recalled[step]
            )
            sigmoid_gates = gates[: 2 * hidden]
            candidate = gates[2 * hidden :]
            sigmoid_gates += state_proj[: 2 * hidden]
            _sigmoid_in_place(sigmoid_gates)
            candidate += sigmoid_gates[:hidden] * state_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = self.states[step]
            np.add(
                candidate,
                sigmoid_gates[hidden:] * (prev_state - candidate),
                out=state[:-1],
            )

    def _predict(self) -> None:
        """Compute the output layer, sorting targets by class so each class needs one matmul."""
        network = self.network
        classes, members = np.divmod(self.units[1:].ravel(), CLASS_SIZE)
        self.order = np.argsort(classes, kind="stable")
        offsets = lengths_to_offsets(np.bincount(classes, minlength=NUM_CLASSES))
        self.blocks = [
            slice(*offsets[class_id : class_id + 2]) for class_id in range(NUM_CLASSES)
        ]
        features = self.states.transpose(0, 2, 1).reshape(len(classes), -1)
        self.features = features.take(self.order, axis=0)
        self.class_errors = network.to_class @ self.features.T
        self.member_errors = np.empty((CLASS_SIZE, len(classes)), features.dtype)
        for matrix, block in zip(network.to_member, self.blocks):
            np.matmul(matrix, self.features[block].T, out=self.member_errors[:, block])
        log_probs = np.empty(len(classes), features.dtype)
        log_probs[self.order] = _softmax_gradient_in_place(
            self.class_errors, classes[self.order]
        )
        log_probs[self.order] += _softmax_gradient_in_place(
            self.member_errors, members[self.order]
        )
        self.log_likelihoods = log_probs.reshape(self.carries.shape)

    def gradient(self) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, with the initial state fixed."""
        network = self.network
        hidden = self.network.hidden
        grads = Network(np.zeros_like(network.parameters), hidden)
        grads.to_class[:] = self.class_errors @ self.features
        d_sorted_features = self.class_errors.T @ network.to_class
        for class_id, block in enumerate(self.blocks):
            grads.to_member[class_id] = (
                self.member_errors[:, block] @ self.features[block]
            )
            d_sorted_features[block] += (
                self.member_errors[:, block].T @ network.to_member[class_id]
            )
        d_features = np.empty_like(d_sorted_features)
        d_features[self.order] = d_sorted_features
        d_outputs = d_features.reshape(*self.carries.shape, -1).transpose(0, 2, 1)[
            :, :-1
        ]

        d_gates, d_state_proj = np.empty((2, *self.gates.shape), self.gates.dtype)
        d_next = 0
        for step in reversed(range(len(self.gates))):
            reset, update, candidate = self.gates[step].reshape(3, hidden, -1)
            d_reset, d_update, d_candidate = d_gates[step].reshape(3, hidden, -1)
            d_state = d_next + np.ascontiguousarray(d_outputs[step])
            d_skip = d_state * update
            np.multiply(d_state - d_skip, 1 - candidate * candidate, out=d_candidate)
            np.multiply(
                d_skip * (1 - update), self.earlier[step, :-1] - candidate, out=d_update
            )
            d_cand_proj = np.multiply(
                d_candidate, reset, out=d_state_proj[step, 2 * hidden :]
            )
            np.multiply(
                d_cand_proj * (1 - reset),
                self.recalled[step, 2 * hidden :],
                out=d_reset,
            )
            d_state_proj[step, : 2 * hidden] = d_gates[step, : 2 * hidden]
            d_next = (
                d_skip + (network.from_state.T @ d_state_proj[step])[:-1]
            ) * self.carries[step]

        grads.from_state[:] = (d_state_proj @ self.earlier.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.from_input[:] = (d_gates @ self.inputs).sum(axis=0)
        d_inputs = network.from_input.T @ d_gates
        input_ids = self.units[:-1].ravel().astype(np.intp)
        for dim in range(hidden):
            grads.embeddings[:, dim] = np.bincount(
                input_ids, d_inputs[:, dim].ravel(), NUM_UNITS
            )
        return grads.parameters / len(input_ids)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax_gradient_in_place(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Overwrite each column of logits with its loss gradient; return target log-probabilities."""
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.ravel()[target_indices]
    np.exp(logits, out=logits)
    exp_sums = logits.sum(axis=0)
    logits *= 1 / exp_sums
    logits.ravel()[target_indices] -= 1
    return target_logits - np.log(exp_sums)
