"""A bidirectional LSTM over characters with a linear-chain field on top, in numpy.

All windows have one length.  Both directions run side by side: the second
half of every array belongs to the reversed windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shoplens.llm.crf import marginals, viterbi


@dataclass
class Tagger:
    """``inputs`` and ``memory`` feed the gates (in, forget, out, new) of both directions."""

    inputs: np.ndarray  # direction x symbol x 4 units
    memory: np.ndarray  # direction x unit x 4 units
    output: np.ndarray  # 2 units + 1 x tag
    moves: np.ndarray  # tag before x tag


def new_tagger(symbols: int, units: int, tags: int, seed: int = 7) -> Tagger:
    rng = np.random.default_rng(seed)
    inputs = rng.normal(0, 0.3, (2, symbols, 4 * units))
    inputs[:, :, units : 2 * units] += 1  # remember by default
    memory = rng.normal(0, 0.2, (2, units, 4 * units))
    arrays = inputs, memory, rng.normal(0, 0.2, (2 * units + 1, tags)), np.zeros((tags, tags))
    return Tagger(*(a.astype(np.float32) for a in arrays))


def run(model: Tagger, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states (window x step x 2 units + 1) and, if kept, what each step needs for its gradient."""
    count, steps = windows.shape
    units = model.memory.shape[1]
    both = np.stack([windows, windows[:, ::-1]])
    hidden = np.zeros((2, count, units), np.float32)
    cell = np.zeros_like(hidden)
    states = np.ones((count, steps, 2 * units + 1), np.float32)
    trace = []
    for t in range(steps):
        gates = np.matmul(hidden, model.memory)
        gates[0] += model.inputs[0][both[0, :, t]]
        gates[1] += model.inputs[1][both[1, :, t]]
        gates[..., : 3 * units] *= 0.5
        np.tanh(gates, out=gates)
        gates[..., : 3 * units] = 0.5 * gates[..., : 3 * units] + 0.5
        let_in, forget, let_out, new = np.split(gates, 4, axis=2)
        before, earlier = hidden, cell
        cell = forget * cell + let_in * new
        squashed = np.tanh(cell)
        hidden = let_out * squashed
        states[:, t, :units] = hidden[0]
        states[:, steps - 1 - t, units : 2 * units] = hidden[1]
        if keep:
            trace.append((before, earlier, let_in, forget, let_out, new, squashed))
    return states, trace


def tag(model: Tagger, windows: np.ndarray) -> np.ndarray:
    """The best tag of every character of every window."""
    states, _ = run(model, windows)
    return viterbi(states @ model.output, np.full(len(windows), windows.shape[1]), model.moves)


def gradients(model: Tagger, windows: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
    """Slopes of the log-likelihood of ``tags``, in the order of the model's fields."""
    count, steps = windows.shape
    units, n_tags = model.memory.shape[1], len(model.moves)
    states, trace = run(model, windows, keep=True)
    truth = np.eye(n_tags, dtype=np.float32)[tags]
    single, expected = marginals(states @ model.output, np.ones(windows.shape, bool), model.moves)
    missing = (truth - single).astype(np.float32)
    d_moves = np.einsum("sti,stj->ij", truth[:, :-1], truth[:, 1:]) - expected
    d_output = np.einsum("stu,stk->uk", states, missing)
    d_states = missing @ model.output.T
    one_hot = (windows[..., None] == np.arange(model.inputs.shape[1])).astype(np.float32)
    d_inputs, d_memory = np.zeros_like(model.inputs), np.zeros_like(model.memory)
    d_hidden, d_cell = np.zeros((2, count, units), np.float32), np.zeros((2, count, units), np.float32)
    for t in range(steps - 1, -1, -1):
        before, earlier, let_in, forget, let_out, new, squashed = trace[t]
        d_hidden[0] += d_states[:, t, :units]
        d_hidden[1] += d_states[:, steps - 1 - t, units : 2 * units]
        d_cell += d_hidden * let_out * (1 - squashed**2)
        d_gates = np.concatenate(
            [
                d_cell * new * let_in * (1 - let_in),
                d_cell * earlier * forget * (1 - forget),
                d_hidden * squashed * let_out * (1 - let_out),
                d_cell * let_in * (1 - new**2),
            ],
            axis=2,
        )
        d_inputs[0] += one_hot[:, t].T @ d_gates[0]
        d_inputs[1] += one_hot[:, steps - 1 - t].T @ d_gates[1]
        d_memory += np.matmul(before.transpose(0, 2, 1), d_gates)
        d_hidden = np.matmul(d_gates, model.memory.transpose(0, 2, 1))
        d_cell = d_cell * forget
    return [d_inputs, d_memory, d_output, d_moves]


def train(model: Tagger, windows: np.ndarray, tags: np.ndarray, epochs: int, batch: int = 64, step: float = 0.03) -> Tagger:
    """Improve ``model`` in place by adaptive steps over shuffled batches."""
    rng = np.random.default_rng(1)
    fields = [model.inputs, model.memory, model.output, model.moves]
    means, squares = [np.zeros_like(p) for p in fields], [np.zeros_like(p) for p in fields]
    done = 0
    for epoch in range(epochs):
        for chosen in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
            done += 1
            slopes = gradients(model, windows[chosen], tags[chosen])
            for p, slope, mean, square in zip(fields, slopes, means, squares):
                slope = np.clip(slope / len(chosen), -1, 1)
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                scale = step * (1 - epoch / epochs) / (1 - 0.9**done)
                p += scale * mean / (np.sqrt(square / (1 - 0.99**done)) + 1e-6)
    return model
