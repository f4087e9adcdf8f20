"""Linear-chain conditional random fields over many chains at once, in numpy.

Chains lie one after another in the rows of one score matrix. Forward-backward
runs over blocks of steps of all chains side by side: first the product of
each block's transfer matrices, then a walk over the blocks of every chain,
then the steps inside the blocks. The result is exact for chains of any length.
"""

from __future__ import annotations

import numpy as np

STEPS = 48


def _norm(x: np.ndarray, axes: int | tuple[int, ...] = -1) -> np.ndarray:
    return x / x.sum(axis=axes, keepdims=True)


def marginals(scores: np.ndarray, before: np.ndarray, transitions: np.ndarray, pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each row's label probabilities, given all rows of its chain.

    ``scores`` are log potentials (rows by labels), ``before`` the rows before
    each chain (and all rows, last), ``transitions`` log potentials from a
    label to the next; before a chain every label is alike. With ``pairs`` the
    expected number of each transition comes too.
    """
    n, k = scores.shape
    moves = np.exp(transitions - transitions.max()).astype(np.float64)
    found = np.full((n, k), 1.0 / max(k, 1))
    expected = np.zeros((k, k)) if pairs else None
    if not n:
        return found, expected
    local = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60.0)).astype(np.float64)

    lengths = np.diff(before)
    per_chain = -(-lengths // STEPS)
    first_block = np.concatenate([[0], np.cumsum(per_chain)])
    n_blocks = int(first_block[-1])
    chain = np.repeat(np.arange(len(lengths)), per_chain)
    place = np.arange(n_blocks) - first_block[chain]
    start = before[chain] + place * STEPS
    size = np.minimum(before[chain + 1] - start, STEPS)

    left, right = np.full((n_blocks, k), 1.0 / k), np.ones((n_blocks, k))
    several = np.flatnonzero(per_chain > 1)
    if len(several):
        # Only blocks with a neighbour need their matrix; those that end a chain may be short.
        own = np.flatnonzero(per_chain[chain] > 1)
        own = own[np.argsort(-size[own], kind="stable")]
        product = np.broadcast_to(np.eye(k), (len(own), k, k)).copy()
        for step in range(STEPS):
            m = int(np.searchsorted(-size[own], -step, "left"))
            if not m:
                break
            product[:m] = (product[:m].reshape(-1, k) @ moves).reshape(m, k, k) * local[start[own[:m]] + step][:, None, :]
            if step % 8 == 7 or step == STEPS - 1:
                product[:m] /= product[:m].sum(axis=(1, 2), keepdims=True)
        matrix = np.empty((n_blocks, k, k))
        matrix[own] = _norm(product, (1, 2))
        order = several[np.argsort(-per_chain[several], kind="stable")]
        for at in range(1, int(per_chain[order[0]])):
            now = first_block[order[: int(np.searchsorted(-per_chain[order], -at, "left"))]] + at
            left[now] = _norm(np.einsum("ni,nij->nj", left[now - 1], matrix[now - 1]))
        for at in range(int(per_chain[order[0]]) - 1, 0, -1):
            now = first_block[order[: int(np.searchsorted(-per_chain[order], -at, "left"))]] + at
            right[now - 1] = _norm(np.einsum("nij,nj->ni", matrix[now], right[now]))

    order = np.argsort(-size, kind="stable")
    start, size, left, right = start[order], size[order], left[order], right[order]
    active = [int(np.searchsorted(-size, -step, "left")) for step in range(int(size[0]))]
    forward, into = left, []
    for step, m in enumerate(active):
        if pairs:
            into.append(forward[:m])
        forward = _norm((forward[:m] @ moves) * local[start[:m] + step])
        found[start[:m] + step] = forward
    back = right
    for step in range(len(active) - 1, -1, -1):
        m = active[step]
        rows = start[:m] + step
        ahead = local[rows] * back[:m]
        found[rows] = _norm(found[rows] * back[:m])
        if pairs:
            weight = 1.0 / np.einsum("ni,ij,nj->n", into[step], moves, ahead)
            expected += moves * ((into[step] * weight[:, None]).T @ ahead)
        back[:m] = _norm(ahead @ moves.T)
    return found, expected


class Adam:
    """Gradient ascent with a step size of its own for each weight."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean, self.square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.turn += 1
        for w, g, m, s in zip(self.weights, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w += self.rate * (m / (1 - 0.9**self.turn)) / (np.sqrt(s / (1 - 0.99**self.turn)) + 1e-8)
