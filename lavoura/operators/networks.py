"""A small feed-forward regression network in NumPy.

The network is ``d -> 128 -> 128 -> 1`` with ReLU and dropout after each
hidden layer, trained full-batch with Adam on a weighted squared error.
It runs inside one Spark task per model (``applyInPandas``), on a table
already reduced by Spark to one row per distinct feature vector: the
row carries the number of original rows, their mean target and their
target variance, so the weighted loss and its gradient equal those of
the original rows (exactly without dropout, in expectation with it).
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np

HIDDEN = (128, 128)


@dataclass
class TrainConfig:
    max_epochs: int = 5000
    patience: int | None = 600
    learning_rate: float = 0.0005
    dropout: float = 0.2
    hidden: tuple[int, ...] = HIDDEN
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8


@dataclass
class Network:
    """Weights as ``[(W, b), ...]``; ``W`` has shape (fan_in, fan_out)."""
    layers: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def predict(self, x: np.ndarray) -> np.ndarray:
        h = x
        for w, b in self.layers[:-1]:
            h = np.maximum(h @ w + b, 0.0)
        w, b = self.layers[-1]
        return (h @ w + b)[:, 0]


def seed_for(key: str) -> int:
    """A stable seed from a model key."""
    return zlib.crc32(key.encode("utf-8"))


def init_network(d: int, rng: np.random.Generator, hidden=HIDDEN) -> Network:
    """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) weights and biases."""
    sizes = [d, *hidden, 1]
    layers = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        layers.append((rng.uniform(-bound, bound, (fan_in, fan_out)),
                       rng.uniform(-bound, bound, fan_out)))
    return Network(layers)


class _Workspace:
    """Buffers reused every epoch, so training allocates no large arrays."""

    def __init__(self, net: Network, n: int):
        widths = [w.shape[1] for w, _ in net.layers]
        self.pre = [np.empty((n, k)) for k in widths[:-1]]
        self.act = [np.empty((n, k)) for k in widths[:-1]]
        self.back = [np.empty((n, k)) for k in widths[:-1]]
        self.rand = [np.empty((n, k)) for k in widths[:-1]]
        self.keep = [np.empty((n, k), dtype=bool) for k in widths[:-1]]
        self.out = np.empty((n, 1))
        self.g = np.empty((n, 1))
        self.grads = [(np.empty_like(w), np.empty_like(b)) for w, b in net.layers]


def _loss_and_grads(net: Network, x: np.ndarray, ybar: np.ndarray, yvar: np.ndarray,
                    w: np.ndarray, dropout: float, rng: np.random.Generator,
                    ws: _Workspace | None = None):
    """Weighted squared error Σ w·((ybar - p)² + yvar) / Σ w, and its gradients.

    Works in the buffers of ``ws``; the returned gradients live there too and
    are overwritten by the next call.
    """
    if ws is None:
        ws = _Workspace(net, x.shape[0])
    total = w.sum()
    scale = 1.0 / (1.0 - dropout) if dropout > 0 else 1.0
    h = x
    hidden = len(net.layers) - 1
    for i in range(hidden):
        wt, b = net.layers[i]
        z, a = ws.pre[i], ws.act[i]
        np.matmul(h, wt, out=z)
        np.add(z, b, out=z)
        np.maximum(z, 0.0, out=a)
        if dropout > 0:
            rng.random(out=ws.rand[i])
            np.greater_equal(ws.rand[i], dropout, out=ws.keep[i])
            np.multiply(a, ws.keep[i], out=a)
            np.multiply(a, scale, out=a)
        h = a
    w_out, b_out = net.layers[-1]
    np.matmul(h, w_out, out=ws.out)
    p = ws.out[:, 0] + b_out[0]
    err = p - ybar
    loss = float((w * (err * err + yvar)).sum() / total)
    g = ws.g
    g[:, 0] = 2.0 * w * err / total
    gw, gb = ws.grads[-1]
    np.matmul(h.T, g, out=gw)
    gb[...] = g.sum(axis=0)
    upstream, weights = g, w_out
    for i in range(hidden - 1, -1, -1):
        back = ws.back[i]
        np.matmul(upstream, weights.T, out=back)
        if dropout > 0:
            np.multiply(back, ws.keep[i], out=back)
            np.multiply(back, scale, out=back)
        np.greater(ws.pre[i], 0.0, out=ws.keep[i])
        np.multiply(back, ws.keep[i], out=back)
        gw, gb = ws.grads[i]
        np.matmul((x if i == 0 else ws.act[i - 1]).T, back, out=gw)
        gb[...] = back.sum(axis=0)
        upstream, weights = back, net.layers[i][0]
    return loss, ws.grads


def train(x: np.ndarray, ybar: np.ndarray, yvar: np.ndarray, w: np.ndarray, seed: int,
          config: TrainConfig = TrainConfig()) -> tuple[Network, int, float]:
    """Fit a network; returns it with the epochs run and the last training loss.

    Stops after ``patience`` epochs without a lower training loss (never,
    when ``patience`` is None) and keeps the last weights. Adam updates the
    weights in place.
    """
    rng = np.random.default_rng(seed)
    net = init_network(x.shape[1], rng, config.hidden)
    ws = _Workspace(net, x.shape[0])
    params = [arr for layer in net.layers for arr in layer]
    m = [np.zeros_like(a) for a in params]
    v = [np.zeros_like(a) for a in params]
    tmp = [np.empty_like(a) for a in params]
    best, since, loss, epoch = np.inf, 0, np.nan, 0
    b1, b2, eps = config.beta1, config.beta2, config.eps
    for epoch in range(1, config.max_epochs + 1):
        loss, grads = _loss_and_grads(net, x, ybar, yvar, w, config.dropout, rng, ws)
        flat = [g for pair in grads for g in pair]
        c1, c2 = 1 - b1 ** epoch, 1 - b2 ** epoch
        step = config.learning_rate / c1
        for p, g, mi, vi, t in zip(params, flat, m, v, tmp):
            np.multiply(mi, b1, out=mi)
            np.multiply(g, 1 - b1, out=t)
            np.add(mi, t, out=mi)
            np.multiply(vi, b2, out=vi)
            np.multiply(g, g, out=t)
            np.multiply(t, 1 - b2, out=t)
            np.add(vi, t, out=vi)
            np.divide(vi, c2, out=t)
            np.sqrt(t, out=t)
            np.add(t, eps, out=t)
            np.divide(mi, t, out=t)
            np.multiply(t, step, out=t)
            np.subtract(p, t, out=p)
        if loss < best:
            best, since = loss, 0
        else:
            since += 1
        if config.patience is not None and since >= config.patience:
            break
    return net, epoch, loss


def weighted_scaler(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation per column, weighting rows by ``w``.

    A constant column gets scale 1.
    """
    total = w.sum()
    mean = (w[:, None] * x).sum(axis=0) / total
    var = (w[:, None] * (x - mean) ** 2).sum(axis=0) / total
    scale = np.sqrt(np.maximum(var, 0.0))
    constant = x.min(axis=0) == x.max(axis=0)
    scale = np.where(constant, 1.0, scale)
    return mean, scale


def target_scaler(n: np.ndarray, ybar: np.ndarray, yvar: np.ndarray,
                  constant: bool) -> tuple[float, float]:
    """Mean and population deviation of the original targets from group moments."""
    total = n.sum()
    mean = float((n * ybar).sum() / total)
    var = float((n * (yvar + (ybar - mean) ** 2)).sum() / total)
    scale = 1.0 if constant else float(np.sqrt(max(var, 0.0)))
    return mean, scale


def flatten(net: Network) -> list[dict]:
    """Weights as plain lists, for storage in a model table."""
    return [{"rows": int(wt.shape[0]), "cols": int(wt.shape[1]),
             "w": wt.ravel().tolist(), "b": b.tolist()} for wt, b in net.layers]


def unflatten(layers) -> Network:
    out = []
    for layer in layers:
        wt = np.asarray(layer["w"], dtype=float).reshape(layer["rows"], layer["cols"])
        out.append((wt, np.asarray(layer["b"], dtype=float)))
    return Network(out)
