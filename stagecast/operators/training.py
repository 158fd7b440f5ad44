"""Fit the two-level recurrent model by gradient descent over partitions.

Each step is one Spark job: every task runs the model over its visitors, follows
the loss back through both recurrent layers and hands on one sum of gradients.
The driver gets one number for each weight, whatever the size of the data, and
moves the weights.  Long histories are cut into blocks, and the second
layer starts anew in each, so no task holds more than a block of a visitor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.operators.outcomes import STAGE_OF_SCORE

SHAPES = dict(specs.MODEL_LAYOUT)
# The two biases of a recurrent layer only count as a sum, so one of each stays 0.
FITTED = [name for name in SHAPES if not name.endswith("bias_hh")]
SLOTS = [specs.STAGE_INPUT_SLOTS.index(stage) for stage in STAGE_OF_SCORE.values()]  # of each score's stage in the one-hot
SUMS = 4  # the loss and number of examples, of the fitted visitors and of those held out
HITS_AT_ONCE = 8192
# Of a group of blocks: sessions of each block, hits of each session, and the vectors of all hits, sessions and blocks.
ARRAYS = {
    "sizes": (np.int64, -1),
    "lengths": (np.int64, -1),
    "hits": (np.float64, (-1, specs.HIT_WIDTH)),
    "stages": (np.float64, (-1, specs.STAGE_WIDTH)),
    "before": (np.float64, (-1, specs.STAGE_WIDTH + specs.SESSION_WIDTH)),
    "users": (np.float64, (-1, specs.USER_WIDTH)),
}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1.0)


# A sigmoid is a scaled tanh, so one tanh serves all four gates (input, forget, cell, output).
GATE_SCALE = np.repeat([0.5, 0.5, 1.0, 0.5], specs.HIDDEN)
GATE_SHIFT = np.repeat([0.5, 0.5, 0.0, 0.5], specs.HIDDEN)
GATES = [np.s_[:, k * specs.HIDDEN : (k + 1) * specs.HIDDEN] for k in range(4)]


@dataclass
class Steps:
    """What a recurrent layer did at each step, first steps first, and within a step the longest sequences first."""

    places: np.ndarray  # of each row among the sequences laid end to end
    spans: list[tuple[int, int]]  # the rows of each step
    x: np.ndarray
    gates: np.ndarray
    c: np.ndarray
    tanh_c: np.ndarray
    h: np.ndarray


def lstm(x: np.ndarray, lengths: np.ndarray, w_ih: np.ndarray, w_hh: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, Steps]:
    """The hidden state after every step of sequences that lie end to end in ``x``, each at least one step long.

    A sequence takes part only while it lasts, so one long sequence costs no more than its own steps.
    """
    starts, order = np.cumsum(lengths) - lengths, np.argsort(-lengths, kind="stable")
    running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]  # sequences longer than t, for each t
    ends = np.cumsum(running)
    spans = list(zip((ends - running).tolist(), ends.tolist()))
    places = np.concatenate([starts[order[:k]] + t for t, k in enumerate(running)])
    x = x[places]
    gates = x @ w_ih.T + bias
    c, tanh_c, h = (np.empty((len(x), specs.HIDDEN)) for _ in range(3))
    for t, (a, b) in enumerate(spans):
        own = gates[a:b]
        if t:
            before = slice(spans[t - 1][0], spans[t - 1][0] + b - a)
            own += h[before] @ w_hh.T
        own *= GATE_SCALE
        np.tanh(own, out=own)
        own *= GATE_SCALE
        own += GATE_SHIFT
        i, f, g, o = (own[gate] for gate in GATES)
        np.multiply(i, g, out=c[a:b])
        if t:
            c[a:b] += f * c[before]
        np.tanh(c[a:b], out=tanh_c[a:b])
        np.multiply(o, tanh_c[a:b], out=h[a:b])
    states = np.empty_like(h)
    states[places] = h
    return states, Steps(places, spans, x, gates, c, tanh_c, h)


def lstm_gradients(steps: Steps, d_states: np.ndarray, w_ih: np.ndarray, w_hh: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients of the input and of the three tensors, given those of the states."""
    d_h, d_gates = d_states[steps.places], np.empty_like(steps.gates)
    d_c = np.zeros_like(d_h)
    d_hh = np.zeros_like(w_hh)
    for t in range(len(steps.spans) - 1, -1, -1):
        a, b = steps.spans[t]
        i, f, g, o = (steps.gates[a:b][gate] for gate in GATES)
        d_i, d_f, d_g, d_o = (d_gates[a:b][gate] for gate in GATES)
        tanh_c, own_h, own_c = steps.tanh_c[a:b], d_h[a:b], d_c[a:b]
        own_c += own_h * o * (1 - tanh_c**2)
        d_i[:] = own_c * g * i * (1 - i)
        d_g[:] = own_c * i * (1 - g**2)
        d_o[:] = own_h * tanh_c * o * (1 - o)
        if t:
            before = slice(steps.spans[t - 1][0], steps.spans[t - 1][0] + b - a)
            d_f[:] = own_c * steps.c[before] * f * (1 - f)
            d_h[before] += d_gates[a:b] @ w_hh
            d_c[before] += own_c * f
            d_hh += d_gates[a:b].T @ steps.h[before]
        else:
            d_f[:] = 0
    d_x = np.empty_like(steps.x)
    d_x[steps.places] = d_gates @ w_ih
    return d_x, d_gates.T @ steps.x, d_hh, d_gates.sum(axis=0)


def laid_out(rows: list[dict]) -> dict[str, np.ndarray]:
    """Blocks of visitors laid end to end, as ``ARRAYS`` lists them; inputs that aren't numbers count as 0."""
    no_hits = np.zeros((1, specs.HIT_WIDTH))  # a session without hits takes one step over zeros
    hits = [h if len(h) else no_hits for r in rows for h in r["hits"]]
    stages, *before = (np.concatenate([r[name] for r in rows]) for name in ("stages", "before_stages", "before_sessions"))
    return {
        "sizes": np.array([len(r["stages"]) for r in rows]),
        "lengths": np.array([len(h) for h in hits]),
        "hits": np.nan_to_num(np.concatenate(hits)),
        "stages": stages,
        "before": np.nan_to_num(np.concatenate(before, axis=1)),
        "users": np.nan_to_num([r["user"] for r in rows]),
    }


def loss_and_gradients(rows: list[dict], w: dict[str, np.ndarray]) -> tuple[float, int, dict[str, np.ndarray]]:
    """Summed cross entropy, number of examples and summed gradients of some blocks of visitors."""
    return group_gradients(laid_out(rows), w)


def group_gradients(group: dict[str, np.ndarray], w: dict[str, np.ndarray]) -> tuple[float, int, dict[str, np.ndarray]]:
    """The same for blocks that are laid out already.

    An example is a session that another follows; its scores are held against the stage of that next session.
    """
    sizes, stages, last_hits = group["sizes"], group["stages"], np.cumsum(group["lengths"]) - 1
    states1, steps1 = lstm(group["hits"], group["lengths"], w["lstm1.weight_ih"], w["lstm1.weight_hh"], w["lstm1.bias_ih"])
    x2 = np.concatenate([group["before"], states1[last_hits]], axis=1)
    states2, steps2 = lstm(x2, sizes, w["lstm2.weight_ih"], w["lstm2.weight_hh"], w["lstm2.bias_ih"])
    joined = np.concatenate([np.repeat(group["users"], sizes, axis=0), states2], axis=1)
    inner = joined @ w["fc1.weight"].T + w["fc1.bias"]
    scores = _sigmoid(np.maximum(inner, 0) @ w["fc2.weight"].T + w["fc2.bias"])

    counted = np.ones(len(stages), dtype=bool)
    counted[np.cumsum(sizes) - 1] = False  # no session follows a block's last
    target = np.roll(stages[:, SLOTS], -1, axis=0)
    safe = np.clip(scores, 1e-12, 1 - 1e-12)
    loss = -(target * np.log(safe) + (1 - target) * np.log(1 - safe))[counted].sum()

    d_out = np.where(counted[:, None], scores - target, 0)
    d_inner = (d_out @ w["fc2.weight"]) * (inner > 0)
    grads = {
        "fc2.weight": d_out.T @ np.maximum(inner, 0),
        "fc2.bias": d_out.sum(axis=0),
        "fc1.weight": d_inner.T @ joined,
        "fc1.bias": d_inner.sum(axis=0),
    }
    d_states2 = (d_inner @ w["fc1.weight"])[:, specs.USER_WIDTH :]
    d_x2, *second = lstm_gradients(steps2, d_states2, w["lstm2.weight_ih"], w["lstm2.weight_hh"])
    d_states1 = np.zeros_like(states1)
    d_states1[last_hits] = d_x2[:, -specs.HIDDEN :]
    _, *first = lstm_gradients(steps1, d_states1, w["lstm1.weight_ih"], w["lstm1.weight_hh"])
    for layer, tensors in (("lstm1", first), ("lstm2", second)):
        grads |= dict(zip((f"{layer}.weight_ih", f"{layer}.weight_hh", f"{layer}.bias_ih"), tensors))
    return float(loss), int(counted.sum()), grads


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """All vectors of a (nested) list column, one a row; nulls in them are NaN."""
    while not pa.types.is_floating(column.type):
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False).reshape(-1, width)


def _ends(lists: pa.Array) -> np.ndarray:
    """Where each list starts and ends among the values of all lists."""
    return np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]).astype(int)


def _groups(batch: pa.RecordBatch) -> Iterator[list[dict]]:
    """Blocks of visitors as arrays over the batch's own memory, in groups with about ``HITS_AT_ONCE`` hits."""
    sessions, hit_ends = _ends(batch["stages"]), _ends(batch["hits"].flatten())
    hits = _vectors(batch["hits"], specs.HIT_WIDTH)
    hits = [hits[a:b] for a, b in zip(hit_ends[:-1], hit_ends[1:])]
    users, held_out = _vectors(batch["user"], specs.USER_WIDTH), batch["held_out"].to_pylist()
    widths = {"stages": specs.STAGE_WIDTH, "before_stages": specs.STAGE_WIDTH, "before_sessions": specs.SESSION_WIDTH}
    vectors = {name: _vectors(batch[name], width) for name, width in widths.items()}
    group, number = [], 0
    for row, (a, b) in enumerate(zip(sessions[:-1], sessions[1:])):
        if group and hit_ends[b] // HITS_AT_ONCE != number:
            yield group
            group = []
        number = hit_ends[b] // HITS_AT_ONCE
        group.append({name: v[a:b] for name, v in vectors.items()} | {"hits": hits[a:b], "user": users[row], "held_out": held_out[row]})
    if group:
        yield group


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _groups(batch):
            for held_out in (False, True):
                if own := [r for r in rows if r["held_out"] == held_out]:
                    arrays = {name: pa.array([a.astype(ARRAYS[name][0]).tobytes()], pa.binary()) for name, a in laid_out(own).items()}
                    yield pa.record_batch({"held_out": pa.array([held_out]), **arrays})


def packed(blocks: DataFrame) -> DataFrame:
    """Blocks of visitors (see ``plans.training``) in groups whose arrays every step can use as they are."""
    return blocks.mapInArrow(_pack, "held_out BOOLEAN, " + ", ".join(f"{name} BINARY" for name in ARRAYS))


def _sum_gradients(weights: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each weight, and the loss sums, over all groups of a task."""
    w = weights.value
    sums = np.zeros(SUMS + sum(w[name].size for name in FITTED))
    for batch in batches:
        for row, held_out in enumerate(batch["held_out"].to_pylist()):
            group = {name: np.frombuffer(batch[name][row].as_buffer(), kind).reshape(shape) for name, (kind, shape) in ARRAYS.items()}
            loss, n, grads = group_gradients(group, w)
            sums[2 * held_out : 2 * held_out + 2] += loss, n
            if not held_out:
                sums[SUMS:] += np.concatenate([grads[name].ravel() for name in FITTED])
    yield pa.record_batch({"place": pa.array(range(len(sums)), pa.int32()), "value": pa.array(sums)})


def fit(examples: DataFrame, steps: int = 25, rate: float = 0.02, seed: int = 7) -> tuple[dict[str, np.ndarray], list[tuple[float, float]]]:
    """The fitted tensors by name, and the mean loss of fitted and held-out visitors before each step.

    ``examples`` are ``packed`` blocks of visitors, read once a step.  The steps are those of Adam.
    """
    spark, draw = examples.sparkSession, np.random.default_rng(seed)
    w = {name: draw.normal(0, 0.5 / np.sqrt(shape[-1]), shape) if len(shape) > 1 else np.zeros(shape) for name, shape in SHAPES.items()}
    mean = square = 0.0
    losses = []
    for step in range(1, steps + 1):
        shared = spark.sparkContext.broadcast(w)  # a fixed layout of about 16,000 numbers
        summed = examples.mapInArrow(partial(_sum_gradients, shared), "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
        sums = np.zeros(SUMS + sum(w[name].size for name in FITTED))
        for row in summed.collect():  # one row a weight
            sums[row.place] = row.value
        shared.unpersist()
        losses.append((float(sums[0] / max(sums[1], 1)), float(sums[2] / max(sums[3], 1))))
        gradient = sums[SUMS:] / max(sums[1], 1)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        parts = np.split(move, np.cumsum([w[name].size for name in FITTED])[:-1])
        w = w | {name: w[name] - part.reshape(w[name].shape) for name, part in zip(FITTED, parts)}
    return w, losses
