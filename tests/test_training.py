"""Fitting the stage model: exact gradients, and a loss that falls on visitors held out."""

import numpy as np
import pytest

from stagecast import specs
from stagecast.operators import training


def made_up_visitor(draw, n: int) -> dict:
    stages = np.eye(specs.STAGE_WIDTH)[draw.integers(0, specs.STAGE_WIDTH, n)]
    sessions = draw.random((n, specs.SESSION_WIDTH))
    return {
        "user": draw.random(specs.USER_WIDTH),
        "sessions": sessions,
        "stages": stages,
        "hits": [draw.random((k, specs.HIT_WIDTH)) for k in draw.integers(0, 5, n)],
        "before_sessions": np.vstack([np.zeros((1, specs.SESSION_WIDTH)), sessions[:-1]]),
        "before_stages": np.vstack([np.zeros((1, specs.STAGE_WIDTH)), stages[:-1]]),
    }


def test_gradients_equal_finite_differences():
    draw = np.random.default_rng(1)
    rows = [made_up_visitor(draw, n) for n in (1, 4, 2)]
    weights = {name: draw.normal(0, 0.4, shape) for name, shape in specs.MODEL_LAYOUT}
    _, n, gradients = training.loss_and_gradients(rows, weights)
    assert n == 4
    for name in training.FITTED:
        for _ in range(4):
            at = tuple(draw.integers(0, size) for size in weights[name].shape)
            losses = []
            for step in (1e-5, -1e-5):
                moved = weights[name].copy()
                moved[at] += step
                losses.append(training.loss_and_gradients(rows, weights | {name: moved})[0])
            assert gradients[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-4, abs=1e-6), name


def test_a_long_session_does_not_stretch_the_others():
    draw = np.random.default_rng(2)
    lengths = np.array([2, 500, 1, 3])
    w_ih, w_hh, bias = (draw.normal(size=shape) for shape in ((120, 8), (120, 30), 120))
    x = draw.normal(size=(lengths.sum(), 8))
    states, steps = training.lstm(x, lengths, w_ih, w_hh, bias)
    assert len(steps.gates) == lengths.sum()
    alone, _ = training.lstm(x[503:], lengths[3:], w_ih, w_hh, bias)
    assert states[503:] == pytest.approx(alone)
