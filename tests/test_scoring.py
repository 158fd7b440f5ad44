"""Batched, streamed scoring equals a plain per-visitor loop, whatever the batch size."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.operators import audience, scoring
from stagecast.plans.run import FunnelRun
from conftest import data_dir


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


def lstm_step(x, h, c, w_ih, w_hh, b):
    z = w_ih @ x + w_hh @ h + b
    i, f, g, o = np.split(z, 4)
    c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
    return sigmoid(o) * np.tanh(c), c


def score_visitor(row, m: scoring.Model):
    """Direct transcription of the model equations for one visitor."""
    hits, counts = row["hits_features"], row["sessions_hits_count"]
    sessions, stages, user = row["sessions_features"], row["shopping_stages"], np.asarray(row["user_features"])
    h2, c2 = np.zeros(30), np.zeros(30)
    y = None
    for t in range(len(sessions)):
        h1, c1 = np.zeros(30), np.zeros(30)
        for k in range(max(counts[t], 1)):
            h1, c1 = lstm_step(np.asarray(hits[t][k]), h1, c1, m.w1_ih, m.w1_hh, m.b1)
        prev_stage = np.asarray(stages[t - 1]) if t else np.zeros(6)
        prev_session = np.asarray(sessions[t - 1]) if t else np.zeros(14)
        x = np.concatenate([prev_stage, prev_session, h1])
        h2, c2 = lstm_step(x, h2, c2, m.w2_ih, m.w2_hh, m.b2)
        hidden = np.maximum(m.fc1_w @ np.concatenate([user, h2]) + m.fc1_b, 0.0)
        y = sigmoid(m.fc2_w @ hidden + m.fc2_b)
    return y


@pytest.fixture(scope="module")
def run(spark):
    return FunnelRun(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("batch_rows", [10000, 3])
def test_scores_equal_per_visitor_loop(spark, run, batch_rows):
    model = scoring.seeded_model(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        scored = scoring.score_sessions(run.session_rows, run.user_vectors, model, last_only=True).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    inputs = {r["client_id"]: r for r in run.model_input().collect()}
    assert len(scored) == len(inputs) > 0
    for r in scored:
        expected = score_visitor(inputs[r["client_id"]], model)
        got = np.array([r[s] for s in specs.OUTPUT_STAGES])
        assert np.allclose(got, expected, atol=1e-12), r["client_id"]


def test_every_session_scored_once_and_last_flag_unique(run):
    model = scoring.seeded_model(3)
    scored = scoring.score_sessions(run.session_rows, run.user_vectors, model)
    per_client = scored.groupBy("client_id").agg(F.count_if("is_last").alias("lasts"), F.count(F.lit(1)).alias("n"))
    assert per_client.where(F.col("lasts") != 1).count() == 0
    assert scored.count() == run.session_rows.join(run.user_vectors, "client_id", "left_semi").count()


def test_invalid_weight_versions_are_rejected(spark):
    rows = [("bad", pos, name, list(shape), [0.0] * int(np.prod(shape))) for pos, (name, shape) in
            enumerate(specs.MODEL_LAYOUT)]
    rows[8] = ("bad", 8, "fc1.weight", [30, 36], [0.0] * 1080)
    weights = spark.createDataFrame(rows, "model_version STRING, position INT, name STRING, shape ARRAY<INT>, values ARRAY<DOUBLE>")
    assert not scoring.validate_weights(weights).collect()[0]["valid"]
    with pytest.raises(ValueError):
        scoring.load_model(weights, "bad")
    with pytest.raises(ValueError):
        scoring.load_model(weights, "missing")


def test_a_nan_score_is_above_no_threshold(spark):
    scores = [float("nan"), 0.7, 0.5, None, 0.9, float("nan")]
    schema = "client_id string, prediction_date date, " + ", ".join(f"{s} double" for s in specs.OUTPUT_STAGES)
    preds = spark.createDataFrame([("GA1.1", dt.date(2025, 4, 30), *scores)], schema)
    counts = scoring.prediction_stats(preds).collect()[0]
    assert [counts[s] for s in specs.OUTPUT_STAGES] == [0, 1, 0, 0, 1, 0]
    best = audience.best_stages(preds).collect()[0]
    assert (best["best_stage"], best["best_score"]) == (specs.OUTPUT_STAGES[4], 0.9)


def test_long_sessions_are_embedded_in_small_parts():
    # Made-up sessions: one of 20,000 hits among short ones, one without hits and one whose hits are null.
    sizes = [3, 0, 20_000, None, *[50] * 1000]
    hits = pa.array([None if n is None else [[0.5]] * n for n in sizes], pa.list_(pa.list_(pa.float64())))
    batch = pa.record_batch({"session": pa.array(range(len(sizes))), "hits": hits})
    parts = list(scoring.in_parts(batch))
    assert [s for part in parts for s in part["session"].to_pylist()] == list(range(len(sizes)))
    assert all(len(p["hits"].flatten()) <= scoring.HITS_AT_ONCE + 50 for p in parts if 2 not in p["session"].to_pylist())
    assert [len(p) for p in scoring.in_parts(batch.slice(0, 0))] == [0]
