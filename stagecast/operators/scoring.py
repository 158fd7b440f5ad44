"""Score visitors with the two-level recurrent model.

For sessions ``t = 1..S`` of one visitor::

    e[t] = last hidden state of LSTM1 (8 -> 30) over the session's hits
    x[t] = concat(stage[t-1], session[t-1], e[t])        (zeros for t = 1)
    h[t] = LSTM2 (50 -> 30) over x[1..t]
    y[t] = sigmoid(fc2(relu(fc1(concat(user, h[t])))))   six scores
    prediction = y[S]

The work is split so that no visitor is ever collected into one row:

1. ``session_embeddings``: LSTM1 per session, vectorised across the sessions
   of an Arrow batch (``mapInArrow``).  A session is bounded by one day.
2. ``session_stream_scores``: user vectors are joined to the session rows,
   which are then hash-partitioned by visitor and sorted by session id.
   LSTM2 and the dense layers run over that sorted stream; the state of a
   visitor that crosses an Arrow batch boundary is carried to the next batch,
   so memory stays bounded however many sessions a visitor has.

Weights come from a small table of positional tensors.  They are validated
with a Spark aggregate, and only a valid version's twelve rows (about 16k
doubles) are collected and broadcast to the tasks.
"""

from __future__ import annotations

import dataclasses
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from stagecast import specs

# Task-side code of this module is shipped by value, so executors need
# NumPy and PyArrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HIT_WIDTH = specs.HIT_WIDTH
SESSION_WIDTH = specs.SESSION_WIDTH
STAGE_WIDTH = specs.STAGE_WIDTH
USER_WIDTH = specs.USER_WIDTH
HITS_AT_ONCE = 16384

# ----------------------------------------------------------------------------- weights


def expected_layout(spark: SparkSession, append_previous_stage: bool = True) -> DataFrame:
    """The twelve expected tensors as a DataFrame (position, expected_name, expected_shape)."""
    rows = []
    for pos, (name, shape) in enumerate(layout(append_previous_stage)):
        rows.append((pos, name, list(shape)))
    return spark.createDataFrame(rows, "position INT, expected_name STRING, expected_shape ARRAY<INT>")


def layout(append_previous_stage: bool = True):
    """Expected (name, shape) per position; without the stage block LSTM2 takes 44 inputs."""
    if append_previous_stage:
        return specs.MODEL_LAYOUT
    out = list(specs.MODEL_LAYOUT)
    out[4] = ("lstm2.weight_ih", (4 * specs.HIDDEN, specs.SESSION_WIDTH + specs.HIDDEN))
    return tuple(out)


def validate_weights(weights: DataFrame, append_previous_stage: bool = True) -> DataFrame:
    """Per model version: tensor count, parameter count and whether it matches the layout.

    Valid only if every position 0..11 is present once, each shape equals the
    expected one and each values length equals the product of its shape.
    """
    spark = weights.sparkSession
    expected = expected_layout(spark, append_previous_stage)
    n = len(specs.MODEL_LAYOUT)
    product = F.aggregate(F.col("shape"), F.lit(1).cast("long"), lambda acc, x: acc * x)
    checked = weights.join(F.broadcast(expected), "position", "left").withColumn(
        "_ok",
        F.coalesce(
            (F.col("shape") == F.col("expected_shape")) & (F.size("values").cast("long") == product),
            F.lit(False),
        ),
    )
    per_version = checked.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("tensors"),
        F.sum(F.size("values").cast("long")).alias("parameters"),
        F.count_distinct("position").alias("_positions"),
        F.min(F.col("position")).alias("_min_pos"),
        F.max(F.col("position")).alias("_max_pos"),
        F.bool_and("_ok").alias("_all_ok"),
    )
    valid = (
        (F.col("tensors") == n)
        & (F.col("_positions") == n)
        & (F.col("_min_pos") == 0)
        & (F.col("_max_pos") == n - 1)
        & F.col("_all_ok")
    )
    return per_version.select("model_version", "tensors", "parameters", valid.alias("valid"))


@dataclass
class Model:
    """Model tensors as float64 NumPy arrays, by layer."""

    w1_ih: np.ndarray
    w1_hh: np.ndarray
    b1: np.ndarray
    w2_ih: np.ndarray
    w2_hh: np.ndarray
    b2: np.ndarray
    fc1_w: np.ndarray
    fc1_b: np.ndarray
    fc2_w: np.ndarray
    fc2_b: np.ndarray
    append_previous_stage: bool = True

    @classmethod
    def from_tensors(cls, tensors: list[np.ndarray], append_previous_stage: bool = True) -> "Model":
        t = tensors
        return cls(
            w1_ih=t[0], w1_hh=t[1], b1=t[2] + t[3],
            w2_ih=t[4], w2_hh=t[5], b2=t[6] + t[7],
            fc1_w=t[8], fc1_b=t[9], fc2_w=t[10], fc2_b=t[11],
            append_previous_stage=append_previous_stage,
        )



def shipped(model: Model, spark: SparkSession):
    """Broadcast the model's arrays (a validated, fixed-size layout) for the scoring tasks.

    A plain dict of arrays is broadcast, not the class, so executors need
    only NumPy to read it; the task rebuilds the ``Model``.
    """
    return spark.sparkContext.broadcast(dataclasses.asdict(model))


def zero_model(append_previous_stage: bool = True) -> Model:
    """All-zero weights: every score is exactly 0.5."""
    return Model.from_tensors([np.zeros(s) for _, s in layout(append_previous_stage)], append_previous_stage)


def seeded_model(seed: int, scale: float = 0.3, append_previous_stage: bool = True) -> Model:
    """Random normal weights from a seed, for tests of the arithmetic."""
    rng = np.random.default_rng(seed)
    return Model.from_tensors([rng.normal(0.0, scale, s) for _, s in layout(append_previous_stage)], append_previous_stage)


def load_model(weights: DataFrame, version: str | None, append_previous_stage: bool = True) -> Model:
    """Validate and load one model version; raise if it is missing or malformed."""
    check = validate_weights(weights.where(F.col("model_version") == version), append_previous_stage).collect()
    if not check:
        raise ValueError(f"model version {version!r} not found in weights table")
    if not check[0]["valid"]:
        raise ValueError(
            f"model version {version!r} does not match the expected layout "
            f"({check[0]['tensors']} tensors, {check[0]['parameters']} parameters)"
        )
    # Twelve rows of a validated version: a fixed, small size.
    rows = weights.where(F.col("model_version") == version).orderBy("position").collect()
    tensors = [np.asarray(r["values"], dtype=np.float64).reshape(r["shape"]) for r in rows]
    return Model.from_tensors(tensors, append_previous_stage)


# ----------------------------------------------------------------------------- kernels


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1.0)


def lstm_cell(gates: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One LSTM step from pre-activations in (input, forget, cell, output) order."""
    i, f, g, o = np.split(gates, 4, axis=1)
    c_new = _sigmoid(f) * c + _sigmoid(i) * np.tanh(g)
    return _sigmoid(o) * np.tanh(c_new), c_new


def embed_sessions(flat_hits: np.ndarray, lengths: np.ndarray, model: Model) -> np.ndarray:
    """Last LSTM1 hidden state per session over its first ``max(len, 1)`` hits.

    ``flat_hits`` holds all hits of the batch back to back (rows of 8);
    sessions are stepped together, longest first, and a session leaves the
    active set after its last hit.  Memory is linear in the number of hits.
    """
    n = len(lengths)
    hidden = model.w1_hh.shape[1]
    h = np.zeros((n, hidden))
    c = np.zeros((n, hidden))
    if n == 0:
        return h
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    steps = np.maximum(lengths, 1)
    order = np.argsort(-steps, kind="stable")
    sorted_steps = steps[order]
    x_in = flat_hits @ model.w1_ih.T if len(flat_hits) else np.zeros((0, 4 * hidden))
    for t in range(int(sorted_steps[0])):
        k = int(np.sum(sorted_steps > t))
        rows = order[:k]
        has_hit = lengths[rows] > t
        xt = np.zeros((k, 4 * hidden))
        xt[has_hit] = x_in[starts[rows[has_hit]] + t]
        gates = xt + model.b1 + h[rows] @ model.w1_hh.T
        h[rows], c[rows] = lstm_cell(gates, c[rows])
    return h


def dense_scores(user: np.ndarray, hidden: np.ndarray, model: Model) -> np.ndarray:
    """Six independent sigmoid scores from the user vector and LSTM2 state."""
    z = np.concatenate([user, hidden], axis=1) @ model.fc1_w.T + model.fc1_b
    return _sigmoid(np.maximum(z, 0.0) @ model.fc2_w.T + model.fc2_b)


def _list_matrix(arr: pa.Array, width: int) -> np.ndarray:
    """A list<double> column of fixed width as an (n, width) matrix."""
    if len(arr) == 0:
        return np.zeros((0, width))
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(arr), width)


# ----------------------------------------------------------------------------- Spark stages

EMBEDDING_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("session_vec", T.ArrayType(T.DoubleType())),
        T.StructField("stage_vec", T.ArrayType(T.DoubleType())),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
    ]
)


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The sessions of a batch in parts with about ``HITS_AT_ONCE`` hits, so that long sessions don't add to the memory needed."""
    hits = np.cumsum(pc.fill_null(pc.list_value_length(batch.column("hits")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(hits // HITS_AT_ONCE)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(start, end - start)


def session_embeddings(rows: DataFrame, model: Model, also: Sequence[str] = ()) -> DataFrame:
    """LSTM1 over each session's real hits; keeps the session and stage vectors, and the columns ``also``, alongside."""

    weights = shipped(model, rows.sparkSession)
    schema = T.StructType([*EMBEDDING_SCHEMA.fields, *[rows.schema[c] for c in also]])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(**weights.value)
        for batch in (part for whole in batches for part in in_parts(whole)):
            hits = batch.column("hits")
            lengths = pc.fill_null(pc.list_value_length(hits), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            inner = hits.flatten()
            flat = _list_matrix(inner, HIT_WIDTH) if len(inner) else np.zeros((0, HIT_WIDTH))
            emb = embed_sessions(flat, lengths, model)
            width = emb.shape[1]
            offsets = pa.array(np.arange(0, (len(emb) + 1) * width, width, dtype=np.int32))
            emb_col = pa.ListArray.from_arrays(offsets, pa.array(emb.ravel(), pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("client_id"), batch.column("session_id"), batch.column("session_vec"),
                 batch.column("stage_vec"), emb_col, *[batch.column(c) for c in also]],
                names=names,
            )

    cols = rows.select("client_id", "session_id", "session_vec", "stage_vec", "hits", *also)
    return cols.mapInArrow(run, schema)


SCORE_FIELDS = [T.StructField(s, T.DoubleType()) for s in specs.OUTPUT_STAGES]
SCORE_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("is_last", T.BooleanType()),
        *SCORE_FIELDS,
    ]
)
SCORE_NAMES = SCORE_SCHEMA.fieldNames()


class _Carry:
    """LSTM2 state of the visitor whose sessions continue into the next batch."""

    def __init__(self):
        self.client = None
        self.h = self.c = self.prev_session = self.prev_stage = None
        self.pending = None  # last scored row, held until we know whether it is the visitor's last


def _emit(clients, sessions, scores, last) -> pa.RecordBatch:
    cols = [pa.array(clients, pa.string()), pa.array(sessions, pa.string()), pa.array(last, pa.bool_())]
    cols += [pa.array(np.ascontiguousarray(scores[:, j]), pa.float64()) for j in range(scores.shape[1])]
    return pa.RecordBatch.from_arrays(cols, names=SCORE_NAMES)


def _score_stream(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """LSTM2 and the dense layers over rows sorted by (client, session id).

    Rows of one visitor are contiguous; the state of the visitor that
    crosses a batch boundary is carried over, and its last row is held back
    until the next batch shows whether the visitor continues.
    """
    hidden = model.w2_hh.shape[1]
    carry = _Carry()
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        clients = np.asarray(batch.column("client_id").to_pylist(), dtype=object)
        sessions = batch.column("session_id").to_pylist()
        svec = _list_matrix(batch.column("session_vec"), SESSION_WIDTH)
        stg = _list_matrix(batch.column("stage_vec"), STAGE_WIDTH)
        emb = _list_matrix(batch.column("embedding"), hidden)
        user = _list_matrix(batch.column("user_features"), USER_WIDTH)

        new_group = np.ones(n, dtype=bool)
        new_group[1:] = clients[1:] != clients[:-1]
        continues = carry.client is not None and clients[0] == carry.client
        if carry.pending is not None:
            p_client, p_session, p_scores = carry.pending
            yield _emit([p_client], [p_session], p_scores, [not continues])
            carry.pending = None

        # Previous-session inputs: shift by one row inside each visitor.
        prev_s = np.zeros_like(svec)
        prev_g = np.zeros_like(stg)
        prev_s[1:] = svec[:-1]
        prev_g[1:] = stg[:-1]
        prev_s[new_group] = 0.0
        prev_g[new_group] = 0.0
        if continues:
            prev_s[0] = carry.prev_session
            prev_g[0] = carry.prev_stage
        parts = [prev_g, prev_s, emb] if model.append_previous_stage else [prev_s, emb]
        z = np.concatenate(parts, axis=1) @ model.w2_ih.T + model.b2

        group_id = np.cumsum(new_group) - 1
        starts = np.flatnonzero(new_group)
        sizes = np.diff(np.append(starts, n))
        h = np.zeros((len(starts), hidden))
        c = np.zeros((len(starts), hidden))
        if continues:
            h[0], c[0] = carry.h, carry.c
        out_h = np.zeros((n, hidden))
        order = np.argsort(-sizes, kind="stable")
        sorted_sizes = sizes[order]
        for t in range(int(sorted_sizes[0])):
            k = int(np.sum(sorted_sizes > t))
            groups = order[:k]
            rows = starts[groups] + t
            gates = z[rows] + h[groups] @ model.w2_hh.T
            h[groups], c[groups] = lstm_cell(gates, c[groups])
            out_h[rows] = h[groups]
        scores = dense_scores(user, out_h, model)

        is_last = np.zeros(n, dtype=bool)
        is_last[:-1] = new_group[1:]
        if n > 1:
            yield _emit(clients[:-1].tolist(), sessions[:-1], scores[:-1], is_last[:-1].tolist())
        carry.pending = (clients[-1], sessions[-1], scores[-1:])
        carry.client = clients[-1]
        carry.h, carry.c = h[group_id[-1]].copy(), c[group_id[-1]].copy()
        carry.prev_session, carry.prev_stage = svec[-1].copy(), stg[-1].copy()

    if carry.pending is not None:
        p_client, p_session, p_scores = carry.pending
        yield _emit([p_client], [p_session], p_scores, [True])


def session_stream_scores(embedded: DataFrame, user_vectors: DataFrame, model: Model) -> DataFrame:
    """Six scores per session from the second recurrent layer and the dense layers.

    User vectors are joined first (any join strategy, skew splits allowed);
    the explicit repartition afterwards puts each visitor's rows in one task
    and the sort makes them contiguous in session-id order.
    """
    joined = embedded.join(user_vectors, "client_id", "inner")
    ordered_rows = joined.repartition("client_id").sortWithinPartitions("client_id", "session_id")
    weights = shipped(model, embedded.sparkSession)
    return ordered_rows.mapInArrow(lambda it: _score_stream(it, Model(**weights.value)), SCORE_SCHEMA)


def active_days(users: DataFrame, start, end) -> DataFrame:
    """The days in ``[start, end]`` on which each visitor has a parseable user row (latest write per client and day)."""
    from stagecast.functions.report_json import DATA_SCHEMA, parse_json, valid_json
    from stagecast.sources.store import latest_per_key
    from stagecast.sources.tables import day_between

    rows = latest_per_key(users.where(day_between(start, end)), specs.LANDING_KEYS["users"])
    ok = valid_json(F.col("json_data"), parse_json(F.col("json_data"), DATA_SCHEMA))
    return rows.where(ok).select("client_id", "day_of_data_capture").distinct()


def active_clients(users: DataFrame, as_of) -> DataFrame:
    """Visitors that are active on the as-of day."""
    return active_days(users, as_of, as_of).select("client_id")


def score_sessions(rows: DataFrame, user_vectors: DataFrame, model: Model, last_only: bool = False) -> DataFrame:
    """Scores per session (or only each visitor's last session)."""
    scored = session_stream_scores(session_embeddings(rows, model), user_vectors, model)
    return scored.where(F.col("is_last")) if last_only else scored


def predictions(rows: DataFrame, user_vectors: DataFrame, model: Model, as_of) -> DataFrame:
    """The last session's six scores per visitor, stamped with the prediction day."""
    from stagecast.sources.tables import as_date

    scored = score_sessions(rows, user_vectors, model, last_only=True)
    return scored.select(
        "client_id", F.lit(as_date(as_of)).alias("prediction_date"), *[F.col(s) for s in specs.OUTPUT_STAGES]
    )


def _above(threshold: float) -> list[Column]:
    """Per stage, how many scores are strictly above the threshold; NaN is above nothing."""
    return [F.count_if((F.col(s) > F.lit(threshold)) & ~F.isnan(s)).alias(s) for s in specs.OUTPUT_STAGES]


def prediction_stats(preds: DataFrame, threshold: float = specs.DEFAULT_THRESHOLD) -> DataFrame:
    """Per prediction day: total rows and, per stage, rows strictly above the threshold."""
    return preds.groupBy("prediction_date").agg(F.count(F.lit(1)).alias("total_predictions"), *_above(threshold))


def day_stats(preds: DataFrame, day, threshold: float = specs.DEFAULT_THRESHOLD) -> DataFrame:
    """The statistics row of one day; a day without predictions gives zeros."""
    from stagecast.sources.tables import as_date

    counts = preds.where(F.col("prediction_date") == F.lit(as_date(day))).agg(
        F.count(F.lit(1)).alias("total_predictions"), *_above(threshold)
    )
    return counts.select(F.lit(as_date(day)).alias("prediction_date"), "total_predictions", *specs.OUTPUT_STAGES)
