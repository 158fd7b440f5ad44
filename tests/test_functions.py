"""Column expressions checked against plain-Python statements of the same rules."""

import itertools
import math

from pyspark.sql import functions as F

from stagecast import specs
from stagecast.functions.ids import client_id_from_cookie, normalize_client_id, session_key, valid_client_id
from stagecast.functions.scaling import min_max_clip
from stagecast.functions.stages import canonical_stage, stage_one_hot


def expected_label(stages):
    joined = "|".join(sorted(set(stages)))
    if "TRANSACTION" in stages:
        return "TRANSACTION"
    if joined == "PRODUCT_VIEW":
        return "ALL_VISITS|PRODUCT_VIEW"
    if joined in specs.KEPT_STAGE_LABELS:
        return joined
    return "ALL_VISITS"


def test_canonical_stage_over_all_31_stage_sets(spark):
    subsets = [list(c) for r in range(1, 6) for c in itertools.combinations(specs.FUNNEL_STAGES, r)]
    assert len(subsets) == 31
    # Each set also appears reversed and with a repeat, since the label depends only on the set.
    rows = [(i, s) for i, s in enumerate(subsets)] + [(i, s[::-1] + s[:1]) for i, s in enumerate(subsets)]
    df = spark.createDataFrame(rows, "id INT, stages ARRAY<STRING>")
    got = df.select("id", "stages", canonical_stage(F.col("stages")).alias("label")).collect()
    for r in got:
        assert r["label"] == expected_label(r["stages"]), r


def test_stage_one_hot_slots(spark):
    df = spark.createDataFrame([(s,) for s in specs.STAGE_INPUT_SLOTS] + [("OTHER",)], "label STRING")
    got = {r["label"]: r["v"] for r in df.select("label", stage_one_hot(F.col("label")).alias("v")).collect()}
    for slot, label in enumerate(specs.STAGE_INPUT_SLOTS):
        assert got[label] == [1.0 if i == slot else 0.0 for i in range(6)]
    assert got["OTHER"] == [0.0] * 6


def test_client_ids_and_session_key(spark):
    # Made-up ids and cookie values for the test.
    rows = [
        ("GA1.2.123.456", "GA1.5", "s1", "2024-01-01"),
        ("123.456", "ga1.5", "s2", "2024-01-02"),
        ("nodots", None, "s3", "1970-01-01"),
        (None, "UNKNOWN", "t", "2024-01-01"),
        ("a.b", "GA", "x", "2024-01-01"),
    ]
    df = spark.createDataFrame(rows, "cookie STRING, raw STRING, token STRING, day STRING").withColumn(
        "day", F.to_date("day")
    )
    out = df.select(
        client_id_from_cookie(F.col("cookie")).alias("cid"),
        normalize_client_id(F.col("raw")).alias("norm"),
        session_key(F.col("token"), normalize_client_id(F.col("raw")), F.col("day")).alias("sid"),
    ).collect()
    assert [r["cid"] for r in out] == ["GA123.456", "GA123.456", None, None, "GAa.b"]
    assert [r["norm"] for r in out] == ["GA1.5", "UNKNOWN", "UNKNOWN", "UNKNOWN", "GA"]
    assert out[0]["sid"] == "s1.GA1.5.1704067200"
    assert out[2]["sid"] == "s3.UNKNOWN.0"


def test_valid_client_id_follows_the_service_pattern(spark):
    # Made-up request ids, including malformed ones.
    cases = {
        "GA1.2": True, "abc\n": True, "abc\n\n": False, "abc\r": False, "": False, "a b": False,
        "a-b": False, "<script>": False, "a%00": False, "GA1.2 ": False, None: False, "Ab9.": True,
    }
    df = spark.createDataFrame([(k,) for k in cases], "client_id STRING")
    got = {r["client_id"]: r["ok"] for r in df.select("client_id", valid_client_id(F.col("client_id")).alias("ok")).collect()}
    assert got == cases


def test_min_max_clip_keeps_nan_and_clips(spark):
    df = spark.createDataFrame([(v,) for v in [-5.0, 0.0, 725.5, 1451.0, 5000.0, float("nan")]], "x DOUBLE")
    got = [r["y"] for r in df.select(min_max_clip(F.col("x"), 0.0, 1451.0).alias("y")).collect()]
    assert got[:5] == [0.0, 0.0, 0.5, 1.0, 1.0]
    assert math.isnan(got[5])


def test_min_max_clip_fails_on_null(spark):
    df = spark.createDataFrame([(None,)], "x DOUBLE")
    try:
        df.select(min_max_clip(F.col("x"), 0.0, 1.0)).collect()
    except Exception as exc:
        assert "null value" in str(exc)
    else:
        raise AssertionError("a null feature must fail the job")
