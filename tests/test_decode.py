"""Decoding of JSON report rows: pairing by name, bad-row reasons, latest write."""

import json



from stagecast import specs
from stagecast.functions.report_json import decode_fields, zip_fields
from stagecast.sources.store import latest_per_key

NAMES = ["ga:dimension8", "ga:dimension2", "ga:searchUsed", "ga:daysSinceLastSession"]
METRICS = [f.report_name for f in specs.SESSION_FIELDS if f.numeric and f.column != "days_since_last_session"]


def row(key, meta, dims, values):
    data = json.dumps({"dimensions": dims, "metrics": [{"values": values}]})
    return (key, meta if isinstance(meta, str) else json.dumps(meta), data)


def test_session_rows_decode_by_name_with_reasons(spark):
    good_meta = {"dimensions": NAMES, "metrics": METRICS}
    shuffled = {"dimensions": NAMES, "metrics": METRICS[1:] + METRICS[:1]}
    dims = ["GA1.1", "s1", "Visits With Site Search", "3"]
    values = ["19.99", "2", "0", "0.0", "0", "0", "0", "0", "0"]
    rows = [
        row("good", good_meta, dims, values),
        row("reordered", shuffled, dims, values[1:] + values[:1]),
        row("lost_header", "{}", dims, values),
        row("truncated", '{"dimensions": ["ga:dimension8"', dims, values),
        row("dup", {"dimensions": NAMES + ["ga:searchUsed"], "metrics": METRICS[:-1]}, dims, values),
        row("short", good_meta, dims, values[:-1]),
        row("missing", {"dimensions": NAMES, "metrics": METRICS[:-1] + ["ga:other"]}, dims, values),
        row("comma", good_meta, dims, ["1,204.50"] + values[1:]),
        row("nan", good_meta, dims, ["NaN"] + values[1:]),
        row("empty", good_meta, dims, [""] + values[1:]),
    ]
    df = spark.createDataFrame(rows, "k STRING, json_meta STRING, json_data STRING")
    out = {r["k"]: r for r in decode_fields(df, specs.SESSION_FIELDS, ["k"]).collect()}
    assert out["good"]["reason"] is None and out["good"]["session_duration"] == 19.99
    assert out["reordered"]["reason"] is None and out["reordered"]["session_duration"] == 19.99
    assert out["good"]["days_since_last_session"] == 3.0
    assert out["good"]["search_used"] == "Visits With Site Search"
    assert out["lost_header"]["reason"] == "length_mismatch"
    assert out["truncated"]["reason"] == "unparseable"
    assert out["dup"]["reason"] == "duplicate_name"
    assert out["short"]["reason"] == "length_mismatch"
    assert out["missing"]["reason"] == "missing_field"
    assert out["comma"]["reason"] == "not_a_number"
    assert out["nan"]["reason"] is None and out["nan"]["session_duration"] != out["nan"]["session_duration"]
    assert out["empty"]["reason"] == "not_a_number"
    zipped = {r["k"]: r for r in zip_fields(df).collect()}
    assert zipped["good"]["fields"]["ga:sessionDuration"] == "19.99"
    assert zipped["lost_header"]["fields"] is None and zipped["lost_header"]["reason"] == "length_mismatch"
    assert zipped["comma"]["reason"] is None


def test_latest_write_wins_and_replays_collapse(spark):
    rows = [("a", 1, "old"), ("a", 3, "new"), ("a", 3, "new"), ("b", 2, "only"), ("b", 2, "only")]
    df = spark.createDataFrame(rows, "k STRING, ingest_seq BIGINT, v STRING")
    once = latest_per_key(df, ["k"])
    assert sorted((r["k"], r["v"]) for r in once.collect()) == [("a", "new"), ("b", "only")]
    again = latest_per_key(once.unionByName(df), ["k"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in once.collect())


def test_latest_write_plan_partially_aggregates(spark):
    df = spark.createDataFrame([("a", 1, "x")], "k STRING, ingest_seq BIGINT, v STRING")
    plan = latest_per_key(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


def test_quarantine_lists_exactly_the_bad_rows(spark):
    from stagecast.plans import daily, jobs
    from conftest import data_dir

    base = data_dir("odd")
    listed = {r["source_table"]: r["n"] for r in
              jobs.decode_quarantine(spark, base).groupBy("source_table").count().withColumnRenamed("count", "n").collect()}
    counts = {r["source_table"]: r["bad_rows"] for r in daily.decode_typed_tables(spark, base).collect()}
    assert {t: listed.get(t, 0) for t in counts} == counts
    assert sum(counts.values()) > 0


def test_valid_non_object_json_parses_but_broken_text_does_not(spark):
    # Made-up header strings: a JSON array, an empty string and truncated text.
    data = json.dumps({"dimensions": ["x"], "metrics": [{"values": []}]})
    rows = [("array", "[1]", data), ("empty", "", data), ("broken", '{"dimensions": ["a"', data)]
    df = spark.createDataFrame(rows, "k STRING, json_meta STRING, json_data STRING")
    out = {r["k"]: r["reason"] for r in zip_fields(df).collect()}
    assert out == {"array": "length_mismatch", "empty": "unparseable", "broken": "unparseable"}
