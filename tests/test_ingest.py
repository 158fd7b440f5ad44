"""Landing report pages: batch ingest, replays and the streaming ingest agree."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.operators import decode
from stagecast.plans import daily, landing
from stagecast.plans.run import FunnelRun
from stagecast.sources.buckets import BucketedTable
from stagecast.sources.store import keyed_upsert
from stagecast.sources.tables import SCHEMAS, Tables
from stagecast.streaming import ingest
from stagecast.testing import row_multiset
from conftest import data_dir

COLS = ["report_type", "client_id", "day_of_data_capture", "session_id", "detail", "date_hour_minute",
        "json_meta", "json_data"]


def test_replaying_a_day_changes_nothing(spark, scratch_dir):
    base = data_dir("sf0.001")
    first = row_multiset(daily.daily_ingest(spark, base, out=scratch_dir).collect(), COLS)
    again = row_multiset(daily.daily_ingest(spark, base, out=scratch_dir).collect(), COLS)
    assert first == again and sum(first.values()) > 0
    hits = spark.read.parquet(os.path.join(scratch_dir, "hits.parquet"))
    assert hits.count() == hits.select("client_id", "day_of_data_capture", "session_id", "date_hour_minute").distinct().count()


def test_stream_equals_batch_and_survives_restart(spark, scratch_dir):
    base = data_dir("sf0.001")
    days = [r[0] for r in spark.read.parquet(f"{base}/report_pages.parquet").select("day_of_data_capture").distinct().collect()]
    batch = []
    for day in days:
        batch += daily.daily_ingest(spark, base, day=day, out=os.path.join(scratch_dir, "batch")).collect()
    streamed_out = os.path.join(scratch_dir, "stream")
    first = ingest.incremental_ingest(spark, base, out=streamed_out).collect()
    restarted = ingest.incremental_ingest(spark, base, out=streamed_out).collect()  # same checkpoint
    assert row_multiset(first, COLS) == row_multiset(batch, COLS)
    assert row_multiset(restarted, COLS) == row_multiset(batch, COLS)


def test_keyed_upsert_is_idempotent(spark, scratch_dir):
    base = data_dir("sf0.001")
    sessions = spark.read.parquet(f"{base}/sessions.parquet")
    path = os.path.join(scratch_dir, "sessions")
    cols = ["client_id", "day_of_data_capture", "session_id", "json_meta", "json_data", "ingest_seq"]
    once = row_multiset(keyed_upsert(spark, sessions, path, ["client_id", "day_of_data_capture", "session_id"]).collect(), cols)
    twice = row_multiset(keyed_upsert(spark, sessions, path, ["client_id", "day_of_data_capture", "session_id"]).collect(), cols)
    assert once == twice
    assert sum(once.values()) == sessions.select("client_id", "day_of_data_capture", "session_id").distinct().count()


def test_backfill_equals_day_by_day_runs(spark, scratch_dir):
    base = data_dir("sf0.01")
    newest = FunnelRun(spark, base).as_of
    result = daily.backfill(spark, base, today=newest + dt.timedelta(days=1), days=20, out=scratch_dir).collect()
    stats = {r["prediction_date"]: r.asDict() for r in result}
    assert sorted(stats) == [newest - dt.timedelta(days=n) for n in range(19, -1, -1)]
    scored = spark.read.parquet(os.path.join(scratch_dir, "_scored"))
    for day in (newest, newest - dt.timedelta(days=17)):
        expected = {r["client_id"]: r for r in FunnelRun(spark, base, day, materialize=True).predictions().collect()}
        got = {r["client_id"]: r for r in scored.where(F.col("prediction_date") == day).collect()}
        assert got.keys() == expected.keys() and got
        assert stats[day]["total_predictions"] == len(got)
        for client, row in got.items():
            assert [row[s] for s in specs.OUTPUT_STAGES] == pytest.approx([expected[client][s] for s in specs.OUTPUT_STAGES])
            assert row["prediction_date"] == day


def test_a_stream_reads_tables_in_folders_and_in_single_files(spark, scratch_dir):
    base = data_dir("sf0.001")
    spark.read.parquet(f"{base}/report_pages.parquet").repartition(3).write.parquet(f"{scratch_dir}/report_pages.parquet")
    from_file, from_folder = (row_multiset(ingest.incremental_ingest(spark, b).collect(), COLS) for b in (base, scratch_dir))
    assert from_folder == from_file and sum(from_file.values()) > 0


def report_page(page_id: int, pulled_at: str, report_type: str, rows: list, day: str = "2025-05-01") -> tuple:
    """A made-up page: each row is (dimensions, metrics entries)."""
    metrics = [{"name": "ga:timeOnPage"}, {"name": "ga:pageviews"}]
    header = {"dimensions": ["ga:dimension8", "ga:dimension2", "ga:dateHourMinute"], "metricHeader": {"metricHeaderEntries": metrics}}
    data = {"rows": [{"dimensions": dims, "metrics": entries} for dims, entries in rows]}
    body = json.dumps({"reports": [{"columnHeader": header, "data": data}]})
    return page_id, dt.datetime.fromisoformat(pulled_at), report_type, dt.date.fromisoformat(day), "GA1", None, body


def test_pulled_again_pages_replace_landed_rows_in_any_order(spark, scratch_dir):
    key = ("GA1.1", dt.date(2025, 5, 1), "t.GA1.1.1746057600", "202505010001")
    older = spark.createDataFrame([(*key, "{}", "older load", 2**50)], SCHEMAS["hits"])
    base, out = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "out")
    older.write.parquet(f"{base}/hits.parquet")

    def page(page_id, pulled_at, seconds):
        row = (["GA1.1", "t", "202505010001"], [{"values": [seconds, "1"]}, {"values": ["second entry"]}])
        return report_page(page_id, pulled_at, "hits", [row])

    def land(*rows):
        new = spark.createDataFrame(rows, SCHEMAS["report_pages"])
        landing.land_pages(spark, new, Tables(spark, base, out), out)
        hits = decode.current_rows(Tables(spark, base, out)["hits"], "hits").collect()
        return [json.loads(r.json_data)["metrics"] for r in hits]

    assert land(page(1, "2025-05-02 05:00:00", "7")) == [[{"values": ["7", "1"]}, {"values": ["second entry"]}]]
    assert land(page(2, "2025-05-02 03:00:00", "3"))[0][0]["values"][0] == "7"  # arrives later but was pulled earlier
    assert land(page(3, "2025-05-03 05:00:00", "9"))[0][0]["values"][0] == "9"
    assert land(page(1, "2025-05-02 05:00:00", "7"))[0][0]["values"][0] == "9"  # delivered again


def test_two_days_in_one_folder_from_pages_to_lookups(spark, scratch_dir):
    """A visitor of the first day only keeps the prediction when the second day is published."""
    base = data_dir("sf0.01")
    answers = {r.request_id: r for r in daily.daily_cycle(spark, base, out=scratch_dir).collect()}
    assert {r.request_id: r for r in daily.daily_cycle(spark, base, out=scratch_dir).collect()} == answers
    stored = {r.client_id: r for r in Tables(spark, base, scratch_dir)["prediction_store"].collect()}
    days = sorted(r[0] for r in spark.read.parquet(f"{base}/report_pages.parquet").select("day_of_data_capture").distinct().collect())
    landed = spark.read.parquet(f"{scratch_dir}/users.parquet").select("client_id", "day_of_data_capture").collect()
    seen = {day: {r.client_id for r in landed if r.day_of_data_capture == day} for day in days}
    only_first = [c for c in seen[days[0]] - seen[days[1]] if c in stored and stored[c].prediction_date == days[0]]
    assert only_first and any(r.prediction_date == days[1] for r in stored.values())
    given = {r.client_id: r for r in Tables(spark, base)["prediction_store"].collect()}
    assert given.keys() <= stored.keys()
    for request in Tables(spark, base)["requests"].where(F.to_date("tstamp") >= days[0]).collect():
        if request.request_id not in answers:
            continue
        answer, day = answers[request.request_id], request.tstamp.date()
        assert answer.prediction_date is None or answer.prediction_date < day
        if day == days[0]:
            assert answer.all_visits == (given[request.client_id].all_visits if request.client_id in given else -1.0)
        if day > days[1]:
            assert answer.all_visits == (stored[request.client_id].all_visits if request.client_id in stored else -1.0)
    stats = spark.read.parquet(f"{scratch_dir}/prediction_stats").collect()
    assert sorted(r.prediction_date for r in stats) == days


def test_bucketed_table_writes_touched_buckets_and_survives_a_failed_write(spark, scratch_dir):
    table = BucketedTable(spark, f"{scratch_dir}/scores", "client_id STRING, day INT, score DOUBLE", "client_id", buckets=8)
    assert table.version() is None and table.read().count() == 0
    first = spark.createDataFrame([(f"GA1.{i}", 1, 0.1) for i in range(100)], table.schema)
    table.upsert(first, ["day"])
    before = table._folders(table.version())
    version = table.upsert(spark.createDataFrame([("GA1.5", 1, 0.5), ("GA1.6", 0, 0.6)], table.schema), ["day"])
    changed = [i for i, (a, b) in enumerate(zip(before, table._folders(version))) if a != b]
    assert 1 <= len(changed) <= 2
    scores = {r.client_id: r.score for r in table.read().collect()}
    assert len(scores) == 100 and scores["GA1.5"] == 0.5 and scores["GA1.6"] == 0.1
    broken = first.withColumn("score", F.when(F.col("client_id") == "GA1.7", F.raise_error("broken").cast("double")).otherwise(0.9))
    with pytest.raises(Exception, match="broken"):
        table.upsert(broken, ["day"])
    assert {r.client_id: r.score for r in table.read().collect()} == scores
    assert {r.score for r in table.read(1).collect()} == {0.1}
