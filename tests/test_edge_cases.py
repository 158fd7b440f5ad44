"""Edge cases on small made-up rows: product keys, session order, null browsers, lookback edges."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stagecast import specs
from stagecast.operators import decode, features
from stagecast.sources.tables import SCHEMAS

DAY = dt.date(2025, 4, 30)
PRODUCT_NAMES = ["ga:dimension8", "ga:dimension2", "ga:dateHourMinute", "ga:productName"]


def product_row(minute, seq, detail_views, day=DAY, name="Kettle"):
    meta = json.dumps({"dimensions": PRODUCT_NAMES, "metrics": [f.report_name for f in specs.PRODUCT_FIELDS]})
    values = ["0", "0", "0", "0", "0.0", str(detail_views), "0.0"]
    data = json.dumps({"dimensions": ["GA1.1", "s1", minute, name], "metrics": [{"values": values}]})
    return ("GA1.1", day, "s1.GA1.1.0", name, minute, meta, data, seq)


def test_a_product_seen_in_two_minutes_keeps_the_later_write(spark):
    # Made-up product rows: the same product in two minutes of one session.
    rows = [product_row("202504301000", 1, 1), product_row("202504301005", 2, 2)]
    df = spark.createDataFrame(rows, SCHEMAS["product_info"])
    out = decode.product_features(df, DAY, 60).collect()
    assert len(out) == 1
    assert out[0]["date_hour_minute"] == "202504301005" and out[0]["product_detail_views"] == 2.0


def test_lookback_includes_both_edges_only(spark):
    days = [DAY - dt.timedelta(days=61), DAY - dt.timedelta(days=60), DAY, DAY + dt.timedelta(days=1)]
    rows = [product_row("202504301000", i, 1, day=d, name=f"p{i}") for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, SCHEMAS["product_info"])
    kept = sorted(r["day_of_data_capture"] for r in decode.product_features(df, DAY, 60).collect())
    assert kept == [DAY - dt.timedelta(days=60), DAY]


def test_sessions_are_ordered_by_id_string(spark):
    # Made-up session rows whose tokens do not sort by time: 's10' sorts before 's9'.
    rows = [("GA1.1", sid, [float(i)] * 14, [0.0] * 6, [[0.0] * 8], 1) for i, sid in enumerate(["s9.GA1.1.0", "s10.GA1.1.0"])]
    df = spark.createDataFrame(
        rows, "client_id STRING, session_id STRING, session_vec ARRAY<DOUBLE>, stage_vec ARRAY<DOUBLE>, "
        "hits ARRAY<ARRAY<DOUBLE>>, hit_count INT",
    )
    seq = features.visitor_sequences(df).select(F.transform("_s", lambda x: x["session_id"]).alias("ids")).first()
    assert seq["ids"] == ["s10.GA1.1.0", "s9.GA1.1.0"]


def test_a_null_browser_drops_the_visitor_from_cohort_features(spark):
    users = spark.createDataFrame(
        [("GA1.1", "mobile", "Chrome", 0.0, 0.0, 2, "Apple"), ("GA2.2", "desktop", None, 0.0, 0.0, 1, "(not set)")],
        "client_id STRING, device_category STRING, browser STRING, revenue_per_user DOUBLE, "
        "transactions_per_user DOUBLE, session_count INT, mobile_device_branding STRING",
    )
    sessions = spark.createDataFrame(
        [("GA1.1", "s1", 1.0, 100.0), ("GA2.2", "s2", 0.0, 0.0)],
        "client_id STRING, session_id STRING, transactions DOUBLE, transaction_revenue DOUBLE",
    )
    out = features.users_with_cohorts(users, sessions).collect()
    assert [r["client_id"] for r in out] == ["GA1.1"]
