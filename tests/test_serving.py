"""Serving rules on made-up requests and stored scores."""

import datetime as dt

from pyspark.sql import functions as F

from stagecast import specs
from stagecast.operators import audience
from stagecast.plans.daily import serve_requests

STORE_SCHEMA = ("client_id STRING, prediction_date DATE, all_visits DOUBLE, product_view DOUBLE, add_to_cart DOUBLE, "
                "checkout_with_add_to_cart DOUBLE, checkout_without_add_to_cart DOUBLE, transaction DOUBLE")
DAY = dt.date(2025, 4, 30)


def store(spark, rows):
    return spark.createDataFrame([(c, DAY, *s) for c, s in rows], STORE_SCHEMA)


def test_best_stage_ties_threshold_and_targeting(spark):
    # Made-up stored scores.
    s = store(spark, [
        ("tie", [0.1, 0.7, 0.7, 0.2, 0.2, 0.2]),
        ("half", [0.5, 0.5, 0.5, 0.5, 0.5, 0.5]),
        ("view_wins", [0.1, 0.9, 0.1, 0.1, 0.1, 0.8]),
        ("cart", [0.6, 0.2, 0.1, 0.7, 0.1, 0.1]),
        ("rounded_tie", [0.1, 0.60004, 0.60001, 0.1, 0.1, 0.1]),
    ])
    got = {r["client_id"]: r for r in audience.audience(s).collect()}
    assert got["tie"]["best_stage"] == "product_view"
    assert got["half"]["best_stage"] == "n/a" and got["half"]["campaign"] == "general"
    assert got["view_wins"]["targeted_stage"] == "n/a" and got["view_wins"]["campaign"] == "general"
    assert got["cart"]["best_stage"] == "checkout_with_add_to_cart" and got["cart"]["campaign"] == "cart"
    assert got["rounded_tie"]["best_stage"] == "product_view"


def test_responses_and_access_log(spark):
    # Made-up requests: a hit, a miss, an invalid id and a cookie-only request.
    s = store(spark, [("GA1.1", [0.03125, 0.2, 0.3, 0.4, 0.5, 0.6])])
    reqs = spark.createDataFrame(
        [(1, "GA1.2.1.1", "GA1.1", None), (2, None, "GA9.9", False), (3, None, "bad-id", None),
         (4, "GA1.2.1.1", None, None), (5, None, "GA1.1", True)],
        "request_id BIGINT, ga_cookie STRING, client_id STRING, opted_out BOOLEAN",
    ).withColumn("tstamp", F.lit(dt.datetime(2025, 4, 30, 12))).withColumn("variant", F.lit(None).cast("int"))
    answered, log = serve_requests(reqs, s)
    a = {r["request_id"]: r for r in answered.collect()}
    assert set(a) == {1, 2, 3, 4}  # opted-out request 5 is skipped
    assert a[1]["status"] == 1 and a[1]["all_visits"] == 0.0313 and a[1]["message"] is None
    assert a[2]["status"] == 0 and a[2]["message"] == specs.NO_PREDICTION_MESSAGE and a[2]["all_visits"] is None
    assert a[3]["message"] == specs.INVALID_ID_MESSAGE
    assert a[4]["client_id"] == "GA1.1" and a[4]["status"] == 1
    logged = {r["request_id"]: r for r in log.collect()}
    assert set(logged) == {1, 2, 4}
    assert logged[1]["all_visits"] == 0.03125 and logged[2]["transaction"] == -1.0


def test_streaming_lookups_over_batches_restart_and_redelivery(spark, scratch_dir):
    import os

    from conftest import data_dir
    from stagecast.plans import jobs
    from stagecast.sources.tables import SCHEMAS
    from stagecast.streaming import lookups
    from stagecast.testing import row_multiset

    base = data_dir("sf0.01")
    reqs = spark.read.parquet(f"{base}/requests.parquet")
    feed = os.path.join(scratch_dir, "feed")
    for i in range(3):
        reqs.where(F.col("request_id") % 3 == i).coalesce(1).write.parquet(os.path.join(scratch_dir, f"part{i}"))

    def deliver(i, name):
        folder = os.path.join(scratch_dir, f"part{i}")
        src = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        os.makedirs(feed, exist_ok=True)
        with open(os.path.join(folder, src), "rb") as a, open(os.path.join(feed, name), "wb") as b:
            b.write(a.read())

    store = spark.read.parquet(f"{base}/prediction_store.parquet")
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def run():
        stream = spark.readStream.schema(SCHEMAS["requests"]).option("maxFilesPerTrigger", 1).parquet(feed)
        lookups.start_lookups(spark, stream, lambda: store, out, checkpoint).awaitTermination()

    deliver(0, "a.parquet")
    run()
    deliver(1, "b.parquet")
    deliver(2, "c.parquet")
    deliver(0, "a-again.parquet")  # the same requests delivered a second time
    run()
    cols = lookups.RESPONSE_COLUMNS
    got = row_multiset(lookups.written_responses(spark, out).collect(), cols)
    expected = row_multiset(jobs.prediction_responses(spark, base).collect(), cols)
    assert got == expected


def test_lookups_are_answered_from_tables_in_folders(spark, scratch_dir):
    from conftest import data_dir
    from stagecast.plans import jobs
    from stagecast.streaming import lookups
    from stagecast.testing import row_multiset

    base = data_dir("sf0.001")
    for name in ("requests", "prediction_store"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = lookups.streaming_lookups(spark, scratch_dir).collect()
    expected = jobs.prediction_responses(spark, base).collect()
    assert got and row_multiset(got, lookups.RESPONSE_COLUMNS) == row_multiset(expected, lookups.RESPONSE_COLUMNS)


def test_publish_replaces_a_rerun_of_the_same_day(spark, scratch_dir):
    from stagecast.plans.daily import publish

    # Made-up stored and fresh scores for one visitor on the same day, plus an older visitor.
    old = store(spark, [("GA1.1", [0.1] * 6), ("GA2.2", [0.2] * 6)])
    fresh = store(spark, [("GA1.1", [0.9] * 6)])
    merged = {r["client_id"]: r for r in publish(spark, old, fresh, None, scratch_dir).collect()}
    assert merged["GA1.1"]["all_visits"] == 0.9 and merged["GA2.2"]["all_visits"] == 0.2
