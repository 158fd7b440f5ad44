"""Properties of the pipeline on the shared tables and on a skewed, made-up input."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.operators import decode, scoring
from stagecast.plans import jobs
from stagecast.plans.run import FunnelRun
from stagecast.sources.tables import LANDING_TABLES
from stagecast.testing import row_multiset
from conftest import data_dir


def test_model_input_sequences_align_and_values_are_scaled(spark):
    rows = jobs.model_input(spark, data_dir("sf0.001")).collect()
    assert rows
    for r in rows:
        n = len(r["sessions_features"])
        assert len(r["hits_features"]) == len(r["sessions_hits_count"]) == len(r["shopping_stages"]) == n
        longest = max(r["sessions_hits_count"])
        assert all(len(s) == longest for s in r["hits_features"])
        values = np.array([v for s in r["sessions_features"] for v in s] + list(r["user_features"]))
        assert np.all(np.isnan(values) | ((values >= 0) & (values <= 1)))
        assert all(sum(s) == 1.0 for s in r["shopping_stages"])


def test_rows_after_the_as_of_day_change_nothing(spark, scratch_dir):
    base = data_dir("sf0.001")
    as_of = FunnelRun(spark, base).as_of - dt.timedelta(days=3)
    for name in (*LANDING_TABLES, "weights", "config"):
        df = spark.read.parquet(f"{base}/{name}.parquet")
        if "day_of_data_capture" in df.columns:
            df = df.where(F.col("day_of_data_capture") <= F.lit(as_of))
        df.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    cols = ["client_id", "prediction_date", *specs.OUTPUT_STAGES]
    full = FunnelRun(spark, base, as_of).predictions().collect()
    cut = FunnelRun(spark, scratch_dir, as_of).predictions().collect()
    assert row_multiset(full, cols) == row_multiset(cut, cols)


def test_results_do_not_depend_on_partition_count(spark):
    base = data_dir("sf0.001")
    cols = ["client_id", "user_features", "sessions_features", "hits_features", "sessions_hits_count", "shopping_stages"]
    before = row_multiset(jobs.model_input(spark, base).collect(), cols)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = row_multiset(jobs.model_input(spark, base).collect(), cols)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


@pytest.fixture(scope="module")
def skewed_folder(spark, tmp_path_factory):
    """The small tables plus a made-up heavy visitor holding about a third of all hits."""
    base = data_dir("sf0.001")
    folder = str(tmp_path_factory.mktemp("skewed"))
    hits = spark.read.parquet(f"{base}/hits.parquet")
    heavy = "GA7000000001.1700000000"
    day = hits.agg(F.max("day_of_data_capture")).first()[0]
    n_hits = hits.count() // 2
    meta = '{"dimensions": ["ga:dimension8", "ga:dimension2", "ga:dateHourMinute"], "metrics": ["ga:timeOnPage", "ga:pageviews"]}'
    epoch = int((dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)).timestamp())
    sessions_n = max(n_hits // 5, 1)
    extra = spark.range(n_hits).select(
        F.lit(heavy).alias("client_id"),
        F.lit(day).alias("day_of_data_capture"),
        F.concat(F.lit("t"), F.lpad((F.col("id") % sessions_n).cast("string"), 6, "0"), F.lit(f".{heavy}.{epoch}")).alias("session_id"),
        F.concat(F.lit(day.strftime("%Y%m%d")), F.lpad((F.col("id") / sessions_n).cast("int").cast("string"), 4, "0")).alias("date_hour_minute"),
        F.lit(meta).alias("json_meta"),
        F.concat(F.lit('{"dimensions": ["' + heavy + '", "t'), F.lpad((F.col("id") % sessions_n).cast("string"), 6, "0"),
                 F.lit('", "m"], "metrics": [{"values": ["'), (F.col("id") % 97).cast("string"), F.lit('", "1"]}]}')).alias("json_data"),
        (F.col("id") + 10**12).alias("ingest_seq"),
    )
    sess = spark.read.parquet(f"{base}/sessions.parquet")
    sess_meta = sess.select("json_meta").where(F.col("json_meta").contains("sessionDuration")).first()[0]
    names = ["ga:sessionDuration", "ga:uniquePageviews", "ga:transactions", "ga:transactionRevenue",
             "ga:uniquePurchases", "ga:searchResultViews", "ga:searchUniques", "ga:searchDepth", "ga:searchRefinements"]
    ordered_names = [n for n in sess_meta.split('"metrics": [')[1].replace('"', "").replace("]}", "").split(", ")]
    values = ", ".join('"1"' if n in names[:2] else '"0"' for n in ordered_names)
    heavy_sessions = extra.select("client_id", "day_of_data_capture", "session_id").distinct().select(
        "*",
        F.lit(sess_meta).alias("json_meta"),
        F.concat(F.lit('{"dimensions": ["' + heavy + '", "t", "Visits Without Site Search", "0"], "metrics": [{"values": ['),
                 F.lit(values), F.lit("]}]}")).alias("json_data"),
        F.lit(10**12).cast("long").alias("ingest_seq"),
    )
    heavy_index = heavy_sessions.select("client_id", "day_of_data_capture", "session_id",
                                        F.lit(2).alias("session_index"), "ingest_seq")
    heavy_stages = heavy_sessions.select("client_id", "day_of_data_capture", "session_id",
                                         F.lit("ALL_VISITS").alias("shopping_stage"), "ingest_seq")
    users = spark.read.parquet(f"{base}/users.parquet")
    user_meta, user_data = users.select("json_meta", "json_data").first()
    user_data = '{"dimensions": ["' + heavy + '", "desktop", "Comet", "x", "y"], "metrics": [{"values": ["0.0", "0.0", "1"]}]}'
    heavy_user = spark.createDataFrame([(heavy, day, user_meta, user_data, 10**12)], users.schema)
    additions = {"hits": extra, "sessions": heavy_sessions, "session_index": heavy_index,
                 "session_stages": heavy_stages, "users": heavy_user}
    for name in (*LANDING_TABLES, "weights", "config", "prediction_store", "requests", "report_pages"):
        df = spark.read.parquet(f"{base}/{name}.parquet")
        if name in additions:
            df = df.unionByName(additions[name].select(*df.columns))
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder, heavy


def test_heavy_visitor_spreads_over_tasks_and_scores_like_the_loop(spark, skewed_folder):
    folder, heavy = skewed_folder
    hits = spark.read.parquet(f"{folder}/hits.parquet")
    share = hits.where(F.col("client_id") == heavy).count() / hits.count()
    assert share > 0.3
    run = FunnelRun(spark, folder)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = (
            decode.by_session(hits.where(F.col("client_id") == heavy))
            .select(F.spark_partition_id().alias("p"))
            .distinct()
            .count()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert per_task > 1  # session-level work for one visitor runs in several tasks
    model = scoring.seeded_model(11)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        scored = scoring.score_sessions(run.session_rows, run.user_vectors, model, last_only=True)
        got = scored.where(F.col("client_id") == heavy).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    from test_scoring import score_visitor

    inputs = run.model_input().where(F.col("client_id") == heavy).collect()
    names = ["sessions_features", "hits_features", "sessions_hits_count", "shopping_stages"]
    history = {name: [v for block in sorted(inputs, key=lambda r: r.block) for v in block[name]] for name in names}
    assert len(got) == 1 and len(history["sessions_features"]) > 16  # the visitor spans several Arrow batches
    expected = score_visitor({"user_features": inputs[0].user_features, **history}, model)
    assert np.allclose([got[0][s] for s in specs.OUTPUT_STAGES], expected, atol=1e-12)
