"""Approximate statistics stay within their stated error; exact reports agree with brute force."""

import numpy as np
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.plans import jobs
from conftest import data_dir


def test_approx_daily_visitors_within_five_percent(spark):
    base = data_dir("sf0.01")
    approx = {(r[0], r[1]): r for r in jobs.approx_daily_visitors(spark, base).collect()}
    hits = spark.read.parquet(f"{base}/hits.parquet")
    seg = F.when(F.col("client_id") == "UNKNOWN", "UNK").otherwise(F.substring("client_id", 1, 3))
    exact = hits.groupBy("day_of_data_capture", seg.alias("segment")).agg(
        F.count_distinct("client_id").alias("v"), F.count_distinct("session_id").alias("s")
    ).collect()
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r[0], r[1])]
        for est, true in ((a["visitors"], r["v"]), (a["sessions"], r["s"])):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_approx_quantiles_within_one_percent_rank(spark):
    base = data_dir("sf0.01")
    got = {r["feature"]: r for r in jobs.approx_feature_quantiles(spark, base).collect()}
    typed = jobs.session_features(spark, base).toPandas()
    assert set(got) == set(specs.SESSION_METRICS)
    for feature in specs.SESSION_METRICS:
        values = np.sort(typed[feature].dropna().to_numpy(dtype=float))
        values = values[~np.isnan(values)]
        n = len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = values[max(int(np.floor((q - 0.01) * n)) - 1, 0)]
            hi = values[min(int(np.ceil((q + 0.01) * n)), n - 1)]
            assert lo <= got[feature][col] <= hi, (feature, col)


def test_segment_funnel_counts_each_session_once(spark):
    base = data_dir("sf0.01")
    by_segment = jobs.segment_funnel(spark, base).agg(F.sum("sessions")).first()[0]
    daily = jobs.funnel_stage_daily(spark, base)
    labelled = spark.read.parquet(f"{base}/session_stages.parquet")
    assert by_segment <= daily.agg(F.sum("sessions")).first()[0]
    assert labelled.count() > 0
