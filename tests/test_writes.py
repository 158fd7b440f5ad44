"""Jobs that write: refreshes leave no stale rows, snapshots read back unchanged."""

import os

from stagecast import specs
from stagecast.plans import daily
from stagecast.plans.run import FunnelRun
from stagecast.sources.store import snapshot
from stagecast.testing import row_multiset
from conftest import data_dir


def test_refresh_replaces_the_whole_layer_and_keeps_stored_predictions(spark, scratch_dir):
    base = data_dir("sf0.001")
    summary = {r["table"]: r for r in daily.table_refresh(spark, base, out=scratch_dir).collect()}
    typed = spark.read.parquet(os.path.join(scratch_dir, "session_features"))
    cols = ["client_id", "day_of_data_capture", "session_id", *specs.SESSION_METRICS, "search_used"]
    assert row_multiset(typed.collect(), cols) == row_multiset(FunnelRun(spark, base).session_features.collect(), cols)
    stored = spark.read.parquet(f"{base}/prediction_store.parquet")
    assert summary["predictions"]["rows"] == stored.count()


def test_snapshot_reads_back_unchanged(spark, scratch_dir):
    tables = FunnelRun(spark, data_dir("sf0.001")).consistent.as_dict()
    written = snapshot(spark, tables, scratch_dir)
    for name, df in tables.items():
        assert row_multiset(written[name].collect(), df.columns) == row_multiset(df.collect(), df.columns), name
