"""Cohort ratios from per-visitor pre-sums equal a brute-force pass over session rows."""

import random
from collections import defaultdict

import pytest

from stagecast import specs
from stagecast.operators import features, ranges
from stagecast.plans.run import FunnelRun
from conftest import data_dir


@pytest.mark.parametrize("by, prefix", [("mobile_device_branding", "device"), ("browser", "browser")])
def test_cohort_ratios_match_session_level_brute_force(spark, by, prefix):
    c = FunnelRun(spark, data_dir("sf0.01"), materialize=True).consistent
    rows = features.user_sessions(c.users, c.sessions).collect()
    tx, rev, clients = defaultdict(float), defaultdict(float), defaultdict(set)
    for r in rows:
        tx[r[by]] += r["transactions"]
        rev[r[by]] += r["transaction_revenue"]
        clients[r[by]].add(r["client_id"])
    got = {r[by]: r for r in features.cohort_ratios(features.cohort_inputs(c.users, c.sessions), by, prefix).collect()}
    assert set(got) == set(tx)
    for key in tx:
        assert got[key][f"{prefix}_transactions_per_user"] == pytest.approx(tx[key] / len(clients[key]))
        expected = rev[key] / (tx[key] + specs.COHORT_EPSILON)
        assert got[key][f"{prefix}_revenue_per_transaction"] == pytest.approx(expected)


def test_blocks_of_any_size_join_to_the_same_history(spark):
    run = FunnelRun(spark, data_dir("sf0.001"), materialize=True)
    names = ["sessions_features", "hits_features", "sessions_hits_count", "shopping_stages"]

    def joined(rows, names):
        whole = defaultdict(lambda: {name: [] for name in names})
        for row in sorted(rows, key=lambda r: (r.client_id, r.block)):
            for name in names:
                whole[row.client_id][name] += row[name]
        return dict(whole)

    small, large = run.model_input(2).collect(), run.model_input(10**6).collect()
    assert max(len(r.sessions_features) for r in small) == 2 < max(len(r.sessions_features) for r in large)
    assert joined(small, names) == joined(large, names) and len({r.client_id for r in large}) == len(large)
    shifted = joined(features.previous_session_inputs(run.ordered_sessions, 3).collect(), ["previous_sessions", "previous_stages"])
    for client, history in joined(large, names).items():
        assert shifted[client]["previous_sessions"] == [[0.0] * specs.SESSION_WIDTH, *history["sessions_features"][:-1]]
        assert shifted[client]["previous_stages"] == [[0.0] * specs.STAGE_WIDTH, *history["shopping_stages"][:-1]]


def test_a_group_spread_over_ranges_keeps_its_order(spark, scratch_dir):
    draw = random.Random(4)
    rows = [("heavy" if i % 3 else f"v{i % 50}", f"s{draw.random()}", i) for i in range(3000)]

    def store(df):
        df.write.parquet(scratch_dir + "/rows")
        return spark.read.parquet(scratch_dir + "/rows")

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "client STRING, session STRING, n INT").repartition(4)
        ranged = ranges.in_ranges(df, "client", ["session"], store)
        assert ranged.where("client = 'heavy'").select(ranges.RANGE).distinct().count() > 3
        placed = ranges.with_place(ranged, "client", ["session"])
        found = ranges.with_previous(placed, "client", ["session"], {"n": "previous"}).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    histories = defaultdict(list)
    for client, session, n in sorted(rows):
        histories[client].append(n)
    expected = {(c, i, n, h[i - 1] if i else None) for c, h in histories.items() for i, n in enumerate(h)}
    assert {(r.client, r.place, r.n, r.previous) for r in found} == expected and len(found) == 3000
