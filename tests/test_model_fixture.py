"""A hand-worked case: three visitors over two days, with exact expected model input.

The visitors, sessions and hits are made up for the test.  Expected vectors
were worked out by hand from the scaling bounds, the cohort ratios and the
stage rules.
"""

import datetime as dt
import json

import numpy as np
import pytest

from stagecast import specs
from stagecast.operators import scoring
from stagecast.plans.run import FunnelRun
from stagecast.sources.config import RunSettings

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
EPOCH = {D1: 1704067200, D2: 1704153600}
SESSION_METRICS = [
    "ga:sessionDuration", "ga:uniquePageviews", "ga:transactions", "ga:transactionRevenue", "ga:uniquePurchases",
    "ga:searchResultViews", "ga:searchUniques", "ga:searchDepth", "ga:searchRefinements",
]
PRODUCT_METRICS = [f.report_name for f in specs.PRODUCT_FIELDS]


def pair(dim_names, metric_names, dims, values):
    meta = json.dumps({"dimensions": dim_names, "metrics": metric_names})
    data = json.dumps({"dimensions": dims, "metrics": [{"values": [str(v) for v in values]}]})
    return meta, data


def sid(token, client, day):
    return f"{token}.{client}.{EPOCH[day]}"


def fixture_tables(spark, folder):
    seq = iter(range(1, 10_000))
    users = []
    for client, device, browser, days in [
        ("GA1.1", "mobile", "Chrome", [D1, D2]), ("GA2.2", "desktop", "Firefox", [D1]), ("GA3.3", "tablet", "Safari", [D2]),
    ]:
        for day in days:
            m, d = pair(["ga:dimension8", "ga:deviceCategory", "ga:browser", "ga:city", "ga:country"],
                        ["ga:revenuePerUser", "ga:transactionsPerUser", "ga:sessions"],
                        [client, device, browser, "c", "k"], [0, 0, 1])
            users.append((client, day, m, d, next(seq)))
    brands = [("GA1.1", D1, "Apple", next(seq)), ("GA1.1", D2, "Apple", next(seq)), ("GA3.3", D2, "Apple", next(seq))]
    sessions, index, stages = [], [], []
    session_defs = [
        ("GA1.1", "s1", D1, 2, [120, 3, 0, 0, 0, 0, 0, 0, 0], 0, "Visits Without Site Search", ["PRODUCT_VIEW"]),
        ("GA1.1", "s2", D2, 3, [600, 5, 1, 2000, 1, 0, 0, 0, 0], 1, "Visits With Site Search", list(specs.FUNNEL_STAGES)),
        ("GA2.2", "s1", D1, 1, [0, 1, 0, 0, 0, 0, 0, 0, 0], 0, "Visits Without Site Search", ["ALL_VISITS", "ADD_TO_CART"]),
        ("GA3.3", "s1", D2, 1, [0, 1, 0, 0, 0, 0, 0, 0, 0], 0, "Visits Without Site Search", ["ALL_VISITS"]),
    ]
    for client, token, day, idx, metrics, since, search, raw in session_defs:
        m, d = pair(["ga:dimension8", "ga:dimension2", "ga:searchUsed", "ga:daysSinceLastSession"], SESSION_METRICS,
                    [client, token, search, str(since)], metrics)
        sessions.append((client, day, sid(token, client, day), m, d, next(seq)))
        index.append((client, day, sid(token, client, day), idx, next(seq)))
        stages += [(client, day, sid(token, client, day), s, next(seq)) for s in raw]
    hits = []
    for client, token, day, minute, top in [
        ("GA1.1", "s1", D1, "202401011000", 30), ("GA1.1", "s2", D2, "202401021100", 60),
        ("GA1.1", "s2", D2, "202401021105", 2000), ("GA2.2", "s1", D1, "202401011200", 0),
    ]:
        m, d = pair(["ga:dimension8", "ga:dimension2", "ga:dateHourMinute"], ["ga:timeOnPage", "ga:pageviews"],
                    [client, token, minute], [top, 1])
        hits.append((client, day, sid(token, client, day), minute, m, d, next(seq)))
    products = []
    for name, values in [("p1", [0, 0, 0, 0, 0, 1, 0]), ("p2", [1, 1, 0, 0, 0, 0, 0])]:
        m, d = pair(["ga:dimension8", "ga:dimension2", "ga:dateHourMinute", "ga:productName"], PRODUCT_METRICS,
                    ["GA1.1", "s2", "202401021100", name], values)
        products.append(("GA1.1", D2, sid("s2", "GA1.1", D2), name, "202401021100", m, d, next(seq)))
    weights = [("zero", pos, name, list(shape), [0.0] * int(np.prod(shape)))
               for pos, (name, shape) in enumerate(specs.MODEL_LAYOUT)]
    config = [("stage_prediction", "days_prediction_interval", "60"), ("stage_prediction", "days_training_interval", "60"),
              ("stage_prediction", "model_version", "zero"), ("stage_prediction", "stage_threshold", "0.5")]
    from stagecast.sources.tables import SCHEMAS

    for name, rows in [("users", users), ("users_mobile_brand", brands), ("sessions", sessions),
                       ("session_index", index), ("session_stages", stages), ("hits", hits),
                       ("product_info", products), ("weights", weights), ("config", config)]:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def fixture_run(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture"))
    fixture_tables(spark, folder)
    return FunnelRun(spark, folder, as_of=D2)


def close(a, b):
    return np.allclose(np.asarray(a, dtype=float), np.asarray(b, dtype=float), atol=5e-7)


def test_model_input_matches_hand_worked_vectors(fixture_run):
    rows = {r["client_id"]: r for r in fixture_run.model_input().collect()}
    assert set(rows) == {"GA1.1", "GA2.2"}  # GA3.3 has no hits
    a = rows["GA1.1"]
    assert close(a["user_features"], [0.000317, 1, 0.804029, 1, 0.172242, 1, 0, 0])
    assert close(a["sessions_features"], [
        [0.010011, 0.017544, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 1],
        [0.052914, 0.035088, 1, 0.446728, 0.2, 0.006711, 0, 0, 0, 0, 1, 0, 0, 1],
    ])
    zeros = [0.0] * 8
    assert close(a["hits_features"], [
        [[0.020675, 0, 0, 0, 0, 0, 0, 0], zeros, zeros],
        [[0.041351, 0, 0, 0, 0, 1, 0, 1], [0.041351, 0.5, 0, 0, 0, 0, 0, 0], [1, 0, 0, 0, 0, 0, 0, 0]],
    ])
    assert a["sessions_hits_count"] == [1, 3]
    assert close(a["shopping_stages"], [[1, 0, 0, 0, 0, 0], [0, 0, 0, 1, 0, 0]])
    b = rows["GA2.2"]
    assert close(b["user_features"], [0, 0, 0, 0, 0, 0, 1, 0])
    assert close(b["sessions_features"], [[0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0]])
    assert close(b["hits_features"], [[zeros]])
    assert b["sessions_hits_count"] == [1]
    assert close(b["shopping_stages"], [[0, 1, 0, 0, 0, 0]])


def test_zero_weights_score_one_visitor_at_one_half(fixture_run):
    preds = fixture_run.predictions().collect()
    assert [r["client_id"] for r in preds] == ["GA1.1"]  # the only active visitor with model input
    assert all(preds[0][s] == 0.5 for s in specs.OUTPUT_STAGES)
    stats = scoring.day_stats(fixture_run.predictions(), D2).collect()[0]
    assert stats["total_predictions"] == 1 and all(stats[s] == 0 for s in specs.OUTPUT_STAGES)


def test_settings_come_from_the_settings_table(fixture_run):
    assert fixture_run.settings == RunSettings(60, 60, "zero", 0.5)
