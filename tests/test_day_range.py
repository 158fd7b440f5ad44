"""Scoring many days together: what it keeps per visitor, and that the lookback is decoded once."""

import datetime as dt
import os
from types import SimpleNamespace

from pyspark.sql import functions as F

from stagecast.operators import decode
from stagecast.plans import daily
from stagecast.plans.day_range import visitor_states
from stagecast.sources.tables import SCHEMAS
from conftest import data_dir

FIRST, LAST, LOOKBACK = dt.date(2025, 4, 1), dt.date(2025, 5, 30), 40


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


def test_a_visitor_has_one_row_for_all_days_that_see_the_same(spark):
    # Made-up visitor: two active days, one of them before the range, and a session on the second.
    users = [("GA1.1", day(-5), "mobile", "Safari", 1.0, 0.0), ("GA1.1", day(10), "desktop", "Chrome", 2.0, 1.0)]
    columns = "client_id STRING, day_of_data_capture DATE, device_category STRING, browser STRING, revenue_per_user DOUBLE, transactions_per_user DOUBLE"
    index = [("GA1.1", day(-5), "a", 3, 1), ("GA1.1", day(10), "b", 4, 2)]
    brands = [("GA1.1", day(10), "Apple", 1)]
    run = SimpleNamespace(
        as_of=LAST,
        user_features=spark.createDataFrame(users, columns),
        tables={
            "session_index": spark.createDataFrame(index, SCHEMAS["session_index"]),
            "users_mobile_brand": spark.createDataFrame(brands, SCHEMAS["users_mobile_brand"]),
        },
    )
    totals = spark.createDataFrame(
        [("GA1.1", day(10), 1.0, 9.0)], "client_id STRING, day_of_data_capture DATE, transactions DOUBLE, transaction_revenue DOUBLE"
    )
    active = spark.createDataFrame([("GA1.1", day(10))], "client_id STRING, as_of DATE")
    states = visitor_states(run, totals, active, FIRST, LOOKBACK)
    dates = [F.date_from_unix_date(c).alias(c) for c in ("since", "until")]
    rows = states.select(
        *dates, "browser", "revenue_per_user", "session_count", "mobile_device_branding", "transaction_revenue", "active"
    ).orderBy("since")
    assert [tuple(r) for r in rows.collect()] == [
        (day(0), day(9), "Safari", 1.0, 3, "(not set)", None, None),
        (day(10), day(35), "Chrome", 3.0, 4, "Apple", 9.0, True),
        (day(36), day(50), "Chrome", 2.0, 4, "Apple", 9.0, None),
    ]


def test_a_cycle_over_two_days_decodes_each_table_once(spark, scratch_dir, monkeypatch):
    decoded, typed_table = [], decode.typed_table

    def counted(landing, table, *args, **kwargs):
        decoded.append(table)
        return typed_table(landing, table, *args, **kwargs)

    base, folder, out = data_dir("sf0.001"), f"{scratch_dir}/tables", f"{scratch_dir}/out"
    os.makedirs(folder)
    for name in os.listdir(base):
        if name != "report_pages.parquet":
            os.symlink(f"{base}/{name}", f"{folder}/{name}")
    pages = spark.read.parquet(f"{base}/report_pages.parquet")
    later = pages.withColumns({"page_id": F.col("page_id") + 1_000_000, "day_of_data_capture": F.date_add("day_of_data_capture", 1)})
    pages.unionByName(later).write.parquet(f"{folder}/report_pages.parquet")
    monkeypatch.setattr(decode, "typed_table", counted)
    daily.daily_cycle(spark, folder, out=out)
    assert spark.read.parquet(f"{out}/prediction_stats").count() == 2
    assert sorted(decoded) == sorted(decode.TYPED_NAMES)
