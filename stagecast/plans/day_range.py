"""Predictions of many as-of days from one pass over the sessions.

A session lies on one capture day, so its vectors, its hits and the first
recurrent layer's result are the same whichever later day looks back at it.  They are
computed once.  Sums and newest values of a visitor change only on days when a row of its enters or
leaves the lookback, so they are kept per stretch of days in between, and the cohorts add up
stretches.  The second recurrent layer runs for all days together, with (as-of day, visitor) as the
key, for the days on which the visitor is active.  So a visitor with very many sessions is spread
over as many tasks as there are days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.operators import conform, features, scoring
from stagecast.plans.run import FunnelRun
from stagecast.sources.store import latest_per_key
from stagecast.sources.tables import day_between

DAY = "day_of_data_capture"


def _view(as_of: Column) -> Column:
    """A visitor as seen from a day, as one key that takes the place of the client id: ``2025-04-30 GA1.2``."""
    return F.concat_ws(" ", as_of.cast("string"), F.col("client_id"))


def visitor_states(run: FunnelRun, daily: DataFrame, active: DataFrame, first: dt.date, lookback: int) -> DataFrame:
    """What the days ``since`` to ``until`` see of a visitor: sums and newest values of the lookback, session count and brand.

    ``daily`` has the visitor's session totals by day.  A visitor has at most one row of each kind a day, so the
    windows stay small.  ``active`` marks the rows whose first day is one of the visitor's active days.
    """
    last = run.as_of
    day, from_day = F.unix_date(DAY), F.unix_date(F.greatest(F.col(DAY), F.lit(first)))

    users = run.user_features.select(
        "client_id", day.alias("since"), F.struct(DAY, "device_category", "browser").alias("newest"),
        "revenue_per_user", "transactions_per_user",
    )
    totals = daily.select("client_id", day.alias("since"), "transactions", "transaction_revenue", F.lit(True).alias("visited"))
    leaving = [df.select("client_id", (F.col("since") + lookback + 1).alias("since")) for df in (users, totals)]
    # Rows from before the range are seen from every day, so they are reduced to one per visitor first.
    index = conform.current_session_index(run.tables["session_index"], last).groupBy("client_id", from_day.alias("since"))
    index = index.agg(F.max("session_index").alias("session_count"), F.lit(True).alias("indexed"))
    brands = latest_per_key(run.tables["users_mobile_brand"].where(day_between(None, last)), specs.LANDING_KEYS["users_mobile_brand"])
    brands = brands.groupBy("client_id", from_day.alias("since")).agg(F.max(F.struct(DAY, "mobile_device_branding")).alias("brand"))
    marks = active.select("client_id", F.unix_date("as_of").alias("since"), F.lit(True).alias("active"))
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [users, totals, index, brands, marks, *leaving])

    visitor = Window.partitionBy("client_id").orderBy("since")
    recent, so_far = visitor.rangeBetween(-lookback, 0), visitor.rangeBetween(Window.unboundedPreceding, 0)
    newest = F.max("newest").over(recent)
    states = changes.where(F.col("client_id").isNotNull()).select(
        "client_id",
        F.greatest("since", F.unix_date(F.lit(first))).alias("since"),
        F.least(F.lead("since").over(visitor) - 1, F.unix_date(F.lit(last))).alias("until"),
        newest.isNotNull().alias("_known"),
        newest["device_category"].alias("device_category"),
        newest["browser"].alias("browser"),
        *[F.sum(c).over(recent).alias(c) for c in ("revenue_per_user", "transactions_per_user", "transactions", "transaction_revenue")],
        F.max("visited").over(recent).alias("visited"),
        F.max("session_count").over(so_far).alias("session_count"),
        F.max("indexed").over(so_far).alias("_indexed"),
        F.coalesce(F.max("brand").over(so_far)["mobile_device_branding"], F.lit(conform.NOT_SET)).alias("mobile_device_branding"),
        F.max("active").over(visitor.rangeBetween(0, 0)).alias("active"),
    )
    return states.where("since <= until AND _known AND _indexed").drop("_known", "_indexed")


def predictions_by_day(run: FunnelRun, first: dt.date, lookback: int, days: Sequence[dt.date] | None = None) -> DataFrame:
    """What daily runs from ``first`` to the run's own as-of day predict, each looking back ``lookback`` days.

    With ``days`` only runs of these days count.  The run's own lookback must reach from its as-of day to
    ``lookback`` days before ``first``.
    """
    last = run.as_of
    keys = ["client_id", "session_id"]
    active = scoring.active_days(run.tables["users"], first, last).withColumnRenamed(DAY, "as_of")
    active = run.keep(active if days is None else active.where(F.col("as_of").isin(list(days))), "active_days")

    session_days = run.session_features.groupBy(*keys).agg(F.min(DAY).alias(DAY))
    sessions = run.keep(run.conformed.consistent().sessions.join(session_days, keys), "sessions_clean")
    daily = sessions.groupBy("client_id", DAY).agg(
        F.sum("transactions").alias("transactions"), F.sum("transaction_revenue").alias("transaction_revenue")
    )
    states = run.keep(visitor_states(run, run.keep(daily, "session_totals"), active, first, lookback), "visitor_states")

    # Visitors of the same brand and browser that are seen over the same days add up before the days are told apart.
    alike = states.where("visited").groupBy("since", "until", "mobile_device_branding", "browser").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("transaction_revenue").alias("transaction_revenue"),
        F.count(F.lit(1)).alias("visitors"),
    )
    by_day = run.keep(alike.withColumn("as_of", F.explode(F.sequence("since", "until"))), "cohort_inputs")
    users = states.where("active").drop("transactions", "transaction_revenue").withColumnRenamed("since", "as_of")
    users = features.join_cohorts(users, by_day, within=["as_of"], visitors="visitors")
    vectors = features.user_vectors(users.withColumn("client_id", _view(F.date_from_unix_date("as_of"))))

    # These are the complete sessions of complete visitors, so hits and stages are cut to them in one join.
    scored_sessions = run.keep(conform.restrict(sessions, active, "client_id"), "active_sessions")
    hits = conform.restrict(run.conformed.hits, scored_sessions, keys).drop(DAY)
    stages = conform.restrict(run.conformed.stage_sets, scored_sessions, keys).withColumnRenamed("stage_label", "shopping_stage")
    rows = features.session_rows(conform.ConsistentTables(users, scored_sessions, hits, stages))
    rows = rows.join(scored_sessions.groupBy(*keys).agg(F.min(DAY).alias(DAY)), keys)
    embedded = run.keep(scoring.session_embeddings(rows, run.model, also=[DAY]), "embedded")
    seen = F.col("as_of").between(F.col(DAY), F.date_add(DAY, lookback))
    histories = embedded.join(active, "client_id").where(seen).withColumn("client_id", _view(F.col("as_of"))).drop("as_of", DAY)
    scored = scoring.session_stream_scores(histories, vectors, run.model).where("is_last")
    return scored.select(
        F.substr("client_id", F.lit(12)).alias("client_id"),
        F.substring("client_id", 1, 10).cast("date").alias("prediction_date"),
        *specs.OUTPUT_STAGES,
    )
