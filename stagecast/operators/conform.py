"""Make the typed tables consistent: one view of each visitor, session, hit and stage.

A session is complete when it has an indexed session row, hits and funnel
stages; a visitor is complete when it has typed user rows, a session count and
at least one complete session.  Only complete sessions and visitors reach the
model.  Session-level joins run on ``(client_id, session_id)`` and reuse the
partitioning that the decode step set up; visitor-level joins run on the much
smaller per-visitor rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.functions.stages import canonical_stage, is_funnel_stage
from stagecast.sources.store import latest_per_key
from stagecast.sources.tables import day_between

NOT_SET = "(not set)"


def session_count(session_index: DataFrame, as_of) -> DataFrame:
    """Highest running session index per visitor over index rows up to ``as_of`` (no lower bound)."""
    rows = latest_per_key(session_index.where(day_between(None, as_of)), specs.LANDING_KEYS["session_index"])
    return rows.groupBy("client_id").agg(F.max("session_index").alias("session_count"))


def current_session_index(session_index: DataFrame, as_of) -> DataFrame:
    """Latest index row per (client, day, session) up to ``as_of``."""
    rows = session_index.where(day_between(None, as_of)).repartition("client_id", "session_id")
    return latest_per_key(rows, specs.LANDING_KEYS["session_index"])


def user_rollup(user_features: DataFrame) -> DataFrame:
    """One row per visitor: newest day's device and browser, summed revenue and transactions."""
    newest = F.max_by(F.struct("device_category", "browser"), "day_of_data_capture").alias("_newest")
    return user_features.groupBy("client_id").agg(
        newest,
        F.sum("revenue_per_user").alias("revenue_per_user"),
        F.sum("transactions_per_user").alias("transactions_per_user"),
    ).select(
        "client_id",
        F.col("_newest.device_category").alias("device_category"),
        F.col("_newest.browser").alias("browser"),
        "revenue_per_user",
        "transactions_per_user",
    )


def brand_rollup(brands: DataFrame, as_of) -> DataFrame:
    """The device brand of each visitor's newest day up to ``as_of``, as stored."""
    rows = latest_per_key(brands.where(day_between(None, as_of)), specs.LANDING_KEYS["users_mobile_brand"])
    return rows.groupBy("client_id").agg(
        F.max_by("mobile_device_branding", "day_of_data_capture").alias("mobile_device_branding")
    )


def users_with_brand(rollup: DataFrame, brand: DataFrame) -> DataFrame:
    """Attach the brand; a visitor without one gets '(not set)'."""
    return rollup.join(brand, "client_id", "left").withColumn(
        "mobile_device_branding", F.coalesce(F.col("mobile_device_branding"), F.lit(NOT_SET))
    )


def funnel_stages(stages: DataFrame, as_of=None, start=None) -> DataFrame:
    """Stage rows of the five funnel stages in ``[start, as_of]``."""
    return stages.where(day_between(start, as_of) & is_funnel_stage(F.col("shopping_stage")))


def session_stage_sets(stages: DataFrame, as_of) -> DataFrame:
    """Per session: the sorted distinct funnel stages it reached and their canonical label.

    A session has at most five distinct stages, so the collected set is bounded.
    """
    rows = funnel_stages(stages, as_of).repartition("client_id", "session_id")
    sets = rows.groupBy("client_id", "session_id").agg(F.array_sort(F.collect_set("shopping_stage")).alias("stages"))
    return sets.withColumn("stage_label", canonical_stage(F.col("stages")))


def sessions_with_index(session_features: DataFrame, index_rows: DataFrame) -> DataFrame:
    """Attach the running session index, matching on (client, session) and ignoring the day."""
    idx = index_rows.select("client_id", "session_id", "session_index")
    return session_features.join(idx, ["client_id", "session_id"], "inner")


def hits_with_products(hit_features: DataFrame, product_features: DataFrame) -> DataFrame:
    """Left-join product metrics to hits by (client, session, day, minute), zeros when none.

    A minute with two products yields two rows that repeat the time on page.
    """
    keys = ["client_id", "session_id", "day_of_data_capture", "date_hour_minute"]
    products = product_features.select(*keys, *specs.PRODUCT_METRICS)
    joined = hit_features.join(products, keys, "left")
    # Only a minute without products counts as zero: a product's NaN is a value and stays.
    joined = joined.withColumns({m: F.coalesce(m, F.lit(0.0)) for m in specs.PRODUCT_METRICS})
    return joined.select(
        "client_id", "day_of_data_capture", "session_id", "date_hour_minute", "time_on_page", *specs.PRODUCT_METRICS
    )


def hits_per_session(hits: DataFrame) -> DataFrame:
    """Hit rows with a minute per session, after the product fan-out."""
    return hits.groupBy("client_id", "session_id").agg(F.count("date_hour_minute").alias("hits"))


def complete_sessions(swi: DataFrame, hits: DataFrame, stage_sets: DataFrame) -> DataFrame:
    """Sessions present in the indexed sessions, the hits and the stage sets, each once."""
    keys = ["client_id", "session_id"]
    return (
        stage_sets.select(*keys)
        .join(swi.select(*keys), keys, "left_semi")
        .join(hits.select(*keys), keys, "left_semi")
    )


def users_with_session_count(user_features: DataFrame, counts: DataFrame) -> DataFrame:
    """Typed user rows of visitors that have a session count; the rest drop out."""
    return user_features.join(counts, "client_id", "inner")


def complete_clients(uwsc: DataFrame, complete: DataFrame) -> DataFrame:
    """Visitors with counted user rows and at least one complete session."""
    return uwsc.select("client_id").distinct().join(complete.select("client_id"), "client_id", "left_semi")


def restrict(df: DataFrame, ids: DataFrame, keys) -> DataFrame:
    """Keep rows whose key appears in ``ids``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.join(ids.select(*keys), keys, "left_semi")


@dataclass
class ConsistentTables:
    """The four consistent tables handed to the feature step."""

    users: DataFrame  # one row per complete visitor
    sessions: DataFrame  # complete sessions of complete visitors, without the day
    hits: DataFrame  # hit rows after the product fan-out, without the day
    stages: DataFrame  # canonical stage per complete session

    def as_dict(self) -> dict[str, DataFrame]:
        return {"users": self.users, "sessions": self.sessions, "hits": self.hits, "stages": self.stages}


@dataclass
class ConformInputs:
    """Everything the conform step reads, already typed and windowed."""

    user_features: DataFrame
    session_features: DataFrame
    hit_features: DataFrame
    product_features: DataFrame
    session_index: DataFrame  # landing log
    brands: DataFrame  # landing log
    stages: DataFrame  # landing log
    as_of: object


class Conformed:
    """Intermediate results of the conform step, built lazily and shared."""

    def __init__(self, inputs: ConformInputs, keep=None):
        """``keep`` may checkpoint results that several later steps reuse."""
        keep = keep or (lambda df, name: df)
        self.i = inputs
        as_of = inputs.as_of
        self.counts = session_count(inputs.session_index, as_of)
        self.index_rows = current_session_index(inputs.session_index, as_of)
        self.swi = sessions_with_index(inputs.session_features, self.index_rows)
        joined = hits_with_products(inputs.hit_features, inputs.product_features)
        self.hits = keep(joined, "hits_with_products")
        self.stage_sets = session_stage_sets(inputs.stages, as_of)
        # Products never add or drop a session's hits, so they are joined for completeness only if that is done already.
        present = inputs.hit_features if self.hits is joined else self.hits
        self.complete_sessions = keep(complete_sessions(self.swi, present, self.stage_sets), "complete_sessions")
        self.uwsc = users_with_session_count(inputs.user_features, self.counts)
        self.complete_clients = keep(complete_clients(self.uwsc, self.complete_sessions), "complete_clients")

    def keep_complete_sessions(self) -> DataFrame:
        cols = ["client_id", "session_id", "session_index", "search_used", *specs.SESSION_METRICS]
        return restrict(self.swi, self.complete_sessions, ["client_id", "session_id"]).select(*cols)

    def users_clean(self) -> DataFrame:
        users = restrict(self.uwsc, self.complete_clients, "client_id")
        newest = F.max_by(F.struct("device_category", "browser", "session_count"), "day_of_data_capture")
        rolled = users.groupBy("client_id").agg(
            newest.alias("_n"),
            F.sum("revenue_per_user").alias("revenue_per_user"),
            F.sum("transactions_per_user").alias("transactions_per_user"),
        ).select(
            "client_id",
            F.col("_n.device_category").alias("device_category"),
            F.col("_n.browser").alias("browser"),
            "revenue_per_user",
            "transactions_per_user",
            F.col("_n.session_count").alias("session_count"),
        )
        brand = restrict(brand_rollup(self.i.brands, self.i.as_of), self.complete_clients, "client_id")
        return users_with_brand(rolled, brand)

    def consistent(self) -> ConsistentTables:
        sessions = restrict(self.keep_complete_sessions(), self.complete_clients, "client_id")
        hits = restrict(
            restrict(self.hits, self.complete_sessions, ["client_id", "session_id"]), self.complete_clients, "client_id"
        ).drop("day_of_data_capture")
        stages = restrict(
            restrict(self.stage_sets, self.complete_sessions, ["client_id", "session_id"]),
            self.complete_clients,
            "client_id",
        ).select("client_id", "session_id", F.col("stage_label").alias("shopping_stage"))
        return ConsistentTables(self.users_clean(), sessions, hits, stages)
