"""One prediction run over a folder of landing tables: the shared, lazily built plan.

``FunnelRun`` wires the operators together for one as-of day.  Every
property is a lazy DataFrame, built once and reused, so a job that needs
several intermediate results (for example the conform step and the model
input) plans them from the same scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecast.operators import conform, decode, features, scoring
from stagecast.session import run_dir
from stagecast.sources.config import RunSettings
from stagecast.sources.tables import Tables, as_date, day_between


# Sessions of a visitor in one row of the model's input.
BLOCK_SESSIONS = 64


def newest_landed_day(users: DataFrame) -> dt.date:
    """The newest capture day in a landing table (one aggregate over the day column)."""
    return users.agg(F.max("day_of_data_capture")).first()[0]


class FunnelRun:
    """Landing tables of one folder, seen from one as-of day.

    With ``materialize=True`` the results that several later steps reuse
    (hits with products, complete sessions and visitors, the consistent users
    and sessions) are written to a run folder under ``spark.checkpoint.dir``
    as soon as they are first needed.  That keeps each later plan short (every landing
    table is scanned once per run instead of once per branch) and cuts the
    lineage, so a lost executor recomputes from the checkpoint rather than
    from the landing tables.  Single-result queries leave it off and stay
    one lazy plan.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        as_of=None,
        settings: RunSettings | None = None,
        materialize: bool = False,
        typed: dict[str, DataFrame] | None = None,
        tables: Tables | None = None,
    ):
        self.spark = spark
        self.base = base
        self.tables = tables or Tables(spark, base)
        self._as_of = as_of
        self._settings = settings
        self.materialize = materialize
        self._typed = typed
        self._folder = None
        self._steps = 0

    def keep(self, df: DataFrame, name: str = "step") -> DataFrame:
        """Write a reused intermediate result to the run folder and read it back, when materializing.

        One computation and one write; the read-back plan starts at the
        written files, and the files' real sizes let adaptive execution
        broadcast the small ones.
        """
        return self.store(df, name) if self.materialize else df

    def store(self, df: DataFrame, name: str = "step") -> DataFrame:
        """Write a result to the run folder and read it back, whether materializing or not."""
        if self._folder is None:
            self._folder = run_dir(self.spark, "run")
        self._steps += 1
        path = f"{self._folder}/{self._steps:02d}-{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def settings(self) -> RunSettings:
        return self._settings or RunSettings.from_table(self.tables["config"])

    @cached_property
    def as_of(self) -> dt.date:
        return as_date(self._as_of) if self._as_of is not None else newest_landed_day(self.tables["users"])

    @property
    def lookback(self) -> tuple[dt.date, dt.date]:
        return decode.lookback_window(self.as_of, self.settings.prediction_days)

    # typed tables -----------------------------------------------------------------

    def _typed_table(self, name: str, table: str) -> DataFrame:
        """A typed table of the lookback: decoded here, or cut from tables decoded for a wider range."""
        if self._typed is not None:
            return self._typed[name].where(day_between(*self.lookback))
        if table == "product_info":
            return decode.product_features(self.tables[table], self.as_of, self.settings.prediction_days)
        return decode.typed_table(self.tables[table], table, *self.lookback)

    @cached_property
    def user_features(self) -> DataFrame:
        return self._typed_table("user_features", "users")

    @cached_property
    def session_features(self) -> DataFrame:
        return self._typed_table("session_features", "sessions")

    @cached_property
    def hit_features(self) -> DataFrame:
        return self._typed_table("hit_features", "hits")

    @cached_property
    def product_features(self) -> DataFrame:
        return self._typed_table("product_features", "product_info")

    # conform ----------------------------------------------------------------------

    @cached_property
    def conformed(self) -> conform.Conformed:
        return conform.Conformed(
            conform.ConformInputs(
                user_features=self.user_features,
                session_features=self.session_features,
                hit_features=self.hit_features,
                product_features=self.product_features,
                session_index=self.tables["session_index"],
                brands=self.tables["users_mobile_brand"],
                stages=self.tables["session_stages"],
                as_of=self.as_of,
            ),
            keep=self.keep,
        )

    @cached_property
    def consistent(self) -> conform.ConsistentTables:
        c = self.conformed.consistent()
        # Users and sessions feed the cohorts, the vectors and the sequences; hits and stages are
        # read once, from the already written complete-session and complete-visitor sets.
        return conform.ConsistentTables(
            self.keep(c.users, "users_clean"), self.keep(c.sessions, "sessions_clean"), c.hits, c.stages
        )

    # features ---------------------------------------------------------------------

    @cached_property
    def session_rows(self) -> DataFrame:
        return features.session_rows(self.consistent)

    @cached_property
    def users_with_cohorts(self) -> DataFrame:
        return features.users_with_cohorts(self.consistent.users, self.consistent.sessions)

    @cached_property
    def user_vectors(self) -> DataFrame:
        return features.user_vectors(self.users_with_cohorts)

    @cached_property
    def ordered_sessions(self) -> DataFrame:
        return features.ordered_sessions(self.session_rows, self.store)

    def model_input(self, block_sessions: int = BLOCK_SESSIONS) -> DataFrame:
        return features.model_input(self.ordered_sessions, self.user_vectors, block_sessions)

    # scoring ----------------------------------------------------------------------

    @cached_property
    def model(self) -> scoring.Model:
        return scoring.load_model(self.tables["weights"], self.settings.model_version)

    @cached_property
    def active_clients(self) -> DataFrame:
        return scoring.active_clients(self.tables["users"], self.as_of)

    @cached_property
    def active_session_rows(self) -> DataFrame:
        """Session rows of the visitors active on the as-of day.

        The consistent sessions, hits and stages are cut to active visitors
        before any hit-level grouping, so a daily run builds hit sequences
        for the day's visitors only.  The cohort ratios still come from every
        complete visitor.
        """
        c = self.consistent
        active = self.active_clients

        def only(df: DataFrame) -> DataFrame:
            return conform.restrict(df, active, "client_id")

        return features.session_rows(conform.ConsistentTables(c.users, only(c.sessions), only(c.hits), only(c.stages)))

    def predictions(self) -> DataFrame:
        return scoring.predictions(self.active_session_rows, self.user_vectors, self.model, self.as_of)

    def session_scores(self) -> DataFrame:
        return scoring.score_sessions(self.session_rows, self.user_vectors, self.model)
