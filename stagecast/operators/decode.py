"""Decode the JSON landing tables of a lookback window into typed tables.

Each landing table is pruned to ``[as_of - N, as_of]`` first (a predicate on
the day column, pushed into the scan) and parsed where it is read, so only the
wanted typed fields are shuffled.  It is then collapsed to the latest write per intended
key.  Rows whose JSON cannot be decoded are set aside with a reason instead of failing the run.

Session-level tables (sessions, hits, products) are hash-partitioned by
``(client_id, session_id)`` before the latest-write collapse.  That one
exchange also satisfies every later join and grouping on those keys, and it
spreads a visitor with thousands of sessions over many tasks; a single
session is bounded by the minutes of one day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.functions.report_json import (
    DATA_SCHEMA,
    META_SCHEMA,
    decode_fields,
    parse_json,
    parsed_ok,
    with_names_values,
)
from stagecast.sources.store import latest_per_key
from stagecast.sources.tables import as_date, day_between

SESSION_KEYS = ("client_id", "session_id")


def lookback_window(as_of, days: int) -> tuple[dt.date, dt.date]:
    """``[as_of - days, as_of]``: the same days for an on-time run and a backfill."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days), end


def window_split(day_col, today, prediction_days: int, training_days: int):
    """Label a day 'prediction' ([today-P, today-1]), 'training' ([today-P-T, today-P-1]) or 'none'."""
    today = as_date(today)
    p_start = today - dt.timedelta(days=prediction_days)
    t_start = p_start - dt.timedelta(days=training_days)
    return (
        F.when(day_col.between(F.lit(p_start), F.lit(today - dt.timedelta(days=1))), F.lit("prediction"))
        .when(day_col.between(F.lit(t_start), F.lit(p_start - dt.timedelta(days=1))), F.lit("training"))
        .otherwise(F.lit("none"))
    )


def by_session(df: DataFrame) -> DataFrame:
    """Hash-partition session-level rows by (client_id, session_id)."""
    return df.repartition(*SESSION_KEYS)


def current_rows(df: DataFrame, table: str, start=None, end=None, partition_by_session: bool = True) -> DataFrame:
    """Landing rows of ``[start, end]``, latest write per intended key."""
    df = df.where(day_between(start, end))
    key = specs.LANDING_KEYS[table]
    if partition_by_session and "session_id" in key:
        df = by_session(df)
    return latest_per_key(df, key)


@dataclass(frozen=True)
class TypedSpec:
    """How one JSON landing table becomes a typed table."""

    table: str
    fields: tuple
    keep: tuple

    @property
    def key(self) -> tuple:
        return specs.LANDING_KEYS[self.table]


TYPED_SPECS = {
    "users": TypedSpec("users", specs.USER_FIELDS, ("client_id", "day_of_data_capture")),
    "sessions": TypedSpec("sessions", specs.SESSION_FIELDS, ("client_id", "day_of_data_capture", "session_id")),
    "hits": TypedSpec(
        "hits", specs.HIT_FIELDS, ("client_id", "day_of_data_capture", "session_id", "date_hour_minute")
    ),
    "product_info": TypedSpec(
        "product_info",
        specs.PRODUCT_FIELDS,
        ("client_id", "day_of_data_capture", "session_id", "date_hour_minute", "product_name"),
    ),
}

TYPED_NAMES = {
    "users": "user_features",
    "sessions": "session_features",
    "hits": "hit_features",
    "product_info": "product_features",
}


def decode_with_reason(
    landing: DataFrame, table: str, start=None, end=None, fields: Sequence | None = None, precise: bool = True
) -> DataFrame:
    """Typed columns plus ``reason`` (null for good rows) for one landing table.

    ``precise=False`` uses the fast JSON check: the same good rows, but valid
    JSON that is not an object is labelled unparseable.
    """
    spec = TYPED_SPECS[table]
    rows = with_names_values(landing.where(day_between(start, end)), precise=precise)
    decoded = decode_fields(rows, fields or spec.fields, [*dict.fromkeys([*spec.key, *spec.keep]), "ingest_seq"])
    current = latest_per_key(by_session(decoded) if "session_id" in spec.key else decoded, spec.key)
    return current.drop("ingest_seq")


def typed_table(landing: DataFrame, table: str, start=None, end=None, fields: Sequence | None = None) -> DataFrame:
    """Good rows only, without the reason column."""
    decoded = decode_with_reason(landing, table, start, end, fields, precise=False)
    return decoded.where(F.col("reason").isNull()).drop("reason")


def quarantine_rows(decoded: DataFrame, table: str) -> DataFrame:
    """Bad rows as (source_table, key as JSON, reason)."""
    key = TYPED_SPECS[table].key
    return decoded.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("source_table"),
        F.to_json(F.struct(*[F.col(c) for c in key])).alias("key"),
        "reason",
    )


def user_features(users: DataFrame, as_of, days: int) -> DataFrame:
    return typed_table(users, "users", *lookback_window(as_of, days))


def session_features(sessions: DataFrame, as_of, days: int) -> DataFrame:
    return typed_table(sessions, "sessions", *lookback_window(as_of, days))


def hit_features(hits: DataFrame, as_of, days: int) -> DataFrame:
    return typed_table(hits, "hits", *lookback_window(as_of, days))


def product_features(products: DataFrame, as_of, days: int) -> DataFrame:
    df = typed_table(products, "product_info", *lookback_window(as_of, days))
    return df.select(
        "client_id", "day_of_data_capture", "session_id", "date_hour_minute", "product_name", *specs.PRODUCT_METRICS
    )


def parse_envelope(df: DataFrame) -> DataFrame:
    """Header names and row values of every row, as stored; null where a string does not parse."""
    m = parse_json(F.col("json_meta"), META_SCHEMA)
    d = parse_json(F.col("json_data"), DATA_SCHEMA)
    return df.select(
        *[c for c in df.columns if c not in ("json_meta", "json_data")],
        m["dimensions"].alias("meta_dimensions"),
        m["metrics"].alias("meta_metrics"),
        d["dimensions"].alias("data_dimensions"),
        F.get(d["metrics"], 0)["values"].alias("data_metric_values"),
    )


def json_schema_sample(df: DataFrame, column: str = "json_meta") -> DataFrame:
    """Distinct header strings with their row counts and the names they declare.

    Rows are counted per header string first, so only the few distinct
    headers are parsed, however large the table.
    """
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    m = parse_json(F.col(column), META_SCHEMA)
    parses = parsed_ok(F.col(column), m) & m["dimensions"].isNotNull() & m["metrics"].isNotNull()
    return counted.select(
        column,
        "rows",
        parses.alias("parses"),
        F.when(parses, F.concat(m["dimensions"], m["metrics"])).alias("names"),
    )
