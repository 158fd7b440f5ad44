"""Checks on the way from report pulls to the model: missing pages, lost sessions, drifting features, row structure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.functions.report_json import CORRUPT, parse_json, valid_json

DAY = "day_of_data_capture"
PULL = (DAY, "report_type", "segment")
PULL_SCHEMA = f"reports ARRAY<STRUCT<data: STRUCT<rows: ARRAY<STRING>, rowCount: STRING>>>, {CORRUPT} STRING"


def pull_completeness(pages: DataFrame, report_types=specs.REPORT_TYPES, segments=specs.SEGMENTS) -> DataFrame:
    """Whether each day's pull of each report and segment has arrived in full; expected pulls without pages are listed too.

    Of pages with the same token, only the valid one pulled last counts.
    """
    body = parse_json(F.col("body"), PULL_SCHEMA)
    data = F.get(body["reports"], 0)["data"]
    read = pages.select(
        *PULL, "page_token", "pulled_at", "page_id",
        F.coalesce(valid_json(F.col("body"), body), F.lit(False)).alias("valid"),
        F.coalesce(F.greatest(F.size(data["rows"]), F.lit(0)), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(data["rowCount"].try_cast("long"), F.lit(0)).alias("row_count"),
    )
    newest = F.max_by(F.when(F.col("valid"), F.struct("n_rows", "row_count")), F.when(F.col("valid"), F.struct("pulled_at", "page_id")))
    tokens = read.groupBy(*PULL, "page_token").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(~F.col("valid")).alias("broken_pages"), newest.alias("kept")
    )
    found = tokens.groupBy(*PULL).agg(
        F.sum("pages").alias("pages"),
        F.sum("broken_pages").alias("broken_pages"),
        F.count("kept").alias("n_kept"),
        F.sum("kept.n_rows").alias("received_rows"),
        F.max("kept.row_count").alias("expected_rows"),
    )
    expected = pages.select(DAY).distinct().withColumn("report_type", F.explode(F.array(*map(F.lit, report_types))))
    expected = expected.withColumn("segment", F.explode(F.array(*map(F.lit, segments))))
    status = F.when(F.col("n_kept") == 0, "missing").when(F.col("received_rows") < F.col("expected_rows"), "incomplete")
    return expected.join(found, list(PULL), "full").fillna(0).select(
        *PULL, "pages", "broken_pages", "received_rows", "expected_rows", status.otherwise("complete").alias("status")
    )


def session_dropouts(
    sessions: DataFrame, index_rows: DataFrame, hits: DataFrame, stage_sets: DataFrame, users: DataFrame
) -> DataFrame:
    """Per day: how many landed sessions reach the model's input, and the first reason why the others don't.

    ``sessions`` are decoded keys with a ``reason`` if their row is bad, and ``users`` the rolled-up visitors
    that have a session count.  One grouping marks in which tables a session is present.
    """
    key = ["client_id", "session_id"]
    parts = [
        sessions.select(*key, F.struct(DAY, F.col("reason").isNotNull().alias("bad")).alias("day")),
        index_rows.select(*key, F.lit(True).alias("indexed")),
        hits.select(*key, F.lit(True).alias("hit")),
        stage_sets.select(*key, F.lit(True).alias("staged")),
    ]
    marked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*key).agg(
        F.collect_set("day").alias("days"), *[F.max(c).alias(c) for c in ("indexed", "hit", "staged")]
    )
    rows = marked.select("client_id", "indexed", "hit", "staged", F.inline("days"))
    known = users.select("client_id", F.lit(True).alias("known"), F.col("browser").isNotNull().alias("has_browser"))
    reason = F.when(F.col("bad"), "bad_row")
    for present, name in (("indexed", "no_index"), ("hit", "no_hits"), ("staged", "no_stages"), ("known", "no_user"), ("has_browser", "no_browser")):
        reason = reason.when(~F.coalesce(present, F.lit(False)), name)
    reasons = rows.join(known, "client_id", "left").select(DAY, reason.otherwise("kept").alias("reason"))
    return reasons.groupBy(DAY, "reason").agg(F.count(F.lit(1)).alias("sessions"))


def feature_drift(current: list[DataFrame], training: list[DataFrame], bounds=(*specs.SESSION_BOUNDS, *specs.HIT_BOUNDS)) -> DataFrame:
    """Per feature: how many values both sides have, how many current ones are clipped, and the population stability index.

    Values are dealt into ten bins between the feature's bounds; half a value is added to every bin.
    """
    limits = {name: (low, high) for name, low, high in bounds}

    def values(df: DataFrame, is_current: bool) -> DataFrame:
        own = [c for c in df.columns if c in limits]
        rows = [F.struct(F.lit(c).alias("feature"), F.lit(limits[c][0]).alias("low"), F.lit(limits[c][1]).alias("high"), F.col(c).alias("value")) for c in own]
        return df.select(F.inline(F.array(*rows)), F.lit(is_current).alias("current")).where("value IS NOT NULL AND NOT isnan(value)")

    rows = reduce(DataFrame.unionByName, [*(values(df, True) for df in current), *(values(df, False) for df in training)])
    scaled = F.floor(10 * (F.col("value") - F.col("low")) / (F.col("high") - F.col("low")))
    sides = {"current_values": F.col("current"), "training_values": ~F.col("current")}
    bins = rows.groupBy("feature", F.least(F.greatest(scaled, F.lit(0)), F.lit(9)).cast("int").alias("bin")).agg(
        *[F.count_if(side).alias(name) for name, side in sides.items()],
        F.count_if(F.col("current") & ((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))).alias("clipped"),
    )
    # Every bin of every feature once more with no values, so that none is missing.
    features = rows.sparkSession.createDataFrame([(name, i, 0, 0, 0) for name in limits for i in range(10)], bins.schema)
    bins = bins.union(features).groupBy("feature", "bin").agg(*[F.sum(c).alias(c) for c in (*sides, "clipped")])
    totals = bins.groupBy("feature").agg(
        *[F.sum(c).alias(c) for c in sides], F.sum("clipped").alias("clipped"), F.collect_list(F.struct(*sides)).alias("bins")
    )

    def share(count, name):
        return (count + 0.5) / (F.col(name) + 5)

    def part(total, b):
        p, q = (share(b[name], name) for name in sides)
        return total + (p - q) * F.log(p / q)

    return totals.select(
        "feature", *sides,
        F.try_divide("clipped", "current_values").alias("clipped_share"),
        F.aggregate("bins", F.lit(0.0), part).alias("psi"),
    )


def row_structure(landing: dict[str, DataFrame]) -> DataFrame:
    """The merged structure of all JSON texts of each table and column; a field whose type differs in one row shows as VARIANT.

    ``unreadable`` counts texts that aren't valid JSON.
    """
    def structure(name: str, df: DataFrame, column: str) -> DataFrame:
        parsed = F.try_parse_json(column)
        unreadable = F.count_if(F.col(column).isNotNull() & parsed.isNull()).alias("unreadable")
        found = df.agg(F.count(column).alias("rows"), unreadable, F.schema_of_variant_agg(parsed).alias("structure"))
        return found.select(F.lit(name).alias("source_table"), F.lit(column).alias("column"), "rows", "unreadable", "structure")

    return reduce(DataFrame.union, [structure(name, df, column) for name, df in landing.items() for column in ("json_meta", "json_data")])
