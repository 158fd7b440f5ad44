"""Daily jobs that persist results: ingest, decode, conform, features, scoring, serving.

Every job writes under an output folder given by the caller, or a fresh
run-scoped folder of the shared ``spark.checkpoint.dir``.  Intermediate
results that several writes share are written once and read back, which
both avoids recomputation and cuts lineage, so a lost executor recomputes
from the written copy rather than from the raw inputs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.functions.ids import valid_client_id
from stagecast.operators import audience, decode, scoring
from stagecast.plans.day_range import predictions_by_day
from stagecast.plans.landing import land_pages, not_landed
from stagecast.plans.run import FunnelRun
from stagecast.session import run_dir
from stagecast.sources import report_pages as pages
from stagecast.sources.config import RunSettings
from stagecast.sources.store import exists, keyed_upsert, refresh, snapshot
from stagecast.sources.tables import Tables, as_date, day_between, prediction_table

SCORES = list(specs.OUTPUT_STAGES)


def _output(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else run_dir(spark, name)


def daily_ingest(spark: SparkSession, base: str, day=None, out: str | None = None) -> DataFrame:
    """Land one capture day of raw report pages; replaying the same pages changes nothing.

    With ``out`` the landing tables there are extended, so that jobs on that folder see the new day.  By default
    the day is the first with pages after the newest landed one.
    """
    out = _output(spark, out, "landing")
    tables = Tables(spark, base, out)
    pages_df = tables["report_pages"]
    if day is None:
        newest = Tables(spark, base)["users"].agg(F.max("day_of_data_capture")).first()[0]
        day = pages_df.where(F.col("day_of_data_capture") > F.lit(newest)).agg(F.min("day_of_data_capture")).first()[0]
    on_day = F.col("day_of_data_capture") == F.lit(as_date(day))
    return pages.landing_output(land_pages(spark, pages_df.where(on_day), tables, out).where(on_day))


def decode_typed_tables(spark: SparkSession, base: str, as_of=None, out: str | None = None) -> DataFrame:
    """Decode the four JSON landing tables of the lookback; write typed tables and quarantine."""
    run = FunnelRun(spark, base, as_of, materialize=True)
    out = _output(spark, out, "typed")
    start, end = run.lookback
    summaries, bad = [], []
    for table in ("users", "sessions", "hits", "product_info"):
        decoded = decode.decode_with_reason(run.tables[table], table, start, end)
        decoded_path = f"{out}/_decoded/{table}"
        decoded.write.mode("overwrite").parquet(decoded_path)
        written = spark.read.parquet(decoded_path)
        typed = written.where(F.col("reason").isNull()).drop("reason")
        refresh(typed, f"{out}/{decode.TYPED_NAMES[table]}", partition_by="day_of_data_capture")
        bad.append(decode.quarantine_rows(written, table))
        summaries.append(
            written.agg(
                F.count_if(F.col("reason").isNull()).alias("typed_rows"),
                F.count_if(F.col("reason").isNotNull()).alias("bad_rows"),
            ).select(F.lit(table).alias("source_table"), "typed_rows", "bad_rows")
        )
    # Replaced as a whole, like the typed tables, so a rerun lists each bad row once.
    refresh(reduce(DataFrame.unionByName, bad), f"{out}/quarantine")
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def _summary(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        s = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("client_id").alias("clients")).select(
            F.lit(name).alias("table"), "rows", "clients"
        )
        out = s if out is None else out.unionByName(s)
    return out


def conform_tables(spark: SparkSession, base: str, as_of=None, out: str | None = None) -> DataFrame:
    """Build the four consistent tables and snapshot them for the feature step."""
    run = FunnelRun(spark, base, as_of, materialize=True)
    written = snapshot(spark, run.consistent.as_dict(), _output(spark, out, "consistent"))
    return _summary(written)


def stage_snapshot(spark: SparkSession, base: str, as_of=None, out: str | None = None) -> DataFrame:
    """Write the consistent tables to run-scoped storage and read them back unchanged."""
    return conform_tables(spark, base, as_of, out)


def build_model_input(spark: SparkSession, base: str, as_of=None, out: str | None = None) -> DataFrame:
    """Write one model-input row per complete visitor; return the written table."""
    run = FunnelRun(spark, base, as_of, materialize=True)
    path = f"{_output(spark, out, 'model-input')}/model_input"
    refresh(run.model_input(), path)
    return spark.read.parquet(path)


def daily_predictions(spark: SparkSession, base: str, as_of=None, out: str | None = None) -> DataFrame:
    """Landing tables to predictions and the day's statistics in one job; returns the predictions."""
    out = _output(spark, out, "daily-predictions")
    run = FunnelRun(spark, base, as_of, materialize=True, tables=Tables(spark, base, out))
    preds_path = f"{out}/predictions_{run.as_of.isoformat()}"
    refresh(run.predictions(), preds_path)
    preds = spark.read.parquet(preds_path)
    scoring.day_stats(preds, run.as_of, run.settings.stage_threshold).write.mode("overwrite").parquet(
        f"{out}/prediction_stats_{run.as_of.isoformat()}"
    )
    return preds


def publish(spark: SparkSession, given: DataFrame, preds: DataFrame, stats: DataFrame | None, out: str) -> DataFrame:
    """Put predictions into the store under ``out`` by client, and the statistics row by day.

    Visitors without a new prediction keep theirs.  ``given`` are the predictions from before, which a store that
    doesn't exist yet starts with.  The newest prediction day wins; a rerun of a day replaces that day's scores.
    """
    store = prediction_table(spark, out)
    if store.version() is None:
        store.upsert(given, ["prediction_date"])
    version = store.upsert(preds, ["prediction_date"])
    if stats is not None:
        stamped = stats.withColumn("day_of_data_capture", F.col("prediction_date")).withColumn("store_version", F.lit(version))
        stamped = stamped.withColumn("written_at", F.current_timestamp())
        keyed_upsert(spark, stamped, f"{out}/prediction_stats", ["prediction_date"], order="written_at")
    return store.read()


def score_and_publish(
    spark: SparkSession, base: str, as_of=None, out: str | None = None, tables: Tables | None = None
) -> DataFrame:
    """Score active visitors, upsert predictions by client and write the day's statistics row; returns all predictions."""
    out = _output(spark, out, "publish")
    tables = tables or Tables(spark, base, out)
    run = FunnelRun(spark, base, as_of, materialize=True, tables=tables)
    preds = run.keep(run.predictions(), "scored")
    stats = scoring.day_stats(preds, run.as_of, run.settings.stage_threshold)
    return publish(spark, tables["prediction_store"], preds, stats, out)


def score_days(
    spark: SparkSession, base: str, tables: Tables, settings: RunSettings, first: dt.date, last: dt.date, out: str, days=None
) -> DataFrame:
    """What daily runs from ``first`` to ``last`` predict, or those of ``days`` only: decoded and made consistent once.

    The typed tables and the predictions are written under ``out``.
    """
    start = first - dt.timedelta(days=settings.prediction_days)
    typed = {}
    for table, name in decode.TYPED_NAMES.items():
        refresh(decode.typed_table(tables[table], table, start, last), f"{out}/_typed/{name}")
        typed[name] = spark.read.parquet(f"{out}/_typed/{name}")

    whole = replace(settings, prediction_days=(last - start).days)
    run = FunnelRun(spark, base, last, settings=whole, materialize=True, typed=typed, tables=tables)
    refresh(predictions_by_day(run, first, settings.prediction_days, days), f"{out}/_scored")
    return spark.read.parquet(f"{out}/_scored")


def daily_cycle(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Catch up on all days with report pages, then answer the lookups made since the first of them.

    The pages are landed and all new days scored together, each from what was captured up to it.  Then the days are
    published in their order.  All of it is written under ``out``.  A lookup is answered from the predictions that
    were stored when its day began: those of the day before at the latest.  The store keeps its versions, so the
    answers are looked up afterwards.  Running the cycle again under the same ``out`` repeats only days that have new
    pages since.
    """
    out = _output(spark, out, "cycle")
    start = Tables(spark, base, out)
    captured = F.col("day_of_data_capture")
    days = sorted(r[0] for r in start["report_pages"].select("day_of_data_capture").distinct().collect())
    requests = start["requests"].where(valid_client_id(F.col("client_id")))
    asked = F.to_date("tstamp")
    store, published = prediction_table(spark, out), {}
    if exists(spark, f"{out}/prediction_stats"):
        stats = spark.read.parquet(f"{out}/prediction_stats").select("prediction_date", "store_version")
        published = {r.prediction_date: r.store_version for r in stats.collect()}  # one number a day
    stores = [start["prediction_store"] if store.version() is None else store.read(1)]
    new = not_landed(spark, start["report_pages"], out).select("day_of_data_capture").distinct()
    new = {r[0] for r in new.collect()} | (set(days) - set(published))
    if new:
        land_pages(spark, start["report_pages"].where(captured.isin(list(new))), start, out)
        tables = Tables(spark, base, out)
        settings = FunnelRun(spark, base, tables=tables).settings
        scored = score_days(spark, base, tables, settings, min(new), max(new), out, new)
    for day in days:
        if day not in new:
            stores.append(store.read(published[day]))
            continue
        preds = scored.where(F.col("prediction_date") == F.lit(day))
        stores.append(publish(spark, start["prediction_store"], preds, scoring.day_stats(preds, day, settings.stage_threshold), out))
    answers = []
    for stored, since, until in zip(stores, [None, *days], [*days, None]):
        in_time = (F.lit(True) if since is None else asked > F.lit(since)) & (F.lit(True) if until is None else asked <= F.lit(until))
        now = requests.where(in_time & (asked >= F.lit(days[0])))
        answers.append(audience.lookup_predictions(now, stored))
    scores = [F.coalesce(s, F.lit(-1.0)).alias(s) for s in SCORES]
    return reduce(DataFrame.unionByName, answers).select("request_id", "client_id", "prediction_date", *scores)


def serve_requests(requests: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Responses and access-log rows for a batch of requests."""
    kept = audience.eligible_requests(requests, variant=None, experiment_on=False)
    served = audience.serving_ids(kept).drop("client_id").withColumnRenamed("serve_id", "client_id")
    looked = audience.lookup_predictions(served, store)
    answered = audience.responses(looked).select(
        "request_id", "client_id", "status", "message", "prediction_date", *SCORES
    )
    return answered, audience.access_log_rows(looked)


def serve_lookups(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Answer a batch of lookups and append the access log (keyed by client and time)."""
    out = _output(spark, out, "lookups")
    t = Tables(spark, base, out)
    answered, log = serve_requests(t["requests"], t["prediction_store"])
    append_access_log(spark, log, f"{out}/access_log")
    answered.write.mode("overwrite").parquet(f"{out}/responses")
    return spark.read.parquet(f"{out}/responses")


def table_refresh(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace the four typed tables of the lookback, so nothing of an earlier run is left; stored predictions stay.

    Returns how many rows and visitors each refreshed table and the predictions have.
    """
    run = FunnelRun(spark, base)
    out = _output(spark, out, "refresh")
    layer = {
        "user_features": run.user_features,
        "session_features": run.session_features,
        "hit_features": run.hit_features,
        "product_features": run.product_features,
    }
    for name, df in layer.items():
        refresh(df, f"{out}/{name}", "day_of_data_capture")
    written = {name: spark.read.parquet(f"{out}/{name}") for name in layer}
    return _summary(written | {"predictions": run.tables["prediction_store"]})


def append_access_log(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Add log rows to the access log by client, time and request, so a batch that is answered again adds nothing."""
    dated = log.withColumn("day_of_data_capture", F.to_date("tstamp"))
    return keyed_upsert(spark, dated, path, ["client_id", "tstamp", "request_id"], order="request_id").drop("day_of_data_capture")


def access_log(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Log every valid lookup in the access log: unrounded scores, or six -1 values on a miss. Returns the log."""
    out = _output(spark, out, "lookups")
    t = Tables(spark, base, out)
    looked = audience.lookup_predictions(t["requests"], t["prediction_store"])
    return append_access_log(spark, audience.access_log_rows(looked), f"{out}/access_log")


def backfill(spark: SparkSession, base: str, today=None, days: int | None = None, out: str | None = None) -> DataFrame:
    """Ingest and score each day of the prediction window, as day-by-day runs would; returns the statistics of all days.

    The window ends with the newest day that is landed or has report pages.  All
    report pages of the window are ingested first.  Then all days are decoded, made
    consistent and scored together (see ``day_range``), and the store takes each
    visitor's newest prediction, which is what publishing the days in order leaves.
    """
    out = _output(spark, out, "backfill")
    tables = Tables(spark, base, out)
    settings = FunnelRun(spark, base, tables=tables).settings
    if today is None:
        newest = [tables[t].agg(F.max("day_of_data_capture")).first()[0] for t in ("users", "report_pages")]
        today = max(day for day in newest if day) + dt.timedelta(days=1)
    today, days = as_date(today), days or settings.prediction_days
    first, last = today - dt.timedelta(days=days), today - dt.timedelta(days=1)
    land_pages(spark, tables["report_pages"].where(day_between(first, last)), tables, out)
    tables = Tables(spark, base, out)
    predictions = score_days(spark, base, tables, settings, first, last, out)
    window = spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("prediction_date"))
    stats = window.join(scoring.prediction_stats(predictions, settings.stage_threshold), "prediction_date", "left").fillna(0)
    publish(spark, tables["prediction_store"], predictions, stats, out)
    return spark.read.parquet(f"{out}/prediction_stats").drop("day_of_data_capture", "store_version", "written_at")
