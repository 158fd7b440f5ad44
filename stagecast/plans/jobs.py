"""Jobs over a folder of tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding one Parquet table per name (``users.parquet``,
``hits.parquet``, ...).  Defaults follow the data: the as-of day is the
newest landed capture day, the lookback and intervals come from the
settings table.  Jobs that must persist something write under a run-scoped
folder of the shared ``spark.checkpoint.dir`` and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.functions import ids, scaling, stages
from stagecast.functions.report_json import zip_fields as zip_field_map
from stagecast.operators import analytics, audience, conform, decode, features, scoring
from stagecast.plans.run import BLOCK_SESSIONS, FunnelRun
from stagecast.sources import report_pages as pages
from stagecast.sources.config import config_values
from stagecast.sources.store import keyed_upsert as upsert_table
from stagecast.sources.tables import Tables, table_scan as scan_table

SCORES = list(specs.OUTPUT_STAGES)


def _run(spark: SparkSession, base: str, as_of=None) -> FunnelRun:
    """A lazy run: one plan per query."""
    return FunnelRun(spark, base, as_of)


def _staged_run(spark: SparkSession, base: str, as_of=None) -> FunnelRun:
    """A run that checkpoints reused intermediate results (for multi-branch queries)."""
    return FunnelRun(spark, base, as_of, materialize=True)


# ----------------------------------------------------------------------------- sources


def report_pages(spark: SparkSession, base: str, counts: Observation | None = None) -> DataFrame:
    """Every report row of every valid page, with the page's header names; ``counts`` gets how many pages are broken."""
    counts = counts or Observation("report_pages")
    return pages.flatten_pages(Tables(spark, base)["report_pages"], counts).drop("row_json")


def landing_records(spark: SparkSession, base: str) -> DataFrame:
    """Landing keys derived from raw report rows."""
    recs = pages.landing_records(pages.flatten_pages(Tables(spark, base)["report_pages"]))
    return recs.select(
        "page_id", "row_pos", "report_type", "client_id", "day_of_data_capture", "session_id", "detail",
        "product_name", "json_meta", "json_data",
    )


def normalize_client_id(spark: SparkSession, base: str) -> DataFrame:
    """Raw and normalised client id of every report row: ids without the 'GA' prefix become 'UNKNOWN'."""
    recs = pages.flatten_pages(Tables(spark, base)["report_pages"])
    raw = F.get(F.col("dimension_values"), 0)
    return recs.select("page_id", "row_pos", raw.alias("raw_client_id"), ids.normalize_client_id(raw).alias("client_id"))


def session_key(spark: SparkSession, base: str) -> DataFrame:
    """Session key of every session-report row: token, normalised client id and the day's UTC epoch seconds."""
    recs = pages.flatten_pages(Tables(spark, base)["report_pages"]).where(
        F.col("report_type").isin(*specs.SESSION_REPORTS)
    )
    dims = F.col("dimension_values")
    client = ids.normalize_client_id(F.get(dims, 0))
    return recs.select(
        "page_id", "row_pos", ids.session_key(F.get(dims, 1), client, F.col("day_of_data_capture")).alias("session_id")
    )


def _records(spark, base) -> DataFrame:
    return pages.flatten_pages(Tables(spark, base)["report_pages"])


def report_users(spark: SparkSession, base: str) -> DataFrame:
    """Users report per visitor and day (latest pull wins): device, browser, place and three metrics."""
    return pages.report_users(_records(spark, base))


def report_mobile_brand(spark: SparkSession, base: str) -> DataFrame:
    """Mobile brand report per visitor and day (latest pull wins)."""
    return pages.report_mobile_brand(_records(spark, base))


def report_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions report per session (latest pull wins): search use, recency and nine metrics by name."""
    return pages.report_sessions(_records(spark, base))


def report_stages(spark: SparkSession, base: str) -> DataFrame:
    """Funnel-stage report rows of the five model stages, one per session and stage (latest pull wins)."""
    return pages.report_stages(_records(spark, base))


def report_hits(spark: SparkSession, base: str) -> DataFrame:
    """Hits report per session minute (latest pull wins): time on page and pageviews by name."""
    return pages.report_hits(_records(spark, base))


def report_products(spark: SparkSession, base: str) -> DataFrame:
    """Product report per session and product name (latest pull wins, minute not in the key)."""
    return pages.report_products(_records(spark, base))


def report_session_index(spark: SparkSession, base: str) -> DataFrame:
    """Session-count report per session (latest pull wins): the visitor's running session index."""
    return pages.report_session_index(_records(spark, base))


def table_scan(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """The hits landing log over the lookback, unchanged (duplicates kept)."""
    run = _run(spark, base)
    lo, hi = run.lookback if start is None else (start, end)
    return scan_table(spark, base, "hits", lo, hi)


def keyed_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Collapse the sessions log to its current state and write it back by day partition."""
    from stagecast.session import run_dir

    sessions = Tables(spark, base)["sessions"]
    target = run_dir(spark, "sessions-current")
    written = upsert_table(spark, sessions, target, specs.LANDING_KEYS["sessions"])
    return written.select("client_id", "day_of_data_capture", "session_id", "json_meta", "json_data", "ingest_seq")


def config_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every setting with its value also read as an integer (null when it is not one)."""
    return config_values(Tables(spark, base)["config"])


def lookback_filter(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Hits log over the lookback ending at the as-of day, latest write per key, JSON kept."""
    run = _run(spark, base, as_of)
    rows = decode.current_rows(run.tables["hits"], "hits", *run.lookback)
    return rows.select("client_id", "day_of_data_capture", "session_id", "date_hour_minute", "json_meta", "json_data")


def window_split(spark: SparkSession, base: str, today=None) -> DataFrame:
    """Each capture day labelled prediction, training or neither, with its distinct session count."""
    run = _run(spark, base)
    today = today or run.as_of + dt.timedelta(days=1)
    s = run.settings
    sessions = run.tables["sessions"]
    per_day = sessions.groupBy("day_of_data_capture").agg(F.count_distinct("session_id").alias("sessions"))
    label = decode.window_split(F.col("day_of_data_capture"), today, s.prediction_days, s.training_days)
    return per_day.select("day_of_data_capture", label.alias("window"), "sessions")


# ----------------------------------------------------------------------------- decode


def json_schema_sample(spark: SparkSession, base: str) -> DataFrame:
    """Distinct session-report headers with row counts and declared names, to check a feed before decoding."""
    return decode.json_schema_sample(Tables(spark, base)["sessions"])


def parse_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Header names and row values of every hits row, as stored; null where a string does not parse."""
    return decode.parse_envelope(Tables(spark, base)["hits"])


def zip_fields(spark: SparkSession, base: str) -> DataFrame:
    """Session rows (latest write, all days) as a name-to-value map, or the reason they cannot be paired."""
    rows = decode.current_rows(Tables(spark, base)["sessions"], "sessions")
    return zip_field_map(rows).select("client_id", "day_of_data_capture", "session_id", "fields", "reason")


def cast_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Session duration and revenue as doubles over the lookback; rows that cannot be decoded are left out."""
    run = _run(spark, base)
    wanted = [f for f in specs.SESSION_FIELDS if f.column in ("session_duration", "transaction_revenue")]
    return decode.typed_table(run.tables["sessions"], "sessions", *run.lookback, fields=wanted)


def user_features(spark: SparkSession, base: str) -> DataFrame:
    """Typed per-visitor-day features over the lookback: device, browser, revenue and transactions per user."""
    return _run(spark, base).user_features


def session_features(spark: SparkSession, base: str) -> DataFrame:
    """Typed per-session features over the lookback: search use, recency and nine session metrics."""
    return _run(spark, base).session_features


def hit_features(spark: SparkSession, base: str) -> DataFrame:
    """Typed time on page per session minute over the lookback."""
    return _run(spark, base).hit_features


def product_features(spark: SparkSession, base: str) -> DataFrame:
    """Typed per-product cart, checkout and revenue metrics over the lookback, keyed without the minute."""
    return _run(spark, base).product_features


def decode_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Bad rows of the four JSON landing tables over the lookback: table, key and reason.

    The rows the typed tables leave out, so a feed problem (a lost header, a
    renamed metric, a non-numeric value) shows up with its keys instead of
    only as a count.
    """
    run = _run(spark, base)
    out = None
    for table in decode.TYPED_NAMES:
        bad = decode.quarantine_rows(decode.decode_with_reason(run.tables[table], table, *run.lookback), table)
        out = bad if out is None else out.unionByName(bad)
    return out


def segment_filter(spark: SparkSession, base: str) -> DataFrame:
    """Current session rows of the fetched segments GA1 to GA9, with their segment."""
    rows = decode.current_rows(Tables(spark, base)["sessions"], "sessions")
    kept = rows.where(ids.in_fetched_segment(F.col("client_id")))
    return kept.select("client_id", "day_of_data_capture", "session_id", ids.segment(F.col("client_id")).alias("segment"))


def stage_filter(spark: SparkSession, base: str) -> DataFrame:
    """Stage rows of the five funnel stages, repeated rows collapsed."""
    rows = Tables(spark, base)["session_stages"].where(stages.is_funnel_stage(F.col("shopping_stage")))
    return rows.select("client_id", "day_of_data_capture", "session_id", "shopping_stage").distinct()


# ----------------------------------------------------------------------------- conform


def session_count(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's session count: the highest running index up to the as-of day."""
    run = _run(spark, base)
    return conform.session_count(run.tables["session_index"], run.as_of)


def user_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One row per visitor over the lookback: newest device and browser, summed revenue and transactions."""
    return conform.user_rollup(_run(spark, base).user_features)


def brand_rollup(spark: SparkSession, base: str) -> DataFrame:
    """One device brand per visitor: that of its newest day up to the as-of day."""
    run = _run(spark, base)
    return conform.brand_rollup(run.tables["users_mobile_brand"], run.as_of)


def users_with_brand(spark: SparkSession, base: str) -> DataFrame:
    """Rolled-up visitors with their brand, '(not set)' when none is known."""
    run = _run(spark, base)
    return conform.users_with_brand(
        conform.user_rollup(run.user_features), conform.brand_rollup(run.tables["users_mobile_brand"], run.as_of)
    )


def session_stage_sets(spark: SparkSession, base: str) -> DataFrame:
    """Sorted funnel stages reached per session and their canonical label."""
    run = _run(spark, base)
    return conform.session_stage_sets(run.tables["session_stages"], run.as_of)


def canonical_stage(spark: SparkSession, base: str) -> DataFrame:
    """Canonical funnel label per session."""
    return session_stage_sets(spark, base).select(
        "client_id", "session_id", F.col("stage_label").alias("shopping_stage")
    )


def stage_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Six-slot one-hot of each session's canonical label, in the model's input order."""
    return canonical_stage(spark, base).select(
        "client_id", "session_id", stages.stage_one_hot(F.col("shopping_stage")).alias("one_hot")
    )


def sessions_with_index(spark: SparkSession, base: str) -> DataFrame:
    """Typed sessions with their running index, matched on client and session."""
    swi = _run(spark, base).conformed.swi
    return swi.select(
        "client_id", "day_of_data_capture", "session_id", "session_index", "session_duration", "unique_page_views",
        "transactions", "transaction_revenue",
    )


def visitor_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """New and returning flags per indexed session."""
    swi = _run(spark, base).conformed.swi
    new, returning = scaling.visitor_flags(F.col("session_index"))
    return swi.select("client_id", "day_of_data_capture", "session_id", new.alias("is_new"), returning.alias("is_returning"))


def search_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """With-search and without-search flags per typed session."""
    sf = _run(spark, base).session_features
    with_s, without_s = scaling.search_flags(F.col("search_used"))
    return sf.select(
        "client_id", "day_of_data_capture", "session_id", with_s.alias("with_search"), without_s.alias("without_search")
    )


def device_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Mobile, desktop and tablet flags per rolled-up visitor."""
    rolled = conform.user_rollup(_run(spark, base).user_features)
    mobile, desktop, tablet = scaling.device_flags(F.col("device_category"))
    return rolled.select("client_id", mobile.alias("is_mobile"), desktop.alias("is_desktop"), tablet.alias("is_tablet"))


def hits_with_products(spark: SparkSession, base: str) -> DataFrame:
    """Hits with the metrics of each product touched in the minute, zeros when none."""
    return _run(spark, base).conformed.hits


def hits_per_session(spark: SparkSession, base: str) -> DataFrame:
    """Hit rows per session after the product fan-out: the true sequence length."""
    return conform.hits_per_session(_run(spark, base).conformed.hits)


def hit_count_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's per-session hit counts in session-id order."""
    counts = conform.hits_per_session(_run(spark, base).conformed.hits)
    return counts.groupBy("client_id").agg(features.ordered("session_id", F.col("hits").cast("int")).alias("counts"))


def hit_vector(spark: SparkSession, base: str) -> DataFrame:
    """Eight scaled features per hit row after the product fan-out."""
    return features.hit_vectors(_run(spark, base).conformed.hits)


def min_max_clip(spark: SparkSession, base: str) -> DataFrame:
    """Time on page scaled to [0, 1] with its fixed bounds."""
    hf = _run(spark, base).hit_features
    name, lo, hi = specs.HIT_BOUNDS[0]
    return hf.select(
        "client_id", "day_of_data_capture", "session_id", "date_hour_minute",
        scaling.min_max_clip(F.col(name), lo, hi, name).alias("time_on_page_scaled"),
    )


def complete_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions present in the indexed sessions, the hits and the stage rows alike."""
    return _run(spark, base).conformed.complete_sessions


def keep_complete_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Indexed sessions restricted to complete sessions, without the day."""
    return _run(spark, base).conformed.keep_complete_sessions()


def users_with_session_count(spark: SparkSession, base: str) -> DataFrame:
    """Typed user rows of visitors that have a session count."""
    return _run(spark, base).conformed.uwsc


def complete_clients(spark: SparkSession, base: str) -> DataFrame:
    """Visitors with counted user rows and at least one complete session."""
    return _run(spark, base).conformed.complete_clients


def keep_complete_clients(spark: SparkSession, base: str) -> DataFrame:
    """Users, brands, sessions, hits and stages of the visitors that every table has.

    One row per row of a table, with the table's name and its columns; columns
    that a table lacks are null.
    """
    run = _staged_run(spark, base)
    consistent = run.consistent
    tables = {
        "users": consistent.users.drop("mobile_device_branding"),
        "brands": consistent.users.select("client_id", "mobile_device_branding"),
        "sessions": consistent.sessions,
        "hits": consistent.hits,
        "stages": consistent.stages,
    }
    named = [df.select(F.lit(name).alias("table"), "*") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def stage_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's stage one-hots in session-id order."""
    sets = session_stage_sets(spark, base)
    return sets.groupBy("client_id").agg(
        features.ordered("session_id", stages.stage_one_hot(F.col("stage_label"))).alias("stages")
    )


def funnel_stage_daily(spark: SparkSession, base: str) -> DataFrame:
    """Sessions per capture day and canonical stage over the lookback."""
    run = _run(spark, base)
    return analytics.funnel_stage_daily(run.tables["session_stages"], *run.lookback)


def segment_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and visitors per fetched segment and canonical stage over the lookback."""
    run = _run(spark, base)
    return analytics.segment_funnel(run.tables["session_stages"], *run.lookback)


def stage_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Counts of canonical-stage pairs between a visitor's consecutive sessions."""
    run = _run(spark, base)
    labels = conform.session_stage_sets(run.tables["session_stages"], run.as_of).select(
        "client_id", "session_id", F.col("stage_label").alias("shopping_stage")
    )
    index_rows = conform.current_session_index(run.tables["session_index"], run.as_of)
    return analytics.stage_transitions(labels, index_rows, run.store)


# ----------------------------------------------------------------------------- features


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each complete session with its visitor's brand and browser, the input of the cohort ratios."""
    c = _staged_run(spark, base).consistent
    return features.user_sessions(c.users, c.sessions)


def device_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per transaction and transactions per visitor of each device brand."""
    c = _staged_run(spark, base).consistent
    return features.device_cohorts(features.cohort_inputs(c.users, c.sessions))


def browser_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per transaction and transactions per visitor of each browser."""
    c = _staged_run(spark, base).consistent
    return features.browser_cohorts(features.cohort_inputs(c.users, c.sessions))


def users_with_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Consistent visitors with both cohort ratio pairs; a null browser drops the visitor."""
    return _staged_run(spark, base).users_with_cohorts


def user_vector(spark: SparkSession, base: str) -> DataFrame:
    """Eight-wide scaled user vector per consistent visitor."""
    return _staged_run(spark, base).user_vectors


def session_vector(spark: SparkSession, base: str) -> DataFrame:
    """Fourteen-wide session vector per consistent session."""
    return features.session_vectors(_staged_run(spark, base).consistent.sessions)


def hit_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each consistent session's scaled hit vectors in minute order, with the hit count."""
    return features.hit_sequences(_staged_run(spark, base).consistent.hits)


def model_input(spark: SparkSession, base: str) -> DataFrame:
    """Each complete visitor's user vector and four session-ordered sequences; a long history takes several rows."""
    return _staged_run(spark, base).model_input()


def session_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's session vectors in session-id order, in blocks of sessions."""
    return features.blocks(_staged_run(spark, base).ordered_sessions, BLOCK_SESSIONS, sessions_features="session_vec")


def hit_tensor(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's hit lists in session order, padded to its longest session, in blocks of sessions."""
    return pad_sequences(spark, base).select("client_id", "block", "hits_features")


def pad_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's hit lists padded with zero vectors to its longest session, with the true lengths, in blocks."""
    return features.padded_hits(_staged_run(spark, base).ordered_sessions, BLOCK_SESSIONS)


def previous_session_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Session vectors and stage one-hots shifted one session later, zeros first, in blocks of sessions."""
    return features.previous_session_inputs(_staged_run(spark, base).ordered_sessions, BLOCK_SESSIONS)


# ----------------------------------------------------------------------------- scoring


def validate_weights(spark: SparkSession, base: str) -> DataFrame:
    """Per model version: tensor and parameter counts and whether it matches the expected layout."""
    return scoring.validate_weights(Tables(spark, base)["weights"])


def active_clients(spark: SparkSession, base: str) -> DataFrame:
    """Visitors with a parseable typed user row on the as-of day: the ones to score."""
    run = _run(spark, base)
    return run.active_clients


def session_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Last hidden state of the first recurrent layer per consistent session."""
    run = _staged_run(spark, base)
    return scoring.session_embeddings(run.session_rows, run.model).select("client_id", "session_id", "embedding")


def session_scores(spark: SparkSession, base: str) -> DataFrame:
    """Six scores per consistent session from the full model; the last session is flagged."""
    return _staged_run(spark, base).session_scores()


def predictions(spark: SparkSession, base: str) -> DataFrame:
    """Six stage scores per active visitor from its last session, stamped with the as-of day."""
    return _staged_run(spark, base).predictions()


def prediction_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per prediction day of the stored scores: total rows and rows above 0.5 per stage."""
    return scoring.prediction_stats(Tables(spark, base)["prediction_store"])


# ----------------------------------------------------------------------------- serving


def _requests(spark, base) -> DataFrame:
    return Tables(spark, base)["requests"]


def _store(spark, base) -> DataFrame:
    return Tables(spark, base)["prediction_store"]


def eligible_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests that are not opted out and not enrolled in another experiment variant."""
    return audience.eligible_requests(_requests(spark, base))


def client_id_from_cookie(spark: SparkSession, base: str) -> DataFrame:
    """Client id derived from each request's analytics cookie."""
    return audience.with_cookie_client_id(_requests(spark, base)).select("request_id", "ga_cookie", "derived_client_id")


def valid_client_id(spark: SparkSession, base: str) -> DataFrame:
    """Whether each request's client id has the form the lookup accepts."""
    return audience.with_validity(_requests(spark, base)).select("request_id", "client_id", "is_valid")


def lookup_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Each request with its stored prediction, if any (exact match)."""
    looked = audience.lookup_predictions(_requests(spark, base), _store(spark, base))
    return looked.select("request_id", "client_id", "found", "prediction_date", *SCORES)


def prediction_responses(spark: SparkSession, base: str) -> DataFrame:
    """Status, message, date and rounded scores for each request."""
    looked = audience.lookup_predictions(_requests(spark, base), _store(spark, base))
    return audience.responses(looked).select("request_id", "status", "message", "prediction_date", *SCORES)


def best_stage(spark: SparkSession, base: str) -> DataFrame:
    """Each stored prediction's most likely stage above the threshold, on rounded scores, or n/a."""
    return audience.best_stages(_store(spark, base))


def targeting(spark: SparkSession, base: str) -> DataFrame:
    """The campaign to show per request that is not opted out."""
    reqs = _requests(spark, base).where(~F.coalesce(F.col("opted_out"), F.lit(False)))
    answered = audience.responses(audience.lookup_predictions(reqs, _store(spark, base)))
    return audience.targeting(answered)


def audience_export(spark: SparkSession, base: str) -> DataFrame:
    """Targeting audience per stored prediction, written partitioned by campaign."""
    from stagecast.session import run_dir

    out = run_dir(spark, "audience")
    audience.audience(_store(spark, base)).write.mode("overwrite").partitionBy("campaign").parquet(out)
    return spark.read.parquet(out).select("client_id", "prediction_date", "best_stage", "targeted_stage", "campaign")


# ----------------------------------------------------------------------------- monitoring


def approx_daily_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Distinct visitors and sessions per capture day and segment from sketches, exact when small."""
    return analytics.approx_daily_visitors(Tables(spark, base)["hits"])


def approx_feature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p95 and p99 of each session metric, to review the scaling bounds."""
    return analytics.approx_quantiles(_run(spark, base).session_features, specs.SESSION_METRICS)


def feature_bounds(spark: SparkSession, base: str, today=None) -> DataFrame:
    """Exact minimum, maximum and count of each hit and session feature over the training window."""
    run = _run(spark, base)
    s = run.settings
    today = today or run.as_of + dt.timedelta(days=1)
    start = today - dt.timedelta(days=s.prediction_days + s.training_days)
    end = today - dt.timedelta(days=s.prediction_days + 1)
    hits = decode.typed_table(run.tables["hits"], "hits", start, end)
    prods = decode.typed_table(run.tables["product_info"], "product_info", start, end)
    sess = decode.typed_table(run.tables["sessions"], "sessions", start, end)
    return (
        analytics.exact_bounds(hits, ["time_on_page"])
        .unionByName(analytics.exact_bounds(prods, specs.PRODUCT_METRICS))
        .unionByName(analytics.exact_bounds(sess, specs.SESSION_METRICS))
    )


def product_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per product name as stored: sessions, detail views, adds to cart, checkouts and revenue."""
    return analytics.product_funnel(_run(spark, base).product_features)


def late_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Per landing table and day: keys rewritten by a later pull with different content."""
    t = Tables(spark, base)
    return analytics.late_corrections({name: t[name] for name in ("users", "sessions", "hits", "product_info")})


def report_query(spark: SparkSession, base: str, days: int = 30, segments=("GA1", "GA2", "GA3")) -> DataFrame:
    """Product report over the last ``days`` days: rows and four summed metrics per day and product."""
    run = _run(spark, base)
    start = run.as_of - dt.timedelta(days=days - 1)
    client = F.get(F.col("_values"), 0)
    return analytics.report_query(
        run.tables["product_info"],
        "product_info",
        dimensions=[("day_of_data_capture", F.col("day_of_data_capture")), ("product_name", F.col("product_name"))],
        metrics=[
            ("rows", "", "count"),
            ("item_revenue", "ga:itemRevenue", "sum"),
            ("item_quantity", "ga:itemQuantity", "sum"),
            ("adds_to_cart", "ga:productAddsToCart", "sum"),
            ("detail_views", "ga:productDetailViews", "sum"),
        ],
        start=start,
        end=run.as_of,
        dimension_filter=ids.in_fetched_segment(client, segments),
        expect_dimensions=4,
        expect_metrics=len(specs.PRODUCT_FIELDS),
    )


__all__ = [name for name in dir() if not name.startswith("_")]
