"""Reports for the shop and its data team. Each job takes ``(spark, base)``, as those in ``jobs`` do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stagecast.operators import baskets, conform, decode, monitoring, outcomes
from stagecast.plans.run import FunnelRun
from stagecast.sources.tables import JSON_TABLES, Tables, read_table


def products_together(spark: SparkSession, base: str) -> DataFrame:
    """Products that visitors look at or buy in the same session, as a basis for cross-selling."""
    run = FunnelRun(spark, base)
    return baskets.products_together(run.product_features, run.store)


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    """What each visitor put in the cart and hasn't bought since, for the cart campaign."""
    return baskets.abandoned_carts(FunnelRun(spark, base).product_features)


def prediction_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Stored predictions against what the visitors did next."""
    run = FunnelRun(spark, base)
    stages = conform.session_stage_sets(run.tables["session_stages"], run.as_of)
    index = conform.current_session_index(run.tables["session_index"], run.as_of)
    sessions = stages.withColumnRenamed("stage_label", "shopping_stage").join(index, ["client_id", "session_id"])
    return outcomes.prediction_outcomes(run.tables["prediction_store"], sessions)


def experiment_results(spark: SparkSession, base: str) -> DataFrame:
    """Visitors, buyers and revenue of each variant of the campaign experiment."""
    run = FunnelRun(spark, base)
    return outcomes.experiment_results(run.tables["requests"], run.session_features, run.as_of)


def visitor_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many visitors of each first week come back and buy in later weeks."""
    run = FunnelRun(spark, base)
    return outcomes.visitor_retention(run.tables["session_index"], run.session_features, run.as_of)


def session_dropouts(spark: SparkSession, base: str) -> DataFrame:
    """Where landed sessions are lost on the way to the model's input, by day and reason."""
    run = FunnelRun(spark, base)
    sessions = decode.decode_with_reason(run.tables["sessions"], "sessions", *run.lookback, precise=False)
    users = conform.user_rollup(conform.users_with_session_count(run.user_features, conform.session_count(run.tables["session_index"], run.as_of)))
    index = conform.current_session_index(run.tables["session_index"], run.as_of)
    stages = conform.session_stage_sets(run.tables["session_stages"], run.as_of)
    return monitoring.session_dropouts(sessions, index, run.hit_features, stages, users)


def pull_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Report pulls that are missing, broken or short, so that they can be repeated before visitors are scored."""
    return monitoring.pull_completeness(Tables(spark, base)["report_pages"])


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each model feature has moved from the training data."""
    run = FunnelRun(spark, base)
    before = run.as_of + dt.timedelta(days=1 - run.settings.prediction_days)
    window = before - dt.timedelta(days=run.settings.training_days), before - dt.timedelta(days=1)
    training = [
        decode.typed_table(read_table(spark, base, f"training_{table}"), table, *window) for table in ("sessions", "hits", "product_info")
    ]
    return monitoring.feature_drift([run.session_features, run.hit_features, run.product_features], training)


def json_row_structure(spark: SparkSession, base: str) -> DataFrame:
    """The merged structure of the JSON columns of each landing table, to see a changed type before decoding."""
    tables = Tables(spark, base)
    return monitoring.row_structure({name: tables[name] for name in JSON_TABLES})
