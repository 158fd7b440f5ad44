"""What visitors did after a prediction, an experiment or their first visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.functions.ids import valid_client_id
from stagecast.sources.store import latest_per_key

DAY = "day_of_data_capture"

# The canonical stage that each score predicts.
STAGE_OF_SCORE = dict(zip(specs.OUTPUT_STAGES, (*specs.KEPT_STAGE_LABELS, "TRANSACTION")))


def number(metric: str) -> Column:
    """A metric whose NaN counts as 0."""
    return F.nanvl(metric, F.lit(0.0))


def prediction_outcomes(store: DataFrame, sessions: DataFrame, threshold: float = specs.DEFAULT_THRESHOLD) -> DataFrame:
    """Per score: how often its stage was predicted, how often it came next, and the scores' mean squared error.

    ``sessions`` are labelled sessions with their running index and day.  A prediction is held against the
    visitor's first session after its day; one that has none is left out.  Always six rows.
    """
    first = F.min_by("shopping_stage", F.struct("session_index", "session_id")).alias("outcome")
    later = sessions.join(store.select("client_id", "prediction_date"), "client_id").where(F.col(DAY) > F.col("prediction_date"))
    outcomes = store.join(later.groupBy("client_id").agg(first), "client_id")
    rows = []
    for score, stage in STAGE_OF_SCORE.items():
        above, came = (F.col(score) > threshold) & ~F.isnan(score), F.col("outcome") == stage
        error = F.col(score) - came.cast("double")
        sums = [F.count_if(above).alias("predicted"), F.count_if(came).alias("occurred"), F.count_if(above & came).alias("correct")]
        rows.append(
            F.struct(F.lit(score).alias("stage"), F.count(F.lit(1)).alias("outcomes"), *sums, F.avg(error * error).alias("brier_score"))
        )
    return outcomes.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def experiment_results(requests: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """Per variant: visitors enrolled up to a day, how many bought from their first request's day on, and their revenue.

    The earliest enrolling request decides a visitor's variant for good, of equal ones that with the lowest id.
    """
    asked = F.to_date("tstamp")
    enrolling = requests.where(
        valid_client_id(F.col("client_id")) & F.col("variant").isNotNull() & ~F.coalesce("opted_out", F.lit(False)) & (asked <= F.lit(as_of))
    )
    first = F.min_by(F.struct("variant", asked.alias("since")), F.struct("tstamp", "request_id")).alias("first")
    visitors = enrolling.groupBy("client_id").agg(first).select("client_id", "first.*")
    # One row a visitor and day, so that a visitor with very many sessions is summed up before the join.
    daily = sessions.groupBy("client_id", DAY).agg(
        F.max(number("transactions")).alias("transactions"), F.sum(number("transaction_revenue")).alias("revenue")
    )
    later = daily.join(visitors.select("client_id", "since"), "client_id").where(F.col(DAY) >= F.col("since"))
    spent = later.groupBy("client_id").agg((F.max("transactions") > 0).alias("buyer"), F.sum("revenue").alias("revenue"))
    results = visitors.join(spent, "client_id", "left").groupBy("variant").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if("buyer").alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    return results.withColumn("conversion_rate", F.col("buyers") / F.col("visitors"))


def visitor_retention(session_index: DataFrame, sessions: DataFrame, as_of) -> DataFrame:
    """Per week of the first visit and whole weeks since: visitors who came back, those who bought, and their revenue."""
    index = latest_per_key(session_index.where(F.col(DAY) <= F.lit(as_of)), specs.LANDING_KEYS["session_index"])
    first = index.where("session_index = 1").groupBy("client_id").agg(F.min(DAY).alias("since"))
    first = first.withColumn("cohort_week", F.date_trunc("week", "since").cast("date"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    week = F.date_trunc("week", DAY).cast("date")
    daily = sessions.groupBy("client_id", DAY).agg(
        F.max(number("transactions")).alias("transactions"), F.sum(number("transaction_revenue")).alias("revenue")
    )
    visits = daily.join(first, "client_id").where(F.col(DAY) >= F.col("since"))
    weeks = F.floor(F.date_diff(week, "cohort_week") / 7).cast("int").alias("weeks_later")
    weekly = visits.groupBy("cohort_week", weeks, "client_id").agg(
        (F.max("transactions") > 0).alias("buyer"), F.sum("revenue").alias("revenue")
    )
    totals = weekly.groupBy("cohort_week", "weeks_later").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if("buyer").alias("buyers"), F.sum("revenue").alias("revenue")
    )
    return totals.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_size", "visitors", "buyers", "revenue"
    )
