"""Serving side: bulk prediction lookups, API-style responses, access log and targeting.

The lookup service answered one request at a time; here a batch (or a
stream) of requests is answered at once with a left join to the stored
predictions.  The join is a shuffle join on ``client_id``; adaptive execution
splits the partition of a heavily requested id (such as a crawler) into
several tasks, and broadcasts the stored side only when its measured size is
below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.functions.ids import client_id_from_cookie, valid_client_id

SCORES = list(specs.OUTPUT_STAGES)


def eligible_requests(requests: DataFrame, variant: int | None = 1, experiment_on: bool = True) -> DataFrame:
    """Drop opted-out requests and, with an experiment on, those enrolled in another variant.

    A null opt-out counts as not opted out; a null variant means not enrolled.
    """
    keep = ~F.coalesce(F.col("opted_out"), F.lit(False))
    if experiment_on and variant is not None:
        keep = keep & (F.col("variant").isNull() | (F.col("variant") == F.lit(variant)))
    return requests.where(keep)


def with_cookie_client_id(requests: DataFrame) -> DataFrame:
    return requests.withColumn("derived_client_id", client_id_from_cookie(F.col("ga_cookie")))


def with_validity(requests: DataFrame, id_col: str = "client_id") -> DataFrame:
    return requests.withColumn("is_valid", valid_client_id(F.col(id_col)))


def lookup_predictions(requests: DataFrame, store: DataFrame, id_col: str = "client_id") -> DataFrame:
    """Each request with its stored prediction (exact, case-sensitive match), if any."""
    stored = store.select(
        F.col("client_id").alias("_sid"), "prediction_date", *SCORES, F.lit(True).alias("_found")
    )
    joined = requests.join(stored, F.col(id_col) == F.col("_sid"), "left")
    return joined.withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_sid", "_found")


def round_half_away(x: Column, places: int = 4) -> Column:
    """Round half away from zero (decimal rounding of the printed value)."""
    return F.round(x, places)


def responses(looked_up: DataFrame, id_col: str = "client_id") -> DataFrame:
    """Status, message, date and rounded scores for looked-up requests (needs ``found``)."""
    valid = valid_client_id(F.col(id_col))
    hit = valid & F.col("found")
    status = F.when(hit, F.lit(1)).otherwise(F.lit(0))
    message = (
        F.when(~valid, F.lit(specs.INVALID_ID_MESSAGE))
        .when(~F.col("found"), F.lit(specs.NO_PREDICTION_MESSAGE))
    )
    return looked_up.select(
        "*",
        status.alias("status"),
        message.alias("message"),
        F.when(hit, F.col("prediction_date")).alias("_date"),
        *[F.when(hit, round_half_away(F.col(s))).alias(f"_r_{s}") for s in SCORES],
    ).drop("prediction_date", *SCORES).select(
        "*", F.col("_date").alias("prediction_date"), *[F.col(f"_r_{s}").alias(s) for s in SCORES]
    ).drop("_date", *[f"_r_{s}" for s in SCORES])


def access_log_rows(looked_up: DataFrame, id_col: str = "client_id") -> DataFrame:
    """One row per valid request: unrounded scores, or six -1 values on a miss."""
    valid = looked_up.where(valid_client_id(F.col(id_col)))
    return valid.select(
        "request_id",
        F.col(id_col).alias("client_id"),
        "tstamp",
        *[F.when(F.col("found"), F.col(s)).otherwise(F.lit(-1.0)).alias(s) for s in SCORES],
    )


def best_stage(scores: list[Column], threshold: float = specs.DEFAULT_THRESHOLD, names=SCORES) -> Column:
    """Struct (stage, score): the highest score strictly above the threshold, earlier stage on ties.

    Stage is 'n/a' and score null when no score exceeds the threshold; NaN exceeds nothing.
    """
    candidates = F.array(
        *[F.struct(s.alias("score"), F.lit(-i).alias("neg_pos"), F.lit(n).alias("stage")) for i, (s, n) in
          enumerate(zip(scores, names))]
    )
    above = F.filter(candidates, lambda x: (x["score"] > F.lit(threshold)) & ~F.isnan(x["score"]))
    top = F.array_max(above)
    return F.struct(
        F.coalesce(top["stage"], F.lit("n/a")).alias("stage"),
        top["score"].alias("score"),
    )


def targeted(stage: Column) -> Column:
    """Keep the winning stage only if it is a cart, checkout or transaction stage."""
    return F.when(stage.isin(*specs.CART_STAGES), stage).otherwise(F.lit("n/a"))


def campaign(targeted_stage: Column) -> Column:
    return F.when(targeted_stage != "n/a", F.lit("cart")).otherwise(F.lit("general"))


def best_stages(store: DataFrame, threshold: float = specs.DEFAULT_THRESHOLD) -> DataFrame:
    """Best stage and its rounded score per stored prediction."""
    best = best_stage([round_half_away(F.col(s)) for s in SCORES], threshold)
    return store.select("client_id", best.alias("_b")).select(
        "client_id", F.col("_b.stage").alias("best_stage"), F.col("_b.score").alias("best_score")
    )


def audience(store: DataFrame, threshold: float = specs.DEFAULT_THRESHOLD) -> DataFrame:
    """Per stored prediction: best stage, targeted stage and the campaign to show."""
    best = best_stage([round_half_away(F.col(s)) for s in SCORES], threshold)
    return (
        store.select("client_id", "prediction_date", best["stage"].alias("best_stage"))
        .withColumn("targeted_stage", targeted(F.col("best_stage")))
        .withColumn("campaign", campaign(F.col("targeted_stage")))
    )


def serving_ids(requests: DataFrame) -> DataFrame:
    """The id a request is served under: its client id, else the one derived from a cookie of three parts or more."""
    return requests.withColumn(
        "serve_id", F.coalesce(F.col("client_id"), client_id_from_cookie(F.col("ga_cookie"), least_parts=3))
    )


def targeting(answered: DataFrame, threshold: float = specs.DEFAULT_THRESHOLD) -> DataFrame:
    """Campaign per answered request; status 0 gives 'n/a'.  Expects rounded scores."""
    best = best_stage([F.col(s) for s in SCORES], threshold)
    stage = F.when(F.col("status") == 1, best["stage"]).otherwise(F.lit("n/a"))
    return answered.select("request_id", stage.alias("best_stage")).withColumn(
        "targeted_stage", targeted(F.col("best_stage"))
    ).withColumn("campaign", campaign(F.col("targeted_stage")))
