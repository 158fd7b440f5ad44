"""Funnel-stage expressions: filtering, canonical labels and one-hot slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagecast import specs


def is_funnel_stage(stage: Column, stages=specs.FUNNEL_STAGES) -> Column:
    """True for exactly one of the five funnel stages (case-sensitive, untrimmed)."""
    return stage.isin(*stages)


def canonical_stage(stage_set: Column) -> Column:
    """Reduce a stage array to one of six labels; the label depends only on the set.

    The distinct stages are sorted and joined with '|'.  A set containing
    TRANSACTION is 'TRANSACTION'; PRODUCT_VIEW alone becomes
    'ALL_VISITS|PRODUCT_VIEW'; the five kept labels stay; anything else,
    such as 'ADD_TO_CART|ALL_VISITS', becomes 'ALL_VISITS'.
    """
    joined = F.array_join(F.array_sort(F.array_distinct(stage_set)), "|")
    return (
        F.when(F.array_contains(stage_set, "TRANSACTION"), F.lit("TRANSACTION"))
        .when(joined == "PRODUCT_VIEW", F.lit("ALL_VISITS|PRODUCT_VIEW"))
        .when(joined.isin(*specs.KEPT_STAGE_LABELS), joined)
        .otherwise(F.lit("ALL_VISITS"))
    )


def stage_one_hot(label: Column, slots=specs.STAGE_INPUT_SLOTS) -> Column:
    """Six doubles with 1.0 at the label's slot in the model's input order."""
    return F.array(*[F.when(label == s, 1.0).otherwise(0.0) for s in slots])
