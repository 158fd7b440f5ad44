"""Min-max scaling with fixed bounds and the model's feature vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagecast import specs


def min_max_clip(x: Column, lo: float, hi: float, name: str = "feature") -> Column:
    """``(x - lo) / (hi - lo)`` clipped to [0, 1].

    NaN passes through unchanged.  A null input fails the job instead of
    silently becoming 0 or 1, because a missing feature means the upstream
    decode let a bad row through.
    """
    scaled = (x - F.lit(lo)) / F.lit(hi - lo)
    return (
        F.when(x.isNull(), F.raise_error(F.lit(f"null value for scaled feature {name}")).cast("double"))
        .when(F.isnan(x), x)
        .when(scaled < 0.0, F.lit(0.0))
        .when(scaled > 1.0, F.lit(1.0))
        .otherwise(scaled)
    )


def scaled_vector(bounds, extra: list[Column] | None = None) -> Column:
    """Array of the scaled columns named in ``bounds``, followed by ``extra`` flags."""
    parts = [min_max_clip(F.col(name), lo, hi, name) for name, lo, hi in bounds]
    return F.array(*parts, *(extra or []))


def hit_vector(bounds=specs.HIT_BOUNDS) -> Column:
    """Eight scaled hit features."""
    return scaled_vector(bounds)


def search_flags(search_used: Column) -> list[Column]:
    """(with search, without search); any other value, null included, gives (0, 0)."""
    return [
        F.when(search_used == specs.WITH_SEARCH, 1.0).otherwise(0.0),
        F.when(search_used == specs.WITHOUT_SEARCH, 1.0).otherwise(0.0),
    ]


def visitor_flags(session_index: Column) -> list[Column]:
    """(new, returning) from the running session index."""
    return [
        F.when(session_index == 1, 1.0).otherwise(0.0),
        F.when(session_index > 1, 1.0).otherwise(0.0),
    ]


def device_flags(device_category: Column, order=specs.DEVICE_ORDER) -> list[Column]:
    """One flag per device category in the model's effective order (mobile, desktop, tablet)."""
    return [F.when(device_category == d, 1.0).otherwise(0.0) for d in order]


def session_vector(bounds=specs.SESSION_BOUNDS) -> Column:
    """Ten scaled session metrics, the two search flags and the new/returning flags."""
    return scaled_vector(bounds, search_flags(F.col("search_used")) + visitor_flags(F.col("session_index")))


def user_vector(bounds=specs.USER_BOUNDS) -> Column:
    """Scaled session count and cohort ratios, then the three device flags."""
    return scaled_vector(bounds, device_flags(F.col("device_category")))
