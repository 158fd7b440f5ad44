"""Run settings stored as (component, parameter_name, parameter_value) strings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecast import specs


def config_values(config: DataFrame) -> DataFrame:
    """Every setting with its value also read as an integer.

    ``value_int`` is the trimmed value cast to int, or null when the value is
    not an integer (for example ``'0.5'``).
    """
    trimmed = F.trim(F.col("parameter_value"))
    as_int = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))
    return config.select("component", "parameter_name", "parameter_value", as_int.alias("value_int"))


@dataclass(frozen=True)
class RunSettings:
    """The settings a prediction run needs, with the shipped defaults."""

    prediction_days: int = specs.DEFAULT_INTERVAL_DAYS
    training_days: int = specs.DEFAULT_INTERVAL_DAYS
    model_version: str | None = None
    stage_threshold: float = specs.DEFAULT_THRESHOLD

    @classmethod
    def from_table(cls, config: DataFrame, component: str = specs.CONFIG_COMPONENT) -> "RunSettings":
        """Read the settings of one component.

        The settings table holds a handful of rows (one per parameter), so
        collecting the filtered rows to the driver is bounded.
        """
        rows = config_values(config.where(F.col("component") == component)).collect()
        values = {r["parameter_name"]: r for r in rows}

        def as_int(name, default):
            row = values.get(name)
            return row["value_int"] if row is not None and row["value_int"] is not None else default

        threshold = values.get(specs.STAGE_THRESHOLD)
        version = values.get(specs.MODEL_VERSION)
        return cls(
            prediction_days=as_int(specs.PREDICTION_INTERVAL, cls.prediction_days),
            training_days=as_int(specs.TRAINING_INTERVAL, cls.training_days),
            model_version=version["parameter_value"].strip() if version is not None else None,
            stage_threshold=float(threshold["parameter_value"]) if threshold is not None else cls.stage_threshold,
        )
