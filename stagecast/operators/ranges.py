"""A row's place among its group's rows, and the row before it, without a task that holds the whole group.

The rows are sorted and cut into ranges, so a visitor with a third of all sessions spreads over as many
ranges as its rows fill.  Within a range both are plain window functions.  What crosses a border is small:
each range hands on how many rows of the group it has, and the last of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"


def in_ranges(df: DataFrame, group: str, order: Sequence[str], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows with the number of their range, ascending by group and order.

    ``store`` writes the rows and reads them back: a range's borders come from a sample, so a row must not be dealt twice.
    """
    return store(df.repartitionByRange(group, *order).withColumn(RANGE, F.spark_partition_id()))


def _borders(df: DataFrame, group: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """For each group and range: the number of rows in earlier ranges, and the last row there."""
    last = F.max_by(F.struct(*columns), F.struct(*order)) if columns else F.lit(None)
    parts = df.groupBy(group, RANGE).agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    earlier = Window.partitionBy(group).orderBy(RANGE)  # at most one row for each range
    before = F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return parts.select(group, RANGE, before.alias("_before"), F.lag("_last").over(earlier).alias("_handed"))


def with_place(ranged: DataFrame, group: str, order: Sequence[str], column: str = "place") -> DataFrame:
    """Add each row's place in its whole group, from 0. Rows that are equal in ``order`` get some order."""
    within = F.row_number().over(Window.partitionBy(group, RANGE).orderBy(*order)) - 1
    placed = ranged.withColumn("_within", within).join(_borders(ranged, group, order, []), [group, RANGE])
    return placed.withColumn(column, F.col("_before") + F.col("_within")).drop("_within", "_before", "_handed")


def with_previous(ranged: DataFrame, group: str, order: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Add columns of the row before, under new names (``{column: name}``); null in a group's first row."""
    before = F.lag(F.struct(*columns)).over(Window.partitionBy(group, RANGE).orderBy(*order))
    joined = ranged.withColumn("_own", before).join(_borders(ranged, group, order, list(columns)), [group, RANGE])
    previous = F.coalesce("_own", "_handed")
    return joined.withColumns({name: previous[c] for c, name in columns.items()}).drop("_own", "_before", "_handed")
