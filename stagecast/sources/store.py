"""Keyed tables on Parquet: latest write per key, partition write-back, snapshots.

The landing tables are append logs: every write carries an ``ingest_seq`` and a
key may be written again by a later pull.  The current state of a table is the
row with the greatest ``ingest_seq`` per key.  Rows with equal ``ingest_seq``
are replays of the same write, so which copy survives does not matter.

Writes go to day-partitioned Parquet.  An upsert reads back only the day
partitions the new rows touch, merges them, stages the result in a fresh
folder and then swaps those partitions in with dynamic partition overwrite.
Readers may see a partition change mid-swap, so a table has a single writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecast.session import run_dir


def latest_per_key(df: DataFrame, key: Sequence[str], order: str | Sequence[str] = "ingest_seq") -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` value(s).

    Implemented as a grouped ``max_by`` so the partial aggregate collapses
    replays before the shuffle; no key holds more than its own rewrites, so no
    group is hot even when one client owns a large share of the rows.
    """
    key = list(key)
    order_cols = [order] if isinstance(order, str) else list(order)
    payload = [c for c in df.columns if c not in key]
    rank = F.struct(*[F.col(c) for c in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), rank).alias("_row")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*df.columns)


def write_partitioned(df: DataFrame, path: str, partition_by: str = "day_of_data_capture", mode: str = "overwrite") -> None:
    """Write a table partitioned by day (dynamic overwrite replaces only touched days)."""
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = file_system(spark, path)
    return fs.exists(where)


def keyed_upsert(
    spark: SparkSession,
    new_rows: DataFrame,
    path: str,
    key: Sequence[str],
    order: str | Sequence[str] = "ingest_seq",
    partition_by: str = "day_of_data_capture",
) -> DataFrame:
    """Merge ``new_rows`` into the day-partitioned table at ``path`` by key.

    Only the day partitions present in ``new_rows`` are read, merged and
    rewritten; the last write per key wins.  Re-applying the same rows leaves
    the table unchanged.  Returns the table as read back from ``path``.
    """
    new_rows = new_rows.select(*sorted(new_rows.columns, key=lambda c: c == partition_by))
    schema = new_rows.schema
    if exists(spark, path):
        current = spark.read.schema(schema).parquet(path).select(*new_rows.columns)
        # One value per day, as literals, so that the scan opens only these partitions.
        touched = [row[0] for row in new_rows.select(partition_by).distinct().collect()]
        current = current.where(F.col(partition_by).isin(touched))
        merged = latest_per_key(current.unionByName(new_rows), key, order)
    else:
        merged = latest_per_key(new_rows, key, order)
    staging = run_dir(spark, "upsert-staging")
    write_partitioned(merged, staging, partition_by)
    write_partitioned(spark.read.schema(schema).parquet(staging), path, partition_by)
    return spark.read.schema(schema).parquet(path)


def snapshot(spark: SparkSession, tables: dict[str, DataFrame], folder: str | None = None) -> dict[str, DataFrame]:
    """Persist DataFrames to a run-scoped folder and read them back.

    This cuts lineage between job stages (a lost executor recomputes from the
    snapshot, not from the landing tables) and hands a stable input to the next
    stage.  Returns the re-read tables, same columns and rows.
    """
    folder = folder or run_dir(spark, "snapshot")
    out = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        out[name] = spark.read.parquet(f"{folder}/{name}")
    return out


def refresh(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace a derived table completely, so a rerun leaves no stale rows."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
