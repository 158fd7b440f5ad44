"""Declared schemas of the landing, serving and settings tables, and pruned scans.

Tables are read with their declared schema, never inferred, so a drifting file
fails loudly instead of changing column types downstream.  Day-range filters
are plain predicates on ``day_of_data_capture`` so that Catalyst pushes them
into the Parquet scan (row-group skipping) or prunes day partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecast.sources.buckets import PREDICTIONS, BucketedTable
from stagecast.sources.store import exists, file_system

_JSON_PAIR = "json_meta STRING, json_data STRING"

SCHEMAS = {
    "users": f"client_id STRING, day_of_data_capture DATE, {_JSON_PAIR}, ingest_seq BIGINT",
    "users_mobile_brand": "client_id STRING, day_of_data_capture DATE, mobile_device_branding STRING, ingest_seq BIGINT",
    "sessions": f"client_id STRING, day_of_data_capture DATE, session_id STRING, {_JSON_PAIR}, ingest_seq BIGINT",
    "session_stages": (
        "client_id STRING, day_of_data_capture DATE, session_id STRING, shopping_stage STRING, ingest_seq BIGINT"
    ),
    "hits": (
        "client_id STRING, day_of_data_capture DATE, session_id STRING, date_hour_minute STRING, "
        f"{_JSON_PAIR}, ingest_seq BIGINT"
    ),
    "product_info": (
        "client_id STRING, day_of_data_capture DATE, session_id STRING, product_name STRING, "
        f"date_hour_minute STRING, {_JSON_PAIR}, ingest_seq BIGINT"
    ),
    "session_index": (
        "client_id STRING, day_of_data_capture DATE, session_id STRING, session_index INT, ingest_seq BIGINT"
    ),
    "report_pages": (
        "page_id BIGINT, pulled_at TIMESTAMP, report_type STRING, day_of_data_capture DATE, "
        "segment STRING, page_token STRING, body STRING"
    ),
    "requests": (
        "request_id BIGINT, tstamp TIMESTAMP, ga_cookie STRING, client_id STRING, opted_out BOOLEAN, variant INT"
    ),
    "prediction_store": PREDICTIONS,
    "weights": "model_version STRING, position INT, name STRING, shape ARRAY<INT>, values ARRAY<DOUBLE>",
    "config": "component STRING, parameter_name STRING, parameter_value STRING",
}

LANDING_TABLES = ("users", "users_mobile_brand", "sessions", "session_stages", "hits", "product_info", "session_index")
JSON_TABLES = ("users", "sessions", "hits", "product_info")


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def table_path(base: str, name: str) -> str:
    """Location of a table in a folder of Parquet tables (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def prediction_table(spark: SparkSession, base: str) -> BucketedTable:
    """The published predictions of a folder, one per visitor, in versions."""
    return BucketedTable(spark, table_path(base, "prediction_store"), PREDICTIONS, "client_id")


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a named table with its declared schema.

    ``fmt`` and ``options`` allow another connector (for example a JDBC or
    key-value store source) as long as it yields the declared columns.
    """
    if name == "prediction_store" and fmt == "parquet":
        published = prediction_table(spark, base)
        if published.version() is not None:
            return published.read()
    reader = spark.read.format(fmt).options(**(options or {}))
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    if fmt == "parquet":
        return reader.load(table_path(base, name))
    return reader.load()


def table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The files of a named table as a stream with the declared schema, whether the table is a folder or a single file."""
    fs, path = file_system(spark, table_path(base, name))
    reader = spark.readStream.schema(SCHEMAS[name])
    if fs.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(base, name))
    # A stream reads folders only, so the file is picked out of the one that holds it.
    return reader.option("pathGlobFilter", path.getName()).parquet(base)


def day_between(start, end, column: str = "day_of_data_capture") -> Column:
    """Predicate for ``start <= day <= end``; either bound may be None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(as_date(end)))
    return cond


def table_scan(spark: SparkSession, base: str, name: str, start=None, end=None) -> DataFrame:
    """Rows of a landing table whose capture day lies in ``[start, end]``, unchanged.

    Duplicates and rewritten keys are kept; nothing is parsed.
    """
    return read_table(spark, base, name).where(day_between(start, end))


class Tables:
    """Lazy access to the tables of one folder, read once per name.

    ``landed`` is a folder with the same layout that a job has written since.  Its landing rows come on
    top of the first folder's, and its predictions take the place of the ones there.
    """

    def __init__(self, spark: SparkSession, base: str, landed: str | None = None):
        self.spark = spark
        self.base = base
        self.landed = landed if landed and landed.rstrip("/") != base.rstrip("/") else None
        self._cache: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        return any(exists(self.spark, table_path(folder, name)) for folder in (self.base, self.landed) if folder)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]

    def _read(self, name: str) -> DataFrame:
        if not (self.landed and exists(self.spark, table_path(self.landed, name))):
            return read_table(self.spark, self.base, name)
        newer = read_table(self.spark, self.landed, name)
        if name in LANDING_TABLES and exists(self.spark, table_path(self.base, name)):
            return read_table(self.spark, self.base, name).unionByName(newer)
        return newer

    def replaced(self, tables: dict[str, DataFrame]) -> Tables:
        """The same tables with others in place of some."""
        other = Tables(self.spark, self.base, self.landed)
        other._cache = {**self._cache, **tables}
        return other
