"""Land report pages in the tables that all other jobs read.

A ledger lists every page that has been landed and the write numbers its rows
got.  They follow the time of the pull and lie above those of all rows that were
there before the first page, so a page that is pulled again replaces what an
earlier pull or an older load has left, in whatever order the pages arrive.
A page that is delivered again changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.session import run_dir
from stagecast.sources import report_pages as pages
from stagecast.sources.store import exists, keyed_upsert
from stagecast.sources.tables import LANDING_TABLES, Tables, table_path

RECORD_KEY = ("report_type", "client_id", "day_of_data_capture", "_k_session", "_k_detail")
# Rows from before the first page have no pull time; among them the write number decides.
ORDER = (*pages.WRITE_ORDER, "ingest_seq")
LEDGER = "page_id BIGINT, report_type STRING, segment STRING, pulled_at TIMESTAMP, numbers_after BIGINT, day_of_data_capture DATE"


def landing_columns(table: str) -> list:
    """Columns of a landing table as written from report records."""
    detail = F.col("detail")
    columns = {
        "users": ["client_id", "day_of_data_capture", "json_meta", "json_data", "ingest_seq"],
        "users_mobile_brand": ["client_id", "day_of_data_capture", detail.alias("mobile_device_branding"), "ingest_seq"],
        "sessions": ["client_id", "day_of_data_capture", "session_id", "json_meta", "json_data", "ingest_seq"],
        "session_stages": ["client_id", "day_of_data_capture", "session_id", detail.alias("shopping_stage"), "ingest_seq"],
        "hits": [
            "client_id", "day_of_data_capture", "session_id", detail.alias("date_hour_minute"),
            "json_meta", "json_data", "ingest_seq",
        ],
        "product_info": [
            "client_id", "day_of_data_capture", "session_id", "product_name", detail.alias("date_hour_minute"),
            "json_meta", "json_data", "ingest_seq",
        ],
        "session_index": [
            "client_id", "day_of_data_capture", "session_id",
            F.when(detail.rlike(r"^[+-]?[0-9]+\z"), detail.try_cast("int")).alias("session_index"),
            "ingest_seq",
        ],
    }
    return [*columns[table], *pages.WRITE_ORDER]


def write_quarantine(pages_df: DataFrame, path: str) -> None:
    """Add pages that can't be read (page id, type, day, reason) to those already recorded, once per page id."""
    keyed_upsert(pages_df.sparkSession, pages.quarantined_pages(pages_df), path, ["page_id", "day_of_data_capture"], order="reason")


def highest_write_number(tables: Tables) -> int:
    """The greatest write number in the landing tables; 0 if they are empty or not there yet."""
    highest = [tables[t].agg(F.max("ingest_seq").alias("n")) for t in LANDING_TABLES if tables.has(t)]
    return (reduce(DataFrame.union, highest).agg(F.max("n")).first()[0] or 0) if highest else 0


def not_landed(spark: SparkSession, pages_df: DataFrame, out: str) -> DataFrame:
    """The pages that the ledger under ``out`` doesn't list."""
    ledger = f"{out}/landed_pages"
    if not exists(spark, ledger):
        return pages_df
    return pages_df.join(spark.read.schema(LEDGER).parquet(ledger).select("page_id"), "page_id", "left_anti")


def land_pages(spark: SparkSession, new: DataFrame, tables: Tables, out: str) -> DataFrame:
    """Land pages under ``out`` that its ledger doesn't list yet; returns all current landing records.

    Writes the seven landing tables, ``records`` (their rows in one shape), ``quarantine_pages`` and, when all
    else is done, the ledger ``landed_pages``.  So an ingest that breaks off is simply run again.
    """
    ledger = f"{out}/landed_pages"
    after = None
    if exists(spark, ledger):
        new = not_landed(spark, new, out)
        if new.isEmpty():
            return spark.read.parquet(f"{out}/records")
        after = spark.read.schema(LEDGER).parquet(ledger).agg(F.min("numbers_after")).first()[0]
    after = highest_write_number(tables) if after is None else after

    records = pages.landing_records(pages.flatten_pages(new)).withColumn("ingest_seq", F.lit(after) + F.col("ingest_seq"))
    session = F.when(F.col("report_type") != "users", F.col("session_id"))
    detail = F.when(F.col("report_type") == "product_info", F.col("product_name")).when(
        F.col("report_type") != "users", F.col("detail")
    )
    keyed = records.withColumn("_k_session", session).withColumn("_k_detail", detail)
    staged = run_dir(spark, "records-staging")
    keyed.write.partitionBy("report_type").parquet(staged)
    batch = spark.read.schema(keyed.schema).parquet(staged)  # with a schema, because there may be no rows

    def land(report_type: str) -> None:
        table = specs.LANDING_TABLE[report_type]
        rows = batch.where(F.col("report_type") == report_type).select(*landing_columns(table))
        keyed_upsert(spark, rows, table_path(out, table), specs.LANDING_KEYS[table], order=ORDER)

    with ThreadPoolExecutor() as pool:  # the tables don't depend on each other, so their jobs run side by side
        quarantine = pool.submit(write_quarantine, new, f"{out}/quarantine_pages")
        current = pool.submit(keyed_upsert, spark, batch, f"{out}/records", RECORD_KEY, order=ORDER)
        list(pool.map(land, specs.LANDING_TABLE))
        quarantine.result()
        current = current.result()
    entries = new.select("*", F.lit(after).cast("bigint").alias("numbers_after"))
    entries = entries.select("page_id", "report_type", "segment", "pulled_at", "numbers_after", "day_of_data_capture")
    keyed_upsert(spark, entries, ledger, ["page_id", "day_of_data_capture"], order="pulled_at")
    return current
