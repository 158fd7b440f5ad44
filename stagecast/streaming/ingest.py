"""Incremental ingest of report pages as a Structured Streaming query.

Pages are read as a file stream with a checkpoint.  Each micro-batch is
flattened and upserted into the landing tables with the same rules as the
batch ingest (latest pull wins per key, later row position breaking ties,
invalid bodies quarantined).  Because the upsert is keyed and ordered by
pull time, batch boundaries, restarts and pages delivered twice leave the
same tables as one batch ingest over all pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecast.plans.landing import land_pages
from stagecast.session import run_dir
from stagecast.sources import report_pages as pages
from stagecast.sources.tables import SCHEMAS, Tables, table_stream


def page_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Report-page files arriving in ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["report_pages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_ingest(
    spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, available_now: bool = True, base: str | None = None
):
    """Start the ingest query; each micro-batch upserts into the landing tables under ``out``.

    ``base`` names a folder of older landing tables that the new rows come on top of, if they aren't under ``out``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        land_pages(batch.sparkSession, batch, Tables(batch.sparkSession, base or out, out), out)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Ingest all report pages of ``base`` as a stream; return the landed records."""
    out = out.rstrip("/") if out else run_dir(spark, "incremental-landing")
    query = start_ingest(spark, table_stream(spark, base, "report_pages"), out, f"{out}/_checkpoint", base=base)
    query.awaitTermination()
    current = spark.read.parquet(f"{out}/records")
    return pages.landing_output(current).where(F.col("report_type").isNotNull())
