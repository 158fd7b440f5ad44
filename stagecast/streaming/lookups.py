"""Prediction lookups as a Structured Streaming query against the stored predictions.

Requests arrive as a file stream; each micro-batch is joined to the predictions
stored by then.  Responses are written per batch id and read back once per request, and the
access log is upserted by client, time and request, so neither a batch replayed after a restart
nor a request delivered twice doubles anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stagecast.operators import audience
from stagecast.plans.daily import append_access_log
from stagecast.session import run_dir
from stagecast.sources.store import latest_per_key
from stagecast.sources.tables import read_table, table_stream

RESPONSE_COLUMNS = [
    "request_id", "status", "message", "prediction_date", *audience.SCORES,
]


def start_lookups(spark: SparkSession, requests: DataFrame, read_store: Callable[[], DataFrame], out: str, checkpoint: str,
                  available_now: bool = True):
    """Start the lookup query; writes ``responses`` and ``access_log`` under ``out``.

    ``read_store`` opens the stored predictions anew for every micro-batch, so
    predictions published meanwhile are used.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        looked = audience.lookup_predictions(batch, read_store()).persist()
        audience.responses(looked).select(*RESPONSE_COLUMNS).write.mode("overwrite").parquet(
            f"{out}/responses/batch_id={batch_id}"
        )
        append_access_log(batch.sparkSession, audience.access_log_rows(looked), f"{out}/access_log")
        looked.unpersist()

    writer = requests.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def written_responses(spark: SparkSession, out: str) -> DataFrame:
    """All responses written under ``out``, one per request id (the latest batch wins).

    A request delivered twice is answered twice; keeping the latest answer
    per request id makes the result independent of redelivery.
    """
    answered = spark.read.parquet(f"{out}/responses")
    return latest_per_key(answered, ["request_id"], "batch_id").select(*RESPONSE_COLUMNS)


def streaming_lookups(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Answer every request of ``base`` as a stream; return all responses written."""
    out = out.rstrip("/") if out else run_dir(spark, "streaming-lookups")
    requests = table_stream(spark, base, "requests")
    query = start_lookups(spark, requests, lambda: read_table(spark, base, "prediction_store"), out, f"{out}/_checkpoint")
    query.awaitTermination()
    return written_responses(spark, out)
