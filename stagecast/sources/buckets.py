"""A keyed table in hash buckets, whose readers always see one finished version.

A write merges and rewrites only the buckets that its rows fall into, in a new
folder.  Then one small file names the folder of every bucket: the version.
Until that file is there, readers stay with the version before, so a write that
fails changes nothing, and a version can still be read after later ones.
Folders that no version in use names may be deleted by their owner.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecast.sources.store import file_system, latest_per_key


class BucketedTable:
    """The table at ``path``, keyed by one column and dealt into ``buckets`` when it is first written."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path, schema, key, buckets

    def _numbers(self) -> list[int]:
        fs, folder = file_system(self.spark, f"{self.path}/versions")
        table = folder.getParent()
        if not (fs.exists(table) and fs.getFileStatus(table).isDirectory() and fs.exists(folder)):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(int(name) for name in names if name.isdigit())

    def _folders(self, version: int) -> list[str | None] | None:
        """The folder of each bucket, or None if the version was never finished."""
        fs, file = file_system(self.spark, f"{self.path}/versions/{version}")
        stream = fs.open(file)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def version(self) -> int | None:
        """The newest finished version, or None if there is none."""
        return next((n for n in reversed(self._numbers()) if self._folders(n) is not None), None)

    def _read_buckets(self, folders: list[str | None], chosen: Sequence[int]) -> DataFrame:
        paths = [f"{self.path}/data/{folders[i]}/bucket={i}" for i in chosen if folders[i]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the newest."""
        version = self.version() if version is None else version
        folders = [] if version is None else self._folders(version)
        return self._read_buckets(folders, range(len(folders)))

    def upsert(self, rows: DataFrame, order: Sequence[str]) -> int:
        """Merge rows by key: the greatest ``order`` wins, and a new row wins over a stored one that equals it there.

        Returns the new version's number.  Two writers can't finish the same version: the later one fails.
        """
        version = self.version()
        folders = [None] * self.buckets if version is None else self._folders(version)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(len(folders))).cast("int")
        columns = self.spark.createDataFrame([], self.schema).columns
        rows = rows.select(*columns)
        touched = sorted(r[0] for r in rows.select(bucket).distinct().collect())  # one number a bucket at most
        stored = self._read_buckets(folders, touched).withColumn("_new", F.lit(0))
        merged = latest_per_key(stored.unionByName(rows.withColumn("_new", F.lit(1))), [self.key], [*order, "_new"])
        number = max(self._numbers(), default=0) + 1
        folder = f"{number}-{uuid.uuid4().hex[:12]}"
        merged.drop("_new").withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(
            f"{self.path}/data/{folder}"
        )
        for i in touched:
            folders[i] = folder
        fs, file = file_system(self.spark, f"{self.path}/versions/{number}")
        stream = fs.create(file, False)
        stream.write(bytearray(json.dumps(folders).encode()))
        stream.close()
        return number


PREDICTIONS = (
    "client_id STRING, prediction_date DATE, all_visits DOUBLE, product_view DOUBLE, add_to_cart DOUBLE, "
    "checkout_with_add_to_cart DOUBLE, checkout_without_add_to_cart DOUBLE, transaction DOUBLE"
)
