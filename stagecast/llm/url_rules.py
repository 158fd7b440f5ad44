"""Judge web addresses by allow and block rules with a sort-merge range join.

A host written backwards, ``com.example.www.``, begins with the host of every rule that
covers it.  So a rule covers one interval of the sorted hosts, and intervals nest or are disjoint.
Addresses and rules are sorted together in ranges of hosts; one sweep over a range keeps the
rules around the current host on a stack and tests their paths against each address.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecast.llm.shared import rows_as

AFTER = "\U0010ffff"  # sorts behind every other character, so it ends a rule's interval


class Rule(NamedTuple):
    """What to do with addresses whose host is ``host`` or below it and whose path begins with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``, an empty host as ``.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


_JUDGED = pa.struct([("id", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())])


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge the addresses of ranges that are sorted by host, with the rules of a host in front of its addresses."""
    active: list[tuple[str, str, str, str]] = []  # nested rules: reversed host, path, name, verdict
    current = None
    for batch in batches:
        judged = []
        for piece, key, id_, host, path, verdict in zip(*(column.to_pylist() for column in batch.columns)):
            if piece != current:
                current, active = piece, []
            while active and not key.startswith(active[-1][0]):
                active.pop()
            if verdict is not None:
                active.append((key, path, host + path, verdict))
                continue
            fitting = [(len(name), i) for i, (_, start, name, _) in enumerate(active) if path.startswith(start)]
            rule = active[max(fitting)[1]] if fitting else (None,) * 4
            judged.append((id_, host, path, rule[2], rule[3]))
        yield pa.RecordBatch.from_struct_array(rows_as(_JUDGED, judged))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url: str = "url", default: str = "allow", ranges: int | None = None
) -> DataFrame:
    """One row per page: its id (a long), host, path, the longest ``rule`` that fits (host and path, else null) and the verdict.

    ``rules`` has the columns of ``Rule``; of rules that are as long, the one for
    the longer host counts, and of equal rules ``block``.  Addresses that are null or without
    ``://`` have an empty host and path and get the ``default`` verdict, like all that no rule fits.

    Pages are cut into ``ranges`` (as many as the session has shuffle partitions) of
    about equal size by host and path, going by a sample, so a host with very many
    pages spreads over ranges.  A rule goes to every range that its interval touches.
    """
    addresses = pages.select(F.col(id_column).cast("long").alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    addresses = addresses.withColumn("key", reversed_host(F.col("host")))
    # Pages with one address may be a large share of all, so the place in the order ends with a hash of the id.
    place = F.concat("key", F.lit(" "), "path", F.lit(" "), F.hex(F.xxhash64("id")))
    piece = _piece(_cuts(addresses.select(place), ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    rules = rules.where("host IS NOT NULL").select(F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.distinct().withColumn("key", reversed_host(F.col("host")))
    touched = F.sequence(piece(F.col("key")), piece(F.concat("key", F.lit(AFTER))))
    rules = rules.select(F.explode(touched).alias("piece"), "key", F.lit(None).cast("long").alias("id"), "host", "path", "verdict")
    placed = addresses.select(piece(place).alias("piece"), "key", "id", "host", "path", F.lit(None).cast("string").alias("verdict"))
    # Rules come before the addresses of their own host; "allow" before "block", so that of equal rules the last is "block".
    together = placed.unionByName(rules).repartition("piece")
    together = together.sortWithinPartitions("piece", "key", F.col("verdict").asc_nulls_last())
    judged = together.mapInArrow(_sweep, "id long, host string, path string, rule string, verdict string")
    return judged.select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def _cuts(places: DataFrame, ranges: int) -> list[str]:
    """Places that cut the sorted rows into about equal ranges, from a sample of some 50 places a range."""
    share = min(1.0, 50 * ranges / max(1, places.count()))
    sample = sorted(row[0] for row in places.sample(share, seed=42).collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []


def _piece(cuts: list[str]):
    """Which range a place falls into."""

    @F.arrow_udf("int")
    def piece(places: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, place) for place in places.to_pylist()], pa.int32())

    return piece
