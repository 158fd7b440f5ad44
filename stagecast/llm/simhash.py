"""SimHash fingerprints and a distributed binary-trie self-join that links the close ones.

A text's fingerprint has one bit for each bit position that is set in more than
half of its shingles' hashes, so similar texts get fingerprints that differ in few bits.

The join walks pairs of trie nodes together.  A pair carries the number of bits
in which its two branches differ so far, and is dropped once that exceeds the
error budget.  To spread the walk over a cluster, the 64 bits are cut into
blocks: fingerprints within k bits agree on all but k blocks, so for every
choice of blocks that may agree, the fingerprints that do share a bucket.
Those blocks are the top of that bucket's trie and the walk covers the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecast.llm.components import components
from stagecast.llm.shared import stored, texts_of

_hash = partial(xxhash.xxh64_intdigest, seed=42)
_CHUNK = 1 << 16


def fingerprint(text: str, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer words is one shingle; a text without words has fingerprint 0.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter(map(_hash, shingles), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i : i + _CHUNK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text, words: int = 3):
    """Fingerprints of a text column, as signed longs; a null counts as an empty text."""

    @F.arrow_udf("long")
    def signed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, words) for t in texts_of(texts)], dtype=np.uint64).view(np.int64))

    return signed(text)


# The walk over one or more tries, level by level, with all node pairs of a level in arrays.
# A node is a range of the sorted fingerprints: those that share the bits above the level.


def _first_set(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where each range's fingerprints begin to have ``bit`` set."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        is_set = (values[np.where(open_, middle, 0)] >> np.uint64(bit)) & np.uint64(1) == 1
        high = np.where(open_ & is_set, middle, high)
        low = np.where(open_ & ~is_set, middle + 1, low)
    return low


def _walk(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, budget: int, label: np.ndarray) -> np.ndarray:
    """Pairs (i, j) of fingerprints of one trie that differ in at most ``budget`` bits.

    Node pairs whose fingerprints all have one label already are not followed.
    """
    changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
    found, stack = [], [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _CHUNK:  # depth first beyond this width, so memory stays bounded
            stack += [(bit, pairs[:, i : i + _CHUNK]) for i in range(0, pairs.shape[1], _CHUNK)]
            continue
        a0, a1, b0, b1, wrong = pairs
        one = (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0]) & (label[a0] == label[b0])
        a0, a1, b0, b1, wrong = pairs[:, ~one]
        if not len(a0):
            continue
        if bit < 0:
            found.append(np.stack([a0, b0]))
            continue
        am, bm = _first_set(values, a0, a1, bit), _first_set(values, b0, b1, bit)
        cross = a0 != b0
        below = np.concatenate(
            [
                np.stack([a0, am, b0, bm, wrong]),
                np.stack([am, a1, bm, b1, wrong]),
                np.stack([a0, am, bm, b1, wrong + 1]),
                np.stack([am, a1, b0, bm, wrong + 1])[:, cross],
            ],
            axis=1,
        )
        stack.append((bit - 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]))
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), dtype=np.int64)


def _merge(label: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Labels after joining each pair's labels: the least index of a component."""
    a, b = pairs
    while len(a):
        la, lb = label[a], label[b]
        np.minimum.at(label, la, lb)
        np.minimum.at(label, lb, la)
        while (label != (up := label[label])).any():
            label = up
        left = label[a] != label[b]
        a, b = a[left], b[left]
    return label


def trie_components(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, budget: int) -> np.ndarray:
    """For each fingerprint the index of the first one it is linked to, directly or through others.

    ``values`` holds the sorted fingerprints of one trie per range.  The budget
    widens bit by bit: after the closest links are known, whole branches that they
    have already joined need no second look, which keeps crowded tries cheap.
    """
    label = np.arange(len(values))
    for allowed in range(1, budget + 1):
        label = _merge(label, _walk(values, starts, ends, allowed, label))
    return label


def _link_buckets(batches: Iterator[pa.RecordBatch], budget: int) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket of a stream sorted by bucket; a bucket may span batches."""
    held: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((rows[2].view(np.uint64), rows[1], rows[0]))
        rows = rows[:, order]
        values = rows[2].view(np.uint64)
        new = np.flatnonzero((rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])) + 1
        starts = np.concatenate([[0], new]).astype(np.int64)
        ends = np.concatenate([new, [len(values)]]).astype(np.int64)
        label = trie_components(values, starts, ends, budget)
        linked = label != np.arange(len(values))
        return pa.record_batch({"a": rows[2][linked], "b": rows[2][label[linked]]})

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)]))
        last = held[-1][:2, -1]
        if (held[0][:2, 0] == last).all():
            continue  # still one bucket
        rows = np.concatenate(held, axis=1)
        whole = int(np.flatnonzero((rows[:2] != last[:, None]).any(axis=0))[-1]) + 1
        held = [rows[:, whole:]]
        yield links(rows[:, :whole])
    if held:
        yield links(np.concatenate(held, axis=1))


def _choices(bits: int, budget: int) -> list[int]:
    """Masks over the set bits of ``bits``: cut into budget + 2 blocks, each mask takes two of them."""
    places = [b for b in range(64) if bits >> b & 1]
    blocks = [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(places, dtype=int), budget + 2)]
    return [x | y for x, y in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_links(fingerprints: DataFrame, budget: int = 3, crowded: int = 50_000) -> DataFrame:
    """Links ``(a, b)`` that join all distinct longs of ``fingerprint`` within ``budget`` bits, directly or in steps.

    Two fingerprints within the budget agree on two of budget + 2 blocks, so
    each lands in one bucket per pair of blocks.  A bucket with over
    ``crowded`` fingerprints is cut again in the same way by the bits it has
    left.  With a budget of 3 at most 24 bits are free after that, so a task
    holds no more than 2**24 numbers for a bucket, whatever the input.
    """
    first = _choices((1 << 64) - 1, budget)
    second = [[m | more for more in _choices(~m & ((1 << 64) - 1), budget)] for m in first]

    def buckets(rows: DataFrame, choices) -> DataFrame:
        rows = rows.select("fingerprint", F.posexplode(choices).alias("choice", "mask"), *[c for c in rows.columns if c != "fingerprint"])
        return rows.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))

    def sized(rows: DataFrame, *key: str) -> DataFrame:
        counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return rows.join(counts, list(key))

    rows = stored(
        sized(buckets(fingerprints.select("fingerprint"), F.array(*[F.lit(_signed(m)) for m in first])), "choice", "bucket"), "buckets"
    )
    deeper = F.array(*[F.array(*[F.lit(_signed(m)) for m in masks]) for masks in second])
    again = rows.where(F.col("n") > crowded).select("fingerprint", F.col("choice").alias("top"))
    again = buckets(again, F.get(deeper, F.col("top")))
    again = again.select("fingerprint", (F.lit(len(first)) * (F.col("top") + 1) + F.col("choice")).alias("choice"), "bucket")
    todo = rows.where(F.col("n") <= crowded).select("choice", "bucket", "fingerprint")
    todo = todo.unionByName(again.select("choice", "bucket", "fingerprint"))
    todo = todo.repartition("choice", "bucket").sortWithinPartitions("choice", "bucket")
    return todo.mapInArrow(partial(_link_buckets, budget=budget), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = 3, budget: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (a long) and ``component_id``.

    ``component_id`` is the least id that can be reached over links of at most
    ``budget`` differing bits, the document itself included.  Null and empty
    texts have fingerprint 0 and link like any other.  Rows that repeat an id are
    kept as they are.  Null ids take part but never name a component unless
    it has no other id.  Copies collapse to their fingerprint before anything is compared.
    """
    signed = stored(docs.select(F.col(id_column), fingerprint_column(F.col(text), words).alias("fingerprint")), "fingerprints")
    distinct = stored(signed.groupBy("fingerprint").agg(F.min(id_column).alias("first")), "distinct")
    roots = stored(components(close_links(distinct, budget)), "roots").withColumnRenamed("node", "fingerprint")
    members = roots.join(distinct, "fingerprint")
    names = members.groupBy("root").agg(F.min("first").alias("named"))
    named = distinct.join(roots.join(names, "root"), "fingerprint", "left")
    named = named.select("fingerprint", F.coalesce("named", "first").alias("component_id"))
    return signed.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
