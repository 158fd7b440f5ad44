"""Align the tokens of two tokenizers inside each text, and count in how many texts each pair of tokens meets.

Where tokens of both end at the same byte, the text is cut; tokens between two
cuts form a group, and every first token there is linked with every second one.
Pairs are counted in an inverted index: for each pair and block of texts, a
compressed bitmap of the texts that hold the pair, and further bitmaps (planes)
with the binary digits of how often they hold it more than once. The blocks are
disjoint, so a pair's bitmaps are united by adding up their set bits. Then the
pairs' counts go back along the bitmaps to the texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stagecast.llm import byte_pairs
from stagecast.llm.shared import stored

ID = (1 << 20) - 1  # a pair's number holds the second id in its low 20 bits and the first id above them
BLOCK = 4096  # texts in a block at most; one bit each
BLOCK_BYTES = 16 << 20  # bytes of text in a block, unless it is a single text
DENSE = BLOCK // 16  # from here on, one bit for every text takes less room than two bytes for each that has the pair

# A tokenizer's tokens never go on from a character into a blank or line end, so what lies between such places is a unit.
UNITS = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+").findall

POSTINGS = "a int, b int, plane int, dense boolean, texts binary, n_texts long"
COUNTS = "n_a long, n_b long, n_groups long, groups_sha256 string"
SUMS = "block long, place int, n_links long, n_best long, count_sum long"


class Aligner:
    """Tokenizes units of text both ways and keeps what it found, for up to about ``remember`` units."""

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes, remember: int = 300_000):
        self.first = byte_pairs.encoding(ranks)
        self.first_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.first_sizes[list(ranks.values())] = list(map(len, ranks))
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = range(self.second.get_piece_size())
        self.second_bytes = [
            bytes([int(self.second.id_to_piece(i)[3:5], 16)])
            if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ]
        self.second_sizes = np.array(list(map(len, self.second_bytes)))
        if any(re.search(rb"(?s)[^ ] |.\n|\n.", piece) for piece in self.second_bytes):
            raise ValueError("pieces go on from one word to the next, so texts can't be cut into units")
        # A token's number as it stands before another of its group, before the other side, and at the group's end.
        self.names = [f"{i}{sign}" for i in range(max(len(self.first_sizes), len(pieces))) for sign in ",|;"]
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # the number of a unit
        self.groups: list[str] = []  # its groups as text
        self.sizes = np.zeros((0, 3), dtype=np.int64)  # its first tokens, second tokens and groups: zeros if it isn't given back
        self.pairs, self.links = np.zeros((2, 0), dtype=np.int64)  # linked ids of all units, and how often,
        self.bounds = np.zeros(1, dtype=np.int64)  # and where each unit's begin and end

    def _learn(self, units: list[str]) -> list[tuple]:
        """Groups, sizes, pairs, links and numbers of pairs of units that can stand in a row without changing each other's tokens."""
        text = "".join(units)
        a = np.array(self.first.encode_ordinary(text))
        b = self.second.encode("\n" + text)[2:]  # it puts a blank before every text, here one that the line end keeps apart
        if b"".join(map(self.second_bytes.__getitem__, b)) != text.encode():
            if len(units) == 1:
                return [([""], np.zeros((1, 3), dtype=np.int64), *np.zeros((3, 0), dtype=np.int64)[:2], np.zeros(1, dtype=np.int64))]
            half = len(units) // 2
            return self._learn(units[:half]) + self._learn(units[half:])
        b = np.array(b)
        ends_a, ends_b = np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        ends = np.cumsum([len(unit.encode()) for unit in units])
        unit_of = np.searchsorted(ends, cuts)  # of each group
        sizes = np.stack([np.bincount(unit_of[g], minlength=len(units)) for g in (group_a, group_b, np.arange(len(cuts)))], axis=1)

        # The groups as text: each one's first tokens, then its second ones.
        order = np.lexsort([np.repeat([0, 1], [len(a), len(b)]), np.concatenate([group_a, group_b])])
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        names = np.concatenate([3 * a + last_a, 3 * b + 2 * last_b])[order].tolist()
        names = list(map(self.names.__getitem__, names))
        stops = np.cumsum(sizes[:, 0] + sizes[:, 1]).tolist()
        groups = ["".join(names[low:high]) for low, high in zip([0, *stops], stops)]

        # Every distinct first id of a group meets every distinct second one there.
        ids_a, times_a = np.unique(group_a << 20 | a, return_counts=True)
        ids_b, times_b = np.unique(group_b << 20 | b, return_counts=True)
        own, starts = np.bincount(ids_b >> 20), np.searchsorted(ids_b >> 20, ids_a >> 20)
        meets = own[ids_a >> 20]
        within = np.arange(meets.sum()) - np.repeat(np.cumsum(meets) - meets, meets)
        other = np.repeat(starts, meets) + within
        pairs = np.repeat(ids_a & ID, meets) << 20 | ids_b[other] & ID
        number = np.bincount(np.repeat(unit_of[ids_a >> 20], meets), minlength=len(units))
        return [(groups, sizes, pairs, np.repeat(times_a, meets) * times_b[other], number)]

    def _remember(self, units: list[str]) -> None:
        """Learn new units: many at a time, but one by one where white space at the end could join with the next unit."""
        parts, row, size = [], [], 0
        for unit in units:
            if unit[-1].isspace():
                parts.append([unit])
                continue
            row.append(unit)
            size += len(unit)
            if size > 100_000:
                parts.append(row)
                row, size = [], 0
        parts += [row] if row else []
        for unit in chain.from_iterable(parts):
            self.known[unit] = len(self.known)
        groups, sizes, pairs, links, numbers = zip(*chain.from_iterable(map(self._learn, parts)))
        self.groups.extend(chain.from_iterable(groups))
        self.sizes = np.concatenate([self.sizes, *sizes])
        self.pairs, self.links = np.concatenate([self.pairs, *pairs]), np.concatenate([self.links, *links])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(numbers))])

    def align(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """The counts of each text; then all pairs with the text's place in the low bits, in order, and their links there."""
        if len(self.known) > self.remember:
            self._forget()
        split = [UNITS(" " + text) if text else [] for text in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        if new:
            self._remember(list(new))
        units = list(map(self.known.__getitem__, chain.from_iterable(split)))
        ends = np.cumsum([0, *map(len, split)])
        number = np.array(units, dtype=np.int64)
        place = np.repeat(np.arange(len(texts)), np.diff(ends))
        sizes = np.stack([np.bincount(place, column, len(texts)) for column in self.sizes[number].T], axis=1).astype(np.int64)
        whole = np.bincount(place, self.sizes[number, 0] == 0, len(texts)) == 0
        counts = []
        for i, (low, high) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            if low == high or not whole[i]:
                counts.append((0, 0, 0, ""))
            else:
                groups = "".join(map(self.groups.__getitem__, units[low:high]))[:-1]
                counts.append((*sizes[i].tolist(), hashlib.sha256(groups.encode()).hexdigest()))
        own, times = np.unique((place << 32 | number)[whole[place]], return_counts=True)
        number, place = own & (1 << 32) - 1, own >> 32
        first, size = self.bounds[number], self.bounds[number + 1] - self.bounds[number]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
        keys, links = self.pairs[at] * BLOCK + np.repeat(place, size), self.links[at] * np.repeat(times, size)
        order = np.argsort(keys, kind="stable")
        keys, links = keys[order], links[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        return counts, keys[starts], np.add.reduceat(links, starts) if len(starts) else links


def _bitmaps(keys: np.ndarray, plane: int) -> Iterator[dict[str, pa.Array]]:
    """Posting columns for sorted keys (pair, then place): short lists of places, then bits for every place of the block."""
    pairs, places = keys // BLOCK, (keys % BLOCK).astype("<u2")
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    sizes = np.diff(starts, append=len(pairs))

    def columns(chosen: np.ndarray, dense: bool, data: bytes, ends: np.ndarray) -> dict[str, pa.Array]:
        own = pairs[starts[chosen]]
        offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32).tobytes())
        return {
            "a": pa.array((own >> 20).astype(np.int32)),
            "b": pa.array((own & ID).astype(np.int32)),
            "plane": pa.array(np.full(len(own), plane, dtype=np.int32)),
            "dense": pa.array(np.full(len(own), dense)),
            "texts": pa.BinaryArray.from_buffers(pa.binary(), len(own), [None, offsets, pa.py_buffer(data)]),
            "n_texts": pa.array(sizes[chosen].astype(np.int64)),
        }

    short = np.flatnonzero(sizes < DENSE)
    if len(short):
        listed = np.repeat(sizes < DENSE, sizes)
        yield columns(short, False, places[listed].tobytes(), 2 * np.cumsum(sizes[short]))
    long = np.flatnonzero(sizes >= DENSE)
    for i in range(0, len(long), 1024):
        some = long[i : i + 1024]
        bits = np.zeros((len(some), BLOCK), dtype=bool)
        for row, at in enumerate(some.tolist()):
            bits[row, places[starts[at] : starts[at] + sizes[at]]] = True
        yield columns(some, True, np.packbits(bits, axis=1).tobytes(), BLOCK // 8 * np.arange(1, len(some) + 1))


def _postings(keys: np.ndarray, links: np.ndarray) -> Iterator[dict[str, pa.Array]]:
    """The bitmaps of the texts that hold each pair, then those of each binary digit of their further links."""
    yield from _bitmaps(keys, 0)
    more, plane = links - 1, 1
    while more.any():
        yield from _bitmaps(keys[more & 1 > 0], plane)
        more, plane = more >> 1, plane + 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Keys and texts, at most ``BLOCK`` of them and ``BLOCK_BYTES`` at a time."""
    for batch in batches:
        keys, texts = batch.columns
        start, total = 0, 0
        for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
            if i > start and (i - start == BLOCK or total + size > BLOCK_BYTES):
                yield keys[start:i], texts[start:i].to_pylist()
                start, total = i, 0
            total += size
        if start < len(keys):
            yield keys[start:], texts[start:].to_pylist()


def _add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the postings of a block give to each of its texts. The rows come in order of their blocks."""
    block, sums = None, None

    def result() -> pa.RecordBatch:
        place = np.flatnonzero(sums[0])
        own = [np.full(len(place), block), place.astype(np.int32), *(row[place] for row in sums)]
        return pa.record_batch([pa.array(c) for c in own], ["block", "place", "n_links", "n_best", "count_sum"])

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        plane = batch.column("plane").to_numpy()
        worth = np.left_shift(1, np.maximum(plane - 1, 0).astype(np.int64))  # of a set bit: 1, then 1, 2, 4 ... more links
        best = batch.column("best").to_numpy(zero_copy_only=False)
        gains = np.stack([worth, worth * best, worth * batch.column("pair_count").to_numpy()])
        dense = batch.column("dense").to_numpy(zero_copy_only=False)
        cuts = [*np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1)).tolist(), len(blocks)] if len(blocks) else []
        for low, high in zip(cuts[:-1], cuts[1:]):
            if blocks[low] != block:
                if block is not None:
                    yield result()
                block, sums = blocks[low], np.zeros((3, BLOCK), dtype=np.int64)
            for bits in (False, True):
                rows = low + np.flatnonzero(dense[low:high] == bits)
                for i in range(0, len(rows), 4096):
                    some = rows[i : i + 4096]
                    texts = batch.column("texts").take(pa.array(some)).to_pylist()
                    joined = b"".join(texts)
                    if bits:
                        at, place = np.nonzero(np.unpackbits(np.frombuffer(joined, np.uint8).reshape(len(some), -1), axis=1))
                    else:
                        place = np.frombuffer(joined, "<u2")
                        at = np.repeat(np.arange(len(some)), [len(t) // 2 for t in texts])
                    for total, gain in zip(sums, gains):
                        np.add.at(total, place, gain[some][at])
    if block is not None:
        yield result()


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``key`` and what its text's aligned tokens count.

    ``n_a`` and ``n_b`` are the tokens by the byte-level vocabulary and the piece model, ``n_groups`` the groups
    they form, and ``groups_sha256`` the digest of their ids in the form ``1,2|7;3|8,9``. ``n_links`` are the pairs
    of linked occurrences. A pair counts the texts that hold it; ``count_sum`` adds that up over a text's links, and
    ``n_best`` are its links whose pair has the highest count of all with the same first token, ties included.

    A null or empty text, and one that a tokenizer can't give back byte for byte (it may take U+2581 for a blank),
    has no tokens: zeros and an empty digest. Rows with equal or null keys stay apart; no other column is kept.
    An empty table gives none. Both files are read where this is called.
    """
    spark = docs.sparkSession
    with open(piece_model, "rb") as file:
        # The two vocabularies: their size doesn't depend on the data.
        vocabularies = spark.sparkContext.broadcast((byte_pairs.read_ranks(byte_vocabulary), file.read()))
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    columns = T.StructType.fromDDL(f"block long, place int, {COUNTS}, {POSTINGS}")
    schema = T.StructType([source.schema["key"], *columns])
    arrow_columns = to_arrow_schema(columns)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block of texts one row for every text, then its postings."""
        aligner = Aligner(*vocabularies.value)
        block = TaskContext.get().partitionId() << 32
        for keys, texts in _blocks(batches):
            fields = [pa.field("key", keys.type), *arrow_columns]

            def rows(n: int, **known: pa.Array) -> pa.RecordBatch:
                known["block"] = pa.array(np.full(n, block))
                return pa.record_batch([known.get(f.name, pa.nulls(n, f.type)) for f in fields], schema=pa.schema(fields))

            counts, found, links = aligner.align(texts)
            own = {f.name: pa.array(values, f.type) for f, values in zip(fields[3:], zip(*counts))}
            yield rows(len(texts), key=keys, place=pa.array(range(len(texts)), pa.int32()), **own)
            for postings in _postings(found, links):
                yield rows(len(postings["a"]), **postings)
            block += 1

    indexed = stored(source.mapInArrow(index, schema), "alignment")
    postings = indexed.where("a is not null").select("block", "a", "b", "plane", "dense", "texts", "n_texts")
    counts = postings.where("plane = 0").groupBy("a", "b").agg(F.sum("n_texts").alias("pair_count"))
    most = F.max("pair_count").over(Window.partitionBy("a"))  # a token meets no more others than there are pieces
    pairs = counts.withColumn("best", F.col("pair_count") == most)
    scored = postings.join(pairs, ["a", "b"]).select("block", "plane", "dense", "texts", "pair_count", "best")
    sums = scored.repartition("block").sortWithinPartitions("block").mapInArrow(_add_scores, SUMS)
    rows = indexed.where("place is not null").join(sums, ["block", "place"], "left")
    totals = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_links", "n_best", "count_sum")]
    return rows.select(F.col("key").alias(key), "n_a", "n_b", "n_groups", *totals, "groups_sha256")
