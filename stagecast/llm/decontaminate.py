"""Find test items that occur inside documents, however long the documents are.

An item is contained in a document if the document has at least 80 % of the
item's five-word shingles.  An item of n shingles can then miss at most a
fifth of them, so one more than that many of its shingles, the ones with the least
hashes, can't all be missing: this MinHash sketch finds every
containment.  How many are needed depends on the item's size, so items are
sketched by size class.  Documents probe the sketches with all their
shingles, and every candidate is verified by exact containment.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecast.llm.shared import texts_of

# Scripts that put no blanks between words: Thai to Burmese, Khmer, kana and Chinese characters. Each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))


class Item(NamedTuple):
    item_id: int
    shingles: frozenset[tuple[str, ...]]


def words_of(text: str) -> list[str]:
    """Lower-case words without punctuation; single characters where a script has no blanks between words."""
    return _WORD.findall(text.lower())


def shingles_of(text: str, size: int) -> frozenset[tuple[str, ...]]:
    """The runs of ``size`` words of an item. A shorter item is one run of all its words, but one word is no passage."""
    words = words_of(text)
    size = min(size, len(words))
    return frozenset(zip(*(words[k:] for k in range(size)))) if size > 1 else frozenset()


def sketch(item: Item, containment: float) -> list[tuple[str, ...]]:
    """The item's shingles with the least hashes, enough for its size class that one is in every document that contains it.

    A size class reaches from a power of two to the next; the class's largest size sets the number.
    """
    largest = (1 << len(item.shingles).bit_length()) - 1
    enough = math.floor((1 - containment) * largest + 1e-9) + 1
    return sorted(item.shingles, key=lambda s: xxhash.xxh64_intdigest(" ".join(s).encode("utf-8", "surrogatepass")))[:enough]


class Index:
    """Sketches of a block of items, probed with the shingles of a document."""

    def __init__(self, items: list[Item], size: int, containment: float):
        self.items, self.size, self.containment = items, size, containment
        self.sketched = defaultdict(list)
        for i, item in enumerate(items):
            for shingle in sketch(item, containment):
                self.sketched[shingle].append(i)
        self.sizes = {shingle[-1]: set() for shingle in self.sketched}  # by last word, how long the shingles are that end with it
        for shingle in self.sketched:
            self.sizes[shingle[-1]].add(len(shingle))

    def contained(self, text: str) -> list[dict]:
        """The items that a text contains, with the exact share of their shingles that it has."""
        words, size = words_of(text), self.size
        ends = [(i + 1, n) for i, word in enumerate(words) if word in self.sizes for n in self.sizes[word] if n <= i + 1]
        found = {i for end, n in ends for i in self.sketched.get(tuple(words[end - n : end]), ())}
        if not found:
            return []
        own = set(zip(*(words[i:] for i in range(size))))
        own.update(s for i in found for s in self.items[i].shingles if len(s) < size)  # found, so the text has it whole
        shares = {i: len(self.items[i].shingles & own) / len(self.items[i].shingles) for i in sorted(found)}
        return [{"item_id": self.items[i].item_id, "containment": s} for i, s in shares.items() if s >= self.containment]


def find_test_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    size: int = 5,
    containment: float = 0.8,
    block: int = 20_000,
) -> DataFrame:
    """``docs`` with ``test_items``: the items each text contains, with their containment, by item id.

    Items go to the tasks in blocks of at most ``block``; a larger benchmark
    takes more columns in the same pass over the documents.  An item
    that repeats another under its own id is reported as well.  An item of fewer than
    ``size`` words is contained where all its words follow each other.  Items of one word, and
    empty ones, are no evidence of a leak and match nothing; null and empty texts contain nothing.
    """
    parts = []
    items = benchmark.select(F.col(item_id).cast("long"), F.coalesce(F.col(item_text), F.lit(""))).distinct()
    for rows in _blocks(items, block):
        known = [Item(i, shingles_of(t, size)) for i, t in rows]
        parts.append(_probe([item for item in known if item.shingles], size, containment)(F.col(text)))
    found = F.array_sort(F.concat(*parts)) if parts else F.array().cast("array<struct<item_id:long,containment:double>>")
    return docs.withColumn("test_items", found)


def _blocks(items: DataFrame, block: int):
    """The rows of a table in lists of at most ``block``, one list in memory at a time."""
    rows = []
    for row in items.toLocalIterator():
        rows.append(tuple(row))
        if len(rows) == block:
            yield rows
            rows = []
    if rows:
        yield rows


def _probe(items: list[Item], size: int, containment: float):
    made: list[Index] = []

    @F.arrow_udf("array<struct<item_id:long,containment:double>>")
    def contained(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Index(items, size, containment))
        return pa.array([made[0].contained(t) for t in texts_of(texts)], _FOUND)

    return contained
