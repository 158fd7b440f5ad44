"""Encode texts as SentencePiece ids and decode them again, without loss.

Encoding picks the pieces with the greatest sum of log scores (unigram Viterbi).
The pieces are found with a double-array trie over bytes.  It is walked
from all positions of a batch's distinct words at once, and the words' best
paths are extended together, byte by byte.  Bytes that no piece covers become byte pieces.
"""

from __future__ import annotations

import math
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a blank inside pieces


class Vocabulary(NamedTuple):
    """Bytes of each piece by id (control pieces: empty), log scores, the ids of the 256 byte pieces, and which pieces text may use."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    usable: np.ndarray


class Trie(NamedTuple):
    """A double-array trie: the child of state s for byte c is t = base[s] + c, if check[t] = s; piece[t] is an id or -1."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read the pieces of a SentencePiece model file that has byte fallback.

    The scores of a unigram model are log probabilities.  A byte-pair model
    has merge ranks in their place, whole numbers from 0 down; Zipf's law gives
    a piece of rank r the probability 1 / (r + 2.7), up to a factor.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    byte_ids = np.full(256, -1, dtype=np.int32)
    pieces, scores, usable = [b""] * n, np.array([model.get_score(i) for i in range(n)]), np.zeros(n, dtype=bool)
    for i in range(n):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            pieces[i], byte_ids[value] = bytes([value]), i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i], usable[i] = model.id_to_piece(i).replace(SPACE, " ").encode(), True
    if (byte_ids < 0).any():
        raise ValueError(f"{model_file} has no byte pieces, so it can't encode every text")
    if (scores[usable] == np.round(scores[usable])).all():
        ranks = np.empty(n)
        ranks[np.argsort(-scores, kind="stable")] = np.arange(n)
        scores = -np.log(ranks + 2.7)
    return Vocabulary(pieces, scores, byte_ids, usable)


def build_trie(pieces: list[bytes], usable: np.ndarray) -> Trie:
    """Lay out the usable pieces, parents before children.

    Children of one node go together to where all of them fit, behind the last
    such place; an only child goes to the first free place and so fills the gaps.
    """
    children: list[dict[int, int]] = [{}]
    piece_at = [-1]
    for i in np.flatnonzero(usable):
        node = 0
        for byte in pieces[i]:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                piece_at.append(-1)
            node = children[node][byte]
        piece_at[node] = int(i)
    size = 4 * len(children) + 1024
    base, check, piece = (np.full(size, fill, dtype=np.int32) for fill in (0, -1, -1))
    taken = bytearray(size)
    taken[0] = 1
    free, behind, queue = 256, 1, [(0, 0)]
    for node, state in queue:
        if not children[node]:
            continue
        codes = sorted(children[node])
        if len(codes) == 1:
            free = taken.index(0, free)
            start = free - codes[0]
        else:
            start = behind
            while any(taken[start + c] for c in codes):
                start += 1
            behind = start
        base[state] = start
        for c in codes:
            taken[start + c] = 1
            check[start + c] = state
            piece[start + c] = piece_at[children[node][c]]
            queue.append((children[node][c], start + c))
    return Trie(base, check, piece)


class Codec:
    """Encodes and decodes with one vocabulary. It keeps the pieces of words it has met, up to about ``remember`` words."""

    def __init__(self, vocabulary: Vocabulary, trie: Trie, remember: int = 300_000):
        self.vocabulary, self.trie, self.remember = vocabulary, trie, remember
        self.worst = float(vocabulary.scores[vocabulary.usable].min()) - 10.0
        used = [p for p, ok in zip(vocabulary.pieces, vocabulary.usable) if ok]
        self.has_piece = np.isin(np.arange(256), [p[0] for p in used if len(p) == 1])
        # No piece goes over from one word to the blank before the next, or over a line end, in the usual vocabularies.
        if any(b" " in p.lstrip(b" ") or (b"\n" in p and len(p) > 1) for p in used):
            self.words = re.compile(rb"(?s).+").findall
        else:
            self.words = re.compile(rb" *[^ \n]+| +|\n").findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}  # the number of a word
        self.ids, self.bounds = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)  # and the pieces of each

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end there.

        A blank is put before a text, as before any other word; an empty text has no ids.
        """
        if len(self.known) > self.remember:
            self._forget()
        split = [self.words(b" " + text.encode()) if text else [] for text in texts]
        words = list(chain.from_iterable(split))
        new = [word for word in set(words) if word not in self.known]
        if new:
            ids, bounds = self._best_paths(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.bounds = np.concatenate([self.bounds, bounds[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        number = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        begin, length = self.bounds[number], self.bounds[number + 1] - self.bounds[number]
        ends = np.concatenate([[0], np.cumsum(length)])
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], length)
        return self.ids[np.repeat(begin, length) + within], ends[np.cumsum([0, *map(len, split)])]

    def decode(self, ids: list[int]) -> str:
        """The text of ids: blanks for their markers, bytes for byte pieces, and no blank in front."""
        joined = b"".join(map(self.vocabulary.pieces.__getitem__, ids))
        return joined.removeprefix(b" ").decode(errors="replace")

    def _matches(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece in the words, short ones first: one walk of the trie from all positions together."""
        base, check, piece = self.trie
        at = np.arange(len(codes))
        state, start, bare = np.zeros(len(codes), dtype=np.int64), at, at[~self.has_piece[codes]]
        found = [(bare, bare + 1, self.vocabulary.byte_ids[codes[bare]])]
        while len(at):
            following = base[state] + codes[at]
            inside = check[following] == state
            start, at, state = start[inside], at[inside] + 1, following[inside]
            is_piece = piece[state] >= 0
            found.append((start[is_piece], at[is_piece], piece[state[is_piece]]))
            more = at < ends[start]
            start, at, state = start[more], at[more], state[more]
        return tuple(np.concatenate(column) for column in zip(*found))

    def _best_paths(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of the words with the greatest sums of scores in a row, and each word's bounds there."""
        lengths = np.array([len(w) for w in words])
        codes = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        last = np.cumsum(lengths)
        first = last - lengths
        starts, ends, ids = self._matches(codes, np.repeat(last, lengths))
        # A character without a piece costs the same whatever its number of bytes, so only its first byte counts.
        scores = np.where(
            self.vocabulary.usable[ids], self.vocabulary.scores[ids], np.where(codes[starts] & 0xC0 == 0x80, 0.0, self.worst)
        )
        # A word of n bytes has n + 1 places between them, so places are counted with one more for each word before.
        word = np.repeat(np.arange(len(words)), lengths)[starts]
        step = ends - first[word]
        order = np.argsort(step.astype(np.uint16 if lengths.max() < 1 << 16 else np.int64), kind="stable")
        step, source, target, scores, ids = step[order], (starts + word)[order], (ends + word)[order], scores[order], ids[order]
        origin = first + np.arange(len(words))
        total = np.full(len(codes) + len(words), -np.inf)
        total[origin] = 0.0
        back = np.zeros(len(total), dtype=np.int64)
        bounds = np.searchsorted(step, np.arange(1, lengths.max() + 2)).tolist()
        for low, high in zip(bounds[:-1], bounds[1:]):  # all paths that end after the first byte of their word, then the second
            reached, to = total[source[low:high]] + scores[low:high], target[low:high]
            np.maximum.at(total, to, reached)
            best = np.flatnonzero(reached == total[to])
            back[to[best]] = low + best  # of equal paths, the one whose last piece is longest
        word = np.arange(len(words))
        place = last + word
        taken: list[tuple[np.ndarray, np.ndarray]] = []
        while len(word):
            piece = back[place]
            taken.append((word, ids[piece]))
            place = source[piece]
            more = place > origin[word]
            word, place = word[more], place[more]
        owner, chosen = (np.concatenate(column)[::-1] for column in zip(*taken))
        order = np.argsort(owner, kind="stable")
        return chosen[order].astype(np.int32), np.searchsorted(owner[order], np.arange(len(words) + 1))


class Tokenizer:
    """Column functions for one model file, which only the driver reads."""

    def __init__(self, spark, model_file: str):
        vocabulary = read_vocabulary(model_file)
        # One vocabulary: its size doesn't depend on the data.
        shared = spark.sparkContext.broadcast((vocabulary, build_trie(vocabulary.pieces, vocabulary.usable)))
        codecs: list[Codec] = []

        def codec() -> Codec:
            if not codecs:
                codecs.append(Codec(*shared.value))
            return codecs[0]

        def ids_of(texts: pa.Array) -> pa.ListArray:
            ids, bounds = codec().encode([t or "" for t in texts.to_pylist()])
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))

        def texts_of_ids(ids: pa.Array) -> pa.Array:
            return pa.array([codec().decode(own or []) for own in ids.to_pylist()], pa.string())

        def by_parts(work, column: pa.Array) -> pa.Array:
            return pa.concat_arrays([work(column[i : i + 256]) for i in range(0, max(1, len(column)), 256)])

        def both(texts: pa.Array) -> pa.StructArray:
            ids = ids_of(texts)
            return pa.StructArray.from_arrays([ids, texts_of_ids(ids)], ["piece_ids", "text"])

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return by_parts(ids_of, texts)

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return by_parts(texts_of_ids, ids)

        @F.arrow_udf("struct<piece_ids:array<int>,text:string>")
        def round_trip(texts: pa.Array) -> pa.Array:
            return by_parts(both, texts)

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """Piece ids of a text column; none for null and empty texts."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The texts of a column of piece ids; an empty text for null and for no ids."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """``piece_ids`` of a text column and the ``text`` that they decode to, in one pass that encodes once."""
        return self._round_trip(text)
