"""Toxic passages of any length: maximum-scoring segments over log-odds of words.

Each word weighs as much as its log-odds of coming from a toxic rather than a clean
text, shrunk by a Dirichlet prior with the corpus's own proportions.  Words are
known by their whole form and by how they begin, so inflected and compound
forms count.  Ordinary words weigh slightly less than nothing, so a passage is a
run of words whose total no extension or cut improves; one linear scan finds them all.
How surprising a passage is depends on the text's length: scores are log-odds, so
among n clean words at most about n * exp(-score) passages reach a score by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stagecast.llm.shared import rows_as, stored, texts_of

_WORD = re.compile(r"\w+")
SHORTEST, LONGEST = 3, 8  # lengths of the word beginnings that are told apart


class Model(NamedTuple):
    """Weights of words ("word ") and word beginnings ("begin"), of all other words, and the evidence that is worth 0.5."""

    weights: dict[str, float]
    ordinary: float
    middle: float


NO_PASSAGE = -12.0  # less than the evidence of a single weighing word in a text of 20,000 words
NOTHING_KNOWN = Model({}, -0.01, 0.0)


class Passage(NamedTuple):
    start: int
    end: int
    score: float


def word_forms(word: str) -> list[str]:
    """The word itself, marked by a blank, and its beginnings."""
    return [word + " ", *(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))]


def segments(weighted: list[tuple[int, float]], ordinary: float) -> list[Passage]:
    """All maximal scoring runs, given the words that weigh something by position; the rest weigh ``ordinary`` (< 0).

    A run is maximal if no run that contains or cuts it scores more.  Each word is
    pushed once and merged at most once, so the scan is linear in the words that weigh.
    """
    runs: list[tuple[int, int, float, float]] = []  # start, end, total before it, total at its end
    total, at = 0.0, 0
    for position, weight in weighted:
        total += ordinary * (position - at)
        at = position + 1
        if weight <= 0:
            total += weight
            continue
        start, low, total = position, total, total + weight
        while runs:
            j = len(runs) - 1
            # The last run that begins lower; those after it can't be part of a better one.
            while j >= 0 and runs[j][2] >= low:
                j -= 1
            if j < 0 or runs[j][3] >= total:
                break
            start, low = runs[j][0], runs[j][2]
            del runs[j:]
        runs.append((start, at, low, total))
    return [Passage(start, end, high - low) for start, end, low, high in runs]


class Scorer:
    """Finds a model's passages in texts."""

    def __init__(self, model: Model):
        self.model = model
        self.heads = {form[:SHORTEST] for form in model.weights}

    def weigh(self, words: list[str]) -> list[tuple[int, float]]:
        """Position and weight of the words that weigh something: that of their most telling form."""
        weights, heads = self.model.weights, self.heads
        weighted = []
        for i in [i for i, word in enumerate(words) if word[:SHORTEST] in heads]:
            known = [weights[form] for form in word_forms(words[i]) if form in weights]
            if known:
                weighted.append((i, max(known)))
        return weighted

    def passages(self, text: str) -> tuple[int, list[Passage]]:
        """How many words a text has, and its passages, by word position."""
        words = _WORD.findall(text.lower())
        return len(words), segments(self.weigh(words), self.model.ordinary)

    def score(self, text: str) -> tuple[float, int, list[Passage]]:
        """The probability that a text is toxic, its number of words and its significant passages."""
        n, found = self.passages(text)
        x = evidence(n, found) - self.model.middle
        return 1 / (1 + math.exp(-max(-700.0, x))), n, [p for p in found if p.score > math.log(n + 1)]


def evidence(n_words: int, found: list[Passage]) -> float:
    """Surprise of all significant passages together, or of the best one if none is; without passages, ``NO_PASSAGE``."""
    chance = math.log(n_words + 1)
    surprise = [p.score - chance for p in found]
    significant = [s for s in surprise if s > 0]
    return sum(significant) if significant else max(surprise, default=NO_PASSAGE)


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of a batch each word form occurs."""
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        for text, toxic in zip(texts_of(batch.column(0)), batch.column(1).to_pylist()):
            counts[toxic].update({f for w in set(_WORD.findall(text.lower())) for f in word_forms(w)})
            counts[toxic][""] += len(set(_WORD.findall(text.lower())))
        forms = list(counts[True].keys() | counts[False].keys())
        yield pa.record_batch(
            {
                "form": pa.array(forms, pa.string()),
                "toxic": pa.array([counts[True][f] for f in forms], pa.int64()),
                "clean": pa.array([counts[False][f] for f in forms], pa.int64()),
            }
        )


@F.arrow_udf(StringType())
def _likeness(texts: pa.Array) -> pa.Array:
    """Near copies mostly share this value: the three least hashes of a text's words."""
    hashed = (sorted({_stable(w) for w in _WORD.findall(t.lower())})[:3] for t in texts_of(texts))
    return pa.array([" ".join(map(str, h)) for h in hashed], pa.string())


def _stable(word: str) -> int:
    return xxhash.xxh32_intdigest(word.encode("utf-8", "surrogatepass"))


def _middle(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The evidence that best parts clean from toxic texts, both kinds counting the same: the middle of the gap there."""
    values = np.unique(np.concatenate([clean, toxic]))
    cuts = np.concatenate([values[:1] - 1, (values[1:] + values[:-1]) / 2, values[-1:] + 1])
    missed = np.searchsorted(np.sort(toxic), cuts) / len(toxic)
    caught = 1 - np.searchsorted(np.sort(clean), cuts) / len(clean)
    return float(cuts[np.argmin(missed + caught)])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_texts: int = 20_000,
    prior: float = 10_000.0,
    least_z: float = 3.0,
    least_odds: float = 2.0,
    least_texts: int = 4,
) -> Model:
    """Learn word weights from labelled texts: all of them, or ``max_texts`` picked by a hash of the key if there are more.

    Near copies in the sample count once, so one copied text doesn't make its
    own words look toxic.  A form needs ``least_texts`` toxic texts,
    log-odds of ``least_odds`` and a z-score of ``least_z`` to weigh anything.  Null labels and unlabelled
    texts are left out.  Without texts of both kinds nothing weighs and every text scores low.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, (F.col(label) > 0).alias("is_toxic"))
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(max_texts)
    # The sample is bounded by its parameter: small enough to send to the tasks that read the texts.
    sample = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).withColumn("likeness", _likeness("text"))
    sample = stored(sample.drop(key).dropDuplicates(["likeness", "is_toxic"]).select("text", "is_toxic"), "labelled")
    counts = sample.mapInArrow(_count_forms, "form string, toxic long, clean long")
    counts = counts.groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.where((F.col("toxic") >= least_texts) | (F.col("form") == "")).toPandas().set_index("form")
    if "" not in counts.index or not (counts.loc[""] > 0).all():
        return NOTHING_KNOWN
    all_toxic, all_clean = counts.loc[""]
    counts = counts.drop(index="")
    toxic, clean = counts.toxic.to_numpy(float), counts.clean.to_numpy(float)
    expected = prior * (toxic + clean) / (all_toxic + all_clean)
    odds = np.log((toxic + expected) / (all_toxic + prior - toxic - expected))
    odds -= np.log((clean + expected) / (all_clean + prior - clean - expected))
    z = odds / np.sqrt(1 / (toxic + expected) + 1 / (clean + expected))
    # A beginning whose toxic texts all have one longer form says no more than that form, and would catch other words.
    parents = [f[:-1][:LONGEST] if f[-1] == " " else f[:-1] for f in counts.index]
    longer = counts.toxic.groupby(parents).max().reindex(counts.index, fill_value=0).to_numpy()
    telling = (z >= least_z) & (odds >= least_odds) & (toxic > 1.25 * longer)
    weights = dict(zip(counts.index[telling], odds[telling].tolist()))
    if not weights:
        return NOTHING_KNOWN
    draft = Model(weights, NOTHING_KNOWN.ordinary, 0.0)

    @F.arrow_udf("struct<words:long,telling:long>")
    def hits(texts: pa.Array) -> pa.Array:
        scorer = Scorer(draft)
        words = [_WORD.findall(t.lower()) for t in texts_of(texts)]
        return rows_as(_HITS, [(len(w), len(scorer.weigh(w))) for w in words])

    totals = sample.select("is_toxic", hits("text").alias("h")).groupBy("is_toxic").agg(F.sum("h.telling") / F.sum("h.words"))
    share = dict(totals.collect())
    ordinary = min(NOTHING_KNOWN.ordinary, math.log1p(-min(0.5, share[True])) - math.log1p(-min(0.5, share[False])))
    draft = draft._replace(ordinary=ordinary)

    @F.arrow_udf("double")
    def found(texts: pa.Array) -> pa.Array:
        scorer = Scorer(draft)
        return pa.array([evidence(*scorer.passages(t)) for t in texts_of(texts)], pa.float64())

    known = sample.select("is_toxic", found("text").alias("x")).toPandas()  # one number for each text of the sample
    return draft._replace(middle=_middle(known.x[~known.is_toxic].to_numpy(), known.x[known.is_toxic].to_numpy()))


_HITS = pa.struct([("words", pa.int64()), ("telling", pa.int64())])
_PASSAGE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
_SCORED = pa.struct([("score", pa.float64()), ("n_words", pa.int64()), ("passages", pa.list_(_PASSAGE))])


def score_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``toxicity``: ``score`` from 0 to 1, ``n_words`` and the significant ``passages``.

    A passage has its first word, the word after its last, and its log-odds.
    Null and empty texts have no passages and get the low score of clean text.
    """

    @F.arrow_udf("struct<score:double,n_words:long,passages:array<struct<start:long,end:long,score:double>>>")
    def scored(texts: pa.Array) -> pa.Array:
        scorer = Scorer(model)
        rows = [scorer.score(t) for t in texts_of(texts)]
        return rows_as(_SCORED, [(score, n, [p._asdict() for p in found]) for score, n, found in rows])

    return docs.withColumn("toxicity", scored(F.col(text)))
