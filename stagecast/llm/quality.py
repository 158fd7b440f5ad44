"""Quality rules for documents: repetition and length first, then how far a text's make-up diverges from its language.

A language's reference is the mix of character classes and of common words over
all documents that declare it, filled up from the languages of the same script as
long as it has few words of its own.  A document's own mixes are compared with
it by Jensen-Shannon distance (0: equal, 1: nothing in common).  Text in capitals, tables
of fragments or symbol noise keep their words' letters but not these proportions.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecast.llm.language import language_code
from stagecast.llm.shared import rows_as, stored, texts_of

BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
CLASSES = ("small", "capital", "other letter", "digit", "blank", "sentence mark", "other mark")


class Limits(NamedTuple):
    """When a document is rejected. The distances leave room for the noise of short texts."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_class_distance: float = 0.30
    max_word_distance: float = 0.46


class Reference(NamedTuple):
    """A language's shares of the character classes and of each common word; ``own`` of it comes from the language itself."""

    classes: np.ndarray
    words: dict[str, float]
    own: float = 1.0


@cache
def _class_of() -> np.ndarray:
    """The character class of every code point below 65536; the rest count as other letters."""
    kinds = {"Ll": 0, "Lu": 1, "Lt": 1, "Nd": 3, "Nl": 3, "No": 3, "Zs": 4, "Zl": 4, "Zp": 4, "Cc": 4}
    table = np.array([kinds.get(c := unicodedata.category(chr(i)), 2 if c[0] in "LMC" else 6) for i in range(1 << 16)])
    table[[ord(c) for c in ".,;:?'\"()-"]] = 5
    return table


def class_counts(text: str) -> np.ndarray:
    """How many characters of each class a text has."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    known = points[points < 1 << 16]
    counts = np.bincount(_class_of()[known], minlength=len(CLASSES))
    counts[2] += len(points) - len(known)
    return counts


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two distributions, by base 2."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum() for x in (p, q)]
    return float(np.sqrt(max(0.0, sum(parts) / 2)))


def repeated_words(words: list, size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    starts = np.array([seen[w] > 1 for w in windows])
    covered = np.zeros(len(words), dtype=bool)
    for i in range(size):
        covered[i : i + len(starts)] |= starts
    return int(covered.sum())


def _tally(batches: Iterator[pa.RecordBatch], error: float) -> Iterator[pa.RecordBatch]:
    """Per language of a batch: characters by class, the number of words, and the words above ``error`` of them."""
    for batch in batches:
        classes, words = defaultdict(lambda: np.zeros(len(CLASSES), dtype=np.int64)), defaultdict(Counter)
        for language, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            classes[language] += class_counts(text)
            words[language].update(text.lower().split())
        rows = [(k, name, "", int(n)) for k, v in classes.items() for name, n in zip(CLASSES, v)]
        for language, counts in words.items():
            total = counts.total()
            rows.append((language, "words", "", total))
            rows += [(language, "word", w, n) for w, n in counts.items() if n > error * total]
        yield pa.RecordBatch.from_struct_array(rows_as(_TALLY, rows))


_TALLY = pa.struct([("language", pa.string()), ("kind", pa.string()), ("item", pa.string()), ("n", pa.int64())])


def script_of(words: Counter) -> str:
    """The script that most letters of some counted words are in, such as LATIN; empty without letters."""
    letters: Counter = Counter()
    for word, n in words.items():
        for letter in filter(str.isalpha, word):
            letters[unicodedata.name(letter, "").split(" ")[0]] += n
    return min(letters, key=lambda k: (-letters[k], k), default="")


def blend(classes: dict[str, np.ndarray], words: dict[str, Counter], totals: Counter, least: float, prior: int) -> dict[str, Reference]:
    """References from counts by language: those of all languages of its script weigh as much as ``prior`` of a language's words.

    Only words with a share of at least ``least`` stay.
    """
    scripts = {k: script_of(words[k]) for k in totals}
    alike = {script: [k for k in sorted(totals) if scripts[k] == script] for script in set(scripts.values())}
    usual = {}
    for script, languages in alike.items():
        n, seen = sum(totals[k] for k in languages), sum((words[k] for k in languages), Counter())
        mix = sum(classes[k] for k in languages)
        usual[script] = mix / mix.sum(), {w: c / n for w, c in seen.items() if c >= least * n}
    references = {}
    for k in sorted(totals):
        own = totals[k] / (totals[k] + prior)
        mix, shares = usual[scripts[k]]
        blended = {w: own * words[k][w] / totals[k] + (1 - own) * shares.get(w, 0.0) for w in sorted({*words[k], *shares})}
        common = {w: share for w, share in blended.items() if share >= least}
        references[k] = Reference(own * classes[k] / classes[k].sum() + (1 - own) * mix, common, own)
    return references


def language_references(
    docs: DataFrame, text: str = "text", language: str = "lang", common: float = 0.002, prior: int = 2_000
) -> dict[str, Reference]:
    """References from all documents, for each declared language that has any word (see ``blend`` for ``prior``).

    Common words have over ``common`` of a language's words.  Each batch
    reports the words above an eighth of that share, so a sum is short by less
    than an eighth of the limit and what reaches the driver is bounded: about
    1 / common words for each language.
    """
    error = common / 8
    rows = docs.select(language_code(F.col(language)).alias("language"), F.col(text).alias("text"))
    sums = rows.mapInArrow(partial(_tally, error=error), "language string, kind string, item string, n long")
    sums = stored(sums.groupBy("language", "kind", "item").agg(F.sum("n").alias("n")), "language-sums")
    sizes = sums.where("kind = 'words' AND n > 0").select("language", F.col("n").alias("total"))
    wanted = sums.join(sizes, "language").where((F.col("kind") != "word") | (F.col("n") >= (common - error) * F.col("total")))
    classes, words, totals = defaultdict(lambda: np.zeros(len(CLASSES))), defaultdict(Counter), Counter()
    for row in wanted.collect():
        if row.kind == "word":
            words[row.language][row.item] = row.n
        elif row.kind == "words":
            totals[row.language] = row.n
        else:
            classes[row.language][CLASSES.index(row.kind)] = row.n
    return blend(classes, words, totals, common - error, prior)


def divergence(text: str, reference: Reference, counts: Counter | None = None) -> tuple[float, float]:
    """The distances of a text's character classes and of its common words from a reference; 1 for an empty text."""
    counts = Counter(text.lower().split()) if counts is None else counts
    total = counts.total()
    if not total:
        return 1.0, 1.0
    classes = class_counts(text)
    own = np.array([counts[w] / total for w in reference.words])
    usual = np.array(list(reference.words.values()))
    rest = [[max(0.0, 1 - x.sum())] for x in (own, usual)]
    by_word = distance(np.concatenate([own, rest[0]]), np.concatenate([usual, rest[1]]))
    return distance(classes / classes.sum(), reference.classes), by_word


_REPORT = pa.struct(
    [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("base_failed", pa.bool_()), ("class_distance", pa.float64()), ("word_distance", pa.float64()), ("kept", pa.bool_())]
)
REPORT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, class_distance double, word_distance double, kept boolean"
)


def judge(text: str, language: str | None, references: dict[str, Reference], limits: Limits = Limits()) -> tuple:
    """The counts of one text and the verdict on it, in the order of the report's fields.

    The text is held against its declared language and, if it is too far from that
    one, against the others: a wrong declaration is no fault of the text.  A declared language
    with few words of its own can't tell much about which words are usual, so the distance of the
    words counts by the share of the reference that is the language's own.  If the declared
    language has no reference, only the first rules decide.  The distances are those from
    the nearest reference, null for texts that were held against none.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeats = repeated_words(words)
    failed = len(words) < limits.min_words or repeats > limits.max_repeat_share * len(words)
    nearest = None
    if not failed and (not language or language in references):
        counts = Counter(text.lower().split())
        for name in sorted(references, key=lambda k: k != language):
            found = divergence(text, references[name], counts)
            weight = references[name].own if name == language else 1.0
            excess = max(found[0] / limits.max_class_distance, weight * found[1] / limits.max_word_distance)
            if nearest is None or excess < nearest[0]:
                nearest = excess, *found
            if excess <= 1:
                break
    kept = not failed and (nearest is None or nearest[0] <= 1)
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        *(nearest[1:] if nearest else (None, None)),
        kept,
    )


def quality_report(
    docs: DataFrame, references: dict[str, Reference], text: str = "text", language: str = "lang", limits: Limits = Limits()
) -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts behind the rules, the distances and ``kept``.

    Null texts count as empty and, like all texts below the least length, are
    rejected.  Without references (no text anywhere) only the first rules decide.
    """

    @F.arrow_udf(REPORT_TYPE)
    def report(texts: pa.Array, languages: pa.Array) -> pa.Array:
        return rows_as(_REPORT, [judge(t, k, references, limits) for t, k in zip(texts_of(texts), languages.to_pylist())])

    return docs.withColumn("quality", report(F.col(text), language_code(F.col(language))))
