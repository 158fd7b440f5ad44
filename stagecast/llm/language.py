"""Language of a text from several kinds of evidence, fused by Bayes' rule.

* the text itself: likelihood of its letter triples under each language,
* the language that its markup or record declares, as reliable as declarations prove to be,
* the suffix of its address, by the languages seen under that suffix,
* its host: how often each language occurs there, smoothed towards the host's domain and that towards all texts.

The last three are counted over all texts by grouped aggregation, from what their text alone says.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecast.llm.shared import free_name, stored, texts_of

BUCKETS = 1 << 16
UNKNOWN = "und"


class Model(NamedTuple):
    """Log-likelihood of each hashed letter triple by language; the last language is unknown: all triples alike."""

    languages: list[str]
    triples: np.ndarray


def language_code(label: Column) -> Column:
    """The language of a label without its region or script: ``en`` for ``EN``, ``en-US`` and ``en_GB``; empty for a null."""
    return F.regexp_extract(F.lower(F.coalesce(label.cast("string"), F.lit(""))), r"^\s*([^\s_-]*)", 1)


def triples(text: str) -> np.ndarray:
    """Hashes of the text's letter triples: lower case, with everything between words as one blank."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    letters = (points > 127) | ((points >= 97) & (points <= 122))
    codes = np.where(letters, points, 32)
    codes = codes[np.concatenate([[True], letters[1:] | letters[:-1]])] if len(codes) else codes
    if len(codes) < 3:
        return np.zeros(0, dtype=np.int64)
    return (codes[:-2] * 961_748_941 + codes[1:-1] * 31_337 + codes[2:] * 7) % 65_521


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triples of a batch by language."""
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for language, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            own = counts.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))
            own += np.bincount(triples(text), minlength=BUCKETS)
        for language, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.record_batch({"language": pa.array([language] * len(seen), pa.string()), "triple": seen, "n": own[seen]})


def fit(
    texts: DataFrame, text: str = "text", language: str = "lang", max_texts: int = 20_000, least_texts: int = 5
) -> Model:
    """Learn every language that is declared on at least ``least_texts`` texts, however large the corpus.

    Labels such as ``en``, ``EN`` and ``en-US`` are one language.  ``identify`` believes the declarations of languages
    that have fewer texts, because it can't check them.

    It uses all texts of a language, or about ``max_texts`` picked by a hash of the
    text if there are more.  A wrong label now and then does no harm.  Without any
    labelled text only the unknown language is left.
    """
    labelled = texts.select(language_code(F.col(language)).alias("language"), F.col(text).alias("text"))
    labelled = labelled.where("language != '' AND text IS NOT NULL")
    declared = labelled.groupBy("language").count()
    learnt = declared.where(F.col("count") >= least_texts).orderBy("language").collect()
    languages = [row.language for row in learnt if row.language != UNKNOWN]
    picked = labelled.where(F.col("language").isin(languages))
    large = {row.language: int(2**52 * max_texts / row["count"]) for row in learnt if row["count"] > max_texts}
    if large:
        limit = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[F.col("language")]
        picked = picked.where(F.shiftrightunsigned(F.xxhash64("text"), 12) < F.coalesce(limit, F.lit(2**52)))
    counts = np.zeros((len(languages) + 1, BUCKETS))
    sums = picked.mapInArrow(_count, "language string, triple long, n long")
    for row in sums.groupBy("language", "triple").agg(F.sum("n").alias("n")).toLocalIterator():  # at most BUCKETS a language
        counts[languages.index(row.language), row.triple] = row.n
    usual = counts.sum(axis=0) + 0.01
    smoothed = counts[:-1] + 1000 * usual / usual.sum()
    likelihood = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) if languages else np.zeros((0, BUCKETS))
    return Model([*languages, UNKNOWN], np.vstack([likelihood, np.full(BUCKETS, -math.log(1 << 14))]).astype(np.float32))


def log_likelihoods(text: str, model: Model) -> list[float]:
    """The text's log-likelihood by language, less that of the likeliest. Overlapping triples count a third each."""
    found = triples(text)
    sums = model.triples[:, found].sum(axis=1, dtype=np.float64) / 3
    return (sums - sums.max()).tolist()


def text_evidence(text: Column, model: Model) -> Column:
    """Log-likelihoods of a text column as an array in the order of the model's languages; null and empty texts favour none."""

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([log_likelihoods(t, model) for t in texts_of(texts)], pa.list_(pa.float64()))

    return evidence(text)


def _levels(host: Column) -> dict[str, Column]:
    """A host's address suffix, its domain (the last two labels) and itself; all empty for a null."""
    labels = F.split(F.lower(F.coalesce(host.cast("string"), F.lit(""))), r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    return {"suffix": F.when(F.size(labels) > 1, last(1)).otherwise(""), "domain": last(2), "host": F.array_join(labels, ".")}


def _shares(seen: DataFrame, key: str, n: int, above: Column, weight: float) -> DataFrame:
    """``key`` with the share of each language there, as if ``weight`` more texts had the shares of ``above``."""
    counts = [F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)) for i in range(n)]
    shares = F.array(*[(c + weight * F.first(above[i])) / (F.sum("n") + weight) for i, c in enumerate(counts)])
    return seen.groupBy(key).agg(shares.alias(f"{key}_shares"))


def identify(
    docs: DataFrame, model: Model, text: str = "text", declared: Column | None = None, host: Column | None = None, weight: float = 20.0
) -> DataFrame:
    """``docs`` with ``language`` and ``language_probability``.

    ``declared`` and ``host`` are columns that may be null or empty; without them
    the text and the mix of all texts decide.  A text without letters gets the language
    that the other evidence favours.  Text unlike every known language is
    ``und``, unless a language is declared that the model hasn't learnt: that can't be checked, so it is
    believed, with a null probability, where no known language is likelier than all others together.  ``weight`` is how many texts a host needs before its own
    mix counts as much as its domain's.  Input columns with these two names are replaced.
    """
    n = len(model.languages)
    evidence, keys, said = free_name(docs, "evidence"), free_name(docs, "address"), free_name(docs, "declared")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("language", "language_probability")])
    levels = F.struct(*[c.alias(k) for k, c in _levels(F.lit(None) if host is None else host).items()])
    declaration = language_code(F.lit("") if declared is None else declared)
    clued = docs.withColumns({said: declaration, keys: levels})

    likeliest = lambda logs: F.array_position(logs, F.array_max(logs)) - 1
    alone = clued.select(F.col(said).alias("declared"), F.col(keys)["host"].alias("host"), text_evidence(F.col(text), model).alias("logs"))
    counts = alone.groupBy("declared", "host", likeliest(F.col("logs")).alias("language")).agg(F.count(F.lit(1)).alias("n"))
    seen = stored(counts, "languages-seen")
    total = dict(seen.groupBy("language").agg(F.sum("n")).collect())  # one row a language
    overall = [(total.get(i, 0) + 1) / (sum(total.values()) + n) for i in range(n)]
    everywhere = F.array(*map(F.lit, overall))

    seen = seen.withColumns({k: c for k, c in _levels(F.col("host")).items() if k != "host"})
    suffixes = _shares(seen, "suffix", n, everywhere, weight)
    domains = _shares(seen.join(suffixes, "suffix"), "domain", n, F.col("suffix_shares"), weight)
    hosts = _shares(seen.join(domains, "domain"), "host", n, F.col("domain_shares"), weight)
    declarations = _shares(seen, "declared", n, everywhere, weight)
    # Written first, so that the planner knows their size and sends small ones to the texts instead of moving the texts.
    hosts, declarations = stored(hosts, "host-languages"), stored(declarations, "declared-languages")

    priors, reliability = free_name(docs, "host_shares"), free_name(docs, "declared_shares")
    host_key, declared_key = free_name(docs, "host_key"), free_name(docs, "declared_key")
    hosts = hosts.select(F.col("host").alias(host_key), F.col("host_shares").alias(priors))
    declarations = declarations.select(F.col("declared").alias(declared_key), F.col("declared_shares").alias(reliability))
    clued = clued.join(hosts, F.col(keys)["host"] == F.col(host_key), "left")
    clued = clued.join(declarations, F.col(said) == F.col(declared_key), "left").withColumn(evidence, text_evidence(F.col(text), model))

    # A declaration counts by how much more often the language is found with it than overall.
    stated = [F.when(F.col(said) == "", 0.0).otherwise(F.ln(F.col(reliability)[i] / overall[i])) for i in range(n)]
    logs = F.array(*[F.col(evidence)[i] + F.ln(F.col(priors)[i]) + stated[i] for i in range(n)])
    fused = free_name(docs, "fused")
    best = F.array_max(fused)
    spread = F.aggregate(fused, F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - best))
    named = F.element_at(F.array(*map(F.lit, model.languages)), F.array_position(fused, best).cast("int"))
    result = clued.withColumn(fused, logs)
    doubtful = (named == UNKNOWN) | (1 / spread < 0.5)
    believed = ~F.col(said).isin("", *model.languages) & doubtful
    rest = [F.col(f"`{c}`") for c in docs.columns]
    return result.select(
        *rest,
        F.when(believed, F.col(said)).otherwise(named).alias("language"),
        F.when(~believed, 1 / spread).alias("language_probability"),
    )


def is_known(least_probability: float = 0.5) -> Column:
    """Whether ``identify`` found a language and is more sure of it than not, or believes a declaration that can't be checked."""
    return (F.col("language") != UNKNOWN) & F.coalesce(F.col("language_probability") >= least_probability, F.lit(True))
