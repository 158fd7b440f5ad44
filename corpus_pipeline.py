"""Prepare a document table for language-model training, stage by stage.

Each stage reads what the one before it kept and returns the same columns; the
last one adds the texts' piece ids.  ``run`` writes every stage's rows to the
session's shared folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecast.llm import decontaminate, language, pieces, quality, queries, simhash
from stagecast.llm.shared import free_name, stored


def _records(docs: DataFrame) -> DataFrame:
    """Each row as one column, so that no column of the documents can clash with one that an operator adds."""
    return docs.select(F.struct("*").alias("record"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the corpus has enough of. Without text, the other evidence decides."""
    model = language.fit(docs)
    found = language.identify(
        _records(docs), model, text="record.text", declared=F.col("record.lang"), host=F.col("record.source")
    )
    return found.where(language.is_known()).select("record.*")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike their language; null texts count as empty, so they go."""
    references = quality.language_references(docs)
    report = quality.quality_report(_records(docs), references, text="record.text", language="record.lang")
    return report.where("quality.kept").select("record.*")


def _has_places(docs: DataFrame) -> bool:
    """Whether each row can tell its file and its place there."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return False
    return True


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id, or one without an id if none has any.

    Different texts may share an id, so a row is known by its id and its place in the files; rows without such a place
    are written first. Only the names of the rows to drop are joined with the documents.
    """
    docs = docs if _has_places(docs) else stored(docs, "documents")
    key = free_name(docs, "row_key")
    place = [F.xxhash64("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    keyed = docs.withColumn(key, F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *place))
    found = simhash.near_duplicates(keyed, id_column=key, words=3, budget=3)
    dropped = stored(found.where(F.col(key) != F.col("component_id")).select(key), "near-duplicates")
    return keyed.join(dropped, key, "left_anti").drop(key)


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = decontaminate.find_test_items(_records(docs), queries.read(spark, folder, "benchmark"), text="record.text")
    return found.where(F.size("test_items") == 0).select("record.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text as piece ids and put the text that they decode to in its place; a null becomes an empty text."""
    tokenizer = pieces.Tokenizer(spark, queries.piece_model())
    rest = [f"record.`{c}`" for c in docs.columns if c not in ("text", "piece_ids")]
    coded = _records(docs).withColumn("coded", tokenizer.round_trip(F.col("record.text")))
    return coded.select(*rest, "coded.text", "coded.piece_ids")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_test_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
