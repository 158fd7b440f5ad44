"""Jobs over a folder of tables, one for each text operator, with production settings.

``folder`` holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``labels`` (doc_id, toxic) and ``benchmark`` (item_id, text) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecast.llm import alignment, decontaminate, language, licences, main_text, pieces, quality, sharding, simhash, toxicity, url_rules

SHARDS = 40
URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def piece_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 40 equal ones, its slot there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    equal = dict.fromkeys(range(SHARDS), 1.0)
    return sharding.assign_shards(docs, "doc_id", equal, grown=equal | {SHARDS: 1.0})


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over three-word shingles and the least id it is linked to within 3 bits."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), words=3, budget=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, with the sentences that state them and their place in the text."""
    found = licences.find_licences(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").alias("n_licences"), "licences")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for each document, its distances from its language, and whether it is kept."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.quality_report(docs, quality.language_references(docs)).select("doc_id", "quality.*")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length in code points."""
    pages = main_text.extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to its text again."""
    tokenizer = pieces.Tokenizer(spark, piece_model())
    docs = read(spark, folder, "documents").select("doc_id", "text")
    coded = docs.withColumn("coded", tokenizer.round_trip(F.col("text")))
    restored = F.col("coded.text") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.size("coded.piece_ids").alias("n_pieces"), "coded.piece_ids", restored.alias("restored"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labels of four fifths of the ids; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.passages",
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's address judged by the longest allow or block rule that fits it."""
    return url_rules.judge_urls(read(spark, folder, "pages"), spark.createDataFrame(URL_RULES))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language from its text, its declared language and its source, and whether it is one of the corpus."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    found = language.identify(docs, language.fit(docs), declared=F.col("lang"), host=F.col("source"))
    return found.select("doc_id", F.col("lang").alias("declared"), "language", "language_probability", language.is_known().alias("kept"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's language from its main text, the language its markup declares, and its host and address suffix."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)
    texts = main_text.extract_main_text(pages.withColumn("declared", declared))
    texts = texts.withColumn("host", url_rules.host_of(F.col("url")))
    model = language.fit(read(spark, folder, "documents"))
    found = language.identify(texts, model, declared=F.col("declared"), host=F.col("host"))
    return found.select("page_id", "host", "declared", "language", "language_probability", language.is_known().alias("kept"))


def documents_with_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_test_items(docs, read(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("test_items").alias("item")).select("doc_id", "item.*")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in each document, and how common their pairs are."""
    return alignment.align_tokenizers(read(spark, folder, "documents"), byte_vocabulary(), piece_model())
