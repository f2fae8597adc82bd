"""The text operators as jobs over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.llm.bpe import decode_texts, encode_texts
from starsmith.llm.decontaminate import benchmark_passages
from starsmith.llm.licences import licence_notices
from starsmith.llm.near_vectors import near_vector_classes
from starsmith.llm.ngram_join import similar_text_classes
from starsmith.llm.packing import pack_documents
from starsmith.llm.quality import quality_scores
from starsmith.llm.sections import section_tokens
from starsmith.llm.suffix_tree import score_texts
from starsmith.llm.toxicity import toxicity_scores
from starsmith.llm.url_rules import judge_urls

# Host and path, and what a fitting URL gets; the longest fitting rule wins.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
GOOD_QUALITY = 0.7
DOCUMENT_END = 1  # the id after each document's tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE that texts are encoded with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _remainder(divisor: int):
    """The fold of a document: the checksum of its id, so it stays in its fold as data is added."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by 80 % of their five-word runs in common."""
    return similar_text_classes(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the house rules for hosts and paths."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one fold of the labels is held out for measuring accuracy."""
    held_out = _remainder(4) == 2
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality_scores(_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold of the labels is held out for measuring accuracy."""
    held_out = _remainder(5) == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return toxicity_scores(_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one fold is held out from training."""
    held_out = _remainder(7) == 2
    scored = score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences; the ids of each piece as a checksum."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file(), DOCUMENT_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def tokens_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(_table(spark, folder, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with few edits."""
    return benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate embeddings within their label."""
    return near_vector_classes(_table(spark, folder, "embeddings"))


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = encode_texts(_table(spark, folder, "documents"), tokenizer_file())
    return decode_texts(encoded, tokenizer_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
