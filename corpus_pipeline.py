"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept; ``folder`` holds the tables with labels and benchmark items.  ``run``
writes each stage's result as Parquet and reads it again for the next, so a lost
executor never costs more than one stage.  Documents without a doc_id can't be
judged and stay until packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsmith.llm.decontaminate import benchmark_passages
from starsmith.llm.jobs import DOCUMENT_END, GOOD_QUALITY, tokenizer_file
from starsmith.llm.ngram_join import similar_text_classes
from starsmith.llm.packing import pack_documents
from starsmith.llm.quality import quality_scores
from starsmith.llm.toxicity import toxicity_scores
from starsmith.session import scratch_path


def _labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(name).alias("label"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    scores = quality_scores(docs, _labels(spark, folder, "quality"))
    return _without(docs, scores.where(F.col("score") < GOOD_QUALITY))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scores = toxicity_scores(docs, _labels(spark, folder, "toxic"))
    return _without(docs, scores.where("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near copies, keep the document with the least doc_id, and of its rows with equal texts one."""
    repeated = docs.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id")
    single = _without(docs, repeated).union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))
    return _without(single, similar_text_classes(docs).where("component_id <> doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file(), DOCUMENT_END)


STAGES = [("quality", keep_good), ("toxicity", drop_toxic), ("near_copies", drop_copies), ("decontamination", drop_leaks), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
