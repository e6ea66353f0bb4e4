"""From raw documents to packed training sequences.

``STAGES`` run in order.  Each takes what the stage before it kept, and all but
the last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.llm import packing, passage_quality, quality_rules, similar_documents
from skyledger.llm.queries import END, tokenizer
from skyledger.session import bound_batches, new_work_dir, share_package


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the passage model finds more likely good than bad."""
    bound_batches(spark)
    model = passage_quality.learn(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(passage_quality.score(F.col("text"), model) >= 0.5)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that no rule of the learned decision list rejects.

    The rules come from labelled documents of the whole corpus: after the stage
    before, hardly any bad examples are left to learn from.
    """
    bound_batches(spark)
    labels = quality_rules.some_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    labelled = (spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
                .join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi"))
    rules = quality_rules.learn_from(
        labelled.select("doc_id", quality_rules.text_counts(F.col("text")).alias("c")).select("doc_id", "c.*"), labels)
    names = docs.columns
    counted = docs.select(F.struct(*names).alias("row"), quality_rules.text_counts(F.col("text")).alias("counts"))
    return counted.where(quality_rules.keeps(rules, "counts")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word n-grams."""
    return similar_documents.without_similar(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens."""
    bound_batches(spark)
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), END, 1024)


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored before the next stage reads it."""
    share_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
