"""The operators applied to whole tables, each with its production parameters.

Every query takes (spark, folder of Parquet tables).  Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyledger.llm import (bpe, nearest_vectors, numbering, packing, page_language, passage_quality, phrases, quality_rules,
                           repeated_passages, sharding, similar_documents, token_counts, token_files, whitening)
from skyledger.session import new_work_dir, share_package

END = 2  # id that ends a document


def tokenizer(name: str) -> str:
    """The content of a tokenizer file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder), path, tokenizer("byte_bpe_50k.json"), END)
    return token_files.read_token_files(spark, path, zlib.crc32, "long").withColumnRenamed("value", "ids_crc32")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, folder), tokenizer("byte_bpe_50k.json"), END, 1024)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents on 24 shards by their id, and show where they would be with one shard more."""
    tree = sharding.even_tree(24)
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), sharding.place(F.col("doc_id"), tree).alias("shard"),
        sharding.place(F.col("doc_id"), sharding.with_new_region(tree)).alias("grown_shard"))
    return (numbering.number_within(rows, "shard", "doc_id", "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    return nearest_vectors.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2048."""
    return (token_counts.count_tokens(_table(spark, folder), tokenizer("word_bpe_49k.json"))
            .withColumn("over_limit", F.col("n_tokens") > 2048))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with digests of its ids and of the decoded text."""
    return (_table(spark, folder).select("doc_id", bpe.round_trip(F.col("text"), tokenizer("word_bpe_49k.json")).alias("r"))
            .select("doc_id", "r.*"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts over every document and the verdict of fixed and of learned quality rules."""
    path = new_work_dir(spark, "text-counts")
    (_table(spark, folder).select("doc_id", quality_rules.text_counts(F.col("text")).alias("c")).select("doc_id", "c.*")
     .write.parquet(path))
    counts = spark.read.parquet(path)
    rules = quality_rules.learn_from(counts.where(~quality_rules.base_failed()),
                                     quality_rules.some_labels(_table(spark, folder, "labels")))
    return (counts.withColumn("base_failed", quality_rules.base_failed())
            .withColumn("kept", ~F.col("base_failed") & quality_rules.keeps(rules))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a third of the documents lends no labels and can test the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs, labels = _table(spark, folder), _table(spark, folder, "labels")
    model = passage_quality.learn(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), passage_quality.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by 90 % of common three-word shingles."""
    return similar_documents.similar_documents(_table(spark, folder), n=3, percent=90)


def languages_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, with a text model learned from all documents."""
    model = page_language.learn_text_model(_table(spark, folder))
    return page_language.page_languages(_table(spark, folder, "pages"), model)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language that stand out most, among those with 100 occurrences."""
    return phrases.collocations(_table(spark, folder), least=100, longest=5, top=2000)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return (whitening.whiten(_table(spark, folder, "embeddings"), "vec_id", "embedding", components=32)
            .withColumn("deviation", F.col("deviation").cast("long")))


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 35 words that recur, with a digest of what is kept."""
    return (repeated_passages.without_repeated_passages(_table(spark, folder), size=35)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
