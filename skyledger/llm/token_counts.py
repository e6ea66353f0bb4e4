"""Count the tokens of texts without making their ids.

The tokenizer runs once per distinct word.  The most frequent words, a fixed
number of them, go to every task as a table; they make up most of any text.
The rest, rare by construction, are joined with their counts by a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.words import slices
from skyledger.session import new_work_dir


@lru_cache(maxsize=2)
def _library(config: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(config)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _steps(n: str) -> Column:
    """Counts on a scale of sixteen steps for each doubling."""
    return F.floor(F.log2(n) * 16)


def _least_step(words: DataFrame, common: int) -> int:
    """The lowest step from which on there are no more than ``common`` words; found from one row per step."""
    total, least = 0, 64 * 16
    for row in sorted(words.groupBy(_steps("n").alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > common:
            break
        least = row["step"]
    return least


def count_tokens(docs: DataFrame, config: str, common: int = 1 << 17) -> DataFrame:
    """Rows doc_id, n_bytes, n_tokens for ``docs`` (doc_id, text); null texts count as empty.

    ``config`` is the content of a tokenizers file that drops white space, so
    that the tokens of a text are those of its words.  ``common`` is the most
    words in the table that each task receives.  Repeated rows return each time.
    """
    if (library := _library(config)).encode("a b").ids != [i for w in "ab" for i in library.encode(w).ids]:
        raise ValueError("this tokenizer doesn't treat words separately")
    spark = docs.sparkSession
    path = new_work_dir(spark, "token-counts")

    @F.pandas_udf("int")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for words in batches:
            found = _library(config).encode_batch_fast(words.tolist(), add_special_tokens=False)
            yield pd.Series([len(e) for e in found], dtype="int32")

    words = docs.select(F.explode(F.split("text", "[ \\t-\\r]+")).alias("word")).where("word <> ''")
    (words.groupBy("word").agg(F.count("*").alias("n")).select("word", "n", pieces("word").alias("pieces"))
     .write.parquet(f"{path}/words"))
    known = spark.read.parquet(f"{path}/words")
    top = known.where(_steps("n") >= _least_step(known, common)).select("word", "pieces").toPandas()
    table = spark.sparkContext.broadcast(dict(zip(top["word"].str.encode("utf-8"), top["pieces"].tolist())))

    @F.pandas_udf("known long, rare map<string,int>")
    def frequencies(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = table.value.get
        for batch in batches:
            texts, rows = batch.fillna("").tolist(), []
            for part in slices(texts):
                for text in texts[part]:
                    own = text.encode().split()
                    found = list(map(count, own))
                    rare = Counter(w for w, n in zip(own, found) if n is None) if None in found else {}
                    rows.append((sum(filter(None, found)), {w.decode(): n for w, n in rare.items()}))
            yield pd.DataFrame(rows, columns=["known", "rare"])

    (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                 frequencies("text").alias("f"), F.monotonically_increasing_id().alias("row"))
     .select("row", "doc_id", "n_bytes", "f.*").write.parquet(f"{path}/documents"))
    rows = spark.read.parquet(f"{path}/documents")
    rest = (rows.select("row", F.explode("rare").alias("word", "times")).join(known.select("word", "pieces"), "word")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more")))
    return (rows.join(rest, "row", "left")
            .select("doc_id", "n_bytes", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens")))
