"""Token files: documents as Huffman-coded token ids, in ascending order of document id.

A file set is a folder of two Parquet tables.  ``lengths`` has the length of
each token's code; codes are canonical, so lengths are all a reader needs.
``tokens`` has one row per document: its id, number of tokens, the code bits
from a byte boundary on, and checkpoints, the bit offset of every 256th token.
A document, or a stretch between checkpoints, can be decoded by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skyledger.llm.words import byte_level_ids, ragged, slices, sums
from skyledger.session import new_work_dir

STEP = 256  # tokens from one checkpoint to the next


def token_ids(text: F.Column, config: str, end: int, dtype: str = "<u4"):
    """Column of structs: number of tokens and ids of a text, ``end`` appended, null as empty text.

    ``config`` is the content of a byte-level BPE file of the tokenizers library.
    """
    @F.pandas_udf("n_tokens long, ids binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(len(x), x.tobytes()) for x in documents(batch, config, end, dtype)],
                               columns=["n_tokens", "ids"])

    return encode(text)


def documents(texts: pd.Series, config: str, end: int, dtype: str = "<u4") -> Iterator[np.ndarray]:
    """The ids of each text, with ``end`` after them."""
    encoder, texts = byte_level_ids(config), texts.fillna("").tolist()
    for part in slices(texts, 500_000):
        ids, counts = encoder.of(texts[part])
        stops = np.cumsum(counts)
        ids = np.insert(ids.astype(dtype), stops, end)
        yield from np.split(ids, (stops + np.arange(1, len(stops) + 1))[:-1])


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Best code length of each symbol under ``limit`` bits, by package-merge; 0 for unused symbols."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols don't fit codes of {limit} bits")
    leaves = counts[used].astype(np.int64)
    row, levels = leaves, []
    for _ in range(limit):
        order = np.argsort(row, kind="stable")
        levels.append(order < len(leaves))
        row = row[order]
        row = np.concatenate((leaves, row[:len(row) // 2 * 2].reshape(-1, 2).sum(1)))
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:taken].sum())
        lengths[used[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class Code:
    """Canonical code: shorter codes first, ties by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.limit = max(1, int(lengths.max(initial=0)))
        order = np.flatnonzero(lengths)
        order = order[np.argsort(lengths[order], kind="stable")]
        widths = 1 << (self.limit - lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(widths) - widths) >> (self.limit - lengths[order])
        self.symbols, self.bits = np.zeros(1 << self.limit, np.uint32), np.ones(1 << self.limit, np.int64)
        self.symbols[:widths.sum()] = np.repeat(order, widths)
        self.bits[:widths.sum()] = np.repeat(lengths[order], widths)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Code bits and checkpoints of each document; ``ids`` has all documents in a row."""
        bits = self.lengths[ids]
        sizes = (sums(bits, counts) + 7) // 8
        first = np.cumsum(counts) - counts
        total = np.cumsum(bits) - bits  # bits before each token, documents not yet moved to whole bytes
        inside = total - np.repeat(total[first], counts)
        at = inside + np.repeat((np.cumsum(sizes) - sizes) * 8, counts)
        word, places = at >> 5, (64 - (at & 31) - bits).astype(np.uint64)
        value = self.codes[ids] << places
        n = int(sizes.sum()) // 4 + 2
        out = (np.bincount(word, value >> np.uint64(32), n) + np.bincount(word + 1, value & np.uint64(0xffffffff), n))
        out, ends = out.astype(">u4").tobytes(), np.cumsum(sizes)
        marks = (counts - 1) // STEP
        marked = inside[np.repeat(first, marks) + (ragged(np.zeros_like(marks), marks) + 1) * STEP].astype("<i8")
        return ([out[a:b] for a, b in zip(ends - sizes, ends)],
                [x.tobytes() for x in np.split(marked, np.cumsum(marks)[:-1])])

    def decode(self, codes: list[bytes], marks: list[bytes], counts: np.ndarray) -> np.ndarray:
        """The ids of all documents in a row; all stretches between checkpoints advance together."""
        data = np.frombuffer(b"".join(codes) + bytes(8), np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        lanes = (counts + STEP - 1) // STEP
        nth = ragged(np.zeros_like(lanes), lanes)
        at = np.repeat((np.cumsum(sizes) - sizes) * 8, lanes)
        at[nth > 0] += np.frombuffer(b"".join(marks), "<i8")
        to = np.repeat(np.cumsum(counts) - counts, lanes) + nth * STEP
        left = np.minimum(np.repeat(counts, lanes) - nth * STEP, STEP)
        order = np.argsort(-left, kind="stable")
        at, to, left = at[order], to[order], left[order]
        running = np.searchsorted(-left, -np.arange(STEP), "left")  # stretches with more than k tokens
        ids, shift = np.zeros(int(counts.sum()), np.uint32), np.uint32(32 - self.limit)
        for k, n in enumerate(running):
            if not n:
                break
            now = at[:n]
            found = (window[now >> 3] << (now & 7).astype(np.uint32)) >> shift
            ids[to[:n] + k] = self.symbols[found]
            now += self.bits[found]
        return ids


def write_token_files(docs: DataFrame, path: str, config: str, end: int, limit: int = 18) -> None:
    """Write ``docs`` (doc_id, text) as token files to the new folder ``path``.

    ``limit`` is the longest code in bits, 24 at most.  Texts are encoded once;
    code lengths come from the counts of all ids.  Null texts count as empty.
    """
    spark = docs.sparkSession
    plain = new_work_dir(spark, "token-ids")
    (docs.select("doc_id", token_ids(F.col("text"), config, end, "<u2" if _size(config, end) <= 65536 else "<u4").alias("t"))
     .select("doc_id", "t.*").write.option("compression", "zstd").parquet(plain))
    ids, dtype = spark.read.parquet(plain), "<u2" if _size(config, end) <= 65536 else "<u4"

    def histogram(batches):
        total = np.zeros(_size(config, end), np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["ids"]), dtype), minlength=len(total))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"token": at, "n": total[at]})

    counts = ids.select("ids").mapInPandas(histogram, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    known = counts.toPandas()  # a row per token of the vocabulary at most
    frequencies = np.zeros(_size(config, end), np.int64)
    frequencies[known["token"]] = known["n"]
    code = Code(code_lengths(frequencies, limit))
    spark.createDataFrame(pd.DataFrame({"token": np.arange(len(frequencies)), "length": code.lengths})).coalesce(1).write.parquet(f"{path}/lengths")

    # Each file gets a range of document ids, found from the ids alone.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.array(ids.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)).astype(np.int64)

    @F.pandas_udf("part int, code binary, marks binary")
    def encode(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for doc, each, n in batches:
            done = [code.encode(np.frombuffer(b"".join(each[i:i + 2000]), dtype), n[i:i + 2000].to_numpy())
                    for i in range(0, len(n), 2000)]
            yield pd.DataFrame({"part": np.searchsorted(bounds, doc.to_numpy()), "code": [x for p in done for x in p[0]],
                                "marks": [x for p in done for x in p[1]]})

    doc = F.coalesce("doc_id", F.lit(-(1 << 63)))  # documents without an id come first
    (ids.select("doc_id", "n_tokens", encode(doc, "ids", "n_tokens").alias("c")).select("doc_id", "n_tokens", "c.*")
     .repartitionById(parts, "part").drop("part").sortWithinPartitions("doc_id")
     .write.option("compression", "none").parquet(f"{path}/tokens"))


def _size(config: str, end: int) -> int:
    return max(len(byte_level_ids(config).opens), end + 1)


def read_token_files(spark: SparkSession, path: str, take: Callable[[np.ndarray], object] = np.ndarray.tobytes,
                     kind: str = "binary") -> DataFrame:
    """Read token files: doc_id, start (ids of all documents before it), n_tokens and ``value``.

    ``value`` is what ``take`` makes of a document's ids (unsigned 32-bit
    integers), a column of type ``kind``; by default their bytes.
    """
    lengths = spark.read.parquet(f"{path}/lengths").toPandas().sort_values("token")["length"].to_numpy()

    @F.pandas_udf(kind)
    def decode(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        code = Code(lengths)
        for codes, marks, n in batches:
            found = []
            for i in range(0, len(n), 2000):
                counts = n[i:i + 2000].to_numpy()
                ids = code.decode(list(codes[i:i + 2000]), list(marks[i:i + 2000]), counts)
                found += [take(x) for x in np.split(ids, np.cumsum(counts)[:-1])]
            yield pd.Series(found)

    rows = spark.read.parquet(f"{path}/tokens").select("doc_id", "n_tokens", F.col("_metadata.file_path").alias("file"),
                                                       decode("code", "marks", "n_tokens").alias("value"))
    # A file holds a range of document ids.  One row per file gives the tokens of all files before it.
    files = (spark.read.parquet(f"{path}/tokens").groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("least")))
    before = Window.orderBy(F.asc_nulls_first("least")).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")), "file")
            .select("doc_id", (F.col("earlier") + F.col("inside")).alias("start"), "n_tokens", "value"))
