"""Phrases whose words occur together more often than their frequencies explain.

Every word begins a suffix of its text: itself and the words after it.  Once
suffixes are sorted, those that begin with the same phrase lie together, and
their number is the phrase's count.

1.  Frequent words of the whole corpus are found first, then pairs of them, then
    triples of those.  A suffix ends before its first rare triple, since no
    frequent phrase holds one.  Equal suffixes become one row with a number, which
    keeps a very common phrase from filling a task.
2.  Suffixes are dealt out by their leading word, or by as many leading words as
    it takes to cut a crowded group.
3.  Each task sorts pointers to its suffixes by a three-way quicksort, one word
    at a time.  The part equal to the pivot gives a phrase and its count, and is
    sorted on by its next word.  A part with too few suffixes is left alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from skyledger.llm.words import mix, slices, span_hashes
from skyledger.session import new_work_dir

# Bits of each table of frequent words, pairs or triples that every task receives (16 MB).
FILTER_BITS = 1 << 27
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KIND = np.zeros(256, np.int8)  # 0 belongs to a word, 1 parts words, 2 parts pieces of text
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_WINDOWS = "lang string, phrase string, n long"
_Test = Callable[[np.ndarray], np.ndarray]


def _text_words(texts: list[bytes], langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, begin and end of each word, its hash with its language, whether the next word follows in the piece, its text."""
    data = np.frombuffer(b"\n" + b"".join(t.lower() + b"\n" for t in texts), np.uint8)
    kind = _KIND[data]
    edges = np.diff((kind > 0).view(np.int8))
    begins, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    breaks = np.cumsum(kind == 2)
    text = np.searchsorted(np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1), begins)
    follows = np.zeros(len(begins), bool)
    follows[:-1] = breaks[begins[1:]] == breaks[ends[:-1] - 1]
    return data, begins, ends, mix(span_hashes(data, begins, ends) + langs[text]), follows, text


def _runs(words: np.ndarray, follows: np.ndarray, tests: list[_Test], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words from each word on: their hash, and whether they may be frequent by all tests of runs inside."""
    run, good = words, np.ones(len(words), bool)
    for k in range(longest):
        if k:
            run, good = mix(run * _STEP + np.roll(words, -k)), good & np.append(good[1:], False) & follows
        if k < len(tests):
            good = good.copy()
            good[good] = tests[k](run[good])
        yield run, good


def _batches(table: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and texts in portions of bounded size."""
    for batch in table:
        langs, texts = batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
        for part in slices(texts):
            yield langs[part], texts[part]


def _lang_hashes(langs: list[str]) -> np.ndarray:
    data = np.frombuffer(b" " + b"".join(x.encode() + b" " for x in langs), np.uint8)
    ends = np.cumsum([len(x.encode()) + 1 for x in langs])
    return span_hashes(data, np.concatenate(([1], ends[:-1] + 1)), ends)


def _place(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that counts a hash, and its number there."""
    return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64), (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _frequent_runs(texts: DataFrame, least: int, tests: list[_Test]) -> _Test:
    """A test for hashes of runs one word longer than those of the last test.

    It is false only for runs that occur fewer than ``least`` times.  Every task
    sends its distinct hashes, sorted, to the parts that add up their counts.
    Each part answers with a stretch of one bit table of fixed size.
    """
    spark = texts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    room = max(8, FILTER_BITS // parts // 8 * 8)

    def count(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, some in _batches(table):
            *_, words, follows, _ = _text_words(some, _lang_hashes(langs))
            *_, (run, good) = _runs(words, follows, tests, len(tests) + 1)
            found, n = np.unique(run[good], return_counts=True)
            part, key = _place(found, parts)
            order = np.lexsort((key, part))
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            key, n = key[order], np.minimum(n[order], least).astype(np.uint32)
            rows = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int32()), *(pa.array([x[cuts[i]:cuts[i + 1]].tobytes() for i in rows], pa.binary()) for x in (key, n))],
                names=["part", "keys", "counts"])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        keys, at = np.unique(np.frombuffer(b"".join(group["keys"]), np.uint32), return_inverse=True)
        often = keys[np.bincount(at, np.frombuffer(b"".join(group["counts"]), np.uint32)) >= least]
        bits = np.zeros(room, bool)
        bits[often % room] = True
        return pd.DataFrame({"part": group["part"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    counted = texts.mapInArrow(count, "part int, keys binary, counts binary")
    table = np.zeros((parts, room // 8), np.uint8)
    for row in counted.groupBy("part").applyInPandas(merge, "part int, bits binary").collect():  # FILTER_BITS in all
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(table)

    def frequent(hashes: np.ndarray) -> np.ndarray:
        part, key = _place(hashes, parts)
        bit = key % np.uint32(room)
        return (shared.value[part, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)

    return frequent


def _suffixes(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """Distinct suffixes (lang, phrase, n), cut before their first rare triple; the empty one counts all words."""
    tests: list[_Test] = []
    for _ in range(min(3, longest)):
        tests.append(_frequent_runs(texts, least, tests[:]))

    def collect(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, some in _batches(table):
            data, begins, ends, words, follows, text = _text_words(some, _lang_hashes(langs))
            if not len(words):
                continue
            length, whole = np.zeros(len(words), np.int64), words
            for run, good in _runs(words, follows, tests, longest):
                length, whole = length + good, np.where(good, run, whole)
            used = np.flatnonzero(length)
            _, first, n = np.unique(whole[used], return_index=True, return_counts=True)
            first = used[first]
            raw, last = data.tobytes(), ends[first + length[first] - 1]
            phrases = [b" ".join(raw[b:e].split()).decode() for b, e in zip(begins[first].tolist(), last.tolist())]
            names, sizes = np.unique(np.array(langs, object)[text], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[i] for i in text[first]] + names.tolist(), pa.string()),
                 pa.array(phrases + [""] * len(names), pa.string()), pa.array(np.concatenate((n, sizes)), pa.int64())],
                names=["lang", "phrase", "n"])

    return texts.mapInArrow(collect, _WINDOWS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def equal_parts(ids: np.ndarray, weight: np.ndarray, least: int, whole_from: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Three-way quicksort of pointers to rows of ``ids``: (a row, number of leading ids, weight) of each equal part.

    Rows end with -1.  Parts lighter than ``least`` are left alone, unless other
    tasks hold more of them: ``whole_from`` is the number of leading ids from which
    on this task has every row.
    """
    todo = [(np.arange(len(ids)), 0)]
    while todo:
        rows, depth = todo.pop()
        if depth == ids.shape[1] or not len(rows):
            continue
        key = ids[rows, depth]
        some = np.sort(key[::max(1, len(key) // 99)])
        pivot = some[len(some) // 2]
        for part, deeper in ((rows[key < pivot], 0), (rows[key > pivot], 0), (rows[key == pivot], 1)):
            total = int(weight[part].sum())
            if total < least and not (whole_from[part] > depth + 1).any():
                continue
            if deeper and pivot >= 0:
                yield int(part[0]), depth + 1, total
            if not deeper or pivot >= 0:
                todo.append((part, depth + deeper))


def _sorted_counts(least: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(table)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        words = [p.split(" ") for p in rows["phrase"].to_pylist()]
        known: dict = {}
        ids = np.full((len(words), longest + 1), -1)
        langs = rows["lang"].to_pylist()
        for i, (lang, own) in enumerate(zip(langs, words)):
            ids[i, 0] = known.setdefault((lang,), len(known))
            ids[i, 1:len(own) + 1] = [known.setdefault(w, len(known)) for w in own]
        # The language is the first thing to sort by.
        found = [x for x in equal_parts(ids, rows["n"].to_numpy(), least, rows["taken"].to_numpy() + 1) if x[1] > 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([langs[i] for i, _, _ in found], pa.string()), pa.array([" ".join(words[i][:k - 1]) for i, k, _ in found], pa.string()),
             pa.array([n for *_, n in found], pa.int64())], names=["lang", "phrase", "n"])

    return count


def _dealt(suffixes: DataFrame, longest: int, parts: int) -> DataFrame:
    """Suffixes in ``parts`` partitions by leading words; ``taken`` says by how many.

    Leading words shared by more than an even share of all rows are crowded, so
    there are fewer than ``parts`` of each length.
    """
    share, out = max(1, suffixes.count() / parts), suffixes.withColumn("taken", F.lit(1))
    for k in range(1, longest):
        out = out.withColumn("lead", F.substring_index("phrase", " ", k))
        crowded = out.where(F.col("taken") == k).groupBy("lang", "lead").count().where(F.col("count") > share).drop("count").collect()
        if not crowded:
            break
        small = F.broadcast(suffixes.sparkSession.createDataFrame(crowded, "lang string, lead string").withColumn("more", F.lit(1)))
        out = out.join(small, ["lang", "lead"], "left").withColumn("taken", F.col("taken") + F.coalesce("more", F.lit(0))).drop("more")
    return out.drop("lead").repartition(parts, "lang", F.expr("substring_index(phrase, ' ', taken)"))


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """Rows lang, phrase, n: every phrase of 1 to ``longest`` words that occurs ``least`` times or more in its language.

    The empty phrase counts all words of a language, however few.  ``docs`` has
    text and lang; a null text is empty and a null lang is ``und``.  Letters A to
    Z count as lower case.  Phrases don't reach across ``. , ; : ! ?`` or line
    ends.  Repeated rows count each time; without words there are no rows.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    _suffixes(texts, least, longest).write.parquet(f"{path}/suffixes")
    suffixes = spark.read.parquet(f"{path}/suffixes")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (_dealt(suffixes.where("phrase <> ''"), longest, parts).mapInArrow(_sorted_counts(least, longest), _WINDOWS)
              .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    counts.unionByName(suffixes.where("phrase = ''")).write.parquet(f"{path}/counts")
    return spark.read.parquet(f"{path}/counts")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than by chance.

    A phrase is cut in two where that explains it best: the score is the least
    of ``floor(1000 * a * n / (l * r))`` over all cuts, for its count a, the counts
    l and r of both parts, and n words in all.  A phrase that occurs only within
    a longer one is left out.  Ties go by count, then by the phrase's bytes.
    See ``count_phrases`` for null, empty and repeated rows.
    """
    counts = count_phrases(docs, least, longest)
    size = F.size(F.split("phrase", " "))
    phrases = counts.where("phrase <> ''").withColumn("size", size)
    several = phrases.where("size > 1")
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    halves = cuts.select(
        "lang", "phrase", "a", "size", "k",
        F.explode(F.array(F.struct(F.lit(True).alias("first"), F.expr("substring_index(phrase, ' ', k)").alias("part")),
                          F.struct(F.lit(False).alias("first"), F.expr("substring_index(phrase, ' ', k - size)").alias("part")))).alias("h")
    ).select("lang", "phrase", "a", "size", "k", "h.*")
    # Phrases one word shorter than a phrase with the same count occur only inside it.
    inside = (halves.where("first AND k = size - 1 AND k > 1 OR NOT first AND k = 1 AND size > 2")
              .groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("longer")))
    known = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("of_part"))
    scored = (halves.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a", "k")
              .agg(F.max(F.when(F.col("first"), F.col("of_part"))).alias("l"), F.max(F.when(~F.col("first"), F.col("of_part"))).alias("r"))
              .join(counts.where("phrase = ''").select("lang", "n"), "lang"))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (scored.withColumn("above", wide("a") * wide("n") * F.lit(1000).cast("decimal(4,0)")).withColumn("below", wide("l") * wide("r"))
              .withColumn("score", F.expr("above div below")))
    best = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
