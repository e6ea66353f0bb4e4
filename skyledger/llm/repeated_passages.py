"""Remove passages that occur more than once in a corpus.

A passage is a run of ``size`` words.  Comparing all of them would move one row
for each word of the corpus, so a few words of each passage speak for it first.

1.  Each passage is represented by the one stretch of ``SHORT`` words in it with
    the least hash.  Equal passages choose the same stretch, and neighbours mostly
    share theirs.  Stretches that the corpus holds once rule their passages out.
2.  The passages left are counted by their own hashes.  What occurs twice or more
    is confirmed.
3.  Documents are read in shards.  A shard's confirmed passages become an
    Aho-Corasick automaton that finds every occurrence in the shard's documents.
    It holds nothing that its shard doesn't, so its size is bounded by the shard's.

Both counts return the hashes that occur once: their number says where they are,
so no second join is needed, and a passage with a million copies is a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.words import mix, slices, word_hashes

SHORT = 12  # words that represent a passage
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ones mean nothing.

    Runs of 1, 2, 4, ... words are put together to one of ``size``.
    """
    out, done, block, length, power = np.zeros_like(words), 0, words, 1, int(_STEP)
    while done < size:
        if size & length:
            out, done = out * np.uint64(power) + np.roll(block, -done), done + length
        block = block * np.uint64(power) + np.roll(block, -length)
        length, power = 2 * length, power * power % (1 << 64)
    return mix(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each value and the ``width - 1`` after it; the last ones mean nothing."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values, reach = np.minimum(values, np.roll(values, -step)), reach + step
    return values


@dataclass
class _Passages:
    """What is known of the passages of some texts, all words in a row."""

    counts: np.ndarray  # words in each text
    begins: np.ndarray  # whether a passage begins at a word
    whole: np.ndarray  # hash of that passage
    short: np.ndarray  # hash of the stretch that begins at a word
    least: np.ndarray  # hash of the stretch that represents the passage

    def split(self, values: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """The wanted values of each text."""
        ends = np.cumsum(self.counts)
        return [values[e - n:e][wanted[e - n:e]].view(np.int64) for e, n in zip(ends, self.counts)]

    def not_in(self, known: list, values: np.ndarray) -> np.ndarray:
        """Whether a passage begins at a word and its value isn't in the list for its text."""
        out, end = self.begins.copy(), 0
        for single, n in zip(known, self.counts.tolist()):
            if single is not None and n:
                out[end:end + n] &= ~np.isin(values[end:end + n].view(np.int64), single)
            end += n
        return out


def _passages(texts: list[bytes], size: int) -> _Passages:
    words, counts = word_hashes(texts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    short = _runs(words, min(SHORT, size))
    return _Passages(counts, left >= size, _runs(words, size), short, _least(short, size - min(SHORT, size) + 1))


def _texts(batch: pd.Series) -> list[bytes]:
    return [t.encode() for t in batch]


def _once(hashes: DataFrame, to: str) -> DataFrame:
    """For each document, those of its hashes that no other place in the corpus has."""
    return (hashes.groupBy("hash").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
            .groupBy("doc_id").agg(F.collect_list("hash").alias(to)))


def _representatives(text: Column, size: int) -> Column:
    """Hashes of the stretches that represent passages of a text, one for each place."""
    @F.pandas_udf("array<long>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts, out = _texts(batch), []
            for part in slices(texts):
                p = _passages(texts[part], size)
                chosen = np.zeros(len(p.short), bool)
                for k in range(min(len(chosen), size - min(SHORT, size) + 1)):  # a stretch k words into its passage
                    chosen[k:] |= p.begins[:len(chosen) - k] & (p.short[k:] == p.least[:len(chosen) - k])
                out += p.split(p.short, chosen)
            yield pd.Series(out, dtype=object)

    return find(text)


def _candidates(text: Column, single: Column, size: int) -> Column:
    """Hashes of passages whose representative occurs elsewhere too."""
    @F.pandas_udf("array<long>")
    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch, known in batches:
            texts, known, out = _texts(batch), known.tolist(), []
            for part in slices(texts):
                p = _passages(texts[part], size)
                out += p.split(p.whole, p.not_in(known[part], p.least))
            yield pd.Series(out, dtype=object)

    return find(text, single)


def _automaton(texts: list[list[bytes]], recurs: list[np.ndarray], size: int) -> ahocorasick.Automaton | None:
    """An automaton of the passages that cover all recurring ones: of each run the first, every ``size``-th and the last."""
    machine = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for words, flags in zip(texts, recurs):
        at = np.flatnonzero(flags)
        if not len(at):
            continue
        first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        last = np.append(first[1:], len(at)) - 1
        for b, e in zip(at[first].tolist(), at[last].tolist()):
            for i in {*range(b, e, size), e}:
                machine.add_word((b" " + b" ".join(words[i:i + size]) + b" ").decode("latin-1"))
    if not len(machine):
        return None
    machine.make_automaton()
    return machine


def _covered(words: list[bytes], machine: ahocorasick.Automaton | None, size: int) -> np.ndarray:
    """Which words of a text lie in a passage that the automaton knows."""
    inside = np.zeros(len(words) + 1, np.int64)
    if machine and len(words) >= size:
        text = (b" " + b" ".join(words) + b" ").decode("latin-1")
        hits = np.fromiter((end for end, _ in machine.iter(text)), np.int64)
        last = np.searchsorted(np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1), hits)
        np.add.at(inside, last + 1, -1)
        np.add.at(inside, last + 1 - size, 1)
    return np.cumsum(inside)[:-1] > 0


def without_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Rows doc_id, n_words, n_removed, kept: each text without the words of passages that recur.

    A word goes if ``size`` words around it, in the same order, begin anywhere else
    in ``docs`` (doc_id, text) as well, in the same text included.  Words are split at
    ASCII white space, and ``kept`` joins the rest with single blanks.  Null texts are
    empty and have no words.  Rows that share a doc_id, null included, stay rows of
    their own, and repeated rows lose their long passages.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    single = _once(texts.select("doc_id", F.explode(_representatives(F.col("text"), size)).alias("hash")), "single")

    def joined(lists: DataFrame, to: DataFrame) -> DataFrame:
        right = lists.withColumnRenamed("doc_id", "_id")
        return to.join(right, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")

    marked = joined(single, texts)
    unique = _once(marked.select("doc_id", F.explode(_candidates(F.col("text"), F.col("single"), size)).alias("hash")), "unique")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch, known, alone in batches:
            shard, known, alone, rows = _texts(batch), known.tolist(), alone.tolist(), []
            for part in slices(shard):
                p, words = _passages(shard[part], size), [t.split() for t in shard[part]]
                recurs = p.not_in(known[part], p.least) & p.not_in(alone[part], p.whole)
                machine = _automaton(words, np.split(recurs, np.cumsum(p.counts)[:-1]), size)
                for own in words:
                    gone = _covered(own, machine, size)
                    rows.append((len(own), int(gone.sum()), b" ".join([w for w, g in zip(own, gone.tolist()) if not g]).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return (joined(unique, marked).select("doc_id", remove("text", "single", "unique").alias("r")).select("doc_id", "r.*"))
