"""Quality rules: a decision list learned from labelled documents.

Each document is described by counts over its whole text.  Sequential covering
learns conjunctions of thresholds on ratios of these counts: a rule grows by
the condition that gains most, is pruned on rows it wasn't grown on, and the
rows it covers are set aside before the next one.  The list becomes one
conditional Spark expression, which can be read and stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.words import slices, sums, word_hashes

COUNTS = {
    "n_words": "words, split at ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of [#*$%&|<>]",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of three that occur twice or more",
    "n_lines": "lines with a word",
    "n_capitals": "capitals A to Z",
    "n_digits": "digits 0 to 9",
    "n_marks": "exclamation and question marks",
}
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"), "repeated_lines": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"), "capitals_per_char": ("n_capitals", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"), "marks_per_word": ("n_marks", "n_words"),
}
_WHITE, _SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
_CAPITALS, _DIGITS, _MARKS = bytes(range(65, 91)), b"0123456789", b"!?"


def _repeats(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and how many of them lie in a window of three that its text has twice or more."""
    words, counts = word_hashes(texts)
    inside = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        text = np.repeat(np.arange(len(texts)), counts)
        step = np.uint64(0x9E3779B97F4A7C15)
        window = (words[:-2] * step + words[1:-1]) * step + words[2:] + text[2:].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        whole = np.flatnonzero(text[2:] == text[:-2])
        whole = whole[np.argsort(window[whole], kind="stable")]
        same = window[whole[1:]] == window[whole[:-1]]
        found = np.concatenate((whole[1:][same], whole[:-1][same]))
        for k in range(3):
            inside[found + k] = True
    return counts, sums(inside[:len(words)].astype(np.int64), counts)


def _described(texts: list[str]) -> list[tuple[int, ...]]:
    """The counts of ``COUNTS`` for each text."""
    rows = []
    raw = [t.encode() for t in texts]
    for text, data, n, again in zip(texts, raw, *_repeats(raw)):
        count = lambda chars: len(data) - len(data.translate(None, chars))
        lines = [x for x in data.split(b"\n") if x.strip()]
        rows.append((n, len(text) - count(_WHITE), count(_SYMBOLS), len(lines) - len(set(lines)), again,
                     len(lines), count(_CAPITALS), count(_DIGITS), count(_MARKS)))
    return rows


def text_counts(text: Column) -> Column:
    """A struct with the counts of ``COUNTS``; null has none of anything."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.DataFrame([row for part in slices(texts, 500_000) for row in _described(texts[part])], columns=list(COUNTS))

    return counted(text)


class Condition(NamedTuple):
    ratio: str
    above: bool
    threshold: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.ratio].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold


def ratios(of: str | None = None) -> list[Column]:
    """The columns of ``RATIOS`` from counts, which may be fields of the struct ``of``; 0 where nothing divides."""
    col = lambda name: F.col(f"{of}.{name}" if of else name)
    return [F.when(col(b) > 0, col(a) / col(b)).otherwise(0.0).alias(name) for name, (a, b) in RATIOS.items()]


def _grow(table: pd.DataFrame, bad: np.ndarray) -> list[Condition]:
    """Add the condition with the largest information gain until only bad rows are left."""
    rule: list[Condition] = []
    left = np.ones(len(bad), bool)
    while len(rule) < 4 and (~bad[left]).any():
        base, best = np.log2(bad[left].mean()), (0.0, None)
        for name in RATIOS:
            values = table[name].to_numpy()[left]
            order = np.argsort(values, kind="stable")
            values, hit = values[order], bad[left][order]
            cuts = np.flatnonzero(values[1:] > values[:-1]) + 1
            below = np.concatenate(([0], np.cumsum(hit)))[cuts]
            for above, p, n in ((False, below, cuts), (True, hit.sum() - below, len(hit) - cuts)):
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - base), 0) if len(cuts) else np.zeros(1)
                if gain.max() > best[0] + 1e-9:
                    at = cuts[gain.argmax()]
                    best = float(gain.max()), Condition(name, above, float((values[at - 1] + values[at]) / 2))
        if best[1] is None:
            break
        rule.append(best[1])
        left &= best[1].holds(table)
    return rule


def _covered(rule: list[Condition], table: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule])


def learn_rules(table: pd.DataFrame, bad: np.ndarray, precision: float = 0.9, most: int = 20) -> list[list[Condition]]:
    """An ordered list of rules for bad rows; every third row is kept for pruning.

    A rule stays if at least the share ``precision`` of what it covers there is
    bad.  Without bad or without good rows there are no rules.
    """
    rules: list[list[Condition]] = []
    for_pruning = np.arange(len(bad)) % 3 == 2
    while len(rules) < most and bad[~for_pruning].any() and not bad.all():
        rule = _grow(table[~for_pruning], bad[~for_pruning])
        if not rule:
            break
        held, truth = table[for_pruning], bad[for_pruning]

        def worth(n: int) -> float:
            hit = truth[_covered(rule[:n], held)]
            return (2 * hit.sum() - len(hit)) / (len(hit) + 1)

        # The best pruned rule, or the next best if it covers too many good rows.
        for n in sorted(range(1, len(rule) + 1), key=lambda n: (-worth(n), n)):
            hit = truth[_covered(rule[:n], held)]
            if len(hit) and hit.mean() >= precision:
                break
        else:
            break
        rules.append(rule := rule[:n])
        left = ~_covered(rule, table)
        table, bad, for_pruning = table[left], bad[left], for_pruning[left]
    return rules


def keeps(rules: list[list[Condition]], of: str | None = None) -> Column:
    """The decision list as a conditional expression: false at the first rule that holds, else true."""
    by_name = dict(zip(RATIOS, ratios(of)))
    verdict = None
    for rule in rules:
        holds = F.lit(True)
        for c in rule:
            holds &= by_name[c.ratio] > c.threshold if c.above else by_name[c.ratio] <= c.threshold
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def some_labels(labels: DataFrame, most: int = 20000) -> DataFrame:
    """At most ``most`` rows of ``labels`` (doc_id, quality: 1 good, 0 bad), chosen by a hash of doc_id."""
    return (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def learn_from(counts: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Learn rules from ``counts`` (doc_id and ``COUNTS``) and the bounded ``labels`` of ``some_labels``."""
    table = (counts.join(F.broadcast(labels), "doc_id").select("doc_id", "quality", *ratios()).toPandas()
             .sort_values(["doc_id", *RATIOS]).sample(frac=1, random_state=0))
    return learn_rules(table, table["quality"].to_numpy() == 0)


def base_failed(of: str | None = None) -> Column:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    col = lambda name: F.col(f"{of}.{name}" if of else name)
    return (col("n_words") < 50) | (100 * col("n_repeat_words") > 50 * col("n_words"))
