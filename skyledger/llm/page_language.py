"""The language of web pages, from all evidence at once.

Four signs are combined by Bayes' rule: the visible text, scored by a model of
hashed byte triples; the language that the markup declares; the suffix of the
address; and what other pages of the same host are written in.  How far each
sign can be trusted is counted on the pages themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from skyledger.llm.words import slices
from skyledger.session import new_work_dir

BINS = 1 << 15
FEW = 20.0  # pages that a group's parent counts for


def _triples(text: str) -> np.ndarray:
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    return (((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(17)) if len(data) > 2 else data[:0]


class TextModel:
    """Logarithms of the chance of each hashed byte triple in each language."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table

    def posteriors(self, text: str) -> list[float]:
        """The chance of each language, from the text alone; even for an empty text.

        Neighbouring triples share bytes, so each counts for a third.
        """
        total = self.table[_triples(text)].sum(axis=0) / 3
        chance = np.exp(total - total.max())
        return (chance / chance.sum()).tolist()


def learn_text_model(docs: DataFrame) -> TextModel | None:
    """Count triples over all of ``docs`` (text, lang); rows without either don't count."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"]):
                own = totals.setdefault(language, np.zeros(BINS, np.int64))
                np.add(own, np.bincount(_triples(text), minlength=BINS), out=own)
        for language, own in totals.items():
            at = np.flatnonzero(own)
            yield pd.DataFrame({"lang": language, "bin": at, "n": own[at]})

    found = (docs.select("text", "lang").dropna().mapInPandas(count, "lang string, bin int, n long")
             .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())  # at most BINS rows a language
    if found.empty:
        return None
    languages = sorted(found["lang"].unique())
    table = np.full((BINS, len(languages)), 0.5)
    table[found["bin"], found["lang"].map(languages.index)] += found["n"]
    return TextModel(languages, np.log(table / table.sum(axis=0)))


def visible_text(html: Column) -> Column:
    """Text between tags, without scripts, styles, comments and entities.

    A comment, script or style that isn't closed runs to the end of the page, so
    every character is read once however broken the page is.
    """
    return F.regexp_replace(html, r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;", " ")


def page_languages(pages: DataFrame, model: TextModel | None) -> DataFrame:
    """The language of ``pages`` (page_id, url, html) among those of ``model``.

    Returns page_id, language, probability, text_language (by the text alone)
    and declared.  A missing sign says nothing; a page without any gets the
    commonest language.  Host priors lean on the priors of the domain, and those
    on all pages.  A page doesn't count for its own prior.  Repeated rows are pages
    of their own.  Without a model (no text had a language), every language is null.
    """
    declared = F.coalesce(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit(""))
    if model is None:
        nothing = lambda name, kind: F.lit(None).cast(kind).alias(name)
        return pages.select("page_id", nothing("language", "string"), nothing("probability", "double"),
                            nothing("text_language", "string"), declared.alias("declared"))
    spark, several = pages.sparkSession, range(len(model.languages))

    @F.pandas_udf("array<double>")
    def by_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("").tolist()
            yield pd.Series([model.posteriors(t) for part in slices(texts) for t in texts[part]], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[\w+.-]+:)?//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    path = new_work_dir(spark, "page-language")
    (pages.select("page_id", host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
                  F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"), declared.alias("declared"),
                  by_text(visible_text(F.col("html"))).alias("p")).write.parquet(path))
    rows = spark.read.parquet(path)
    sums = lambda name: F.array(*(F.coalesce(F.sum(F.col("p")[i]), F.lit(0.0)) for i in several)).alias(name)
    rows = rows.crossJoin(F.broadcast(rows.agg(sums("all"))))  # one row
    for group in ("domain", "host", "declared", "suffix"):
        rows = rows.join(spark.read.parquet(path).groupBy(group).agg(sums(f"of_{group}")), group)
    kinds = {g: spark.read.parquet(path).agg(F.approx_count_distinct(g)).first()[0] + 1 for g in ("declared", "suffix")}

    def evidence(i: int) -> Column:
        own, every = F.col("p")[i], F.col("all")
        total = lambda c: F.aggregate(c, F.lit(0.0), lambda a, b: a + b) - 1  # without the page itself
        prior = (every[i] - own + 1) / (total(every) + len(several))
        for group in ("domain", "host"):
            seen = F.col(f"of_{group}")
            prior = F.when(F.col(group) == "", prior).otherwise((seen[i] - own + FEW * prior) / (total(seen) + FEW))
        for sign, n in kinds.items():
            seen = F.col(f"of_{sign}")[i]
            prior *= F.when(F.col(sign) == "", 1.0).otherwise((seen - own + 1) / (every[i] - own + n))
        return own * prior

    best = lambda scores: F.array_max(F.array(*(F.struct(s.alias("p"), F.lit(name).alias("language"))
                                                for s, name in zip(scores, model.languages))))
    scored = rows.select("page_id", "declared", "p", F.array(*(evidence(i) for i in several)).alias("joint"))
    joint = [F.col("joint")[i] for i in several]
    return scored.select("page_id", best(joint)["language"].alias("language"),
                         (F.array_max("joint") / sum(joint[1:], joint[0])).alias("probability"),
                         best([F.col("p")[i] for i in several])["language"].alias("text_language"), "declared")
