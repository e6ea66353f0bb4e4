"""Phrases, repeated passages and whitening against plain versions on small rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import phrases, queries, repeated_passages, whitening


def made_up_texts(seed, n, size, vocabulary):
    """Texts of frequent and rare words, with breaks, double blanks and long common passages; all made up."""
    draw = random.Random(seed)
    word = lambda: vocabulary[int(len(vocabulary) * draw.random() ** 3)]
    common = [[word() for _ in range(draw.randint(3, 30))] for _ in range(5)]
    texts = []
    for _ in range(n):
        words = [w for _ in range(draw.randint(0, size)) for w in (draw.choice(common) if draw.random() < 0.2 else [word()])]
        texts.append("".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " \r", "\x0b"]) for w in words))
    return texts


WORDS = ["the", "The", "of", "a", "É", "é", "中文", "it's", "\xa0", "x-y", *(f"w{i}" for i in range(60))]


def plain_collocations(rows, least, longest, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and b >= often.get(q[i:j], 0)}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(3, 10000), (20, 15)])
def test_collocations_equal_a_plain_count(spark, least, top):
    texts = made_up_texts(least, 400, 60, WORDS) + ["", None, " ", "the of " * 3000]
    draw = random.Random(1)
    rows = [(i % 200, t, draw.choice(["en", "en", "en", "de", None]), "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").repartition(6)
    found = phrases.collocations(docs, least=least, top=top)
    assert sorted(map(tuple, found.collect())) == plain_collocations([(r[2], r[1]) for r in rows], least, 5, top)
    assert phrases.collocations(docs.where("false")).collect() == []


def test_equal_parts_counts_prefixes():
    draw = np.random.default_rng(4)
    ids = np.full((3000, 4), -1)
    for row in ids:
        size = draw.integers(1, 4)
        row[:size] = draw.integers(0, 6, size)
    weight = draw.integers(1, 5, len(ids))
    expected = Counter()
    for row, n in zip(ids.tolist(), weight.tolist()):
        for k in range(1, row.index(-1) + 1):
            expected[tuple(row[:k])] += n
    found = {tuple(ids[i, :k].tolist()): n for i, k, n in phrases.equal_parts(ids, weight, 50, np.ones(len(ids), int))}
    assert found == {p: n for p, n in expected.items() if n >= 50}


def plain_removal(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("size", [3, 14, 35])
def test_repeated_passages_equal_a_plain_search(spark, size):
    texts = made_up_texts(size, 250, 90, WORDS + [f"rare{i}" for i in range(3000)])
    long = " ".join(f"v{i}" for i in range(300))
    texts += ["", None, "one", "same " * 80, long, long[400:900] + " end", "begin " + long[:500], texts[0], texts[1]]
    rows = [(i if i % 50 else None, t, i, 7) for i, t in enumerate(texts)]  # some rows share the null id
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash long, single long").repartition(5)
    found = repeated_passages.without_repeated_passages(docs, size)
    expected = [(r[0], *e) for r, e in zip(rows, plain_removal(texts, size))]
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, *map(str, r)))
    assert order(map(tuple, found.collect())) == order(expected)
    assert repeated_passages.without_repeated_passages(docs.where("false")).collect() == []


def test_whitening_equals_the_covariance_matrix(spark):
    draw = np.random.default_rng(2)
    good = (draw.normal(size=(300, 8)) @ draw.normal(size=(8, 8))).astype(np.float32)
    good[17] = good[3]
    odd = [None, [], [None] * 8, [float("nan")] + [0.0] * 7, [float("inf")] + [0.0] * 7]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], i) for i, v in enumerate([*good.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(4)
    found = whitening.whiten(table, "vec_id", "embedding", components=5).toPandas()
    x = np.floor(64 * good.astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    value, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 5 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    assert all(int(d) == exact[i] for i, d in zip(found["vec_id"], found["deviation"]))
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = ((x - sums / n) @ turn[:, ::-1] / np.sqrt(value[::-1]))[:, :5]
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)
    assert np.allclose(np.sort(found["explained"].unique())[::-1], (value[::-1] / value.sum())[:5])


def test_whitening_without_variance(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    for some in (rows, rows.limit(1), rows.where("false")):
        assert whitening.whiten(some, "vec_id", "v").collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], "vec_id long, v array<double>")
    assert {r["component"] for r in whitening.whiten(line, "vec_id", "v").collect()} == {1}
    with pytest.raises(ValueError):
        whitening.whiten(rows.union(spark.createDataFrame([(3, [1.0])], rows.schema)), "vec_id", "v")


def test_exact_sums_beyond_64_bits():
    levels = np.array([[2 ** 40, -2 ** 40], [1, 5]])
    assert whitening._square_sums(levels) == [2 ** 40 + 1, 5 - 2 ** 40, 2 ** 80 + 1, 36, 2 ** 80 + 25]


def test_registered_queries(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()
    expected = plain_collocations([(r["lang"], r["text"]) for r in docs], 100, 5, 2000)
    assert sorted(map(tuple, queries.common_phrases(spark, small_dir).collect())) == expected
    found = queries.deduplicated_texts(spark, small_dir).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"]) for r in found] == [e[:2] for e in plain_removal([r["text"] for r in docs], 35)]
    white = queries.whitened_embeddings(spark, small_dir)
    assert white.schema["deviation"].dataType.simpleString() == "bigint"
    assert white.agg(F.max("identity_error")).first()[0] <= 1e-4
