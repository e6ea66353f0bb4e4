"""Every operator against the library it must agree with, a brute-force version or a round trip, on small rows."""

import os
import random
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import (bpe, nearest_vectors, numbering, packing, page_language, passage_quality, quality_rules, sharding,
                           similar_documents, token_counts, token_files, words)

BYTES, WORDS = (open(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"), encoding="utf-8").read()
                for name in ("byte_bpe_50k", "word_bpe_49k"))
# Made up for the tests: pieces that meet in odd ways.
PIECES = [" ", "\n", "\t", "a", "b", "'s", " the", ".", ",", "1", "É", "<|endoftext|>", "\xa0", "  ", "\x01", "²", "́", "中",
          "\x1c", "!", "<", "Σ", "İ", "ing", "TH", "ß", "e", "🙂"]


def odd_texts(n, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(PIECES, k=draw.randint(0, 12))) for _ in range(n)] + ["", " ", "word " * 30000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with a null text, repeated rows and a column whose name an operator uses inside."""
    texts = odd_texts(300) + [None]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node long").repartition(5)


def expected_ids(config, texts):
    return [e.ids for e in Tokenizer.from_str(config).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_memory_gives_the_library_ids():
    texts = odd_texts(5000)
    coder = words.ByteLevelIds(BYTES)
    coder.memory.most = 500  # forgets again and again
    for part in range(0, len(texts), 400):
        ids, counts = coder.of(texts[part:part + 400])
        found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
        assert found == expected_ids(BYTES, texts[part:part + 400])


def test_workers_give_memory_back():
    """One object that stays must not keep the room of all that came before it."""
    code = """
from skyledger.llm import words
size = lambda: int(next(x for x in open("/proc/self/status") if x.startswith("RssAnon")).split()[1]) // 1024
held = [b"x" * n for n in [2000] * 50_000]
last = held[-1]
del held
full = size()
words.free_memory()
print(full - size())
"""
    given = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout
    assert int(given) > 50


def test_new_words_get_the_library_ids():
    """Words put together from tokens, where merges compete, and letters of many alphabets."""
    draw, coder = random.Random(7), words.ByteLevelIds(BYTES)
    tokens = [t.replace("Ġ", "") for t in coder.library.get_vocab() if "|" not in t and (t.isascii() or t[0] == "Ġ")]
    made = ["".join(draw.choices(tokens, k=draw.randint(1, 4))) for _ in range(20000)] + [chr(c) + "a" for c in range(0x21, 0x3000)]
    found = [x.tolist() for x in np.split(*(lambda ids, n: (ids, np.cumsum(n)[:-1]))(*coder._encode(made)))]
    assert found == expected_ids(BYTES, [f" {w}" for w in made])


def test_backtracking_gives_the_library_ids_and_text():
    texts, library = odd_texts(5000, seed=2), Tokenizer.from_str(WORDS)
    ids, counts = bpe.word_bpe(WORDS).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected_ids(WORDS, texts)
    decoded = bpe.word_bpe(WORDS).decode(ids, counts)
    assert decoded == [library.decode(e, skip_special_tokens=False).encode() for e in expected_ids(WORDS, texts)]


def test_word_hashes_tell_words_apart():
    texts = [b"a b  a", b"", b" \t", b"ab\nb\x0ba ab", b"\xc2\xa0 \xc2\xa0"]
    hashes, counts = words.word_hashes(texts)
    flat = [w for t in texts for w in t.split()]
    assert counts.tolist() == [len(t.split()) for t in texts]
    assert len({(w, h) for w, h in zip(flat, hashes.tolist())}) == len(set(flat)) == len(set(hashes.tolist()))


def test_code_lengths_are_best_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34])
    free, short = token_files.code_lengths(counts, 16), token_files.code_lengths(counts, 4)
    assert (counts * free).sum() == 220 and free[0] == 0  # by hand: sums of merged weights
    assert short.max() == 4 and sum(2.0 ** -x for x in short[short > 0]) == 1
    assert token_files.code_lengths(np.array([0, 7]), 4).tolist() == [0, 1]


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), BYTES, 2)
    found = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    start, rows = 0, docs.orderBy("doc_id").collect()
    for row, known, ids in zip(found, rows, expected_ids(BYTES, [r["text"] for r in rows]), strict=True):
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (known["doc_id"], start, len(ids) + 1)
        assert np.frombuffer(row["value"], "<u4").tolist() == [*ids, 2]
        start += len(ids) + 1


def test_best_fit_plan_equals_placing_items_one_by_one():
    draw = random.Random(3)
    for _ in range(50):
        capacity = draw.randint(5, 40)
        counts = {draw.randint(1, capacity): draw.randint(1, 30) for _ in range(8)}
        rooms = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                fit = min((r for r in rooms if r >= length), default=None)
                rooms.append((capacity if fit is None else rooms.pop(rooms.index(fit))) - length)
        plan, used = packing.plan_best_fit(counts, capacity), Counter()
        for length, low, high, first, per, offset in plan:
            for r in range(low, high):
                used[first + (r - low) // per] += length
        assert len(used) == len(rooms) and sorted(capacity - x for x in used.values()) == sorted(rooms)


def test_packed_documents_are_whole_and_gapless(docs):
    rows = packing.pack_documents(docs, BYTES, 2, 64).toPandas()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    ids = dict(zip(texts, expected_ids(BYTES, texts.values())))
    for doc, part in rows.sort_values("piece").groupby("doc_id"):
        own = np.array([*ids[doc], 2], "<u4")
        assert part["length"].sum() == len(own) and (part["length"].iloc[1:] == 64).all()
        assert part["ids_crc32"].tolist() == [zlib.crc32(own[s:s + n].tobytes()) for s, n in zip(part["start"], part["length"])]
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert (part["length"].cumsum() - part["length"] == part["offset"]).all() and part["length"].sum() <= 64


def test_token_counts_with_and_without_common_words(docs):
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    wanted = {d: len(ids) for d, ids in zip(rows, expected_ids(WORDS, rows.values()))}
    for common in (3, 1000):
        found = token_counts.count_tokens(docs, WORDS, common).collect()
        assert {r["doc_id"]: r["n_tokens"] for r in found} == wanted


def brute_components(texts, n, percent):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for i, text in texts.items():
        row = (text or "").translate(lower).encode().split()
        sets[i] = {tuple(row[k:k + n]) for k in range(max(1, len(row) - n + 1))} if row else set()
    group = {i: i for i in texts}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and sets[j]:
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_similar_documents_against_all_pairs(spark, n, percent):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [draw.choices(vocabulary, k=k) for k in (60, 90, 150, 8)]
    texts = [None, "", " ", "One two", "one TWO", "one"]
    for row in base:  # near copies with zero to eight edits, exact copies and cut ones
        for edits in [0, 0, 0, *(draw.randint(1, 8) for _ in range(30))]:
            own = list(row)
            for _ in range(edits):
                own[draw.randrange(len(own))] = draw.choice(vocabulary)
            texts.append(" ".join(own[draw.randint(0, 3):]))
    texts = dict(enumerate(texts))
    found = similar_documents.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), n, percent)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == brute_components(texts, n, percent)


@pytest.mark.parametrize("spare", [0, 2, 8])
def test_similar_sets_share_a_key_whatever_the_spare(spare):
    rng = np.random.default_rng(spare)
    for size in (12, 30, 100):
        for most in (2, 9):
            for wide in (0, (most + 1 + spare) // 2):
                for _ in range(40):
                    members = np.unique(rng.integers(0, 2 ** 63, size + most).astype(np.uint64))
                    cut = rng.integers(0, most + 1)
                    a, b = members[cut:size + cut], members[most:size + cut]  # ``most`` elements or fewer differ
                    a_keys, b_keys = (similar_documents.segment_keys(x, 3, most + 1 + spare - wide, wide, spare) for x in (a, b))
                    assert len(np.intersect1d(a_keys, b_keys))


def test_documents_near_a_large_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    draw = random.Random(1)
    base = [f"w{i}" for i in range(398)]
    texts = {}
    for i in range(110):  # 70 near copies, and 40 documents that have about 70 % in common with them
        own = list(base)
        for place in draw.sample(range(0, 398, 6), 1 if i < 70 else 14):
            own[place] = f"own{i}x{place}"
        texts[i] = " ".join(own)
    compared, stored = {}, similar_documents._stored

    def counting(rows, path):
        found = stored(rows, path)
        compared[path.rsplit("/", 1)[1]] = found.count()
        return found

    monkeypatch.setattr(similar_documents, "_stored", counting)
    found = similar_documents.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == brute_components(texts, 5, 80)
    assert compared["second-pairs"] < len(texts)


def test_workers_get_long_texts_in_small_portions(spark):
    @F.pandas_udf("long")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series(texts.str.len().sum(), texts.index)

    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    similar_documents.similar_documents(docs.limit(2))
    assert docs.select(together("text").alias("n")).agg(F.max("n")).first()[0] < 5_000_000


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 8))
    x[100:140] = x[100]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [1.0])]
    found = nearest_vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).toPandas()
    hits = 0
    for i in range(0, 600, 20):
        score = (x * x[i]).sum(axis=1)
        best = [int(j) for j in np.argsort(-score, kind="stable") if j != i][:5]
        own = found[found["query_id"] == i].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own["score"], score[own["vec_id"]], rtol=1e-15)
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.9 * 150 and set(found["query_id"]) == set(range(0, 600, 20))


def test_candidates_grow_with_queries_alone(spark):
    """More vectors have deeper trees and more leaves, but a query gets 5 candidates from each of 4 branches of 4 trees at most."""
    def per_query(n):
        x = np.random.default_rng(n).normal(size=(n, 64))
        table = spark.createDataFrame([(i, v.tolist(), i % 100 == 0) for i, v in enumerate(x)], "vec_id long, vector array<double>, is_query boolean")
        forest = nearest_vectors.Forest(x, 5, 0.95, depth=int(np.log2(n / 80)))
        found = nearest_vectors._candidates(table, forest, 5, 16).toPandas()
        assert set(found["query_id"]) == set(range(0, n, 100))
        return len(found) * 100 / n

    assert per_query(2000) <= 80 and per_query(8000) <= 80


def test_one_more_shard_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(24)
    rows = spark.range(5000).select("id", sharding.place(F.col("id"), tree).alias("a"),
                                    sharding.place(F.col("id"), sharding.with_new_region(tree)).alias("b"))
    found = numbering.number_within(rows, "a", "id", "slot").toPandas()
    assert set(found["b"][found["a"] != found["b"]]) == {24} and found.groupby("a").size().min() > 130
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("a")["slot"])
    heavier = [s._replace(weight=2.0) if s.shard == 5 else s for s in tree]
    moved = spark.range(5000).select(sharding.place(F.col("id"), tree).alias("a"), sharding.place(F.col("id"), heavier).alias("b"))
    assert moved.where("a >= 12 AND a <> b AND b >= 12").isEmpty()  # the other region keeps its order


def test_rules_find_planted_thresholds(spark):
    rng = np.random.default_rng(1)
    table = pd.DataFrame({name: rng.random(900) for name in quality_rules.RATIOS})
    bad = ((table["marks_per_word"] > 0.8) | ((table["repeated_lines"] > 0.6) & (table["words_per_line"] < 0.4))).to_numpy()
    rules = quality_rules.learn_rules(table, bad)
    covered = np.logical_or.reduce([np.logical_and.reduce([c.holds(table) for c in r]) for r in rules])
    assert (covered == bad).mean() > 0.95
    assert quality_rules.learn_rules(table, np.zeros(900, bool)) == [] == quality_rules.learn_rules(table[:0], bad[:0])


def test_text_counts_by_hand(spark):
    rows = spark.createDataFrame([(1, "a b c\na b c\n \n\nx# É!"), (2, None), (3, "a a a a"), (4, "a b")], "doc_id long, text string")
    found = rows.select("doc_id", quality_rules.text_counts(F.col("text")).alias("c")).orderBy("doc_id").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(r["c"][k] for k in names) for r in found] == [(8, 10, 1, 1, 6), (0,) * 5, (4, 4, 0, 0, 4), (2, 2, 0, 0, 0)]


def test_attention_finds_one_bad_passage(spark):
    draw = random.Random(4)
    good = lambda n: " ".join("".join(draw.choices("aeionrst", k=5)) for _ in range(n))
    rows = [(i, good(300) + (" #$%" * 200 if i % 3 == 0 else "") + good(300)) for i in range(240)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(160)], "doc_id long, quality int")
    model = passage_quality.learn(docs, labels)
    found = docs.select("doc_id", passage_quality.score(F.col("text"), model).alias("s")).collect()
    held_out = [(r["s"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in found if 160 <= r["doc_id"] < 240]
    assert sum(held_out) >= 0.95 * len(held_out) and all(0 <= r["s"] <= 1 for r in found)


def test_page_language_combines_signs(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "de"), ("x", None)], "text string, lang string")
    model = page_language.learn_text_model(docs)
    page = lambda text, lang: f"<html lang='{lang}'><style>the the</style><p>{text}</p></html>"
    rows = [(i, f"http://a.example.de/{i}", page("der hund und die katze", "de")) for i in range(30)]
    rows += [(i, f"http://b.example.com/{i}", page("the cat and the dog", "en")) for i in range(30, 60)]
    rows += [(60, "http://a.example.de/x", "<html lang=de></html>"), (61, None, None)]
    found = {r["page_id"]: r for r in page_language.page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    assert len(found) == 62 and all(found[i]["language"] == ("de" if i < 30 else "en") for i in range(60))
    assert found[60]["language"] == "de" and 0 < found[61]["probability"] <= 1
