"""The queries and the pipeline on small folders of tables, against plain versions of what they return."""

import hashlib
import os
import re
import struct
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import nearest_vectors, page_language, queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
ALL = [queries.token_file_digest, queries.packed_documents, queries.sharded_documents, queries.nearest_embeddings, queries.document_token_counts,
       queries.encoded_and_decoded, queries.quality_verdicts, queries.quality_scores, queries.linked_documents, queries.languages_of_pages,
       queries.common_phrases, queries.whitened_embeddings, queries.deduplicated_texts, corpus_pipeline.run]


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """The smallest tables, with made-up odd rows: null, empty and blank texts, a very long one, and repeats."""
    to = str(tmp_path_factory.mktemp("tables"))
    for name, schema in SCHEMAS.items():
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{to}/{name}.parquet")
    texts = [None, "", " \n\t ", "word", "long text " * 20000, "a b c d e f g h", "a b c d e f g h", "#hash $tag\n\n#hash $tag\nx"]
    odd = spark.createDataFrame([(10 ** 6 + i, t, None, None, None) for i, t in enumerate(texts)], SCHEMAS["documents"])
    odd.write.mode("append").parquet(f"{to}/documents.parquet")
    return to


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def library_ids(name, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library.no_truncation()
    library.no_padding()
    return library, dict(zip(texts, (e.ids for e in library.encode_batch([t or "" for t in texts.values()], add_special_tokens=False))))


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_token_files_and_packing(spark, folder, texts):
    _, ids = library_ids("byte_bpe_50k.json", texts)
    start = 0
    for r in queries.token_file_digest(spark, folder).orderBy("doc_id").collect():
        own = [*ids[r["doc_id"]], 2]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(own), zlib.crc32(packed(own)))
        start += len(own)
    room, pieces = defaultdict(list), defaultdict(int)
    for r in queries.packed_documents(spark, folder).collect():
        own = [*ids[r["doc_id"]], 2][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(packed(own)) == r["ids_crc32"] and len(own) == r["length"]
        room[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]] += r["length"]
    assert pieces == {d: len(x) + 1 for d, x in ids.items()}
    for runs in room.values():
        runs.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *runs], runs)) and sum(n for _, n in runs) <= 1024


def test_token_counts_and_round_trip(spark, folder, texts):
    library, ids = library_ids("word_bpe_49k.json", texts)
    for r in queries.document_token_counts(spark, folder).collect():
        n = len(ids[r["doc_id"]])
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len((texts[r["doc_id"]] or "").encode()), n, n > 2048)
    digest = lambda x: hashlib.sha256(x).hexdigest()
    for r in queries.encoded_and_decoded(spark, folder).collect():
        own = ids[r["doc_id"]]
        assert (r["ids_sha256"], r["decoded_sha256"]) == (digest(packed(own)), digest(library.decode(own, skip_special_tokens=False).encode()))


def test_quality_counts(spark, folder, texts):
    found = {r["doc_id"]: r for r in queries.quality_verdicts(spark, folder).collect()}
    assert found.keys() == texts.keys() and any(r["kept"] for r in found.values())
    for doc, text in texts.items():
        text, r = text or "", found[doc]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert r["base_failed"] == failed and not (failed and r["kept"])


def test_shards(spark, folder, texts):
    slots = defaultdict(list)
    for r in queries.sharded_documents(spark, folder).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 8, zlib.crc32(data), "key") and r["grown_shard"] in (r["shard"], 24)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == len(texts)


def test_scores_on_held_out_labels(spark, folder):
    scores = queries.quality_scores(spark, folder)
    judged = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("quality IS NOT NULL")
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] >= 0.9
    assert scores.where("score IS NULL OR score < 0 OR score > 1").isEmpty()


def test_pipeline_keeps_each_text_once(spark, folder, texts):
    found = corpus_pipeline.run(spark, folder)
    kept = {r["doc_id"] for r in found.select("doc_id").distinct().collect()}
    assert kept and kept < texts.keys()
    assert len({texts[d] for d in kept}) == len(kept)


def test_every_query_takes_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in ALL:
        assert query(spark, str(tmp_path)).collect() == [], query.__name__


@pytest.mark.parametrize("n", [2, 12, 21, 700])
def test_small_tables_give_every_candidate(spark, n):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(n).normal(size=(n, 5)))] + [(1000, [1.0, 2.0]), (1001, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(table, F.col("vec_id") % 20 == 0, 20).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == {**{i: min(20, n - 1) for i in range(0, n, 20)}, 1000: 1}


def test_broken_pages_take_time_in_line_with_their_length(spark):
    def seconds(n):
        page = spark.createDataFrame([("<html>some text " + "<script>x<!-- y < z " * n,)], "html string")
        start = time.time()
        assert page.select(page_language.visible_text(F.col("html"))).first()[0].split() == ["some", "text"]
        return time.time() - start

    seconds(10)
    assert seconds(40000) < 5  # an 800 KB page; reading on from every open tag would take minutes
