"""Byte-pair encoding of words by backtracking, and decoding by an offset table.

A row of tokens is what the merges of a BPE vocabulary give exactly if that
holds for every two neighbours.  The encoder takes the longest token that
begins at each place, as an Aho-Corasick automaton finds them in one pass, and
steps back to a shorter one where neighbours aren't compatible.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F

from skyledger.llm.words import WordIds, slices


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordBpe:
    """Encoder and decoder for a file of the tokenizers library whose tokens mark the ends of words.

    Inside, a word is a string of its bytes in which the last one is raised by
    256, so that a byte that ends a word is a symbol of its own.
    """

    def __init__(self, config: str):
        said = json.loads(config)
        model = said["model"]
        steps = [s["type"] for s in (said["normalizer"] or {}).get("normalizers", [])]
        splits = (said["pre_tokenizer"] or {}).get("pretokenizers", [])
        if (steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]
                or model["type"] != "BPE" or not model["end_of_word_suffix"] or said["decoder"]):
            raise ValueError("this tokenizer file isn't a lower-casing BPE with word ends")
        self.pieces = regex.compile(splits[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in said["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        letters, end = _byte_letters(), model["end_of_word_suffix"]

        def symbols(token: str) -> str:
            raw = [letters[c] for c in token.removesuffix(end)]
            return "".join(map(chr, raw[:-1])) + chr(raw[-1] + 256 * token.endswith(end))

        names = {t: symbols(t) for t in model["vocab"] if t not in self.special}
        self.ids = {s: model["vocab"][t] for t, s in names.items()}
        self.ranks = {(names[a], names[b]): i for i, (a, b) in enumerate(
            m if isinstance(m, list) else m.split(" ") for m in model["merges"])}
        self.automaton = ahocorasick.Automaton()
        for s in self.ids:
            self.automaton.add_word(s, s)
        self.automaton.make_automaton()
        self.shorter = {s: next((s[:k] for k in range(len(s) - 1, 0, -1) if s[:k] in self.ids), "") for s in self.ids}
        self.compatible: dict[tuple[str, str], bool] = {}
        self.memory = WordIds(self._encode)
        text = {i: t for t, i in {**model["vocab"], **self.special}.items()}
        self.table = pa.array([text.get(i, "") + " " for i in range(max(text) + 1)], pa.large_string())

    def _merged(self, symbols: str) -> list[str]:
        """The tokens of a string of symbols by the merges themselves."""
        row = list(symbols)
        while len(row) > 1:
            best = min(zip(row, row[1:]), key=lambda p: self.ranks.get(p, len(self.ranks)))
            if best not in self.ranks:
                break
            out, i = [], 0
            while i < len(row):
                joined = tuple(row[i:i + 2]) == best
                out.append(row[i] + row[i + 1] if joined else row[i])
                i += 1 + joined
            row = out
        return row

    def _fits(self, left: str, right: str) -> bool:
        """Whether the merges leave these neighbours as they are; an empty left side asks for one token alone."""
        if (known := self.compatible.get((left, right))) is None:
            known = self.compatible[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return known

    def word(self, symbols: str) -> list[int]:
        """Ids of one word."""
        longest = {}
        for end, token in self.automaton.iter(symbols):  # later matches from the same place are longer
            longest[end + 1 - len(token)] = token
        out, at, dead = [""], 0, set()
        token = longest.get(0, "")
        while at < len(symbols):
            while token and (at + len(token) in dead or not self._fits(out[-1], token)):
                token = self.shorter[token]
            if token:
                out.append(token)
                at += len(token)
                token = longest.get(at, "")
            else:  # no way on from here
                dead.add(at)
                token = out.pop()
                at -= len(token)
        return [self.ids[t] for t in out[1:]]

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], np.zeros(len(words), np.int64)
        for i, raw in enumerate(words):
            before = len(ids)
            text = raw.decode()
            for part in self.cut.split(text) if "<" in text or not self.special else [text]:
                if part in self.special:
                    ids.append(self.special[part])
                    continue
                part = part.lower() if part.isascii() else "".join(c.lower() for c in unicodedata.normalize("NFC", part))
                for piece in self.pieces.findall(part):
                    piece = piece.encode()
                    ids += self.word(piece[:-1].decode("latin-1") + chr(piece[-1] + 256))
            counts[i] = len(ids) - before
        return np.array(ids, np.uint32), counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each."""
        return self.memory.of([t.encode().split() for t in texts])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Texts in UTF-8: the tokens as the vocabulary writes them, a blank between two."""
        if not len(ids):
            return [b""] * len(counts)
        found = self.table.take(pa.array(ids))
        offsets = np.frombuffer(found.buffers()[1], np.int64)[:len(ids) + 1]
        text, ends = memoryview(found.buffers()[2]), np.cumsum(counts)
        return [bytes(text[a:max(a, b - 1)]) for a, b in zip(offsets[ends - counts], offsets[ends])]


@lru_cache(maxsize=2)
def word_bpe(config: str) -> WordBpe:
    """One encoder, with its memory, for each tokenizer file and Python worker."""
    return WordBpe(config)


def round_trip(text: Column, config: str) -> Column:
    """Encode texts (null as empty), decode the ids, and give the count of ids and digests of both."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            coder, texts, rows = word_bpe(config), batch.fillna("").tolist(), []
            for part in slices(texts):
                ids, counts = coder.encode(texts[part])
                each = np.split(ids.astype("<u4"), np.cumsum(counts)[:-1])
                rows += [(len(x), sha(x.tobytes()), sha(t)) for x, t in zip(each, coder.decode(ids, counts))]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
