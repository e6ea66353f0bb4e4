"""Work on the words of many texts at once: token ids, hashes and ragged arrays.

Texts repeat their words, so token ids are worked out once per distinct word
and kept for the life of a Python worker.  Everything per occurrence is NumPy.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# White space as Unicode defines it, without blank and line feed.
OTHER_SPACES = "\t\x0b\x0c\r\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b))) + "\u2028\u2029\u202f\u205f\u3000"
# Where byte-level tokenizers cut texts before they merge bytes.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LATIN_END = "\u0250"  # which characters are letters is the same in all libraries up to here
_MARK = "\x01"  # begins a word that has no blank before it
_SPACES_AND_MARK = frozenset(" \n" + OTHER_SPACES + _MARK)
_CHUNK = re.compile(" ?[^{0}]+|[{0}]+(?![^{0}])|[{0}]+".format(" \n" + OTHER_SPACES))


def free_memory() -> None:
    """Give unused memory back to the system: Python workers live on between tasks, and several share a machine."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries hold freed memory back
        trim(0)


def slices(texts: Sequence[str], most: int = 2_000_000) -> Iterator[slice]:
    """Cut a batch into runs of about ``most`` characters, so that memory stays small."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; empty runs give 0."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


class WordIds:
    """Token ids of words: ``encode`` turns distinct words into ids, each word once.

    It returns the ids of all words in a row and the number of ids of each word.
    Beyond ``most`` words, those that only one batch of texts has used since the
    last time are forgotten, so the memory stays bounded.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int = 150_000):
        self.encode, self.most = encode, most
        self.codes: dict = {}
        self.start, self.count, self.again = np.zeros(1024, np.int64), np.zeros(1024, np.int64), np.zeros(1024, bool)
        self.ids, self.used = np.zeros(4096, np.uint32), 0

    def _forget(self) -> None:
        kept = np.flatnonzero(self.again[:len(self.codes)])
        if len(kept) > self.most // 2:
            kept = kept[:0]
        ids, count = self.ids[ragged(self.start[kept], self.count[kept])], self.count[kept]
        words = list(self.codes)
        self.codes = dict(zip([words[i] for i in kept.tolist()], range(len(kept))))
        self.start[:len(kept)], self.count[:len(kept)] = np.cumsum(count) - count, count
        self.ids[:len(ids)], self.used = ids, len(ids)
        self.again[:] = False

    def _learn(self, words: list) -> None:
        ids, counts = self.encode(words)
        n, grown = len(self.codes), self.used + len(ids)
        while len(self.start) < n + len(words):
            self.start, self.count, self.again = (
                np.concatenate((x, np.zeros_like(x))) for x in (self.start, self.count, self.again))
        while len(self.ids) < grown:
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used:grown] = ids
        self.start[n:n + len(words)] = self.used + np.cumsum(counts) - counts
        self.count[n:n + len(words)] = counts
        self.codes.update(zip(words, range(n, n + len(words))))
        self.used = grown

    def _known(self, distinct: list) -> np.ndarray:
        """The number of each of some distinct words in this memory; new words are learned."""
        if len(self.codes) > self.most:
            self._forget()
        code = np.fromiter(map(self.codes.get, distinct, repeat(-1)), np.int64, len(distinct))
        self.again[code[code >= 0]] = True
        if len(new := np.flatnonzero(code < 0)):
            code[new] = len(self.codes) + np.arange(len(new))
            self._learn([distinct[i] for i in new.tolist()])
        return code

    def of_lists(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, given as lists of words, and the number of ids in each text."""
        words = texts.flatten().dictionary_encode()
        code = self._known(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        counts = self.count[code]
        return self.ids[ragged(self.start[code], counts)], sums(counts, texts.value_lengths().to_numpy())

    def of(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The same for lists of any objects."""
        words = [w for text in texts for w in text]
        distinct = list(set(words))
        place = dict(zip(distinct, self._known(distinct).tolist()))
        code = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
        counts = self.count[code]
        return (self.ids[ragged(self.start[code], counts)],
                sums(counts, np.fromiter(map(len, texts), np.int64, len(texts))))


def _is_plain(text: str, special: tuple[str, ...]) -> bool:
    """Whether single blanks and line feeds are the only white space, all of it between words."""
    return not ("  " in text or "\n\n" in text or " \n" in text or "\n " in text or text[:1] in (" ", "\n") or text[-1:] in (" ", "\n")
                or _MARK in text or any(s in text for s in special) or any(c in text for c in OTHER_SPACES))


def _marked(text: str, special: tuple[str, ...]) -> list[str]:
    """Cut any text where a byte-level tokenizer always cuts: a blank opens the word after it.

    A word stands without that blank; one that has none begins with a mark.
    A text with a special token in it stays whole.
    """
    if any(s in text for s in special):
        return [_MARK + text]
    return [c[1:] if c[0] == " " and len(c) > 1 and c[1] not in _SPACES_AND_MARK else _MARK + c
            for c in _CHUNK.findall(text)]


def marked_words(texts: list[str], special: tuple[str, ...]) -> pa.ListArray:
    """``_marked`` for many texts.  Arrow cuts plain ones at their blanks."""
    plain = np.fromiter((bool(t) and _is_plain(t, special) for t in texts), bool, len(texts))
    easy = pa.array([_MARK + t for t, p in zip(texts, plain) if p], pa.string())
    cut = pc.split_pattern(pc.replace_substring(easy, "\n", f" {_MARK}\n {_MARK}"), " ")
    if plain.all():
        return cut
    rest = pa.array([_marked(t, special) for t, p in zip(texts, plain) if not p], cut.type)
    return pa.concat_arrays([cut, rest]).take(pa.array(np.argsort(np.argsort(~plain, kind="stable"), kind="stable")))


def _quick_bpe(model: dict, vocab: dict[str, int]) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The same merges for a faster library, and the token id of each of its numbers.

    That library merges any two neighbours that make a token, the lowest first.
    The result is the same: if merges within a token's bytes come to its last
    step, they have taken the way that the list of merges gives.
    """
    printable = [*range(0x21, 0x7f), *range(0xa1, 0xad), *range(0xae, 0x100)]
    others = [b for b in range(256) if b not in printable]  # byte-level files write them as U+0100 and on
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    tokens = [*byte, *dict.fromkeys(merged)]
    ranks = {bytes(byte[c] for c in t): i for i, t in enumerate(tokens)}
    return (tiktoken.Encoding("byte-level", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={}),
            np.array([vocab[t] for t in tokens], np.uint32))


class ByteLevelIds:
    """Ids as the tokenizers library gives them for a byte-level BPE file without a normalizer."""

    def __init__(self, config: str):
        import json

        from tokenizers import Tokenizer

        said = json.loads(config)
        step = said["pre_tokenizer"] or {}
        if said["normalizer"] or step.get("type") != "ByteLevel" or step["add_prefix_space"] or not step["use_regex"]:
            raise ValueError("this tokenizer file isn't a plain byte-level BPE")
        self.library = Tokenizer.from_str(config)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = tuple(t["content"] for t in said["added_tokens"])
        vocab = self.library.get_vocab()
        self.quick, self.quick_ids = _quick_bpe(said["model"], vocab)
        self.opens = np.zeros(max(vocab.values()) + 1, bool)  # tokens that begin with a blank
        self.opens[[i for t, i in vocab.items() if t[0] == "Ġ"]] = True
        self.memory = WordIds(self._encode)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words.  Common ones are read in strings of many: a token with a blank begins each."""
        common = np.fromiter((w.isprintable() and (w.isascii() or max(w) < _LATIN_END) for w in words), bool, len(words))
        many = [w for w, c in zip(words, common) if c]
        strings = (" " + " ".join(many[i:i + 2000]) for i in range(0, len(many), 2000))
        ids = self.quick_ids[np.concatenate([np.zeros(0, np.int64), *(self.quick.encode_ordinary(s) for s in strings)]).astype(np.int64)]
        counts = np.diff(np.flatnonzero(self.opens[ids]), append=len(ids))
        if len(many) == len(words):
            return ids, counts
        more, others = self._ids([w[1:] if w[0] == _MARK else f" {w}" for w, c in zip(words, common) if not c])
        order = np.argsort(np.argsort(~common, kind="stable"), kind="stable")
        ids, counts = np.concatenate((ids, more)), np.concatenate((counts, others))
        return ids[ragged((np.cumsum(counts) - counts)[order], counts[order])], counts[order]

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.memory.of_lists(marked_words(texts, self.special))
        free_memory()
        return found


@lru_cache(maxsize=2)
def byte_level_ids(config: str) -> ByteLevelIds:
    """One encoder, with its memory, for each tokenizer file and Python worker."""
    return ByteLevelIds(config)


_RNG = np.random.default_rng(20240229)  # fixed: hashes must agree between tasks
_LETTERS = _RNG.integers(0, 1 << 64, 256, np.uint64)
_STEP = int(_RNG.integers(0, 1 << 61)) * 8 + 5  # odd, so that it has an inverse
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@lru_cache(maxsize=4)
def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(step))
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``begins`` to ``ends`` of some bytes.

    A span's hash is a polynomial in its bytes, taken from running sums over all
    of ``data``, so there is no step per span.  No span may begin at 0.
    """
    size = 1 << max(20, int(len(data)).bit_length())
    total = np.cumsum(_LETTERS[data] * _powers(_STEP, size)[:len(data)])
    return mix((total[ends - 1] - total[begins - 1]) * _powers(pow(_STEP, -1, 1 << 64), size)[begins])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, split at ASCII white space, and the number of words in each text."""
    data = np.frombuffer(b" " + b"".join(t + b" " for t in texts), np.uint8)
    edges = np.diff(_SPACE[data].view(np.int8))
    begins, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) + 1
    return span_hashes(data, begins, ends), np.diff(np.searchsorted(begins, stops), prepend=0)
