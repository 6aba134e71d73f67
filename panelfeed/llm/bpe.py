"""Byte-level BPE encoding and decoding, with a segment tree over the ranks of adjacent pairs.

The tree's root names the lowest-rank pair of a word, the leftmost one on ties;
merging it changes three leaves. Words of similar length are merged together,
one tree per row of an array, until no pair of any word can merge.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

#: How byte-level tokenizers split a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000
#: Words of so many bytes are merged one by one: few are as long, and an array pass over few rows costs more than plain Python.
LONG = 128


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BytePairCodec:
    """Encodes and decodes by a tokenizer file in JSON form (byte-level BPE, no normaliser)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids, letters = stored["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else m for m in stored["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.merged = keys[order], order, merged
        self.never = len(pairs)
        self.rank_of = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))
        self.words = regex.compile(WORDS)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str | int, bytes] = {i: np.uint32(i).tobytes() for i in self.special.values()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; ``never`` where the pair does not merge."""
        keys = left << 32 | right
        place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[place] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[place], self.never)

    def merge(self, words: Sequence[bytes]) -> list[np.ndarray]:
        """Ids of words of at most ``width`` bytes each, where width is the next power of two of the longest."""
        width = 1 << max(1, (max(map(len, words)) - 1).bit_length())
        count = np.arange(width)
        ids = np.full((len(words), width + 1), -1, np.int64)
        sizes = np.array([len(w) for w in words])
        ids[:, :width][count < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.minimum(np.tile(count + 1, (len(words), 1)), width)
        before = np.tile(np.arange(-1, width), (len(words), 1))
        tree = [self.ranks(ids[:, :width], ids[:, 1:]) * width + count]
        while tree[-1].shape[1] > 1:
            tree.append(np.minimum(tree[-1][:, ::2], tree[-1][:, 1::2]))
        live = np.flatnonzero(tree[-1][:, 0] < self.never * width)
        while live.size:
            best = tree[-1][live, 0]
            at = best % width
            gone = after[live, at]
            right = after[live, gone]
            ids[live, at], ids[live, gone] = self.merged[best // width], -1
            after[live, at], before[live, right] = right, at
            left = np.maximum(before[live, at], 0)
            spots = np.stack([at, gone, left], axis=1)
            rows = live[:, None]
            following = np.where(ids[rows, spots] < 0, -1, ids[rows, after[rows, spots]])
            tree[0][rows, spots] = self.ranks(ids[rows, spots], following) * width + spots
            for below, above in zip(tree, tree[1:]):
                spots = spots >> 1
                above[rows, spots] = np.minimum(below[rows, 2 * spots], below[rows, 2 * spots + 1])
            live = live[tree[-1][live, 0] < self.never * width]
        return [row[row >= 0] for row in ids]

    def merge_one(self, word: bytes) -> np.ndarray:
        """Ids of one word by the same tree; an update stops at the first parent that keeps its value."""
        width = 1 << max(1, (len(word) - 1).bit_length())
        found = np.full(width + 1, -1, np.int64)
        found[: len(word)] = self.byte_ids[np.frombuffer(word, np.uint8)]
        levels = [self.ranks(found[:-1], found[1:]) * width + np.arange(width)]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = memoryview(np.concatenate([levels[-1], *levels[::-1]]))
        ids, merged = memoryview(found), memoryview(self.merged)
        after, before = memoryview(np.arange(1, width + 2)), memoryview(np.arange(-1, width))
        rank_of, never = self.rank_of, self.never

        def rank(at: int, following: int) -> None:
            left, right = ids[at], ids[following]
            value = (rank_of.get(left << 32 | right, never) if left >= 0 and right >= 0 else never) * width + at
            node = at + width
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1]) if node > 1 else value
                node >>= 1

        while (best := tree[1]) < never * width:
            at = best % width
            gone = after[at]
            right = after[gone]
            ids[at], ids[gone] = merged[best // width], -1
            after[at], before[right] = right, at
            rank(gone, width)
            rank(at, right)
            if before[at] >= 0:
                rank(before[at], at)
        return found[found >= 0]

    def learn_words(self, words: set[str]) -> None:
        """Merge words not met before and remember their ids."""
        groups: dict[int, list[str]] = {}
        for word in words:
            groups.setdefault(len(word.encode()).bit_length(), []).append(word)
        for size, own in groups.items():
            step = max(1, (1 << 19) >> size)
            for low in range(0, len(own), step):
                part = own[low : low + step]
                raw = [w.encode() for w in part]
                for word, ids in zip(part, map(self.merge_one, raw) if 1 << size > LONG else self.merge(raw)):
                    self.known[word] = ids.astype(np.uint32).tobytes()

    def split(self, text: str | None) -> list[str | int]:
        """The words of a text, with an id wherever the name of a special token stands."""
        out, at = [], 0
        text = text or ""
        for match in self.specials.finditer(text):
            out += [*self.words.findall(text, at, match.start()), self.special[match[0]]]
            at = match.end()
        return out + self.words.findall(text, at) if at else self.words.findall(text)

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; NULL counts as empty. Names of special tokens become their ids."""
        if len(self.known) > REMEMBERED:
            self.known = {i: np.uint32(i).tobytes() for i in self.special.values()}
        split = [self.split(text) for text in texts]
        if new := set().union(*split).difference(self.known):
            self.learn_words(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@cache
def codec(path: str) -> BytePairCodec:
    """One codec per tokenizer file and process."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """Add ``ids`` (unsigned 32-bit, little-endian) and ``decoded`` to doc_id of every row of ``docs``.

    NULL and empty texts have no ids and decode to the empty text.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(path)
        for frame in frames:
            for low in range(0, len(frame), 256):
                part = frame.iloc[low : low + 256]
                ids = own.encode(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [i.tobytes() for i in ids],
                                    "decoded": [own.decode(i) for i in ids]})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, ids binary, decoded string")
