"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

All new words of a batch lie in one flat array of symbols. A round finds the
lowest pair rank of every word, merges the leftmost such pair of all words at
once and closes the gaps; words without a pair to merge leave the array.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

#: The model's letter for a space.
SPACE = "▁"
#: A word takes the spaces before it: no piece of a model holds a space after another letter.
WORDS = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")
REMEMBERED = 400_000
#: Words of more letters are merged one by one with a heap: a round costs the length of the array, and they need many rounds.
LONG = 128


class PieceCodec:
    """Encodes and decodes by a SentencePiece model of type BPE with byte pieces, which leaves texts as they are.

    A model without byte pieces, or with a piece that spans two words, is refused.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.size, self.end = model.get_piece_size(), model.eos_id()
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.byte_ids = np.array([i for i in range(self.size) if model.is_byte(i)], np.int64)
        plain = {name: i for i, name in enumerate(names)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if len(self.byte_ids) != 256 or any(SPACE in name.lstrip(SPACE) for name in plain):
            raise ValueError(f"{path} is not a BPE model with byte pieces and pieces within words")
        # A letter that is no piece is the symbol ``size`` + its code point, and ends as bytes.
        self.letters = self.size + np.arange(0x110000)
        for name, i in plain.items():
            if len(name) == 1:
                self.letters[ord(name)] = i
        self.letters[ord(" ")] = self.letters[ord(SPACE)]
        scores = np.array([model.get_score(i) for i in plain.values()])
        rank_of = dict(zip(plain, np.unique(-scores, return_inverse=True)[1].tolist()))

        def symbol(part: str) -> int | None:
            return int(self.letters[ord(part)]) if len(part) == 1 else plain.get(part)

        pairs = sorted((a << 32 | b, rank_of[name], i) for name, i in plain.items() for cut in range(1, len(name))
                       if (a := symbol(name[:cut])) is not None and (b := symbol(name[cut:])) is not None)
        self.pair_keys, self.pair_ranks, self.merged = np.array(pairs, np.int64).reshape(-1, 3).T.copy()
        self.never = len(plain)
        self.joined = {key: (rank, i) for key, rank, i in pairs}
        self.bytes_of = [name.replace(SPACE, " ").encode() if name in plain else b"" for name in names]
        for byte, i in enumerate(self.byte_ids.tolist()):
            self.bytes_of[i] = bytes([byte])
        self.bytes_of[model.unk_id()] = " ⁇ ".encode()
        self.known: dict[str, bytes] = {}

    def _as_ids(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write letters that are no piece as their UTF-8 bytes."""
        other = symbols >= self.size
        if not other.any():
            return symbols, word
        raw = [chr(c).encode() for c in (symbols[other] - self.size).tolist()]
        length = np.ones(len(symbols), np.int64)
        length[other] = [len(r) for r in raw]
        out = np.repeat(symbols, length)
        out[np.repeat(other, length)] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return out, np.repeat(word, length)

    def _symbols(self, text: str) -> np.ndarray:
        return self.letters[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def merge(self, words: Sequence[str]) -> list[np.ndarray]:
        """Ids of words, none of them empty."""
        symbols = self._symbols("".join(words))
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        while symbols.size:
            inside = np.flatnonzero(word[1:] == word[:-1])
            keys = symbols[inside] << 32 | symbols[inside + 1]
            place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            fits = self.pair_keys[place] == keys
            # Rank first, then position: the lowest value of a word is its leftmost lowest pair.
            order = np.full(len(symbols), self.never * len(symbols), np.int64)
            order[inside[fits]] = self.pair_ranks[place[fits]] * len(symbols) + inside[fits]
            merged = np.zeros(len(symbols), np.int64)
            merged[inside[fits]] = self.merged[place[fits]]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(order, first)
            live = lowest < self.never * len(symbols)
            keep = np.repeat(live, np.diff(first, append=len(symbols)))
            done.append((symbols[~keep], word[~keep]))
            at = lowest[live] % len(symbols)
            symbols[at] = merged[at]
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        symbols, word = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        ids, word = self._as_ids(symbols[order], word[order])
        return np.split(ids, np.searchsorted(word, np.arange(1, len(words))))

    def merge_one(self, word: str) -> np.ndarray:
        """Ids of one long word, by the same rule."""
        symbols = self._symbols(word).tolist()
        last = len(symbols)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < last:
                key = symbols[at] << 32 | symbols[after[at]]
                if found := self.joined.get(key):
                    heapq.heappush(heap, (found[0], at, key, found[1]))

        for at in range(last):
            offer(at)
        while heap:
            _, at, key, merged = heapq.heappop(heap)
            gone = after[at]
            if symbols[at] < 0 or gone >= last or symbols[at] << 32 | symbols[gone] != key:
                continue
            symbols[at], symbols[gone] = merged, -1
            after[at] = after[gone]
            if after[at] < last:
                before[after[at]] = at
            offer(at)
            offer(before[at])
        found = np.array(symbols, np.int64)
        return self._as_ids(found[found >= 0], np.zeros((found >= 0).sum(), np.int64))[0]

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of whole texts, each followed by the end id; NULL counts as empty."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [WORDS.findall(" " + text) if text else [] for text in texts]
        new = set().union(*split).difference(self.known)
        long = [w for w in new if len(w) > LONG]
        short = sorted(new.difference(long))
        for low in range(0, len(short), 1 << 14):
            part = short[low : low + (1 << 14)]
            self.known.update(zip(part, (ids.astype(np.uint32).tobytes() for ids in self.merge(part))))
        self.known.update((w, self.merge_one(w).astype(np.uint32).tobytes()) for w in long)
        end = np.uint32(self.end).tobytes()
        out = [np.frombuffer(b"".join([*map(self.known.__getitem__, words), end]), np.uint32) for words in split]
        for w in long:
            del self.known[w]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space put before it; bytes that are not UTF-8 are replaced."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@cache
def piece_codec(path: str) -> PieceCodec:
    """One codec per model file and process."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Add ``ids`` (unsigned 32-bit, little-endian, with an end id) and ``decoded`` to doc_id of every row of ``docs``.

    NULL and empty texts have the end id only and decode to the empty text. Repeated rows and rows without a doc_id are
    encoded like any other.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = piece_codec(path)
        for frame in frames:
            for low in range(0, len(frame), 256):
                part = frame.iloc[low : low + 256]
                ids = own.encode(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [i.tobytes() for i in ids],
                                    "decoded": [own.decode(i) for i in ids]})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, ids binary, decoded string")
