"""Words of many texts as numpy arrays of hashes, without a Python loop over words.

Texts are handled as UTF-8 bytes. A word's hash is a polynomial over random
64-bit codes of its bytes, taken from running sums, so a block of text costs a
few array passes whatever its number of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK = 1 << 18
BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: ASCII white space ends a word: space and the control characters tab to carriage return.
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Everything in ASCII that is neither a letter nor a digit ends a word.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Byte values with A-Z in lower case.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        for name, factor in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            table = np.full(n, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_words(data: bytes, breaks: np.ndarray = WHITE, fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in ``data``; works in blocks cut between words."""
    buffer = np.frombuffer(data, np.uint8)
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    at, size = 0, BLOCK
    while at < len(buffer):
        part = buffer[at : at + size]
        gap = breaks[part]
        if at + size < len(buffer):
            last = np.flatnonzero(gap[-4096:])
            if not last.size:
                last = np.flatnonzero(gap)
                if not last.size:
                    size *= 2
                    continue
                end = last[-1] + 1
            else:
                end = len(part) - len(gap[-4096:]) + last[-1] + 1
            part, gap = part[:end], gap[:end]
        edge = np.flatnonzero(np.diff(gap, prepend=True, append=True))
        first, after = edge[::2], edge[1::2]
        up, down = _power_tables(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(CODES[fold[part]] * up[: len(part)], out=total[1:])
        hashes.append(mix((total[after] - total[first]) * down[first]))
        starts.append(first + at)
        at, size = at + len(part), BLOCK
    return np.concatenate(starts), np.concatenate(hashes)


def text_blocks(texts: Sequence[str | None], end: bytes = b" ",
                size: int = 4 * BLOCK) -> Iterator[tuple[bytes, np.ndarray]]:
    """Consecutive texts, each followed by ``end`` (which ends in a space), about ``size`` bytes at a time.

    Gives the bytes, and the offset of the space in front of each text, with
    the end of the last one added. NULL texts count as empty.
    """
    held, length = [b" "], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        held.append(raw + end)
        length += len(held[-1])
        if length >= size or i == len(texts) - 1:
            yield b"".join(held), np.cumsum([0, *map(len, held[1:])])
            held, length = [b" "], 0


def text_words(texts: Sequence[str | None], breaks: np.ndarray = WHITE,
               fold: np.ndarray = LOWER) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order."""
    for data, offsets in text_blocks(texts):
        starts, hashes = byte_words(data, breaks, fold)
        yield from np.split(hashes, np.searchsorted(starts, offsets[1:-1]))
