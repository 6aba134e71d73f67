"""Language of a text by rank-order profiles of its most frequent letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

PROFILE = 300
SLICE = 1 << 20
UNKNOWN = "und"


@cache
def letter_codes() -> np.ndarray:
    """For every code point its lower-case letter, 0 for anything that is not a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint64)


def _slice_grams(text: str) -> np.ndarray:
    """Codes of all 1- to 3-grams inside the words of ``text``, word edges counting as a letter."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = np.concatenate([[np.uint64(0)], letter_codes()[points], [np.uint64(0)]])
    letters = letters[np.flatnonzero((letters != 0) | np.append(letters[1:] != 0, False) | (np.arange(len(letters)) == len(letters) - 1))]
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    pairs = (letters[:-1] << np.uint64(21) | letters[1:]) | np.uint64(1 << 62)
    triples = (a << np.uint64(42) | b << np.uint64(21) | c) | np.uint64(1 << 63)
    return np.concatenate([letters[letters != 0], pairs[(letters[:-1] != 0) | (letters[1:] != 0)], triples[b != 0]])


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text and how often each occurs; long texts are cut at spaces and summed."""
    if not text:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    found, at = [], 0
    while at < len(text):
        end = at + SLICE
        if end < len(text):
            end = text.rfind(" ", at + 1, end) if text.rfind(" ", at + 1, end) > 0 else end
        found.append(np.unique(_slice_grams(text[at:end]), return_counts=True))
        at = end
    if len(found) == 1:
        return found[0]
    grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)


@dataclass
class Profiles:
    """The most frequent n-grams of each language, ranked."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, ranked: dict[str, list[int]], size: int = PROFILE) -> Profiles:
        """From each language's n-grams, most frequent first."""
        languages = sorted(ranked)
        grams = np.unique(np.array([g for own in ranked.values() for g in own], np.uint64))
        ranks = np.full((len(grams) + 1, len(languages)), -1, np.int64)
        for column, language in enumerate(languages):
            own = np.array(ranked[language], np.uint64)
            ranks[np.searchsorted(grams, own), column] = np.arange(len(own))
        return cls(languages, grams, ranks, size)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance, and 1 minus that distance as a share of the largest.

        A text without letters is ``und`` with 0. Ties go to the first language in order.
        """
        grams, counts = gram_counts(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = grams[np.lexsort((grams, -counts))[: self.size]]
        place = np.searchsorted(self.grams, own)
        place[self.grams[np.minimum(place, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[place]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))


def learn_profiles(docs: DataFrame, per_language: int = 5000, size: int = PROFILE) -> Profiles:
    """Learn a profile for each value of ``lang`` in ``docs`` (columns doc_id, text, lang).

    Languages with more than ``per_language`` documents learn from about that
    many, chosen by a hash of their doc_id. N-grams are counted inside the scan tasks
    and summed per language, so only ``size`` n-grams of each come to the driver.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return Profiles.of({}, size)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))]),
                         F.col("lang"))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for language, own in frame.groupby("lang"):
                found = [gram_counts(text) for text in own["text"]]
                grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)
                yield pd.DataFrame({"lang": language, "gram": grams.astype(np.int64), "n": n})

    summed = (chosen.select("lang", "text").mapInPandas(count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked: dict[str, list[int]] = {}
    rows = summed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    for row in sorted(rows.collect(), key=lambda r: r["rank"]):
        ranked.setdefault(row["lang"], []).append(row["gram"] % 2**64)
    return Profiles.of(ranked, size)


def predict_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``language_score`` to ``docs``, replacing columns of those names."""
    kept = docs.drop("lang_pred", "language_score")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [profiles.predict(text) for text in frame["text"]]
            frame["lang_pred"], frame["language_score"] = [x for x, _ in found], [x for _, x in found]
            yield frame

    columns = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return kept.mapInPandas(run, f"{columns}, lang_pred string, language_score double")


def held_out(parts: int, part: int, key: str = "doc_id") -> Column:
    """Whether a row belongs to the held-out fold: CRC-32 of its key as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))
