"""Document quality from supervised subword embeddings.

Every word, every 3- and 4-byte piece of a word, and the event that a word
repeats the one before it is hashed to a learned vector; a document is the
average of its vectors, and a softmax over that average gives the labels'
probabilities. Trained by stochastic gradient
descent in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from panelfeed.llm.textbytes import CODES, WHITE, byte_words, mix, text_blocks

BUCKETS = 1 << 17
PIECES = (3, 4)
SAME = np.arange(256, dtype=np.uint8)
PLACES = np.random.default_rng(5).integers(1, 2**63, max(PIECES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 1 << 18
REPEATED = 0
END = b" \0 "
END_WORD = byte_words(END, WHITE, SAME)[1][0]


def _features(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Offsets and buckets of the words and word pieces in ``data``; a piece may take in the space beside its word."""
    starts, words = byte_words(data, WHITE, SAME)
    yield starts, (words >> np.uint64(47)).astype(np.int64)
    again = starts[1:][(words[1:] == words[:-1]) & (words[1:] != END_WORD)]
    yield again, np.full(len(again), REPEATED)
    buffer = np.frombuffer(data, np.uint8)
    for at in range(0, len(buffer), STEP):
        part = buffer[at : at + STEP + max(PIECES) - 1]
        codes, gap = CODES[part], WHITE[part]
        for n in PIECES:
            count = min(STEP, len(part) - n + 1)
            if count < 1:
                continue
            total, inside = np.full(count, n, np.uint64), np.ones(count, bool)
            for i in range(n):
                total += codes[i : i + count] * PLACES[i]
                if 0 < i < n - 1:
                    inside &= ~gap[i : i + count]
            chosen = np.flatnonzero(inside)
            yield chosen + at, (mix(total[chosen]) >> np.uint64(47)).astype(np.int64)


@dataclass
class Classifier:
    """Learned evidence of each bucket for each label: the vectors times the output weights."""

    labels: list
    evidence: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        """One row per text, one column per label; a text without features has the bias alone."""
        out = []
        for data, offsets in text_blocks(texts, END):
            total, count = np.zeros((len(offsets) - 1, len(self.labels))), np.zeros(len(offsets) - 1)
            for places, buckets in _features(data):
                bounds = np.searchsorted(places, offsets)
                count += np.diff(bounds)
                for k in range(len(self.labels)):
                    running = np.concatenate([[0.0], np.cumsum(self.evidence[k][buckets], dtype=np.float64)])
                    total[:, k] += np.diff(running[bounds])
            raw = total / np.maximum(count, 1)[:, None] + self.bias
            raised = np.exp(raw - raw.max(axis=1, keepdims=True))
            out.append(raised / raised.sum(axis=1, keepdims=True))
        return np.concatenate(out) if out else np.empty((0, len(self.labels)))


def train(texts: Sequence[str | None], labels: Sequence, size: int = 16, epochs: int = 12, rate: float = 0.3,
          seed: int = 1) -> Classifier:
    """Fit vectors and softmax weights; the same input gives the same model."""
    names = sorted(set(labels))
    goal = np.array([names.index(x) for x in labels], np.int64)
    bags = []
    for text in texts:
        data, _ = next(text_blocks([text], END))
        buckets, counts = np.unique(np.concatenate([b for _, b in _features(data)]), return_counts=True)
        bags.append((buckets, (counts / max(counts.sum(), 1)).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    weights, bias = np.zeros((len(names), size), np.float32), np.zeros(len(names), np.float32)
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in random.permutation(len(bags)):
            buckets, share = bags[i]
            pace = rate * (1 - done / steps)
            hidden = share @ vectors[buckets]
            raw = weights @ hidden + bias
            error = np.exp(raw - raw.max())
            error /= error.sum()
            error[goal[i]] -= 1
            back = error @ weights
            weights -= pace * np.outer(error, hidden)
            bias -= 0.1 * pace * error
            vectors[buckets] -= pace * back
            done += 1
    return Classifier(names, weights @ vectors.T, bias)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> Classifier:
    """Learn ``quality`` from labelled documents (doc_id, text; doc_id, quality).

    At most about ``sample`` labels, chosen by a hash of their doc_id, are used; that bound
    is why they may be broadcast to the scan of the texts and trained on the
    driver. Of several texts under one doc_id the first in order is used. NULL
    labels and unlabelled documents take no part. Without any
    label the classifier answers 1 for every text.
    """
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, sample / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("quality").alias("quality"))
    rows = sorted(texts.collect(), key=lambda r: r["doc_id"])
    if not rows:
        return Classifier([1], np.zeros((1, BUCKETS), np.float32), np.zeros(1, np.float32))
    return train([r["text"] for r in rows], [r["quality"] for r in rows])


def score_quality(docs: DataFrame, classifier: Classifier, good=1) -> DataFrame:
    """Add ``quality_score``, the probability of label ``good``, to ``docs``; NULL and empty texts get the prior."""
    kept = docs.drop("quality_score")
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        column = model.value.labels.index(good) if good in model.value.labels else None
        for frame in frames:
            found = model.value.probabilities(frame["text"].tolist())
            frame["quality_score"] = found[:, column] if column is not None else 0.0
            yield frame

    columns = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return kept.mapInPandas(run, f"{columns}, quality_score double")
