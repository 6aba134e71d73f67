"""Groups of documents with similar fingerprints against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from panelfeed.llm import spots
from panelfeed.llm.neardup import shared_counts
from panelfeed.llm.spots import fingerprints, similar_documents


def all_pairs(rows, percent):
    """Number of signatures and smallest linked doc_id of each row, from the full table of intersections."""
    rows = sorted(rows)
    sets = [mark.astype(np.uint64) << np.uint64(32) for mark in fingerprints([text for _, text in rows])]
    sizes = np.array([len(own) for own in sets])
    shared = shared_counts(sets)
    close = (100 * shared >= percent * (sizes[:, None] + sizes - shared)) & (shared > 0)
    label = np.arange(len(rows))
    for _ in rows:
        least = np.array([min(label[near].min(initial=i), label[i]) for i, near in enumerate(close)])
        if (least == label).all():
            break
        label = least
    return {doc_id: (int(size), rows[low][0]) for (doc_id, _), size, low in zip(rows, sizes, label)}


def found(docs, percent=75):
    return {r.doc_id: (r.n_signatures, r.component_id) for r in similar_documents(docs, percent).collect()}


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    want = all_pairs([(r.doc_id, r.text) for r in docs.collect()], 75)
    assert len({low for _, low in want.values()}) < len(want)
    assert found(docs) == want


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_families_compared_in_blocks(spark, monkeypatch, percent):
    monkeypatch.setattr(spots, "MOST_COMPARED", 8)
    random = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(400)])
    texts = []
    for family in range(3):
        base = random.choice(words, 120)
        for size in range(0, 60, 2):
            text = base.copy()
            text[random.integers(0, 120, size)] = "changed"
            texts.append(" ".join(text[: 120 - size // 2]))
    texts += ["", None, "one", "One.", "the of", texts[0], "x" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert found(docs, percent) == all_pairs(list(enumerate(texts)), percent)


def test_odd_rows(spark):
    """Rows without an id, repeated rows, a further column with a clashing name, and no rows at all."""
    text = "some words about the weather and a few more of the same kind"
    rows = [(None, text, "x"), (4, text, "x"), (4, text, "x"), (None, "nothing alike here", "x"), (None, None, "x"), (7, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, member string")
    got = sorted(((r.doc_id, r.component_id) for r in similar_documents(docs).collect()), key=str)
    assert got == sorted([(None, 4), (4, 4), (4, 4), (None, None), (None, None), (7, 7)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0
