"""The ready jobs on stored documents against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelfeed.llm import jobs
from panelfeed.llm.bpe import tokenizer_file
from panelfeed.llm.language import Profiles, gram_counts
from panelfeed.llm.quality import END, _features, train
from panelfeed.llm.secrets import RULES
from panelfeed.llm.textbytes import text_blocks


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").collect()
    return {r.doc_id: r for r in rows}


def test_nearest_vectors(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in rows}
    want = set()
    for q in (v for v in vectors if v % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], own)), v) for v, own in vectors.items() if v != q)[:5]
        want |= {(q, rank, v, -score) for rank, (score, v) in enumerate(best, 1)}
    assert {tuple(r)[:4] for r in jobs.nearest_vectors(spark, sf0001).collect()} == want


def test_quality_and_languages(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scores = jobs.document_quality(spark, sf001).collect()
    assert len(scores) == len(docs) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scores)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    right = [r.predicted == labels[r.doc_id] for r in scores if r.held_out and labels.get(r.doc_id) is not None]
    assert len(right) > 20 and np.mean(right) > 0.9
    found = jobs.document_languages(spark, sf001).collect()
    assert len(found) == len(docs) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    right = [r.lang_pred == docs[r.doc_id].lang for r in found if r.held_out and docs[r.doc_id].lang]
    assert np.mean(right) > 0.95


def test_quality_is_the_average_of_word_vectors():
    texts = ["good words here, good words there", "buy now!!! buy now", "", "naïve Straße 42", "x" * 5000]
    model = train(texts[:2] * 5, [1, 0] * 5, epochs=3)
    for text, got in zip(texts, model.probabilities(texts)):
        buckets = [b for _, own in _features(next(text_blocks([text], END))[0]) for b in own.tolist()]
        raw = [sum(float(e[b]) for b in buckets) / max(len(buckets), 1) + float(bias) for e, bias in zip(model.evidence, model.bias)]
        assert np.allclose(got, np.exp(raw) / np.exp(raw).sum(), atol=1e-6)


def test_language_is_the_least_out_of_place_distance(docs):
    texts = [r.text for r in docs.values()][:40]
    ranked = {name: [int(g) for g in gram_counts(text)[0][:80]] for name, text in zip("abc", texts)}
    profiles = Profiles.of(ranked, 80)
    for text in [*texts, "", "1234", "a"]:
        grams, counts = gram_counts(text)
        own = [g for _, g in sorted(zip((-counts).tolist(), grams.tolist()))][:80]
        apart = {name: sum(abs(i - known.index(g)) if g in known else 80 for i, g in enumerate(own)) for name, known in ranked.items()}
        want = min(apart, key=lambda name: (apart[name], name)) if own else "und"
        assert profiles.predict(text)[0] == want


def test_secrets(spark, sf0001, docs):
    for r in jobs.document_secrets(spark, sf0001).collect():
        spans = [(m.start(), place, rule.kind, m.end()) for place, rule in enumerate(RULES)
                 for m in re.finditer(rule.pattern, docs[r.doc_id].text or "") if len(m[rule.group]) >= rule.least]
        counts = tuple(sum(s[1] == place for s in spans) for place in range(3))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert ((r.n_assign, r.n_access, r.n_hex), r.base_sha256) == (counts, sha(listed))


def test_tokens_and_packing(spark, sf0001, docs):
    library = Tokenizer.from_file(tokenizer_file())
    library.no_truncation()
    library.no_padding()
    ids = {i: library.encode(r.text or "", add_special_tokens=False).ids for i, r in docs.items()}
    want = {(i, len(own), sha(",".join(map(str, own))), sha(library.decode(own, skip_special_tokens=False))) for i, own in ids.items()}
    assert {tuple(r) for r in jobs.encoded_documents(spark, sf0001).collect()} == want
    pieces = jobs.packed_documents(spark, sf0001).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        whole, at = [*ids[doc_id], 1], 0
        for p in own.itertuples():
            assert (p.start, p.doc_tokens) == (at, len(whole))
            at += p.length
            assert p.ids_crc32 == zlib.crc32(np.array(whole[p.start:at], "<u4").tobytes())
        assert at == len(whole)
    assert set(pieces["doc_id"]) == set(ids) and pieces.groupby("sequence_id")["length"].sum().max() <= 2048


def test_fingerprints(spark, sf0001, docs):
    order = sorted(docs)
    got = {r.doc_id: r for r in jobs.document_fingerprints(spark, sf0001).collect()}
    for i, doc_id in enumerate(order):
        text, after = docs[doc_id].text or "", docs[order[(i + 1) % len(order)]].text or ""
        cut = len(text) // 4
        assert (got[doc_id].n_chars, got[doc_id].edited_sha256) == (len(text), sha(text[:len(text) - cut] + after[:cut]))
    same = {}
    for doc_id, r in got.items():
        assert same.setdefault(docs[doc_id].text, r.fingerprint) == r.fingerprint
