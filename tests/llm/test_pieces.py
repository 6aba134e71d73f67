"""SentencePiece codec: equal to the sentencepiece library, on stored and on odd texts."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelfeed.llm.bpe import tokenizer_file
from panelfeed.llm.jobs import piece_encoded_documents
from panelfeed.llm.pieces import LONG, encode_pieces, piece_codec
from tests.conftest import data_dir

MODEL = tokenizer_file("piece_bpe_32k.model")
ODD = ["", " ", "  a", "a  b ", "▁x ▁", "Hello\tworld\n\r\n", "ﬁ é é", "<s> </s> <0x41> <unk>", "a\0b", "　x​", "日本語ａ",
       "😀👍🏽é", "the" * 60, "a" * 5000, " " * 300 + "x", "x" + " " * 301, "ab" * 999, "1½²", "same", "same"]


def test_codec_equals_library():
    library, own = SentencePieceProcessor(model_file=MODEL), piece_codec(MODEL)
    random = np.random.default_rng(3)
    letters = list("aeinrsthle  ▁.,ABé中😀\n0")
    texts = [*ODD, *("".join(random.choice(letters, n)) for n in random.integers(1, 400, 600))]
    for text, ids in zip(texts, own.encode(texts)):
        want = library.encode(text, add_eos=True)
        assert ids.tolist() == want, text
        assert own.decode(ids) == library.decode(want), text


def test_long_words_follow_the_same_rule():
    own, random = piece_codec(MODEL), np.random.default_rng(5)
    words = ["".join(random.choice(list("aeinrsthl▁"), n)) for n in random.integers(1, LONG, 300)]
    for word, ids in zip(words, own.merge(words)):
        assert ids.tolist() == own.merge_one(word).tolist()
    letters = random.integers(97, 107, 200_000).astype(np.uint8).tobytes().decode()
    assert own.encode([letters])[0].tolist() == SentencePieceProcessor(model_file=MODEL).encode(letters, add_eos=True)
    assert letters not in own.known


def test_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (7, None, "x"), (7, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = encode_pieces(docs, MODEL).select("doc_id", "decoded", F.octet_length("ids").alias("n")).collect()
    assert len(got) == len(rows)
    assert sum(r.doc_id == 7 and r.n == 4 and r.decoded == "" for r in got) == 2
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_stored_documents(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    for scale in ("sf0.001", "sf0.01"):
        stored = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
        want = set()
        for doc_id, text in stored:
            ids = library.encode(text or "", add_eos=True)
            digests = [hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, ids)), library.decode(ids))]
            want.add((doc_id, len(ids), *digests))
        assert {tuple(r) for r in piece_encoded_documents(spark, data_dir(scale)).collect()} == want
