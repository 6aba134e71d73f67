"""Token operators: equal to the tokenizers library, exact round trips, and complete files."""

from __future__ import annotations

import json
import zlib

import numpy as np
from pyarrow import fs
from tokenizers import Tokenizer

from panelfeed.llm.bpe import codec, tokenizer_file
from panelfeed.llm.packing import differencing, fill_windows
from panelfeed.llm.shards import permuted
from panelfeed.llm.tokens import fast_encoder, token_ids
from tests.conftest import data_dir

ODD = ["", None, "a" * 5000, "ab" * 999, "the<|endoftext|>end", " \n\n\t x ", "don't WE'LL", "😀👍🏽é", "\x00\x85　", "1½²",
       "same", "same"]


def test_codec_equals_library(spark):
    library, own, fast = Tokenizer.from_file(tokenizer_file()), codec(tokenizer_file()), fast_encoder(tokenizer_file())
    stored = [r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()]
    texts = [*ODD, *stored]
    for text, ids in zip(texts, own.encode(texts)):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == want == token_ids(fast, text).tolist()
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_very_long_words():
    """A single word of any length, and white space too long for the quicker encoder."""
    library, own, fast = Tokenizer.from_file(tokenizer_file()), codec(tokenizer_file()), fast_encoder(tokenizer_file())
    letters = np.random.default_rng(2).integers(97, 107, 60_000).astype(np.uint8).tobytes().decode()
    for text in (letters, "a" * 40_001, " " * 2_000_000 + "x"):
        want = library.encode(text, add_special_tokens=False).ids
        assert own.encode([text])[0].tolist() == want == token_ids(fast, text).tolist()


def test_words_merge_alike_alone_and_together():
    own = codec(tokenizer_file())
    words = [w.encode() for w in ("a", "ab", "tokenization", "ééé", "x" * 33, "😀😀")]
    assert [own.merge_one(w).tolist() for w in words] == [i.tolist() for i in own.merge(words)]


def test_differencing_is_near_equal():
    lengths = np.random.default_rng(0).integers(1, 200, 600)
    window = differencing(lengths, 40)
    sums = np.bincount(window, lengths, 40)
    assert sums.max() - sums.min() <= 2
    assert np.bincount(fill_windows(np.full(9, 2000)), minlength=9).max() == 1


def test_permutation():
    for size in (1, 2, 5, 1000, 4097):
        assert sorted(permuted(np.arange(size), size, 3).tolist()) == list(range(size))
