"""Token ids of whole texts at library speed, for the operators that cut, pack and store them."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from panelfeed.llm.bpe import WORDS, byte_letters


@cache
def fast_encoder(path: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE tokenizer file whose ids follow its merge order."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@cache
def patient_encoder(path: str) -> Tokenizer:
    """A slower encoder for the same file, without a limit on the length of a run of white space."""
    encoder = Tokenizer.from_file(path)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def token_ids(encoder: tiktoken.Encoding, text: str | None, end: int | None = None) -> np.ndarray:
    """Ids of a text (NULL counts as empty), followed by ``end`` if given."""
    try:
        ids = encoder.encode(text, allowed_special="all") if text else []
    except ValueError:  # its pattern gives up on white space of a million characters or so
        ids = patient_encoder(encoder.name).encode(text, add_special_tokens=False).ids
    if end is not None:
        ids.append(end)
    return np.array(ids, np.uint32)
