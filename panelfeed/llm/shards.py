"""Binary token shards in training order.

Documents are joined into sequences of a fixed number of ids. A keyed Feistel
permutation with cycle-walking gives every sequence a place in a shuffled
order; range partitions of that order write one file each, in which every
sequence takes the same number of bytes. Slot s of the training order is
therefore found from the shards' first slots by one seek, and a reader resumes
anywhere.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from panelfeed.llm.graph import written
from panelfeed.llm.textbytes import mix
from panelfeed.llm.tokens import fast_encoder, token_ids

LENGTH = 2048
ROUNDS = 4
#: More sequences than any one task can make.
TASK_SPAN = 1 << 32


def permuted(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size-1: a Feistel network, walked again until the place lies inside."""
    half = np.uint64(max(1, -(-(size - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(key * ROUNDS + 1, (key + 1) * ROUNDS + 1, dtype=np.uint64))
    out = places.astype(np.uint64)
    walking = np.arange(len(out))
    while walking.size:
        left, right = out[walking] >> half, out[walking] & mask
        for own in keys:
            left, right = right, left ^ (mix(right ^ own) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def id_type(tokenizer: str, end: int) -> str:
    """The narrowest stored number that fits every id of a tokenizer file: 16 or 32 bits, unsigned, little-endian."""
    return "<u2" if max(fast_encoder(tokenizer).max_token_value, end) < 1 << 16 else "<u4"


def token_sequences(docs: DataFrame, tokenizer: str, end: int, length: int = LENGTH) -> DataFrame:
    """Join the ids of the documents of each task, each followed by ``end``, and cut them every ``length`` ids.

    Returns task, nth (the sequence's number there), doc_ids (documents with an id in
    it), n_tokens and ids (see :func:`id_type`). The last sequence of a task may be
    shorter; it is filled with ``end``. NULL and empty texts add ``end`` alone.
    """

    stored = id_type(tokenizer, end)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task, nth = fast_encoder(tokenizer), TaskContext.get().partitionId(), 0
        held, owners, size = [], [], 0

        def cut(last: bool) -> Iterator[tuple]:
            nonlocal held, owners, size, nth
            ids, starts = np.concatenate(held), np.cumsum([0, *map(len, held)])
            whole = size if last else size // length * length
            for at in range(0, whole, length):
                a, b = np.searchsorted(starts, [at, min(at + length, size)], side="right")[0] - 1, np.searchsorted(
                    starts, min(at + length, size))
                part = ids[at : at + length]
                full = np.full(length, end, stored)
                full[: len(part)] = part
                yield task, nth, owners[a:b], len(part), full.tobytes()
                nth += 1
            first = np.searchsorted(starts, whole, side="right") - 1
            owners = owners[first:] if whole < size else []
            held = [ids[max(whole, starts[first]) :]] + held[first + 1 :] if whole < size else []
            size -= whole

        names = ["task", "nth", "doc_ids", "n_tokens", "ids"]
        for frame in frames:
            for doc_id, text in frame.itertuples(index=False):
                held.append(token_ids(encoder, text, end))
                owners.append(doc_id)
                size += len(held[-1])
                if size >= 256 * length:
                    yield pd.DataFrame(list(cut(False)), columns=names)
        if size:
            yield pd.DataFrame(list(cut(True)), columns=names)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(
        run, f"task int, nth bigint, doc_ids array<{kind}>, n_tokens bigint, ids binary")


def write_shards(docs: DataFrame, tokenizer: str, out_dir: str, end: int, shards: int | None = None, key: int = 0,
                 length: int = LENGTH) -> DataFrame:
    """Write the token sequences of ``docs`` (doc_id, text) as shard files in training order below ``out_dir``.

    ``out_dir`` is a URI of a store that all executors reach. Returns one row per sequence: slot (its
    place in the training order, from 0 without a gap), shard (file name), position (byte
    offset in the file), n_tokens, ids_crc32 and doc_ids. Each file is written
    under a name of its own and then renamed, so a repeated task replaces its file by an equal one.
    A table without rows writes no file.
    """
    spark = docs.sparkSession
    size = max(1, docs.rdd.getNumPartitions()) * TASK_SPAN
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    @F.pandas_udf("bigint")
    def place(task: pd.Series, nth: pd.Series) -> pd.Series:
        return pd.Series(permuted(task.to_numpy(np.int64) * TASK_SPAN + nth.to_numpy(np.int64), size, key))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(out_dir)
        store.create_dir(root, recursive=True)
        now, file, at = None, None, 0

        def close() -> None:
            if file is not None:
                file.close()
                store.move(f"{root}/{name}.{mark}", f"{root}/{name}")

        for frame in frames:
            rows = []
            for shard, ids, tokens, doc_ids in frame[["shard", "ids", "n_tokens", "doc_ids"]].itertuples(index=False):
                if shard != now:
                    close()
                    now, at, name, mark = shard, 0, f"shard-{shard:06d}.bin", uuid.uuid4().hex
                    file = store.open_output_stream(f"{root}/{name}.{mark}")
                file.write(ids)
                rows.append((shard, name, at, tokens, zlib.crc32(ids), doc_ids))
                at += len(ids)
            yield pd.DataFrame(rows, columns=["number", "shard", "position", "n_tokens", "ids_crc32", "doc_ids"])
        close()

    kind = dict(docs.dtypes)["doc_id"]
    placed = token_sequences(docs, tokenizer, end, length).withColumn("place", place("task", "nth")).drop("task", "nth")
    ranged = placed.withColumn("shard", F.floor(F.col("place") / F.lit(size / shards)).cast("int"))
    files = written(ranged.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "place").mapInPandas(
        write, "number int, shard string, position bigint, n_tokens bigint, ids_crc32 bigint, "
               f"doc_ids array<{kind}>"), "manifest")
    counts = {r["number"]: r["count"] for r in files.groupBy("number").count().collect()}
    first, total = [], 0
    for number in range(max(counts, default=-1) + 1):
        first.append(total)
        total += counts.get(number, 0)
    starts = F.array(*map(F.lit, first or [0])).cast("array<bigint>")
    slot = F.element_at(starts, F.col("number") + 1) + F.floor(F.col("position") / (np.dtype(id_type(tokenizer, end)).itemsize * length))
    return files.select(slot.alias("slot"), "shard", "position", "n_tokens", "ids_crc32", "doc_ids")
