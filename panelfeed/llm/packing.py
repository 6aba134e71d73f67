"""Pack documents into training windows of a fixed number of tokens.

Every full window of a document is a sequence of its own. The rest of each
document is packed with others by Karmarkar-Karp multiway differencing: the two
partial partitions with the largest imbalance are merged with opposing order
until one is left, whose windows are near-equal. If a window exceeds the
capacity, the number of windows rises and the pieces are dealt again.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelfeed.llm.tokens import fast_encoder, token_ids

WINDOW = 2048
TOGETHER = 512


def differencing(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Deal lengths to ``windows`` windows with near-equal sums; gives each length's window."""
    count = len(lengths)
    sums, merges, heap = {}, [], []
    for i, length in enumerate(lengths.tolist()):
        sums[i] = np.zeros(windows, np.int64)
        sums[i][0] = length
        heap.append((-length, i))
    heapq.heapify(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-total, kind="stable")
        total = total[order] - total[order[-1]]
        node = count + len(merges)
        merges.append((a, b, order))
        sums[node] = total
        heapq.heappush(heap, (-int(total[0]), node))
    places = {count + len(merges) - 1: np.arange(windows)}
    for node in range(count + len(merges) - 1, count - 1, -1):
        a, b, order = merges[node - count]
        own = places.pop(node)
        places[a], places[b] = np.empty(windows, np.int64), np.empty(windows, np.int64)
        places[a][order] = own
        places[b][windows - 1 - order] = own
    return np.array([places[i][0] for i in range(count)], np.int64)


def fill_windows(lengths: np.ndarray, capacity: int = WINDOW) -> np.ndarray:
    """A window for each length (none above ``capacity``), so that no window holds more than ``capacity``."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while windows < len(lengths):
        window = differencing(lengths, windows)
        over = np.bincount(window, lengths, windows).max() - capacity
        if over <= 0:
            return window
        windows += max(1, int(windows * over / capacity / 2))
    return np.arange(len(lengths))


def cut_documents(docs: DataFrame, tokenizer: str, end: int = 1, window: int = WINDOW) -> DataFrame:
    """Tokenise whole texts, add the ``end`` id, and cut them into pieces of ``window`` ids and a rest.

    Returns doc_id, start, length, doc_tokens and ids (unsigned 32-bit,
    little-endian) for each piece. A NULL or empty text is one piece that holds ``end`` alone.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = fast_encoder(tokenizer)
        for frame in frames:
            for low in range(0, len(frame), 256):
                rows = []
                for doc_id, text in frame.iloc[low : low + 256].itertuples(index=False):
                    ids = token_ids(encoder, text, end)
                    rows += [(doc_id, at, min(window, len(ids) - at), len(ids), ids[at : at + window].tobytes())
                             for at in range(0, len(ids), window)]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary")


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``; other columns pass through.

    Pieces are packed inside the task that made them, TOGETHER at a time, so nothing is
    shuffled and memory stays bounded. A sequence's pieces follow each other
    without a gap from offset 0; sequence ids are unique, not consecutive.
    """
    kept = pieces.drop("sequence_id", "offset")

    def packed(part: pd.DataFrame, first: int) -> pd.DataFrame:
        dealt = fill_windows(part["length"].to_numpy(), window)
        part = part.assign(sequence_id=first + dealt).sort_values("sequence_id", kind="stable")
        return part.assign(offset=part.groupby("sequence_id")["length"].cumsum() - part["length"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        following = TaskContext.get().partitionId() << 33
        held = []
        for frame in frames:
            full = frame["length"] == window
            whole = frame[full]
            yield whole.assign(sequence_id=following + np.arange(len(whole)), offset=0)
            following += len(whole)
            held.append(frame[~full])
            while sum(map(len, held)) >= TOGETHER:
                rest = pd.concat(held)
                yield packed(rest.iloc[:TOGETHER], following)
                following += TOGETHER
                held = [rest.iloc[TOGETHER:]]
        if sum(map(len, held)):
            yield packed(pd.concat(held), following)

    columns = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)
    return kept.mapInPandas(run, f"{columns}, sequence_id bigint, offset bigint")
