"""Document fingerprints from spot signatures.

A signature is a chain of content words that follows a common word (an anchor).
The set of a text's signatures is its fingerprint: edits change only the
signatures near them. Two fingerprints are compared by their Jaccard similarity.

The search for similar documents partitions fingerprints by the number of their
signatures, so that similar ones lie in the same partition or in neighbouring ones.
Within those, fingerprints that share one of their first signatures are compared,
unless their sizes rule the pair out or a chain of links joins them already.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from panelfeed.llm.graph import components, written
from panelfeed.llm.neardup import by_runs, paired_blocks
from panelfeed.llm.textbytes import LOWER, PUNCTUATION, byte_words, mix, text_words

CHAIN = 2
#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux avec dans de des du elle en est et il la le les ne par pas pour que qui se sur un une "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "al con del el es lo los las no se su una y"
)
#: One in so many other words is an anchor too, chosen by its hash, so texts without common words have signatures.
RARE_ANCHOR = 16
#: Fingerprints compared in one task, and signatures for which one counts; more are compared in pairs of blocks.
MOST_COMPARED = 512
USUAL_SIZE = 2048
ANCHOR_HASHES = np.unique(byte_words(ANCHORS.encode(), PUNCTUATION, LOWER)[1])
PLACES = np.random.default_rng(3).integers(1, 2**63, CHAIN + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(words: np.ndarray) -> np.ndarray:
    """Sorted distinct 32-bit signatures of a text's word hashes.

    The start of a text is an anchor. At its end a chain may be shorter, so every text with a word has
    a signature unless it consists of common words alone; then all its words form one.
    """
    if not len(words):
        return np.empty(0, np.uint32)
    common = np.isin(words, ANCHOR_HASHES)
    content = np.flatnonzero(~common)
    if not len(content):
        return np.array([np.add.reduce(mix(words + np.arange(len(words), dtype=np.uint64)))]).astype(np.uint32)
    anchor = common | (words % np.uint64(RARE_ANCHOR) == 0)
    after = np.unique(np.searchsorted(content, np.append(0, np.flatnonzero(anchor) + 1)))
    after = after[after < len(content)]
    chained = np.concatenate([words[content], np.zeros(CHAIN, np.uint64)])
    total = np.zeros(len(after), np.uint64)
    for i in range(CHAIN):
        total += chained[after + i] * PLACES[i]
    return np.unique((mix(total) >> np.uint64(32)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 without comparing them if their sizes rule out ``least``."""
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) < max(least * max(len(a), len(b)), 1):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def fingerprints(texts: list[str | None]) -> list[np.ndarray]:
    """Signature sets of whole texts; words are runs of letters and digits, A-Z in lower case."""
    return [signatures(words) for words in text_words(texts, PUNCTUATION, LOWER)]


def as_text(signature_set: np.ndarray) -> str:
    """A fingerprint as eight hexadecimal digits per signature, in order."""
    return signature_set.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Partitions of ascending doc_id, each followed by the first row of the next; the last by the first row of all.

    ``docs`` has a whole-number doc_id and text. Returns part, guest (whether the row only
    follows), doc_id and text, sorted. The ranges are cut at quantiles of doc_id, so they
    stay even; only cut points and the ranges' first ids come to the driver. Rows without a doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)))
    points = F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>")
    placed = docs.withColumn("part", F.size(F.filter(points, lambda c: c <= F.col("doc_id"))))
    firsts = placed.groupBy("part").agg(F.min("doc_id").alias("doc_id")).orderBy("part").collect()
    before = F.create_map(*[F.lit(x) for i, row in enumerate(firsts) for x in (row["doc_id"], firsts[i - 1]["part"])])
    own = F.struct(F.col("part"), F.lit(False).alias("guest"))
    guest = F.struct((before[F.col("doc_id")] if firsts else F.col("part")).alias("part"), F.lit(True).alias("guest"))
    places = F.array_compact(F.array(own, F.when(guest["part"].isNotNull(), guest)))
    return (placed.select(F.inline(places), "doc_id", "text").repartitionById(parts, F.col("part"))
            .sortWithinPartitions("part", "guest", "doc_id", "text"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy that ends in the start of the next document.

    The next document is the one with the next higher doc_id (after the last: the
    first; repeated ids go by text). Its first quarter-length of characters replaces the last quarter
    of the text. A row without a doc_id has no next document: its copy is not edited and near_next is NULL. Returns doc_id, n_chars, edited (the edited text), fingerprint, edited_fingerprint, near_edited and
    near_next (likeness of the text to its edited copy and to the next document). NULL and empty texts
    have the empty fingerprint and are alike to each other only.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            held = frame.iloc[-1:]
            texts = [text or "" for text in frame["text"]]
            marks = fingerprints(texts)
            follows = np.flatnonzero(~frame["guest"].to_numpy()[:-1].astype(bool))
            edited = []
            for i in follows:
                cut = len(texts[i]) // 4
                edited.append(texts[i][: len(texts[i]) - cut] + texts[i + 1][:cut])
            ids = frame["doc_id"].to_numpy()
            yield pd.DataFrame([
                (ids[i], len(texts[i]), text, as_text(marks[i]), as_text(mark), likeness(marks[i], mark), likeness(marks[i], marks[i + 1]))
                for i, text, mark in zip(follows, edited, fingerprints(edited))], columns=names)

    def alone(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [text or "" for text in frame["text"]]
            marks = [as_text(mark) for mark in fingerprints(texts)]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_chars": list(map(len, texts)), "edited": texts, "fingerprint": marks,
                                "edited_fingerprint": marks, "near_edited": 1.0, "near_next": None})

    kind = dict(docs.dtypes)["doc_id"]
    schema = (f"doc_id {kind}, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, near_edited double, "
              "near_next double")
    without_id = docs.select("doc_id", "text").where("doc_id IS NULL")
    return with_next(docs).mapInPandas(run, schema).unionByName(without_id.mapInPandas(alone, schema))


def shared_with(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many signatures each of ``others`` (none empty) shares with ``own``."""
    flat = np.concatenate(others)
    found = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
    return np.add.reduceat(found, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64)


def alike_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label each signature set by the first one that chains of similar sets lead to.

    A set is compared only with those that no chain has reached yet and whose sizes allow the similarity.
    """
    sizes, label = np.array([len(own) for own in sets]), np.full(len(sets), -1)
    for first in range(len(sets)):
        front = [first] if label[first] < 0 else []
        label[front] = first
        while front:
            own = sets[front.pop()]
            fits = 100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own))
            left = np.flatnonzero(fits & (label < 0))
            if len(left):
                shared = shared_with(own, [sets[i] for i in left])
                near = left[100 * shared >= percent * (len(own) + sizes[left] - shared)]
                label[near] = first
                front += near.tolist()
    return label


def similar_links(percent: int) -> Callable[[pd.DataFrame], list[tuple]]:
    """Compare the fingerprints of a node; gives one link per member to the first of its group."""

    def work(node: pd.DataFrame) -> list[tuple]:
        members = node["member"].to_numpy()
        label = alike_groups([np.frombuffer(mark, ">u4").astype(np.uint32) for mark in node["mark"]], percent)
        return [(members[i], members[first]) for i, first in enumerate(label) if i != first]

    return work


def shared_starts(members: DataFrame, percent: int) -> DataFrame:
    """Nodes of members that share one of their first signatures and are of like size; gives node, member and size.

    Of two similar sets each has the smallest common signature among its first (100 - ``percent``) % and one more.
    Their sizes lie in one band or in neighbouring ones, so each member also visits the band above its own.
    Nodes of the same members are one.
    """
    width = math.log(100 / percent) + 1e-9
    band = F.floor(F.log("n_signatures") / width)
    last = F.floor(F.col("n_signatures") * (100 - percent) / 100).cast("int")
    starts = members.select("member", "n_signatures", "mark", band.alias("band"), F.explode(F.sequence(F.lit(0), last)).alias("at"))
    signature = F.col("mark").substr(F.col("at") * 4 + 1, F.lit(4))
    visits = starts.select("member", "n_signatures", "band", signature.alias("signature"),
                           F.explode(F.array(F.lit(0), F.lit(1))).alias("above"))
    visits = written(visits.select("member", "n_signatures", "above", F.xxhash64(
        "signature", F.col("band") + F.col("above")).alias("place")), "visits")
    nodes = visits.groupBy("place").agg(
        F.count("*").alias("count"), F.sum("n_signatures").alias("total"), F.min("above").alias("above"),
        F.expr("bit_xor(xxhash64(member))").alias("content")).where("count > 1 AND above = 0")
    size = F.greatest(F.col("count"), F.ceil(F.col("total") / USUAL_SIZE))
    named = nodes.select("place", F.xxhash64("content", "count").alias("node"), size.alias("size"))
    return visits.select("place", "member").join(named, "place").select("node", "member", "size").distinct()


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose fingerprints have a Jaccard similarity of ``percent`` (1 to 100) or more.

    Returns, for every row of ``docs`` (doc_id and text are read, other columns ignored): doc_id, n_signatures
    and component_id, the smallest doc_id that chains of links lead to; NULL if no row of the group has a
    doc_id. Texts without words, NULL among them, are linked with nothing. Equal fingerprints are one member
    of the search, however many they are.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            marks = fingerprints(frame["text"].tolist())
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_signatures": list(map(len, marks)),
                                "mark": [mark.astype(">u4").tobytes() for mark in marks]})

    kind = dict(docs.dtypes)["doc_id"]
    marked = docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_signatures bigint, mark binary")
    rows = written(marked.withColumn("member", F.unhex(F.md5("mark"))), "fingerprints")
    members = written(rows.where("n_signatures > 0").groupBy("member").agg(
        F.min("doc_id").alias("first_id"), F.first("n_signatures").alias("n_signatures"), F.first("mark").alias("mark")), "members")
    nodes = paired_blocks(shared_starts(members, percent), MOST_COMPARED).join(members.select("member", "mark"), "member")
    groups = components(by_runs(nodes, "node", similar_links(percent), "a binary, b binary")).withColumnRenamed("node", "member")
    ids = groups.join(members.select("member", "first_id"), "member")
    lowest = ids.groupBy("component").agg(F.min("first_id").alias("lowest"))
    found = members.select("member", "first_id").join(
        groups.join(lowest, "component").select("member", "lowest"), "member", "left")
    classes = found.select("member", F.coalesce("lowest", "first_id").alias("component_id"))
    return rows.select("doc_id", "n_signatures", "member").join(classes, "member", "left").select(
        "doc_id", "n_signatures", F.coalesce("component_id", "doc_id").alias("component_id"))
