"""Near-duplicate documents by a chosen-path set similarity join on word shingles.

Each distinct set of shingles is one member. Independent trees branch the
members by selected minwise tokens: members that share a token of a tree's
first level share a node; nodes with few members are compared exhaustively,
larger ones branch again by two further tokens. A node whose members are too alike
to split is a family: its members are linked within blocks first, and then only those
outside its largest class are compared with all others. A pair at 0.75 shares no
node that is compared or a family in fewer than 1 of 1000 cases over all eight trees,
however many levels branch; a closer pair is missed less often. Every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from panelfeed.llm.graph import components, written
from panelfeed.llm.textbytes import mix, text_words

WIDTH = 5
TREES = 8
#: Further tokens by which a large node branches. With two, 8 of 9 pairs at 0.75 still meet after any number of levels.
BRANCHES = 2
#: Members by which the likeness within a large node is estimated.
SAMPLE = 64
TOKENS = 64
SMALL_NODE = 2048
DEEPEST = 8
#: Members of a family that every one of its blocks holds, so that the classes of the blocks join.
HUBS = 16
#: Shingles compared at a time within a part.
SLICE = 1 << 20
#: Shingles of a part whose texts are compared in one task; a part with more is compared in pairs of blocks.
PART_SHINGLES = 1 << 22
PLACES = np.random.default_rng(11).integers(1, 2**63, max(TOKENS, WIDTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Share of equal minwise tokens from which a pair is compared in full; a pair at 0.75 falls below in 1 of 100,000 cases.
LIKELY = 0.5


def shingle_set(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return words
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        total += words[i : len(words) - span + 1 + i] * PLACES[i]
    return np.unique(mix(total))


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a set of shingles; empty for the empty set."""
    if not len(shingles):
        return b""
    return np.array([np.add.reduce(shingles), np.add.reduce(mix(shingles ^ PLACES[0]))], np.uint64).tobytes()


def minwise_tokens(shingles: np.ndarray) -> bytes:
    """The upper 32 bits of the smallest shingle under each of TOKENS orders."""
    low = np.full(TOKENS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        low = np.minimum(low, ((shingles[at : at + 4096, None] ^ PLACES[:TOKENS]) * PLACES[:TOKENS][::-1]).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32).tobytes()


def shingled(docs: DataFrame, keep: str = "doc_id") -> DataFrame:
    """Per document: the column ``keep``, n_shingles, member (the key of its set) and its minwise tokens."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for words in text_words(frame["text"].tolist()):
                found = shingle_set(words)
                rows.append((len(found), set_key(found), minwise_tokens(found) if len(found) else b""))
            made = pd.DataFrame(rows, columns=["n_shingles", "member", "tokens"], index=frame.index)
            yield pd.concat([frame[[keep]], made], axis=1)

    kind = dict(docs.dtypes)[keep]
    return docs.select(*{keep, "text"}).mapInPandas(
        run, f"{keep} {kind}, n_shingles bigint, member binary, tokens binary")


def by_runs(df: DataFrame, key: str, work: Callable[[pd.DataFrame], list[tuple]], schema: str) -> DataFrame:
    """Call ``work`` on the rows of each key; groups stream through sorted partitions, one in memory at a time."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in schema.split(",")]
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            keys = frame[key].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
            held = frame.iloc[cuts[-1] :]
            rows = [row for a, b in zip(cuts, cuts[1:]) if b - a > 1 for row in work(frame.iloc[a:b])]
            if rows:
                yield pd.DataFrame(rows, columns=names)
        if held is not None and len(held) > 1 and (rows := work(held)):
            yield pd.DataFrame(rows, columns=names)

    return df.repartition(key).sortWithinPartitions(key).mapInPandas(run, schema)


def linked_parts(close: np.ndarray) -> np.ndarray:
    """Label the rows of a symmetric matrix of links by the first row they are connected to."""
    label = np.full(len(close), -1)
    for first in range(len(close)):
        if label[first] < 0:
            front = np.array([first])
            label[first] = first
            while front.size:
                front = np.flatnonzero(close[front].any(axis=0) & (label < 0))
                label[front] = first
    return label


def likely_parts(node: pd.DataFrame) -> list[tuple]:
    """Split a node's members into parts connected by likely links; equal parts of several nodes get one name.

    Pairs of two ``joined`` members are left out: they are in one class already. Gives
    the part, the sum of its members' shingles, and a member.
    """
    tokens = np.frombuffer(b"".join(node["tokens"]), np.uint32).reshape(len(node), TOKENS)
    close = np.empty((len(node), len(node)), bool)
    for i, own in enumerate(tokens):
        close[i] = (tokens == own).mean(axis=1) >= LIKELY
    joined = node["joined"].to_numpy(bool)
    close &= ~(joined[:, None] & joined)
    label, members, sizes = linked_parts(close), node["member"].to_numpy(), node["n_shingles"].to_numpy()
    names = np.frombuffer(b"".join(members), np.int64).reshape(-1, 2)[:, 0].astype(np.uint64)
    names = mix(names)
    found = []
    for part in np.unique(label):
        own = np.flatnonzero(label == part)
        if len(own) > 1:
            name = int(np.add.reduce(names[own]).astype(np.int64))
            found += [(name, int(sizes[own].sum()), members[i]) for i in own]
    return found


def _add_shared(shared: np.ndarray, sets: list[np.ndarray]) -> None:
    """Add the sizes of all pairwise intersections to ``shared``; shingles of one set alone are left out of the product."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = np.bincount(column, minlength=1) > 1
    place = np.cumsum(often) - 1
    keep = often[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    wide = 2048
    for low in range(0, int(often.sum()), wide):
        a, b = np.searchsorted(column, [low, low + wide])
        block = np.zeros((len(sets), wide), np.float32)
        block[row[a:b], column[a:b] - low] = 1
        shared += (block @ block.T).astype(np.int64)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of sorted sets.

    They are added up over slices of the hash range, about SLICE shingles at a
    time, so long texts need no more memory than their own sets.
    """
    shared = np.zeros((len(sets), len(sets)), np.int64)
    slices = 1 + sum(map(len, sets)) // SLICE
    edges = np.array([i * 2**64 // slices for i in range(1, slices)], np.uint64)
    cuts = [[0, *np.searchsorted(own, edges), len(own)] for own in sets]
    for i in range(slices):
        _add_shared(shared, [own[cut[i] : cut[i + 1]] for own, cut in zip(sets, cuts)])
    return shared


def confirmed_links(percent: int) -> Callable[[pd.DataFrame], list[tuple]]:
    """Compare the members of a part on their full sets; gives one link per member to the first of its component."""

    def work(part: pd.DataFrame) -> list[tuple]:
        sets = {}
        for member, words in zip(part["member"], text_words(part["text"].tolist())):
            found = shingle_set(words)
            if set_key(found) == member:
                sets[member] = found
        if len(sets) < 2:
            return []
        members, found = list(sets), list(sets.values())
        sizes = np.array([len(s) for s in found])
        shared = shared_counts(found)
        close = np.array([100 * own >= percent * (size + sizes - own) for size, own in zip(sizes, shared)])
        label = linked_parts(close)
        return [(members[i], members[first]) for i, first in enumerate(label) if i != first]

    return work


def token(place: Column) -> Column:
    """One of a member's minwise tokens, by its place from 0."""
    return F.substring(F.col("tokens"), 1, 4 * TOKENS).substr(place * 4 + 1, F.lit(4))


def alike_nodes(large: DataFrame, members: DataFrame) -> DataFrame:
    """The nodes whose members share so many tokens that branching would leave more pairs to compare, not fewer."""
    some = large.where(F.pmod(F.xxhash64("node", "member"), F.col("size")) < SAMPLE).join(members, "member")
    places = F.explode(F.sequence(F.lit(0), F.lit(TOKENS - 1)))
    equal = (some.select("node", "tokens", places.alias("place")).groupBy("node", "place", token(F.col("place")).alias("token"))
             .agg(F.count("*").alias("times")))
    sums = equal.groupBy("node").agg(
        F.sum(F.col("times") * (F.col("times") - 1)).alias("same"), (F.sum("times") / TOKENS).alias("taken"))
    return sums.where(BRANCHES * F.col("same") >= TOKENS * F.col("taken") * (F.col("taken") - 1)).select("node")


def paired_blocks(nodes: DataFrame, most: int) -> DataFrame:
    """Cut nodes of a size above ``most`` into blocks; each pair of blocks is a node, so every pair of members still meets."""
    blocks = F.when(F.col("size") <= most, 1).otherwise(F.ceil(F.col("size") * 2 / most)).cast("int")
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (nodes.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", other)
            .select("member", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node")))


def small_nodes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Branch the members until every node is small or a family, for nodes of two members or more.

    Gives node and member of the small nodes, and node, member and size of the
    families: large nodes of members that are too alike to split, and those
    still large at the last level.
    """
    first = F.explode(F.array(*[F.xxhash64(F.lit(i), token(F.lit(i))) for i in range(TREES)]))
    live = members.select("member", first.alias("node"))
    small, families = [], []
    for level in range(DEEPEST + 1):
        sizes = live.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        live = written(live.join(sizes, "node"), "nodes")
        small.append(live.where(F.col("size") <= SMALL_NODE).select("node", "member"))
        large = live.where(F.col("size") > SMALL_NODE).select("node", "member", "size")
        if level == DEEPEST or large.isEmpty():
            families.append(large)
            break
        alike = written(alike_nodes(large, members), "alike")
        families.append(large.join(alike, "node", "left_semi"))
        branch = F.explode(F.sequence(F.lit(1), F.lit(BRANCHES)))
        place = F.pmod(F.xxhash64("node", "branch"), F.lit(TOKENS)).cast("int")
        live = (large.join(alike, "node", "left_anti").select("member", "node", branch.alias("branch"))
                .join(members, "member").select("member", F.xxhash64("node", "branch", token(place)).alias("node")))
    return reduce(DataFrame.unionByName, small), reduce(DataFrame.unionByName, families)


def family_blocks(families: DataFrame) -> DataFrame:
    """Cut families into blocks for a first search; all blocks of a family share a few members."""
    blocks = F.ceil(F.col("size") * 2 / SMALL_NODE).cast("int")
    block = F.pmod(F.xxhash64("member"), blocks).cast("int")
    own = families.select("member", "node", block.alias("block"))
    hubs = families.groupBy("node", "size", F.pmod(F.xxhash64("member", "node"), F.lit(HUBS))).agg(F.min("member").alias("member"))
    every = hubs.select("member", "node", block.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    both = own.unionByName(every.where("block != own").drop("own"))
    return both.select("member", F.xxhash64("node", "block").alias("node"))


def open_pairs(families: DataFrame, classes: DataFrame) -> DataFrame:
    """Nodes for the pairs of a family that ``classes``, the components found so far, leave open.

    The members outside the largest class of their family meet each other and
    all members of that class; ``joined`` marks the latter. The work grows with
    the family times the members outside, and is none if one class holds all.
    """
    classes = classes.withColumnRenamed("node", "member")
    named = written(families.join(classes, "member", "left")
                    .select("node", "member", "size", F.coalesce("component", "member").alias("component")), "families")
    sizes = named.groupBy("node", "size", "component").agg(F.count("*").alias("inside"))
    largest = (sizes.groupBy("node", "size").agg(F.max(F.struct("inside", "component")).alias("top"))
               .select("node", "top.inside", F.col("top.component").alias("top")).where("inside < size"))
    named = named.join(largest, "node").withColumn("joined", F.col("component") == F.col("top"))
    outside = named.where("NOT joined").select("member", "node", (F.col("size") - F.col("inside")).alias("size"))
    among = paired_blocks(outside, SMALL_NODE).withColumn("joined", F.lit(False))
    inner = F.ceil(F.col("inside") * 2 / SMALL_NODE).cast("int")
    outer = F.ceil((F.col("size") - F.col("inside")) * 2 / SMALL_NODE).cast("int")
    own = F.pmod(F.xxhash64("member"), F.when(F.col("joined"), inner).otherwise(outer)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("joined"), outer).otherwise(inner) - 1))
    across = named.select("member", "node", "joined", own.alias("own"), other.alias("other"))
    pair = [F.when(F.col("joined"), F.col(a)).otherwise(F.col(b)) for a, b in (("own", "other"), ("other", "own"))]
    return among.unionByName(across.select("member", F.xxhash64("node", F.lit("across"), *pair).alias("node"), "joined"))


def member_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """A text of each wanted member, found by its first_id, or by its shingles if no row of the member has a doc_id."""
    named = docs.select(F.col("doc_id").alias("first_id"), "text").join(wanted, "first_id").select("member", "text")
    nameless = shingled(docs.where("doc_id IS NULL"), "text").join(wanted.where("first_id IS NULL"), "member", "left_semi")
    return named.unionByName(nameless.select("member", "text").dropDuplicates(["member"]))


def node_links(docs: DataFrame, members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links between members that share a node, enough of them to connect what is connected; columns a and b."""
    nodes = nodes.join(members.select("member", "n_shingles", "tokens"), "member")
    likely = by_runs(nodes, "node", likely_parts, "node bigint, size bigint, member binary").distinct()
    parts = written(paired_blocks(likely, PART_SHINGLES), "parts")
    wanted = parts.select("member").distinct().join(members.select("member", "first_id"), "member")
    texts = member_texts(docs, wanted)
    return by_runs(parts.join(texts, "member"), "node", confirmed_links(percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns, for every row of ``docs`` (doc_id and text are read, other columns
    ignored): doc_id, n_shingles, component_id (the smallest doc_id that chains
    of links lead to) and kept (whether the row has that doc_id). Rows without
    words, NULL texts among them, are linked with nothing. Rows with equal sets
    are one member of the search, however many they are. A NULL doc_id is never
    a component_id unless all rows of the component lack one.
    """
    rows = written(shingled(docs), "shingles")
    members = rows.where("n_shingles > 0").groupBy("member").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
    members = written(members, "members")
    nodes, families = small_nodes(members.select("member", "tokens"))
    nodes = nodes.unionByName(family_blocks(families)).withColumn("joined", F.lit(False))
    links = written(node_links(docs, members, nodes, percent), "confirmed")
    groups = components(links)
    if not families.isEmpty():
        links = links.unionByName(node_links(docs, members, open_pairs(families, groups), percent))
        groups = components(links)
    groups = groups.withColumnRenamed("node", "member")
    ids = groups.join(members.select("member", "first_id"), "member")
    lowest = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = (members.select("member", "first_id")
               .join(groups.join(lowest, "component").select("member", "component_id"), "member", "left")
               .select("member", F.coalesce("component_id", "first_id").alias("component_id")))
    out = rows.select("doc_id", "n_shingles", "member").join(classes, "member", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
