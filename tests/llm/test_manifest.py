"""Hash trees against a plain version that builds every tree in memory."""

from __future__ import annotations

import hashlib
import zlib

from panelfeed.llm.jobs import document_manifest
from panelfeed.llm.manifest import build_manifest, folded, leaf_digest
from panelfeed.session import work_dir


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The top over a list of digests and, for each of them, its siblings (before, after) per level."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for own, place in enumerate(at):
            first = place // 8 * 8
            paths[own].append(("".join(level[first:place]), "".join(level[place + 1:first + 8])))
            at[own] = place // 8
        level = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
    return level[0], paths


def manifest(rows):
    """(group, order, leaf) rows with their subroot, root and path."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in groups}
    tops = {g: climb([r[2] for r in trees[g]]) for g in groups}
    root, upper = climb([tops[g][0] for g in groups])
    return [(*row, tops[g][0], root, path + above)
            for g, above in zip(groups, upper) for row, path in zip(trees[g], tops[g][1])]


def test_equals_plain_version(spark, monkeypatch):
    sizes = {None: 3, "": 1, "a": 700, "b": 8, "c": 9, "é": 64, "z": 65, **{f"g{i}": 1 + i % 3 for i in range(20)}}
    rows = [(g, i if i % 50 else None, digest(f"{g}{i // 2}")) for g, n in sizes.items() for i in range(n)]
    rows += [("a", 5, digest("again"))] * 30
    df = spark.createDataFrame([(*r, "x") for r in rows], "lang string, doc_id int, leaf string, path_note string")
    got = build_manifest(df, "lang", "doc_id", work_dir(spark, "manifest"))
    want = sorted(map(repr, manifest(rows)))
    assert sorted(repr((r.lang, r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.path])) for r in got.collect()) == want
    assert got.where(folded("leaf", "path") != got["root"]).count() == 0
    assert build_manifest(df.limit(0), "lang", "doc_id", work_dir(spark, "manifest")).count() == 0


def test_leaf(spark):
    df = spark.createDataFrame([(1, None, "é:"), (None, "", "x" * 100_000)], "a bigint, b string, c string")
    got = [r[0] for r in df.select(leaf_digest("a", "b", "c")).collect()]
    assert got == [digest("1:1-3:é:"), digest("-0:100000:" + "x" * 100_000)]


def test_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    leaf = {d.doc_id: digest("".join(map(written, (d.doc_id, d.source, d.lang, d.n_chars, d.text)))) for d in docs}
    low = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    want = set()
    for (_, doc_id, own, subroot, root, path), d in zip(
            sorted(manifest([(d.lang, d.doc_id, leaf[d.doc_id]) for d in docs]), key=lambda r: r[1]), sorted(docs, key=lambda d: d.doc_id)):
        node = own
        if zlib.crc32(str(doc_id).encode()) % 3 == 0:
            text = None if d.text is None else d.text.translate(low)
            node = digest("".join(map(written, (d.doc_id, d.source, d.lang, d.n_chars, text))))
        for before, after in path:
            node = digest(before + node + after)
        want.add((doc_id, own, subroot, root, digest("".join(b + a for b, a in path)), node, node == root))
    assert {tuple(r) for r in document_manifest(spark, sf001).collect()} == want
    assert {r[-1] for r in want} == {True, False}
