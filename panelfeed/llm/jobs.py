"""Ready jobs over a folder of stored tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelfeed.llm.bpe import encode_texts, tokenizer_file
from panelfeed.llm.language import held_out, learn_profiles, predict_languages
from panelfeed.llm.licenses import scan_licenses
from panelfeed.llm.manifest import build_manifest, folded, leaf_digest
from panelfeed.llm.neardup import near_duplicates
from panelfeed.llm.packing import cut_documents, pack_pieces
from panelfeed.llm.pieces import encode_pieces
from panelfeed.llm.quality import learn_quality, score_quality
from panelfeed.llm.secrets import RULES, scan_versions
from panelfeed.llm.shards import write_shards
from panelfeed.llm.spots import fingerprint_edits
from panelfeed.llm.topk import scaled, top_k
from panelfeed.llm.whitening import fit_whitening, usual_length, whiten
from panelfeed.session import work_dir
from panelfeed.sources.tables import read_table

END_OF_DOCUMENT = 1


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of near-equal texts it belongs to."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the table; the fourth is marked held_out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    fold = held_out(4, 2)
    profiles = learn_profiles(docs.where(~fold))
    found = predict_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", fold.alias("held_out"), "lang_pred", F.col("language_score").alias("score"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from two of three folds of the labels; the third is marked held_out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    fold = held_out(3, 1)
    classifier = learn_quality(docs, read_table(spark, base_dir, "labels").where(~fold))
    score = F.col("quality_score")
    return score_quality(docs, classifier).select(
        "doc_id", fold.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth embedding."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, from a ledger that starts empty."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = scan_versions(docs, work_dir(spark, "ledger"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("bigint").alias(f"n_{rule.kind}")
              for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    found = encode_texts(read_table(spark, base_dir, "documents"), tokenizer_file())

    @F.pandas_udf("string")
    def listed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda raw: hashlib.sha256(",".join(map(str, np.frombuffer(raw, "<u4").tolist())).encode()).hexdigest())

    return found.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        listed("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token shards in training order; one row for every sequence with its place."""
    return write_shards(read_table(spark, base_dir, "documents"), tokenizer_file(), work_dir(spark, "shards"),
                        end=END_OF_DOCUMENT)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of all documents packed into windows, each with a checksum of its ids."""
    pieces = cut_documents(docs, tokenizer_file(), end=END_OF_DOCUMENT)
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    return packed_pieces(read_table(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    found = fingerprint_edits(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the eight leading components of all embeddings, each with variance one."""
    grid = F.transform(scaled(F.col("embedding"), 1024), lambda x: F.try_add(x, F.lit(100_000)))
    vectors, n = usual_length(read_table(spark, base_dir, "embeddings").select("vec_id", grid.alias("vector")))
    fitted = fit_whitening(vectors, n)
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.values]).cast("array<double>")
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))


def piece_encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of pieces of every document, with digests of its ids and of the text they decode to."""
    found = encode_pieces(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))

    @F.pandas_udf("string")
    def listed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda raw: hashlib.sha256(" ".join(map(str, np.frombuffer(raw, "<u4").tolist())).encode()).hexdigest())

    return found.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        listed("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash tree of all documents, one branch per language, with a drill: proofs must fail for changed texts only.

    In a third of the documents the text is checked in lower case, as if it had been altered after the manifest was made.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")

    def leaf(text: Column) -> Column:
        return leaf_digest("doc_id", "source", "lang", "n_chars", text)

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(
        altered, leaf(F.translate("text", capitals, capitals.lower()))).alias("altered_leaf"))
    tree = build_manifest(leaves, "lang", "doc_id", work_dir(spark, "manifest"))
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    return tree.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                       folded(F.coalesce("altered_leaf", "leaf"), F.col("path")).alias("folded_root")).withColumn(
                           "verified", F.col("folded_root") == F.col("root"))
