"""Clean a table of documents and pack it for training.

Each stage takes (spark, docs, base_dir) and keeps the columns of ``docs``, apart from the
last, which returns the packed pieces. Every stage reads what the one before
it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelfeed.llm.graph import written
from panelfeed.llm.jobs import packed_pieces
from panelfeed.llm.language import UNKNOWN, learn_profiles, predict_languages
from panelfeed.llm.neardup import near_duplicates
from panelfeed.llm.quality import learn_quality, score_quality
from panelfeed.llm.secrets import blob_id, mask_spans, scan_versions
from panelfeed.session import work_dir
from panelfeed.sources.tables import read_table


#: Least language score of a kept document. Held-out documents of learned languages score above 0.4, texts in other
#: scripts 0, or less than this with a few words of a learned language among them.
LEAST_LANGUAGE_SCORE = 0.25


#: Whole texts go to Python 1,000 or 16 MB at a time, so long ones do not fill an executor's memory.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def bound_batches(spark: SparkSession) -> None:
    """Apply BATCHES to the session; they must still hold when the stage's result is written."""
    for name, value in BATCHES.items():
        spark.conf.set(name, value)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Reject documents without a letter or like no learned language; ``lang`` becomes the predicted one."""
    bound_batches(spark)
    found = predict_languages(docs, learn_profiles(docs))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("language_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Reject documents that are more likely of low quality, as the stored labels mark it."""
    bound_batches(spark)
    classifier = learn_quality(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, classifier).where("quality_score >= 0.5").select(*docs.columns)


def own_or_text_id(doc_id: Column, text: Column) -> Column:
    """The doc_id; for a row without one an id above 2^62 that its text gives."""
    return F.coalesce(doc_id, F.xxhash64(text).bitwiseAND(2**62 - 1) + F.lit(2**62))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-equal texts.

    Repeated rows of one document are one row afterwards; only those rows are shuffled with their texts.
    Different texts under one doc_id stay or go together. Of a group without any doc_id one text stays.
    """
    bound_batches(spark)
    named = docs.select(own_or_text_id(F.col("doc_id"), F.col("text")).alias("doc_id"), "text")
    found = near_duplicates(named).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
    marked = written(found.where("NOT kept OR times > 1"), "marked").alias("marked")
    same = own_or_text_id(F.col("docs.doc_id"), F.col("docs.text")) == F.col("marked.doc_id")
    once = docs.alias("docs").join(marked, same, "left_anti")
    repeated = docs.alias("docs").join(marked.where("kept"), same, "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace the secrets in each text by a mark; ``n_chars`` follows the new text."""
    found = scan_versions(docs, work_dir(spark, "ledger")).where(F.size("spans") > 0).distinct()
    own, spans = F.col("docs.text"), F.col("found.spans")
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (blob_id(own) == F.col("found.blob_id"))
    text = F.when(spans.isNull(), own).otherwise(mask_spans(own, spans))
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return docs.alias("docs").join(found.alias("found"), same, "left").select(
        *[changed.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns])


def pack_for_training(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the remaining documents into windows of 2048 tokens."""
    bound_batches(spark)
    return packed_pieces(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces and leaves the session's settings as they were."""
    before = {name: spark.conf.get(name, None) for name in BATCHES}
    docs = read_table(spark, base_dir, "documents")
    try:
        for name, stage in STAGES:
            docs = written(stage(spark, docs, base_dir), name)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return docs
