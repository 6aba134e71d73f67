"""The stages of the corpus pipeline on odd rows, and the whole of it on stored documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, keep_known_languages, keep_one_of_near_duplicates, mask_secrets
from panelfeed.llm.secrets import MASK
from tests.conftest import data_dir

COLUMNS = ("doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, blob_id string, "
           "kept string, sequence_id string, lang_pred string")
PROSE = " ".join(f"word{i} and the" for i in range(40))


def odd_documents(spark, rows):
    """Documents with nulls and with further columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, text, None, None, None, *"abcde") for i, text in rows], COLUMNS)


def test_language_stage_rejects_scripts_that_were_not_learned(spark):
    """The texts in other scripts are made up for the test."""
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    odd = odd_documents(spark, [(-1, "Это просто текст о погоде и о людях"), (-2, "这是一个 Python 中文文本"), (-3, PROSE)])
    kept = keep_known_languages(spark, stored.unionByName(odd, allowMissingColumns=True), data_dir("sf0.001"))
    assert [r.doc_id for r in kept.where("doc_id < 0").collect()] == [-3]
    assert kept.where("doc_id >= 0").count() == stored.count()


def test_near_duplicate_stage_keeps_one_row_of_each_group(spark):
    rows = [(4, PROSE), (4, PROSE), (2, PROSE + " end"), (9, "something else"), (9, "something else"), (7, None), (8, ""),
            (None, "a text without a name"), (None, "a text without a name"), (None, PROSE + " without a name"),
            (11, PROSE), (11, "another text of the same document")]
    kept = keep_one_of_near_duplicates(spark, odd_documents(spark, rows), data_dir("sf0.001"))
    assert kept.columns == odd_documents(spark, []).columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert got == sorted([(2, PROSE + " end"), (9, "something else"), (7, None), (8, ""), (None, "a text without a name"),
                          (11, PROSE), (11, "another text of the same document")], key=str)


def test_secret_stage_masks_each_text_by_its_own_findings(spark):
    """The credentials are made up for the test."""
    rows = [(1, "password=abcdefgh12345678 end"), (1, "no secret under the same id"), (None, "x token=abcdefghijkl"),
            (3, None), (4, ""), (5, "password=abcdefgh12345678 end"), (5, "password=abcdefgh12345678 end")]
    masked = mask_secrets(spark, odd_documents(spark, rows), data_dir("sf0.001"))
    assert masked.columns == odd_documents(spark, []).columns
    got = sorted(((r.doc_id, r.text, r.n_chars) for r in masked.collect()), key=str)
    want = [(1, f"{MASK} end"), (1, "no secret under the same id"), (None, f"x {MASK}"), (3, None), (4, ""),
            (5, f"{MASK} end"), (5, f"{MASK} end")]
    assert got == sorted([(i, text, None if text is None else len(text)) for i, text in want], key=str)


def test_stages_take_odd_and_empty_tables(spark):
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    odd = odd_documents(spark, [(None, None), (1, ""), (1, ""), (2, "12 34"), (3, "a" * 300_000), (3, None), (5, PROSE)])
    mixed = stored.unionByName(odd, allowMissingColumns=True)
    for _, stage in STAGES:
        assert stage(spark, mixed.where(F.lit(False)), data_dir("sf0.001")).count() == 0
        assert stage(spark, mixed, data_dir("sf0.001")).count() > 0


def test_pipeline_on_stored_documents(spark):
    rows, size = corpus_pipeline.BATCHES
    spark.conf.set(rows, "777")
    spark.conf.unset(size)
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert (spark.conf.get(rows), spark.conf.get(size, None)) == ("777", None)
    spark.conf.unset(rows)
    tokens = pieces.groupBy("doc_id").agg(F.sum("length").alias("length"), F.max("doc_tokens").alias("doc_tokens"))
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    assert tokens.where("length != doc_tokens").count() == 0
    assert 0.3 * stored.count() < tokens.join(stored, "doc_id").count() == tokens.count() < stored.count()
