"""Secrets in versioned texts, with a ledger that scans each distinct text once per version of the rules.

A text's SHA-256 names its blob. The ledger keeps one row for each blob and
rule version that was scanned, with the spans found; only blobs without such a
row are scanned, and the findings are joined back to every document that holds
the blob. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from panelfeed.llm.graph import written
from panelfeed.session import path_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a regular expression, and the length its ``group`` must have for a match to count."""

    kind: str
    pattern: str
    group: int
    least: int


RULES_VERSION = "1"
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
CUTS = "array<struct<place: int, kind: string, nth: int, gap: bigint, size: bigint, counts: boolean>>"
SPANS = "array<struct<start: bigint, place: int, kind: string, end: bigint>>"
MASK = "[secret]"
#: Code points of a text that are masked at a time.
STRETCH = 4096


def blob_id(text: Column) -> Column:
    """The content address of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _lengths(values: Column) -> Column:
    return F.transform(values, lambda x: F.length(x).cast("bigint"))


def _match(place: int, rule: Rule) -> Callable[[Column, Column], Column]:
    """One match of a rule, from the lengths around it and its number in the text."""
    return lambda x, nth: F.struct(
        F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), nth.alias("nth"), x["gap"].alias("gap"),
        x["size"].alias("size"), (x["value"] >= rule.least).alias("counts"))


def _cuts(rules: tuple[Rule, ...]) -> Column:
    """Lengths of all matches of each rule, of the part that counts, and of the text in front of each."""
    found = [F.array().cast(CUTS)]
    for place, rule in enumerate(rules):
        pattern = F.lit(rule.pattern)
        lengths = F.arrays_zip(
            _lengths(F.split("text", rule.pattern, -1)).alias("gap"),
            _lengths(F.regexp_extract_all("text", pattern, F.lit(0))).alias("size"),
            _lengths(F.regexp_extract_all("text", pattern, F.lit(rule.group))).alias("value"))
        own = F.transform(lengths, _match(place, rule))
        found.append(F.when(F.col("text").rlike(rule.pattern), own.cast(CUTS)).otherwise(found[0]))
    return F.concat(*found)


def _spans(blobs: DataFrame) -> DataFrame:
    """Places of the matches that count, from running totals of the lengths; blobs without one are left out."""
    before = Window.partitionBy("blob_id", "place").orderBy("nth")
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(before)
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "place", "kind", "end")
    return (blobs.select("blob_id", F.inline("cuts")).withColumn("end", end).where("counts")
            .groupBy("blob_id").agg(F.sort_array(F.collect_list(span)).cast(SPANS).alias("spans")))


def read_ledger(spark: SparkSession, ledger_dir: str, version: str = RULES_VERSION) -> DataFrame:
    """Scanned blobs of one rule version: blob_id and spans."""
    table = spark.read.schema(f"blob_id string, spans {SPANS}, rules string").parquet(ledger_dir)
    return table.where(F.col("rules") == version).select("blob_id", "spans")


def scan_versions(docs: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES,
                  version: str = RULES_VERSION) -> DataFrame:
    """Scan the texts that the ledger lacks and return doc_id, blob_id and spans for every row of ``docs``.

    Spans are in code points, end exclusive, by start, then by the order of the
    rules; the matches of a rule are its leftmost ones that do not overlap.
    ``docs`` needs doc_id and text. A changed text is a new blob, a repeated one is
    known; a new ``version`` scans all again. The ledger gets its new rows in
    one append, so a run that fails adds nothing and can be repeated. NULL and
    empty texts have no spans.
    """
    spark = docs.sparkSession
    blobs = docs.select(blob_id(F.col("text")).alias("blob_id"), "text").where("text != ''").dropDuplicates(["blob_id"])
    if path_exists(spark, ledger_dir):
        blobs = blobs.join(read_ledger(spark, ledger_dir, version), "blob_id", "left_anti")
    blobs = written(blobs.select("blob_id", _cuts(rules).alias("cuts")), "scans")
    empty = F.array().cast(SPANS)
    scanned = (blobs.select("blob_id").join(_spans(blobs), "blob_id", "left")
               .select("blob_id", F.coalesce("spans", empty).alias("spans")))
    scanned.withColumn("rules", F.lit(version)).write.mode("append").partitionBy("rules").parquet(ledger_dir)
    hits = read_ledger(spark, ledger_dir, version).where(F.size("spans") > 0)
    return (docs.select("doc_id", blob_id(F.col("text")).alias("blob_id")).join(hits, "blob_id", "left")
            .select("doc_id", "blob_id", F.coalesce("spans", empty).alias("spans")))


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by a mark; overlapping spans count as one.

    The text is masked in stretches of STRETCH code points, so that a secret costs
    the length of a stretch and not that of the text.
    """

    def masked(piece: Column, nth: Column) -> Column:
        first = nth.cast("bigint") * STRETCH
        own = F.filter(spans, lambda span: (span["end"] > first) & (span["start"] < first + STRETCH))
        start = F.struct(first.alias("at"), F.lit("").alias("out"))

        def part(at: Column, size: Column) -> Column:
            return F.substring(piece, (at - first + 1).cast("int"), size.cast("int"))

        def step(done: Column, span: Column) -> Column:
            marked = F.concat(done["out"], part(done["at"], span["start"] - done["at"]), F.lit(MASK))
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                            F.when(span["start"] >= done["at"], marked).otherwise(done["out"]).alias("out"))

        return F.aggregate(own, start, step, lambda done: F.concat(done["out"], part(done["at"], F.lit(STRETCH))))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{STRETCH}}}"), F.lit(0))
    return F.array_join(F.transform(pieces, masked), "")
