"""Feed messages: redelivery collapse, decoding, record explosion and validation.

A message is a UTF-8 JSON array of records ``{Energy, Value, Renovable,
Time}`` (a lone object counts as one record). Bad bytes or bad JSON reject the
whole message; a record without Energy or a readable Time is rejected alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfeed.functions.messages import RECORD_FIELDS, RECORD_SCHEMA, decode_utf8, json_kind, record_fields, record_texts
from panelfeed.functions.text import decimal_to, fold_ascii_col
from panelfeed.functions.timecols import parse_feed_time

MESSAGE_COLUMNS = ["message_id", "publish_time", "zone", "payload"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id (redeliveries are identical copies), with its delivery count.

    Aggregates are all map-side combinable, so a message delivered very many
    times is reduced before the shuffle.
    """
    return messages.groupBy("message_id").agg(
        F.min("publish_time").alias("publish_time"), F.any_value("zone").alias("zone"),
        F.any_value("payload").alias("payload"), F.count(F.lit(1)).alias("deliveries"))


def decode_payload(messages: DataFrame) -> DataFrame:
    """Adds ``valid`` (payload is valid UTF-8) and ``text`` (the decoded payload or NULL)."""
    text = decode_utf8("payload")
    return messages.withColumns({"valid": text.isNotNull(), "text": text})


def explode_records(messages: DataFrame) -> DataFrame:
    """One row per record of each parsable message: ``pos`` and the four fields as raw text.

    Messages must carry ``text`` (see :func:`decode_payload`).
    """
    return _exploded(messages, F.transform(record_texts("text"), record_fields)).select(
        *[c for c in messages.columns if c != "payload"], "pos", *[F.col("record")[f].alias(f) for f in RECORD_FIELDS])


def _exploded(messages: DataFrame, records: Column) -> DataFrame:
    """One row per entry of ``records``, parsed before they are spread, so that no later filter parses them again."""
    return messages.select(*[c for c in messages.columns if c != "payload"], F.posexplode(records).alias("pos", "record"))


def message_reason():
    """Whole-message rejection reason, or NULL for a parsable message."""
    return (F.when(F.col("text").isNull(), F.lit("bad_utf8"))
            .when(json_kind("text").isNull(), F.lit("bad_json")))


def checked_records(messages: DataFrame) -> DataFrame:
    """One row per record, typed, or per rejected message (``pos`` -1), with the ``reason`` of its rejection or NULL.

    Value becomes a double (number or numeric string), Time a UTC timestamp. Each message is parsed once.
    """
    kept = [c for c in messages.columns if c != "payload"]
    unreadable = F.array(F.lit(None).cast(RECORD_SCHEMA))
    rows = _exploded(messages.withColumn("_is_text", F.col("text").isNotNull()), F.coalesce(
        F.transform(record_texts("text"), record_fields), unreadable))
    record = F.col("record")
    typed = rows.select(
        *kept, "_is_text", F.when(record.isNull(), F.lit(-1)).otherwise(F.col("pos")).alias("pos"), record["Energy"].alias("Energy"),
        decimal_to(record["Value"], "double").alias("Value"), record["Renovable"].alias("Renovable"),
        parse_feed_time(record["Time"]).alias("Time"), record["Time"].isNull().alias("_no_time"))
    reason = (F.when(F.col("pos") >= 0, F.when(F.col("Energy").isNull(), F.lit("no_energy")).when(F.col("_no_time"), F.lit("no_time"))
                     .when(F.col("Time").isNull(), F.lit("bad_time")))
              .when(F.col("_is_text"), F.lit("bad_json")).otherwise(F.lit("bad_utf8")))
    return typed.withColumn("reason", reason).drop("_is_text", "_no_time")


def accepted_and_rejected(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`checked_records` split into accepted records and rejections."""
    return (checked.where(F.col("reason").isNull()).drop("reason"),
            checked.where(F.col("reason").isNotNull()).select("message_id", "pos", "reason"))


def conform_records(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into (accepted typed records, rejections with a reason).

    Rejections hold whole messages (``pos`` -1, 'bad_utf8' or 'bad_json') and
    single records ('no_energy', 'no_time', 'bad_time').
    """
    return accepted_and_rejected(checked_records(messages))


def fold_record_text(records: DataFrame) -> DataFrame:
    """Energy and Renovable transliterated to ASCII (NFC first); other characters kept.

    NULL stays NULL, and ASCII text passes through the NFC helper untouched.
    """
    return records.withColumns({col: fold_ascii_col(col) for col in ("Energy", "Renovable")})


FEED_TABLE_COLUMNS = ["message_id", "pos", "Energy", "Value", "Renovable", "Time"]
