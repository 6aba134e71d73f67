"""Expressions over feed message payloads: UTF-8 bytes holding a JSON array of records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four fields of a feed record, read as raw text so any JSON value survives.
RECORD_SCHEMA = "struct<Energy: string, Value: string, Renovable: string, Time: string>"
RECORD_FIELDS = ["Energy", "Value", "Renovable", "Time"]
NUMBER_AFTER_OTHERS = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][-+0-9.eE]*+)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def decode_utf8(payload) -> Column:
    """Payload bytes as text, or NULL when they are not valid UTF-8 (never raises)."""
    return F.try_validate_utf8(_col(payload).cast("string"))


def is_one_value(text) -> Column:
    """Whether the whole text is one JSON value.

    Spark's JSON functions ignore what follows the first value, so the text must also
    fit as the only element of an array and as the only field of an object.
    """
    t = _col(text)
    return ((F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1)
            & (F.size(F.json_object_keys(F.concat(F.lit('{"value":'), t, F.lit("}")))) == 1))


def json_kind(text) -> Column:
    """'array', 'object', or NULL when the whole text is not a JSON array or object."""
    t = _col(text)
    return (F.when(F.json_array_length(t).isNotNull() & is_one_value(t), F.lit("array"))
            .when(F.json_object_keys(t).isNotNull() & is_one_value(t), F.lit("object")))


def array_elements(text) -> Column:
    """Elements of a JSON array as text; NULL for a string element that holds JSON, which is no record."""
    t = _col(text)
    elements, typed = F.from_json(t, "array<string>"), F.from_json(t, "array<variant>")
    checked = F.transform(elements, lambda e, i: F.when(
        ~F.coalesce(F.schema_of_variant(F.get(typed, i)) == "STRING", F.lit(False)), e))
    return F.when(t.rlike(r'[\[,]\s*"\s*\{'), checked).otherwise(elements)


def spelled_numbers(text) -> Column:
    """JSON text with every number turned into a marked string, so that parsing keeps its spelling (12.50, 1e-05).

    The pattern passes over whole strings, and repeats possessively: no backtracking, however long the text.
    """
    return F.regexp_replace(_col(text), NUMBER_AFTER_OTHERS, r'$1"\\u0001$2"')


def as_spelled(value) -> Column:
    """The text of a field parsed from :func:`spelled_numbers`, without its marks."""
    v = _col(value)
    return F.when(v.startswith("\x01"), F.substring(v, 2, 2147483647)).otherwise(
        F.regexp_replace(v, r'"\\u0001([-+0-9.eE]++)"', "$1"))


def record_texts(text) -> Column:
    """The message's elements as JSON text with :func:`spelled_numbers`: an array's elements, or the lone object itself."""
    t = _col(text)
    return once(json_kind(t), lambda kind: F.when(kind.isNotNull(), once(
        spelled_numbers(t), lambda spelled: F.when(kind == "array", array_elements(spelled)).otherwise(F.array(spelled)))))


def record_fields(element_text) -> Column:
    """Energy, Value, Renovable and Time of one of the :func:`record_texts` as text; all NULL for a non-object."""
    return once(F.from_json(_col(element_text), RECORD_SCHEMA),
                lambda parsed: F.struct(*[as_spelled(parsed[f]).alias(f) for f in RECORD_FIELDS]))


def parse_json_column(df, col: str, schema: str, alias: str | None = None):
    """Parse a JSON text column with a declared schema (unparsable text gives NULL fields)."""
    return df.withColumn(alias or col, F.from_json(F.col(col), schema))


def encode_json_column(df, col: str, alias: str = "value"):
    """Serialise a column as UTF-8 JSON bytes, NULL fields written out."""
    return df.withColumn(alias, F.encode(F.to_json(F.col(col), {"ignoreNullFields": "false"}), "UTF-8"))
