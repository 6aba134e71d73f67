"""Text expressions: quote stripping, numeric text, Unicode forms and ASCII folding."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Decimal number text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_decimal_text(c) -> Column:
    """True when the text, trimmed, is a decimal number; NULL for NULL."""
    return trim_space(c).rlike(DECIMAL_PATTERN)


def decimal_to(c, type_name: str = "float") -> Column:
    """Numeric text to a number, anything else (junk, thousands commas, NULL) to NULL.

    The regular-expression gate keeps Java's lenient parsing (``1.5f``, ``NaN``)
    out, and the cast runs only on gated text, so ANSI mode never raises.
    """
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(type_name))


def strip_quotes_col(c) -> Column:
    """Remove every double-quote character; NULL stays NULL, nothing is trimmed."""
    return F.regexp_replace(_col(c), '"', "")


def strip_quotes(df: DataFrame, cols=None) -> DataFrame:
    """Remove ``"`` from every listed (default: every string) column."""
    names = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({n: strip_quotes_col(F.col(f"`{n}`")) for n in names})


def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda x: x if x is None or x.isascii() else unicodedata.normalize("NFC", x))


# Unicode canonical composition (NFC). Spark has no built-in for it, so this is
# an Arrow-batched helper; ASCII values pass through without normalisation.
nfc = F.pandas_udf(_nfc_batch, StringType())


def loose_key(c) -> Column:
    """Loose form of a name: NFC, trimmed, inner white-space runs to one space, lower case."""
    return F.lower(F.regexp_replace(trim_space(nfc(_col(c))), r"\s+", " "))


def _latin_base_letters() -> tuple[str, str]:
    """Latin letters with a diacritic and their base letter, derived from Unicode names."""
    src, dst = [], []
    pattern = re.compile(r"^LATIN (SMALL|CAPITAL) LETTER ([A-Z]) WITH ")
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        m = pattern.match(unicodedata.name(ch, ""))
        if m:
            src.append(ch)
            dst.append(m.group(2).lower() if m.group(1) == "SMALL" else m.group(2))
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _latin_base_letters()

# Latin letters that fold to two ASCII letters, keeping case.
LATIN_EXPANSIONS = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
                    "ǽ": "ae", "Ǽ": "AE", "ǣ": "ae", "Ǣ": "AE"}


def fold_ascii_col(c, normalise: bool = True) -> Column:
    """Fold Latin letters to ASCII after NFC: diacritics dropped, ß to ss, æ to ae, œ to oe.

    Combining marks left after a Latin letter (no precomposed form exists) are
    that letter's diacritics and are dropped too, so folding twice equals
    folding once. Characters of other scripts, digits and punctuation are kept.
    """
    out = nfc(_col(c)) if normalise else _col(c)
    out = F.regexp_replace(out, r"(?<=\p{IsLatin})\p{M}+", "")
    out = F.translate(out, _FOLD_FROM, _FOLD_TO)
    for k, v in LATIN_EXPANSIONS.items():
        out = F.replace(out, F.lit(k), F.lit(v))
    return out


def fold_ascii(df: DataFrame, cols=None) -> DataFrame:
    """Fold every listed (default: every string) column to ASCII; other types are left alone."""
    names = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({n: fold_ascii_col(F.col(f"`{n}`")) for n in names})



def _nfc_array_batch(s: pd.Series) -> pd.Series:
    def one(arr):
        if arr is None:
            return None
        return [x if x is None or x.isascii() else unicodedata.normalize("NFC", x) for x in arr]
    return s.map(one)


# NFC of every element of an array of strings, one Arrow batch of arrays at a time.
nfc_array = F.pandas_udf(_nfc_array_batch, ArrayType(StringType()))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
