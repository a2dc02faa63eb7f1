"""Phone and email cleaning as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dirloom.functions.text import (
    clean_text,
    col_of,
    collapse_white_space,
    percent_decode,
    strip_white_space,
)


def phone_display(c: Column | str, decode_entities: bool = True) -> Column:
    """Display form of a phone value or ``tel:`` link.

    One leading lower-case ``tel:`` is removed (no trimming first), %XX escapes are
    decoded, the value is cut at the first '?' (a decoded '%3F' cuts too), and the rest is
    cleaned as text. No country code is added or removed. Values taken from parsed HTML
    are already entity-decoded, so they pass ``decode_entities=False``.
    """
    v = F.regexp_replace(col_of(c), r"^tel:", "")
    v = F.substring_index(percent_decode(v), "?", 1)
    return clean_text(v) if decode_entities else collapse_white_space(v)


def phone_key(display: Column | str) -> Column:
    """Comparison key of a display phone: a leading '+' if present, then its ASCII digits.

    A lone '+' is a key; a display without digits or plus gives NULL.
    """
    d = col_of(display)
    key = F.concat(
        F.when(d.startswith("+"), F.lit("+")).otherwise(F.lit("")),
        F.regexp_replace(d, r"[^0-9]", ""),
    )
    return F.nullif(key, F.lit(""))


def clean_email(c: Column | str) -> Column:
    """Trimmed, decoded, lower-case address from a value or ``mailto:`` link; '' is NULL."""
    v = percent_decode(strip_white_space(col_of(c)))
    v = F.regexp_replace(v, r"^(?i:mailto:)", "")
    v = strip_white_space(F.substring_index(v, "?", 1))
    return F.nullif(F.lower(v), F.lit(""))
