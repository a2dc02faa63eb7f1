"""Text cleaning as Spark column expressions.

Java regular expressions differ from Python's in a few places that matter here:

* ``(?U)\\s`` (Unicode white space) misses U+001C..U+001F, which Python's ``str.isspace``
  counts as white space, so the class below adds them.
* ``\\w`` is ASCII-only in Java; letters and digits of any script are ``\\p{L}\\p{N}``.
* ``lower`` is not case folding ('ß' to 'ss', final sigma to sigma), so values beyond ASCII
  go through a table of all characters that folding changes.
"""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from dirloom.functions.pyudf import decode_entities

# Characters Python treats as white space: Unicode White_Space plus U+001C..U+001F.
WHITE_SPACE = r"\s\x{1c}-\x{1f}"
WHITE_SPACE_RUN = rf"(?U)[{WHITE_SPACE}]+"
EDGE_WHITE_SPACE = rf"(?U)^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"
ONLY_WHITE_SPACE = rf"(?U)^[{WHITE_SPACE}]*$"
NOT_WORD = r"[^\p{L}\p{N}_]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_white_space(c: Column | str) -> Column:
    """Every run of white space becomes one ASCII space; ends are trimmed; '' is NULL."""
    return F.nullif(F.trim(F.regexp_replace(col_of(c), WHITE_SPACE_RUN, " ")), F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Decode HTML entities once, collapse white space, trim; empty becomes NULL."""
    return collapse_white_space(decode_entities(col_of(c)))


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Python's ``str.strip``)."""
    return F.regexp_replace(col_of(c), EDGE_WHITE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """NULL or only white space (no-break space included)."""
    c = col_of(c)
    return c.isNull() | c.rlike(ONLY_WHITE_SPACE)


@cache
def foldings() -> dict[str, str]:
    """Every character that full case folding changes, and what it becomes."""
    characters = map(chr, range(sys.maxunicode + 1))
    return {c: c.casefold() for c in characters if c.casefold() != c}


def case_fold(c: Column | str) -> Column:
    """Full Unicode case folding, as Python's ``str.casefold``, without leaving the JVM."""
    c = col_of(c)
    single = {old: new for old, new in foldings().items() if len(new) == 1}
    longer = {old: new for old, new in foldings().items() if len(new) > 1}
    folded = F.translate(c, "".join(single), "".join(single.values()))
    # Few texts hold a character that becomes several; only those are searched for each.
    pairs = F.array(*(F.struct(F.lit(old).alias("old"), F.lit(new).alias("new")) for old, new in longer.items()))
    spelled_out = F.aggregate(pairs, folded, lambda text, pair: F.replace(text, pair["old"], pair["new"]))
    return (
        F.when(~c.rlike(r"[^\x00-\x7f]"), F.lower(c))
        .when(c.rlike(f"[{''.join(longer)}]"), spelled_out)
        .otherwise(folded)
    )


def name_key(c: Column | str) -> Column:
    """Match key of a company name: case-folded, only letters, digits and '_'; NULL gives ''."""
    return F.coalesce(F.regexp_replace(case_fold(c), NOT_WORD, ""), F.lit(""))


def percent_decode(c: Column | str) -> Column:
    """Decode %XX escapes as UTF-8, keeping '+' and malformed escapes literally."""
    c = col_of(c)
    protected = F.regexp_replace(
        F.regexp_replace(c, r"\+", "%2B"), r"%(?![0-9A-Fa-f]{2})", "%25"
    )
    return F.when(c.contains("%"), F.try_url_decode(protected)).otherwise(c)


def utc_iso_seconds(c: Column | str, session_time_zone: str) -> Column:
    """Timestamp text 'yyyy-MM-ddTHH:mm:ss+00:00' in UTC, fractions dropped."""
    wall = F.convert_timezone(
        F.lit(session_time_zone), F.lit("UTC"), col_of(c).cast("timestamp_ntz")
    )
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
