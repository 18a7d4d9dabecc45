"""Text column expressions: normalisation, flags, categories, descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_ASCII = r"[^\x00-\x7F]"


def normalize_text(c: Column | str) -> Column:
    """Delete non-ASCII characters, then lower-case (the archive loader's rule).

    Text whose character count equals its UTF-8 byte count is pure ASCII and
    skips the regular expression, which leaves the replacement to the few
    values that need it.
    """
    col = F.col(c) if isinstance(c, str) else c
    ascii_only = F.length(col) == F.octet_length(col)
    return F.lower(F.when(ascii_only, col).otherwise(F.regexp_replace(col, NON_ASCII, "")))


def normalize_columns(df, columns):
    """Apply ``normalize_text`` to several string columns in one projection."""
    return df.withColumns({c: normalize_text(c) for c in columns})


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_flag(c: Column) -> Column:
    """Yes/no text to 1/0 by its first letter in any case; anything else is NULL."""
    first = F.lower(F.substring(c, 1, 1))
    return F.when(first == "n", F.lit(0)).when(first == "y", F.lit(1)).cast("int")


# Long category names that map to a fixed short name.
SHORT_CATEGORY_EXACT = {
    "criminal homicide": "homicide",
    "forcible rape": "rape",
    "grand theft auto": "gta",
    "larceny theft": "theft",
    "offenses against family": "family",
}
SHORT_CATEGORY_PREFIX = ("drunk driving", "dui")


def short_category(c: Column) -> Column:
    """One-word category: fixed names, drunk driving -> dui, assault, else the first word."""
    out = None
    for name, short in SHORT_CATEGORY_EXACT.items():
        cond = c == name
        out = F.when(cond, F.lit(short)) if out is None else out.when(cond, F.lit(short))
    prefix, short = SHORT_CATEGORY_PREFIX
    first_word = F.nullif(F.regexp_extract(c, r"\S+", 0), F.lit(""))
    return (
        out.when(c.startswith(prefix), F.lit(short))
        .when(c.contains("assault"), F.lit("assault"))
        .otherwise(first_word)
    )


def normalize_description(c: Column) -> Column:
    """Trim, then turn every run of non-word characters into one space."""
    return F.regexp_replace(strip_whitespace(c), r"[^A-Za-z0-9_]+", " ")


def title_case_city(c: Column) -> Column:
    """Collapse whitespace runs, trim and capitalise each word (input is lower case)."""
    return F.initcap(F.trim(F.regexp_replace(c, r"\s+", " ")))


def contains_any(c: Column, words) -> Column:
    """True when the text contains any of the words (plain substrings)."""
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return out


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)
