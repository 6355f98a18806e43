"""Regular expressions and column expressions for splitting and filtering text.

All patterns are Java regular expressions evaluated inside the JVM, so they stay in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters (categories Lu, Ll, Lt, Lm, Lo); runs longer
# than 255 letters are cut from their start into 255-letter pieces.
LETTER_RUN = r"\p{L}{1,255}"

# Prepared text splits into terms at these five separators only.
NON_SEPARATOR_RUN = r"[^ \t\n\r\f]+"

# Characters outside codes 32..122 disqualify a token.
OUTSIDE_ASCII_RANGE = r"[^ -z]"

# Adjective markers at the end of a lexicon member, such as (p), (a) or (ip).
ADJECTIVE_MARKER = r"\([a-z]+\)$"


def letter_runs(text: Column) -> Column:
    """Array of the letter-run tokens of ``text`` in order (null for a null text)."""
    return F.regexp_extract_all(text, F.lit(LETTER_RUN), 0)


def whitespace_terms(text: Column) -> Column:
    """Array of the white-space separated terms of ``text`` in order."""
    return F.regexp_extract_all(text, F.lit(NON_SEPARATOR_RUN), 0)


def in_ascii_range(token: Column) -> Column:
    """True when every character of ``token`` has a code from 32 to 122; null tokens fail."""
    return F.coalesce(~token.rlike(OUTSIDE_ASCII_RANGE), F.lit(False))


def strip_marker(word: Column) -> Column:
    """Lower-case a lexicon member and remove a trailing adjective marker."""
    return F.lower(F.regexp_replace(word, ADJECTIVE_MARKER, ""))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def month_of(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(F.col(ts) if isinstance(ts, str) else ts), "month").cast("date")
