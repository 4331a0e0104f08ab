"""Text expressions: key normalisation, messages and search patterns.

All of them are Spark built-ins, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Letters that share a capital with another letter, or whose lower case is no single
# letter or depends on their place in a word, and the letters they are compared as.
ONE_CASE = ("İıſΣςµϐϑϕϖϰϱϵẛ\u1fbe", "iisσσμβθφπκρεṡι")


def fold_case(c: Column) -> Column:
    """``c`` in one letter case, character by character; 'ß' stays one letter."""
    return F.lower(F.translate(c, *ONE_CASE))


# Latin letters with accents, up to U+1EFF, and the letters below their accents.
_ACCENTED = [(c, unicodedata.normalize("NFD", c)[0]) for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])]
ACCENTS = tuple(map("".join, zip(*((c, base) for c, base in [*_ACCENTED, ("ß", "s")] if c != base))))


def norm(c: Column | str, ignore_accents: bool = False) -> Column:
    """Business-number and type comparison key: case and trailing spaces ignored.

    Only U+0020 is trimmed, so a number followed by a tab or newline never
    equals the bare number.  ``ignore_accents`` compares letters as databases with a
    general, case-insensitive collation do: 'É' equals 'e', and 'ß' equals 's'.
    (Spark's own accent-insensitive collations take 'ß' for 'ss'.)
    """
    trimmed = F.rtrim(_col(c))
    return F.lower(F.translate(trimmed, *ACCENTS) if ignore_accents else trimmed)


def message(*parts: Column | str) -> Column:
    """Concatenate message parts; the message is NULL as soon as one part is.

    Plain strings are literal text, columns are values.
    """
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def search_words(term: Column | str) -> Column:
    """The words of a search term: split at runs of spaces, empty words dropped.

    A NULL term has no words, like an empty one.
    """
    parts = F.split(F.coalesce(_col(term), F.lit("")), " ")
    return F.filter(parts, lambda w: w != F.lit(""))


def term_key(term: Column | str) -> Column:
    """Key under which terms with the same words share one catalog search."""
    return F.array_join(search_words(term), " ")


def term_form(term: Column | str) -> Column:
    """Canonical form of a typed term for statistics.

    Lower case, runs of spaces made one space, spaces at both ends removed;
    NULL counts as ''.
    """
    lowered = F.lower(F.coalesce(_col(term), F.lit("")))
    return F.trim(F.regexp_replace(lowered, " +", " "))


def utc_month(time: Column) -> Column:
    """The instant at which the UTC month of ``time`` starts, whatever the session's time zone."""
    zone = F.current_timezone()
    return F.convert_timezone(F.lit("UTC"), zone, F.date_trunc("month", F.convert_timezone(zone, F.lit("UTC"), time.cast("timestamp_ntz")))).cast("timestamp")
