"""String column expressions with literal (non-regex) separators.

All helpers build Catalyst expressions, so they stay inside whole-stage code
generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim removes every character up to U+0020 at both ends;
# Spark's trim removes only spaces, so btrim gets the whole set.
_JAVA_TRIM_CHARS = "".join(chr(i) for i in range(0x21))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_of(c: Column | str, chars: str) -> Column:
    """Trim ``chars``, none of them above U+0020, from both ends.

    To trim the right end, Spark measures every character of the text, so that
    is left out where the last byte is above all of ``chars``.
    """
    c = col_of(c)
    last = F.substring(c.cast("binary"), -1, 1)
    return F.when(last > F.lit(b" "), F.ltrim(c, F.lit(chars))).otherwise(F.btrim(c, F.lit(chars)))


def java_trim(c: Column | str) -> Column:
    """Trim characters at or below U+0020 from both ends."""
    return trim_of(c, _JAVA_TRIM_CHARS)


def after_first(c: Column | str, sep: str | Column) -> Column:
    """Text after the first occurrence of ``sep``; null when ``sep`` is absent.

    ``sep`` is a literal string or a string column (for example a parsed method).
    The text is cut by bytes, as finding a place by characters counts all before it.
    """
    c = col_of(c)
    sep_col = F.lit(sep) if isinstance(sep, str) else sep
    before = F.call_function("substring_index", c, sep_col, F.lit(1))
    rest = F.substr(c.cast("binary"), F.octet_length(before) + F.octet_length(sep_col) + 1)
    return F.when(F.contains(c, sep_col), rest.cast("string"))


def java_string_hash(c: Column | str) -> Column:
    """Java ``String.hashCode`` of a string column, as a signed 32-bit int.

    ``h = 31 * h + u (mod 2^32)`` folded over the UTF-16 code units ``u``; a
    character outside the Basic Multilingual Plane contributes its two
    surrogate units.  Spark's ``reflect`` calls the JDK's own implementation
    (``java.util.Objects.hashCode``) inside the JVM, so the value is exact and
    no row leaves the executor's JVM.
    """
    c = col_of(c)
    hashed = F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), c)
    return F.when(c.isNotNull(), hashed.cast("int"))
