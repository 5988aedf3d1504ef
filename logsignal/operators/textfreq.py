"""Character counts over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def char_frequency(lines: DataFrame, column: str = "value") -> DataFrame:
    """Count every Unicode code point over all lines: ``ch, n``.

    ``split(value, '')`` yields code points (a character outside the Basic
    Multilingual Plane stays one element).  Counts combine map-side, so a very
    common character costs one row per partition in the shuffle.
    """
    chars = lines.select(F.explode(F.split(F.col(column), "")).alias("ch")).where(F.col("ch") != "")
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("n"))


def frequent_chars(counts: DataFrame, min_count: int = 100, exclude: str = " ") -> DataFrame:
    """Characters other than ``exclude`` seen more than ``min_count`` times, ranked.

    Order: count descending, then code point ascending (UTF-8 byte order
    preserves code point order).  The ranked set is bounded by the number of
    distinct characters, so one ordered window over it is cheap.
    """
    kept = counts.where((F.col("ch") != exclude) & (F.col("n") > min_count))
    w = Window.orderBy(F.col("n").desc(), F.col("ch").asc())
    return kept.select(F.row_number().over(w).cast("int").alias("position"), "ch", "n")
