"""Describe tables column by column."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsignal.functions.time import utc_text


def _fields(schema: T.StructType, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], T.DataType]]:
    """Path and type of every column, with structs replaced by their fields."""
    for field in schema:
        if isinstance(field.dataType, T.StructType):
            yield from _fields(field.dataType, (*path, field.name))
        else:
            yield (*path, field.name), field.dataType


def _as_text(value: Column, kind: T.DataType) -> Column:
    return utc_text(value, "yyyy-MM-dd HH:mm:ss.SSSSSS") if isinstance(kind, T.TimestampType) else value.cast("string")


def column_profile(table: DataFrame, source: str) -> DataFrame:
    """One row per column of ``table``: its type, rows, nulls, exact number of different values, smallest and largest value.

    Columns and types come from the table's schema; the fields of a struct
    count as columns.  Lists and maps have no smallest or largest value.  All
    figures come from one scan, and equal values are merged before they are
    shuffled, so a frequent value is no burden.
    """
    figures, rows = [F.count(F.lit(1)).alias("rows")], []
    for i, (path, kind) in enumerate(_fields(table.schema)):
        value = F.col(".".join(f"`{name.replace('`', '``')}`" for name in path))
        if isinstance(kind, T.MapType):
            value = F.array_sort(F.map_entries(value))
        ordered = not isinstance(kind, (T.ArrayType, T.MapType))
        figures += [F.count(value).alias(f"filled{i}"), F.count_distinct(value).alias(f"distinct{i}")]
        if ordered:
            figures += [F.min(value).alias(f"min{i}"), F.max(value).alias(f"max{i}")]
        ends = [_as_text(F.col(f"{end}{i}"), kind) if ordered else F.lit(None).cast("string") for end in ("min", "max")]
        rows.append(F.struct(
            F.lit(source).alias("source"), F.lit(".".join(path)).alias("column_name"), F.lit(kind.simpleString()).alias("data_type"),
            F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"filled{i}")).alias("null_count"),
            F.col(f"distinct{i}").alias("distinct_values"), ends[0].alias("min_value"), ends[1].alias("max_value")))
    return table.agg(*figures).select(F.inline(F.array(*rows)))
