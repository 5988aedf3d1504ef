"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``names`` once per row and expose them as plain columns.

    Parsed fields are deep expressions that share sub-expressions.  A filter
    above them would otherwise be pushed below the projection with every field
    inlined into its condition, re-evaluating the shared parts many times per
    row (and growing the generated code beyond what compiles).  A one-element
    ``inline`` generator is a boundary that predicates on its outputs do not
    cross, so each field is evaluated once and later filters read attributes.
    """
    keep = [c for c in df.columns if c not in names]
    order = df.columns
    return (df.select(*keep, F.inline(F.array(F.struct(*[F.col(n) for n in names]))))
            .select(*order))


def spread_input(df: DataFrame) -> DataFrame:
    """Round-robin an under-partitioned batch input across the cluster.

    A scan of a few large row groups yields fewer tasks than cores; costly
    per-row work (parsing) would then run on a few threads.  When the scan
    already has at least the default parallelism (any large input), the
    DataFrame is returned unchanged and no shuffle is added.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def _chunked(df: DataFrame, key: str, order: str, chunk) -> tuple:
    rows = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier_chunks = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return rows, within, earlier_chunks


def running_sum(df: DataFrame, key: str, order: str, value: str, out: str, chunk) -> DataFrame:
    """Per ``key``, the running sum of ``value`` in ``order`` order, computed in two levels.

    Rows are summed within (key, chunk) windows; each key's chunk totals (one
    row per chunk) get their own running sum, which is joined back.  No
    window holds more than one chunk of one key, however busy the key.
    """
    rows, within, earlier = _chunked(df, key, order, chunk)
    local = rows.withColumn("_local", F.sum(value).over(within))
    totals = rows.groupBy(key, "_chunk").agg(F.sum(value).alias("_total"))
    offsets = totals.select(key, "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [key, "_chunk"])
            .withColumn(out, F.col("_local") + F.col("_offset"))
            .drop("_chunk", "_local", "_offset"))


def carry_forward(df: DataFrame, key: str, order: str, value: str, chunk) -> DataFrame:
    """Per ``key``, replace nulls of ``value`` with the latest earlier non-null, in two levels.

    Within (key, chunk) the last non-null so far is taken by a window; rows
    before a chunk's first value take the last value of the key's earlier
    chunks, found over one row per (key, chunk).
    """
    rows, within, earlier = _chunked(df, key, order, chunk)
    local = rows.withColumn("_local", F.last(value, ignorenulls=True).over(within))
    last_of_chunk = rows.groupBy(key, "_chunk").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order)))
                                                    .alias("_chunk_last"))
    carried = last_of_chunk.select(key, "_chunk", F.last("_chunk_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (local.join(carried, [key, "_chunk"])
            .withColumn(value, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_chunk", "_local", "_carry"))
