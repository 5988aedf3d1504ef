"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def held_out(id_col: Column | str) -> Column:
    """Whether a document is kept back to measure a classifier: one id in five, by its CRC-32."""
    text = F.coalesce((F.col(id_col) if isinstance(id_col, str) else id_col).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents that aren't held out, chosen by a hash of the id.

    An id with several labels takes the largest; null labels and ids are left
    out.  The chosen ids are few by this bound, so they are broadcast and the
    texts are filtered where they are read.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull()).where(~held_out(id_col))
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", "label")
