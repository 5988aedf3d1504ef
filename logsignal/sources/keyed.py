"""Tables with one row per key that batches are merged into, kept as Parquet.

The rows of a table lie in buckets.  A merge reads and rewrites only the buckets
that its batch falls into, beside the old files, and then writes a new version:
a small listing of which files hold each bucket now.  Readers see the version
before or the one after, never half a merge.  A version also names the batch
that it took in, so a batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


class KeyedTable:
    """A table in folder ``path``, one row per ``keys``.

    ``schema`` names its columns.  ``bucket`` is an integer expression over the
    keys; by default a hash spreads them over ``BUCKETS``.  For keys that arrive
    in order, such as times or offsets, a bucket for each range keeps old ones
    untouched.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, bucket: Column | None = None):
        self.spark, self.path, self.schema = spark, path, schema
        self.bucket = (F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)) if bucket is None else bucket).cast("long")

    def _version(self) -> tuple[int, int | None, dict[int, int]]:
        """Number of the latest version, the last batch it took in, and the version that wrote each bucket."""
        try:
            listing = self.spark.read.schema("bucket long, written long, batch long, version long").parquet(f"{self.path}/versions")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, None, {}
        latest = listing.agg(F.max("version")).first()[0] or 0
        rows = listing.where(F.col("version") == latest).collect()
        return latest, max((r["batch"] for r in rows if r["batch"] is not None), default=None), {r["bucket"]: r["written"] for r in rows if r["bucket"] is not None}

    def _rows(self, written: dict[int, int]) -> DataFrame:
        if not written:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/rows/written={v}/bucket={b}" for b, v in sorted(written.items())]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """All rows of the latest version."""
        return self._rows(self._version()[2])

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], batch_id: int | None = None) -> None:
        """Replace the rows of the touched buckets by ``combine(rows, batch)``.

        ``combine`` gets the present rows of those buckets and returns their new
        ones.  With a ``batch_id``, a batch that was already merged is left out;
        ids must rise from batch to batch.
        """
        version, last, written = self._version()
        if batch_id is not None and last is not None and batch_id <= last:
            return
        touched = [r[0] for r in batch.select(self.bucket.alias("b")).distinct().collect()]
        new = combine(self._rows({b: v for b, v in written.items() if b in touched}), batch)
        version += 1
        held = {b: v for b, v in written.items() if b not in touched}
        if touched:
            rows = f"{self.path}/rows/written={version}"
            new.withColumn("bucket", self.bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(rows)
            filled = self.spark.read.schema(f"{self.schema}, bucket long").parquet(rows).select("bucket").distinct().collect()
            held |= {r["bucket"]: version for r in filled}
        listing = [(b, v, batch_id) for b, v in held.items()] or [(None, None, batch_id)]
        (self.spark.createDataFrame(listing, "bucket long, written long, batch long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/versions/version={version}"))
