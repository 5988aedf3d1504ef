"""Batch readers for Parquet tables and text files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder that holds one Parquet dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset with the schema stored in its files."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``."""
    return parquet_scan(spark, table_path(root, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files rather than as one file."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a job wrote to ``path``; without rows if it never had anything to write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file, or of all files under a folder: ``value string``.

    Lines end at a line feed, a carriage return or both.  By default Spark starts
    a task for each subfolder to list it, which takes longer than the listing when
    there are thousands; here each core gets a few tasks that share the folders.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        return spark.read.option("recursiveFileLookup", "true").text(path)
    finally:
        spark.conf.set(_LISTING_TASKS, before)
