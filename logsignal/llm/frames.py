"""Small DataFrame helpers shared by the operations on text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logsignal.session import materialize, run_folder


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with as many leading underscores as no column of ``df`` has yet."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, kept in the shared checkpoint folder and cut from its lineage."""
    return materialize(df)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back, so that later reads take single columns."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def saved_in_buckets(df: DataFrame, key: str, job: str) -> DataFrame:
    """``df`` written to a new shared folder in buckets of ``key``, so that joins on it don't shuffle these rows again."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    name = "spark_catalog.default." + path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")      # only the entry in the catalog; the files stay
    return table
