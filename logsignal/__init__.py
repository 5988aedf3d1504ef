"""logsignal: Spark-native jobs for an airline web front end.

The library reads access-log and score messages (from a message log or from
Parquet copies with the same columns), detects request and booking floods,
keeps running totals over streams, exports SQL results as keyed JSON messages,
tracks worker liveness from heartbeat events, and fits the city classification
and clustering models.  Everything is expressed with DataFrames, Spark SQL,
Structured Streaming and ``pyspark.ml``; see ``README.md``.

Layout:

* ``sources``   - table, text and message-log readers, sinks and keyed tables
* ``functions`` - column expressions shared by the jobs (parsing, hashing, JSON)
* ``operators`` - ``DataFrame -> DataFrame`` transforms, one module per domain
* ``streaming`` - Structured Streaming jobs with checkpoints
* ``plans``     - named queries ``(spark, root) -> DataFrame`` over a table folder
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
