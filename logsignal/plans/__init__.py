"""Named queries: functions of ``(spark, root)`` that return a DataFrame.

``root`` is a folder with one Parquet dataset per table (``<root>/<table>.parquet``).
Expected-result SQL for DuckDB sits beside each module as ``*_sql`` constants.
"""
