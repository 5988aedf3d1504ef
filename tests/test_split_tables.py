"""Streams over tables stored as several files, cut so that later files hold earlier records."""

from __future__ import annotations
from logsignal.plans import streams
from logsignal.sources.tables import read_table


def test_a_stream_without_alerts_has_an_empty_result(spark, root, tmp_path):
    read_table(spark, root, "access_records").limit(3).write.parquet(str(tmp_path / "access_records.parquet"))
    assert streams.processing_time_floods(spark, str(tmp_path)).count() == 0
    assert streams.event_time_floods(spark, str(tmp_path)).count() == 0
