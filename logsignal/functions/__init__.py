"""Column expressions shared by the jobs."""

from logsignal.functions.json import rows_to_json
from logsignal.functions.text import java_string_hash, java_trim
from logsignal.functions.time import bucket_start, log_time_to_utc, minute_key

__all__ = ["bucket_start", "java_string_hash", "java_trim", "log_time_to_utc", "minute_key", "rows_to_json"]
