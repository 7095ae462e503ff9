"""Column expressions that key and order event-log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.schemas import VALUE_TYPE


def file_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)


def log_id(path: Column | str) -> Column:
    """The log a file belongs to.

    A rolling event log is a directory named ``eventlog_v2_*`` holding one file
    per part; its directory path identifies the log.  Any other file is a log
    of its own.
    """
    p = _col(path)
    rolling_dir = F.regexp_extract(p, r"^(.*/eventlog_v2_[^/]*)/[^/]*$", 1)
    return F.when(rolling_dir != "", rolling_dir).otherwise(p)


def log_part(path: Column | str) -> Column:
    """Part number ``n`` of a rolling-log file ``events_<n>_...``; 0 otherwise."""
    n = F.regexp_extract(file_name(path), r"^events_([0-9]+)_", 1)
    return F.coalesce(n.try_cast("int"), F.lit(0))


def numeric_value(raw: Column | str) -> Column:
    """An accumulable value read as decimal(38,6); NULL when not a decimal number."""
    return _col(raw).try_cast(VALUE_TYPE)


def as_bigint(raw: Column | str) -> Column:
    """Integer text as bigint; NULL when it is not an integer."""
    return _col(raw).try_cast("bigint")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
