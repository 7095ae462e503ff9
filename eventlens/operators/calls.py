"""Auditing library function calls in SQL scripts.

Jobs call user-defined functions as ``lib.<prefix>name(args)``.  These
operators find such calls in script text and count them per script and across
the corpus, entirely with built-in regular-expression functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.names import file_stem
from eventlens.operators.rules import with_rank

DEFAULT_PREFIX = "udf_"


def full_call_pattern(prefix: str) -> str:
    """A whole call: a non-letter, then (captured) ``letters.<prefix>name(args)``
    with non-empty arguments that end at the first ')'."""
    return r"[^A-Za-z]([A-Za-z]+\." + _quote(prefix) + r"[^( ]+\([^)]+\))"


def short_call_pattern(prefix: str) -> str:
    """A call by name: (captured) ``alnum.<prefix>name`` directly followed by '('."""
    return r"([A-Za-z0-9]+\." + _quote(prefix) + r"[^( ]+)\("


def find_calls(text: Column | str, prefix: str = DEFAULT_PREFIX, mode: str = "full") -> Column:
    """Array of the calls found in a text, left to right, non-overlapping."""
    if mode not in ("full", "short"):
        raise ValueError(f"mode must be 'full' or 'short', not {mode!r}")
    pattern = full_call_pattern(prefix) if mode == "full" else short_call_pattern(prefix)
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(t, F.lit(pattern), 1)


def call_counts(scripts: DataFrame, prefix: str = DEFAULT_PREFIX, mode: str = "full") -> DataFrame:
    """Per script and distinct call: the number of matches."""
    calls = scripts.select("file_path", F.explode(find_calls("content", prefix, mode)).alias("call"))
    return calls.groupBy("file_path", "call").agg(F.count(F.lit(1)).alias("n")).select(
        "file_path", F.lit(mode).alias("mode"), "call", "n"
    )


def call_summary(counts: DataFrame) -> DataFrame:
    """One line per script: stem, total matches, then ``call:count`` items in
    ascending code-point order, joined by '|'."""
    per = counts.groupBy("file_path").agg(
        F.sum("n").alias("total"),
        F.sort_array(F.collect_list(F.struct("call", "n"))).alias("items"),
    )
    script = file_stem("file_path")
    return per.select(
        "file_path",
        script.alias("script"),
        F.col("total").cast("bigint").alias("total"),
        F.concat_ws(
            "|",
            script,
            F.col("total").cast("string"),
            F.array_join(F.transform("items", lambda x: F.concat(x["call"], F.lit(":"), x["n"].cast("string"))), "|"),
        ).alias("summary"),
    )


def audit_calls(scripts: DataFrame, prefix: str = DEFAULT_PREFIX, mode: str = "full") -> DataFrame:
    """Summary line per script that calls the function family at least once."""
    return call_summary(call_counts(scripts, prefix, mode))


def usage_by_function(scripts: DataFrame, prefix: str = DEFAULT_PREFIX, mode: str = "short") -> DataFrame:
    """Per distinct call over the corpus: total matches, calling scripts and rank."""
    per = call_counts(scripts, prefix, mode).groupBy("call").agg(
        F.sum("n").cast("bigint").alias("calls"), F.count(F.lit(1)).alias("scripts")
    )
    return with_rank(per, "calls").select("call", "calls", "scripts", "rank")


def _quote(text: str) -> str:
    return r"\Q" + text + r"\E"


# Reference SQL (DuckDB) for the call audit over an ``sql_scripts`` view, with
# the default prefix.
_CALLS_SQL = """WITH calls AS (
  SELECT file_path, '{mode}' AS mode, unnest(regexp_extract_all(content, '{pattern}', 1)) AS call
  FROM sql_scripts
), counts AS (
  SELECT file_path, mode, call, COUNT(*) AS n FROM calls GROUP BY ALL
)"""
_FULL_SQL = _CALLS_SQL.format(mode="full", pattern=full_call_pattern(DEFAULT_PREFIX))
_SHORT_SQL = _CALLS_SQL.format(mode="short", pattern=short_call_pattern(DEFAULT_PREFIX))

CALL_COUNTS_SQL = _FULL_SQL + "\nSELECT file_path, mode, call, n FROM counts"

_SUMMARY_SQL = """,
per AS (
  SELECT file_path, CAST(SUM(n) AS BIGINT) AS total,
    string_agg(call || ':' || CAST(n AS VARCHAR), '|' ORDER BY call COLLATE "C") AS items
  FROM counts GROUP BY ALL
), named AS (
  SELECT *, regexp_extract(file_path, '[^/]*$', 0) AS fname FROM per
)
SELECT file_path,
  CASE WHEN strpos(fname, '.') > 0 THEN regexp_replace(fname, '\\.[^.]*$', '') ELSE fname END AS script,
  total,
  (CASE WHEN strpos(fname, '.') > 0 THEN regexp_replace(fname, '\\.[^.]*$', '') ELSE fname END)
    || '|' || CAST(total AS VARCHAR) || '|' || items AS summary
FROM named"""

AUDIT_CALLS_SQL = _FULL_SQL + _SUMMARY_SQL
AUDIT_CALLS_SHORT_SQL = _SHORT_SQL + _SUMMARY_SQL

UDF_USAGE_BY_FUNCTION_SQL = _SHORT_SQL + """
SELECT call, CAST(SUM(n) AS BIGINT) AS calls, COUNT(*) AS scripts,
  CAST(rank() OVER (ORDER BY SUM(n) DESC) AS INTEGER) AS rank
FROM counts GROUP BY call"""
