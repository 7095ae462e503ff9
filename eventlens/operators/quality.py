"""Checks on the event logs themselves: malformed and repeated lines, event
mix, per-log inventory and the two ways of attributing stages and tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators.parse import LINES_SQL, envelope, events_of, pos_struct
from eventlens.operators.segment import POSITION_SQL, BLOCK_LINES, attach_execution_by_id, segment_lines


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, as the ingest quarantine;
    ``last_in_file`` marks a cut final line of a file still being written."""
    bad = parsed.filter("malformed")
    last = parsed.groupBy("file_path").agg(F.max("line_no").alias("_last"))
    return bad.join(last, "file_path").select(
        "file_path", "line_no", "log_id", "part", "line", (F.col("line_no") == F.col("_last")).alias("last_in_file")
    )


def event_type_counts(parsed: DataFrame) -> DataFrame:
    """Lines per log and event type; malformed lines and objects without an
    ``Event`` field form one NULL group per log."""
    return parsed.groupBy("log_id", "event").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_lines(parsed: DataFrame) -> DataFrame:
    """Event lines written more than once in the same log.

    Lines are grouped by a 128-bit digest of their text, so only digests and
    positions are shuffled, and only one copy of each repeated line is parsed
    to find its event.
    """
    groups = (
        parsed.select("log_id", "line", F.md5("line").alias("_digest"), pos_struct().alias("pos"))
        .groupBy("log_id", "_digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min_by("line", "pos").alias("line"),
            F.min("pos").alias("pos"),
        )
        .filter(F.col("copies") > 1)
    )
    env = envelope(F.col("line"))
    groups = groups.withColumn("_env", env).withColumn(
        "event",
        F.when(
            F.col("_env").isNotNull(),
            F.col("_env.Event"),
        ),
    )
    return groups.filter(F.col("event").isNotNull()).select(
        "log_id",
        "line",
        "event",
        "copies",
        F.col("pos.part").alias("first_part"),
        F.col("pos.line_no").alias("first_line_no"),
    )


def log_inventory(parsed: DataFrame) -> DataFrame:
    """One row per log: files, lines, malformed lines, application, Spark
    version, executions, time range and whether it is complete."""
    base = parsed.groupBy("log_id").agg(
        F.count_distinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("malformed").alias("malformed"),
        F.count_distinct(F.when(F.col("event") == S.SQL_START, F.col("exec_ref"))).alias("executions"),
    )
    apps = events_of(parsed, S.APP_START).groupBy("log_id").agg(
        F.min_by(F.struct("e.`App ID`", "e.`App Name`", "e.Timestamp"), pos_struct()).alias("a")
    )
    ends = events_of(parsed, S.APP_END).groupBy("log_id").agg(
        F.max_by(F.col("e.Timestamp"), pos_struct()).alias("end_ms")
    )
    versions = events_of(parsed, S.LOG_START).groupBy("log_id").agg(
        F.min_by(F.col("e.`Spark Version`"), pos_struct()).alias("spark_version")
    )
    out = base.join(apps, "log_id", "left").join(ends, "log_id", "left").join(versions, "log_id", "left")
    return out.select(
        "log_id", "files", "lines", "malformed",
        F.col("a.`App ID`").alias("app_id"),
        F.col("a.`App Name`").alias("app_name"),
        "spark_version",
        "executions",
        F.col("a.Timestamp").alias("start_ms"),
        "end_ms",
        F.col("end_ms").isNotNull().alias("complete"),
    )


def stage_and_task_attribution(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every completed stage and finished task with its execution by id and,
    for comparison, by position (rows and markers from one scan)."""
    seg = _stage_and_task_rows(parsed, block_lines)
    rows = attach_execution_by_id(seg.withColumnRenamed("execution_id", "position_execution_id"), parsed)
    return rows.select(
        "log_id", "part", "line_no", "event", "stage_id", "attempt", "execution_id", "position_execution_id"
    )


def _stage_and_task_rows(parsed: DataFrame, block_lines: int) -> DataFrame:
    """TaskEnd and StageCompleted lines with stage attempt and execution by position."""
    is_task = F.col("e.Event") == S.TASK_END
    return segment_lines(
        parsed,
        (S.TASK_END, S.STAGE_COMPLETED),
        "`Stage ID` BIGINT, `Stage Attempt ID` INT, `Stage Info` STRUCT<`Stage ID`: BIGINT, `Stage Attempt ID`: INT>",
        {
            "event": F.col("e.Event"),
            "stage_id": F.when(is_task, F.col("e.`Stage ID`")).otherwise(F.col("e.`Stage Info`.`Stage ID`")),
            "attempt": F.when(is_task, F.col("e.`Stage Attempt ID`")).otherwise(
                F.col("e.`Stage Info`.`Stage Attempt ID`")
            ),
        },
        block_lines,
    )


# Reference SQL (DuckDB) for the line checks, over a ``log_lines`` view.
EVENT_TYPE_COUNTS_SQL = f"""WITH {LINES_SQL}
SELECT log_id, event, COUNT(*) AS lines FROM ev GROUP BY ALL"""

MALFORMED_LINES_SQL = f"""WITH {LINES_SQL}
SELECT file_path, line_no, log_id, part, line,
  line_no = MAX(line_no) OVER (PARTITION BY file_path) AS last_in_file
FROM ev QUALIFY malformed"""

LOG_INVENTORY_SQL = f"""WITH {LINES_SQL},
o AS (SELECT * REPLACE (CASE WHEN malformed THEN '{{}}' ELSE line END AS line), (part, line_no, file_path) AS o FROM ev)
SELECT log_id, COUNT(DISTINCT file_path) AS files, COUNT(*) AS lines, COUNT(*) FILTER (WHERE malformed) AS malformed,
  arg_min_null(json_extract_string(line, '$."App ID"'), o) FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_id,
  arg_min_null(json_extract_string(line, '$."App Name"'), o) FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
  arg_min_null(json_extract_string(line, '$."Spark Version"'), o) FILTER (WHERE event = 'SparkListenerLogStart') AS spark_version,
  COUNT(DISTINCT exec_ref) FILTER (WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart') AS executions,
  arg_min_null(TRY_CAST(json_extract_string(line, '$.Timestamp') AS BIGINT), o)
    FILTER (WHERE event = 'SparkListenerApplicationStart') AS start_ms,
  arg_max_null(TRY_CAST(json_extract_string(line, '$.Timestamp') AS BIGINT), o)
    FILTER (WHERE event = 'SparkListenerApplicationEnd') AS end_ms,
  (arg_max_null(TRY_CAST(json_extract_string(line, '$.Timestamp') AS BIGINT), o)
    FILTER (WHERE event = 'SparkListenerApplicationEnd')) IS NOT NULL AS complete
FROM o GROUP BY log_id"""

DUPLICATE_LINES_SQL = f"""WITH {LINES_SQL}
SELECT log_id, line, ANY_VALUE(event) AS event, COUNT(*) AS copies,
  arg_min(part, (part, line_no, file_path)) AS first_part, arg_min(line_no, (part, line_no, file_path)) AS first_line_no
FROM ev WHERE event IS NOT NULL GROUP BY log_id, line HAVING COUNT(*) > 1"""

INGEST_EVENT_LOGS_SQL = f"""WITH {LINES_SQL}, {POSITION_SQL}
SELECT file_path, line_no, log_id, part, event, malformed, execution_id FROM pos"""
