"""Spark jobs: their timing and outcome within SQL executions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators.parse import LINES_SQL, lines_of, pos_struct
from eventlens.operators.segment import POSITION_SQL

JOB_END = "SparkListenerJobEnd"


def job_durations(parsed: DataFrame) -> DataFrame:
    """Per job: its first JobStart, the first JobEnd of the same job id after
    it, the time between them, its distinct stage count, result and SQL
    execution (``spark.sql.execution.id`` of the JobStart).

    Both event types come from one scan; each job is a handful of rows.
    """
    ev = lines_of(
        parsed,
        (S.JOB_START, JOB_END),
        "`Job ID` BIGINT, `Submission Time` BIGINT, `Completion Time` BIGINT, `Stage IDs` ARRAY<BIGINT>, "
        "Properties MAP<STRING, STRING>, `Job Result` STRUCT<Result: STRING>",
    ).select(
        "log_id",
        F.col("e.`Job ID`").alias("job_id"),
        pos_struct().alias("pos"),
        (F.col("e.Event") == S.JOB_START).alias("is_start"),
        F.struct(
            F.col("e.`Submission Time`").alias("submitted_ms"),
            F.size(F.array_distinct(F.col("e.`Stage IDs`"))).alias("stages"),
            F.col("e.Properties").getItem("spark.sql.execution.id").try_cast("bigint").alias("execution_id"),
        ).alias("s"),
        F.struct(
            F.col("e.`Completion Time`").alias("completed_ms"), F.col("e.`Job Result`.Result").alias("result")
        ).alias("t"),
    )
    starts = ev.filter("is_start").groupBy("log_id", "job_id").agg(
        F.min_by("s", "pos").alias("s"), F.min("pos").alias("start_pos")
    )
    ends = ev.filter(~F.col("is_start")).select("log_id", "job_id", F.col("pos").alias("end_pos"), "t")
    firsts = (
        starts.join(ends, ["log_id", "job_id"])
        .filter(F.col("end_pos") > F.col("start_pos"))
        .groupBy("log_id", "job_id")
        .agg(F.min_by("t", "end_pos").alias("t"))
    )
    out = starts.join(firsts, ["log_id", "job_id"], "left")
    return out.select(
        "log_id",
        "job_id",
        F.col("s.execution_id").alias("execution_id"),
        F.col("s.submitted_ms").alias("submitted_ms"),
        F.col("t.completed_ms").alias("completed_ms"),
        (F.col("t.completed_ms") - F.col("s.submitted_ms")).alias("duration_ms"),
        F.when(F.col("s.stages") >= 0, F.col("s.stages")).cast("int").alias("stages"),
        F.col("t.result").alias("result"),
        (F.col("t.result").isNotNull() & (F.col("t.result") != "JobSucceeded")).alias("failed"),
    )


# Reference SQL (DuckDB) over a ``log_lines`` view.
JOB_DURATIONS_SQL = f"""WITH {LINES_SQL}, {POSITION_SQL},
js AS (
  SELECT log_id, TRY_CAST(json_extract_string(line, '$."Job ID"') AS BIGINT) AS job_id, (part, line_no, file_path) AS o,
    TRY_CAST(json_extract_string(line, '$."Submission Time"') AS BIGINT) AS submitted_ms,
    len(list_distinct(CAST(json_extract(line, '$."Stage IDs"') AS BIGINT[]))) AS stages,
    TRY_CAST(json_extract_string(line, '$.Properties."spark.sql.execution.id"') AS BIGINT) AS execution_id
  FROM pos WHERE event = 'SparkListenerJobStart'
),
je AS (
  SELECT log_id, TRY_CAST(json_extract_string(line, '$."Job ID"') AS BIGINT) AS job_id, (part, line_no, file_path) AS o,
    TRY_CAST(json_extract_string(line, '$."Completion Time"') AS BIGINT) AS completed_ms,
    json_extract_string(line, '$."Job Result".Result') AS result
  FROM pos WHERE event = 'SparkListenerJobEnd'
),
s AS (
  SELECT log_id, job_id, min(o) AS o, arg_min_null(submitted_ms, o) AS submitted_ms,
    arg_min_null(stages, o) AS stages, arg_min_null(execution_id, o) AS execution_id
  FROM js GROUP BY ALL
),
t AS (
  SELECT s.log_id, s.job_id, arg_min_null(je.completed_ms, je.o) AS completed_ms, arg_min_null(je.result, je.o) AS result
  FROM s JOIN je ON je.log_id = s.log_id AND je.job_id = s.job_id AND je.o > s.o GROUP BY ALL
)
SELECT s.log_id, s.job_id, s.execution_id, s.submitted_ms, t.completed_ms, t.completed_ms - s.submitted_ms AS duration_ms,
  CAST(s.stages AS INTEGER) AS stages, t.result, COALESCE(t.result IS NOT NULL AND t.result <> 'JobSucceeded', false) AS failed
FROM s LEFT JOIN t ON t.log_id = s.log_id AND t.job_id IS NOT DISTINCT FROM s.job_id"""
