"""Reports over the ingested events table, for repeated reporting at scale.

``plans.ingest.ingest_event_logs`` parses the raw text once and writes a
columnar table, partitioned by log, holding each line's event, its execution
by position and the typed struct of its event type.  The reports below read
that table instead of the raw text: no JSON is parsed again, no segmentation
shuffle is needed, the event filter is pushed down to the Parquet scan, and
only the struct columns a report needs are read.  Their results equal the
same reports over the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions.keys import numeric_value
from eventlens.operators.tasks import TASK_COLUMNS


def read_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events table written by ``ingest_event_logs``."""
    return spark.read.parquet(f"{table_dir}/events")


def _stages(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event") == S.STAGE_COMPLETED).select(
        "log_id", "execution_id", F.col("stage_completed.`Stage Info`").alias("si")
    )


def stage_metric_totals(events: DataFrame) -> DataFrame:
    """Per execution and accumulable name, the sum of numeric values."""
    acc = _stages(events).filter(F.col("execution_id").isNotNull()).select(
        "log_id", "execution_id", F.explode("si.Accumulables").alias("a")
    )
    return acc.groupBy("log_id", "execution_id", F.col("a.Name").alias("name")).agg(
        F.sum(numeric_value(F.col("a.Value"))).cast(S.VALUE_TYPE).alias("value")
    )


def log_stage_totals(events: DataFrame) -> DataFrame:
    """Per log and accumulable name, the sum over all completed stages."""
    acc = _stages(events).select("log_id", F.explode("si.Accumulables").alias("a"))
    return acc.groupBy("log_id", F.col("a.Name").alias("name")).agg(
        F.sum(numeric_value(F.col("a.Value"))).cast(S.VALUE_TYPE).alias("value")
    )


def stage_elapsed(events: DataFrame) -> DataFrame:
    """Per execution: completed stages and summed stage time."""
    st = _stages(events).filter(F.col("execution_id").isNotNull())
    return st.groupBy("log_id", "execution_id").agg(
        F.count(F.lit(1)).alias("stages"),
        F.sum(F.col("si.`Completion Time`") - F.col("si.`Submission Time`")).alias("elapsed_ms"),
    )


def task_metrics(events: DataFrame) -> DataFrame:
    """One row per finished task with its metrics and execution."""
    t = events.filter(F.col("event") == S.TASK_END).select(
        "log_id", "part", "line_no", "execution_id", F.col("task_end").alias("e")
    )
    return t.select(
        "log_id",
        "part",
        "line_no",
        "execution_id",
        F.col("e.`Stage ID`").alias("stage_id"),
        F.col("e.`Task Info`.`Task ID`").alias("task_id"),
        *[F.col(src).alias(name) for name, src in TASK_COLUMNS],
    )


def _pos() -> F.Column:
    return F.struct("part", "line_no", "file_path")


def stage_owners(events: DataFrame) -> DataFrame:
    """Execution id of each stage attempt, from its first StageSubmitted."""
    sub = events.filter(F.col("event") == S.STAGE_SUBMITTED).select(
        "log_id",
        F.col("stage_submitted.`Stage Info`.`Stage ID`").alias("stage_id"),
        F.col("stage_submitted.`Stage Info`.`Stage Attempt ID`").alias("attempt"),
        F.col("stage_submitted.Properties").getItem("spark.sql.execution.id").try_cast("bigint").alias("xid"),
        _pos().alias("pos"),
    )
    return sub.groupBy("log_id", "stage_id", "attempt").agg(F.min_by("xid", "pos").alias("id_execution_id"))


def execution_shuffle_totals(events: DataFrame) -> DataFrame:
    """Per execution (by id): tasks, failures and shuffle, spill, run and CPU sums."""
    t = events.filter(F.col("event") == S.TASK_END).select(
        "log_id",
        F.col("task_end.`Stage ID`").alias("stage_id"),
        F.col("task_end.`Stage Attempt ID`").alias("attempt"),
        F.col("task_end.`Task Info`.Failed").alias("failed"),
        F.col("task_end.`Task Metrics`").alias("m"),
    )
    t = t.join(stage_owners(events), ["log_id", "stage_id", "attempt"]).filter(F.col("id_execution_id").isNotNull())
    out = t.groupBy("log_id", F.col("id_execution_id").alias("execution_id")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if("failed").alias("failed_tasks"),
        F.sum("m.`Shuffle Read Metrics`.`Remote Bytes Read`").alias("remote_bytes"),
        F.sum("m.`Shuffle Read Metrics`.`Local Bytes Read`").alias("local_bytes"),
        F.sum("m.`Shuffle Read Metrics`.`Total Records Read`").alias("records_read"),
        F.sum("m.`Shuffle Write Metrics`.`Shuffle Bytes Written`").alias("bytes_written"),
        F.sum("m.`Memory Bytes Spilled`").alias("memory_spilled"),
        F.sum("m.`Disk Bytes Spilled`").alias("disk_spilled"),
        F.sum("m.`Executor Run Time`").alias("run_time_ms"),
        F.sum("m.`Executor CPU Time`").alias("cpu_time_ns"),
    )
    return out.withColumn(
        "cpu_share",
        F.when(
            F.col("run_time_ms") != 0,
            F.col("cpu_time_ns").cast("double") / (F.col("run_time_ms").cast("double") * F.lit(1e6)),
        ),
    )


def completed_stages(events: DataFrame) -> DataFrame:
    """One row per StageCompleted line with its execution by position."""
    st = events.filter(F.col("event") == S.STAGE_COMPLETED).select(
        "log_id", "part", "line_no", "execution_id", F.col("stage_completed.`Stage Info`").alias("si")
    )
    return st.select(
        "log_id",
        "part",
        "line_no",
        "execution_id",
        F.col("si.`Stage ID`").alias("stage_id"),
        F.col("si.`Stage Attempt ID`").alias("attempt"),
        F.col("si.`Number of Tasks`").alias("num_tasks"),
        F.col("si.`Submission Time`").alias("submitted_ms"),
        F.col("si.`Completion Time`").alias("completed_ms"),
        (F.col("si.`Completion Time`") - F.col("si.`Submission Time`")).alias("duration_ms"),
        F.col("si.`Failure Reason`").alias("failure_reason"),
        F.when(F.col("si.Accumulables").isNull(), 0).otherwise(F.size("si.Accumulables")).cast("int").alias(
            "accumulables"
        ),
    )


def execution_wall_clock(events: DataFrame) -> DataFrame:
    """Per execution: Start-to-End time next to summed stage time, stage and
    task counts (by id)."""
    starts = events.filter(F.col("event") == S.SQL_START).select(
        "log_id",
        F.col("sql_start.executionId").try_cast("bigint").alias("execution_id"),
        _pos().alias("pos"),
        F.col("sql_start.time").alias("start_ms"),
    ).groupBy("log_id", "execution_id").agg(F.min_by("start_ms", "pos").alias("start_ms"), F.min("pos").alias("pos"))
    ends = events.filter(F.col("event") == S.SQL_END).select(
        "log_id",
        F.col("sql_end.executionId").try_cast("bigint").alias("execution_id"),
        _pos().alias("end_pos"),
        F.struct(F.col("sql_end.time").alias("end_ms"), F.col("sql_end.errorMessage").alias("error")).alias("end"),
    )
    first_end = (
        starts.join(ends, ["log_id", "execution_id"])
        .filter(F.col("end_pos") > F.col("pos"))
        .groupBy("log_id", "execution_id")
        .agg(F.min_by("end", "end_pos").alias("end"))
    )
    owners = stage_owners(events)
    st = (
        events.filter(F.col("event") == S.STAGE_COMPLETED)
        .select(
            "log_id",
            F.col("stage_completed.`Stage Info`.`Stage ID`").alias("stage_id"),
            F.col("stage_completed.`Stage Info`.`Stage Attempt ID`").alias("attempt"),
            (
                F.col("stage_completed.`Stage Info`.`Completion Time`")
                - F.col("stage_completed.`Stage Info`.`Submission Time`")
            ).alias("d"),
        )
        .join(owners, ["log_id", "stage_id", "attempt"])
        .filter(F.col("id_execution_id").isNotNull())
        .groupBy("log_id", F.col("id_execution_id").alias("execution_id"))
        .agg(F.count(F.lit(1)).alias("stages"), F.sum("d").alias("summed_stage_ms"))
    )
    tk = (
        events.filter(F.col("event") == S.TASK_END)
        .select(
            "log_id",
            F.col("task_end.`Stage ID`").alias("stage_id"),
            F.col("task_end.`Stage Attempt ID`").alias("attempt"),
        )
        .join(owners, ["log_id", "stage_id", "attempt"])
        .filter(F.col("id_execution_id").isNotNull())
        .groupBy("log_id", F.col("id_execution_id").alias("execution_id"))
        .agg(F.count(F.lit(1)).alias("tasks"))
    )
    out = (
        starts.join(first_end, ["log_id", "execution_id"], "left")
        .join(st, ["log_id", "execution_id"], "left")
        .join(tk, ["log_id", "execution_id"], "left")
    )
    return out.select(
        "log_id",
        "execution_id",
        "start_ms",
        F.col("end.end_ms").alias("end_ms"),
        (F.col("end.end_ms") - F.col("start_ms")).alias("wall_ms"),
        F.coalesce("stages", F.lit(0)).alias("stages"),
        F.coalesce("tasks", F.lit(0)).alias("tasks"),
        "summed_stage_ms",
        F.coalesce(F.col("end.error").isNotNull() & (F.col("end.error") != ""), F.lit(False)).alias("failed"),
    )
