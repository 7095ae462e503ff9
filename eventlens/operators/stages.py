"""Completed stages: flattening, accumulable totals and summed stage time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions.keys import numeric_value
from eventlens.operators.parse import LINES_SQL, events_of, pos_struct
from eventlens.operators.segment import (
    BLOCK_LINES,
    EVENTS_SQL,
    POSITION_SQL,
    attach_execution_by_id,
    segment_lines,
)

_INFO = "e.`Stage Info`"


def stage_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """StageCompleted lines flattened: position, ids, times, failure, accumulables."""
    st = events_of(parsed, S.STAGE_COMPLETED, keep)
    return st.select(
        "log_id",
        "part",
        "line_no",
        "file_path",
        *keep,
        F.col(f"{_INFO}.`Stage ID`").alias("stage_id"),
        F.col(f"{_INFO}.`Stage Attempt ID`").alias("attempt"),
        F.col(f"{_INFO}.`Number of Tasks`").alias("num_tasks"),
        F.col(f"{_INFO}.`Submission Time`").alias("submitted_ms"),
        F.col(f"{_INFO}.`Completion Time`").alias("completed_ms"),
        F.col(f"{_INFO}.`Failure Reason`").alias("failure_reason"),
        F.col(f"{_INFO}.Accumulables").alias("accs"),
    ).withColumn("duration_ms", F.col("completed_ms") - F.col("submitted_ms"))


def _stage_payload() -> dict:
    """Flattened StageCompleted fields, as expressions over the parsed struct."""
    return {
        "stage_id": F.col(f"{_INFO}.`Stage ID`"),
        "attempt": F.col(f"{_INFO}.`Stage Attempt ID`"),
        "num_tasks": F.col(f"{_INFO}.`Number of Tasks`"),
        "submitted_ms": F.col(f"{_INFO}.`Submission Time`"),
        "completed_ms": F.col(f"{_INFO}.`Completion Time`"),
        "duration_ms": F.col(f"{_INFO}.`Completion Time`") - F.col(f"{_INFO}.`Submission Time`"),
        "failure_reason": F.col(f"{_INFO}.`Failure Reason`"),
    }


def _stage_lines(parsed: DataFrame, payload: dict, block_lines: int) -> DataFrame:
    return segment_lines(parsed, (S.STAGE_COMPLETED,), S.STAGE_COMPLETED_SCHEMA, payload, block_lines)


def completed_stages(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per StageCompleted line, failed and repeated ones included, with
    its execution by position."""
    accs = F.col(f"{_INFO}.Accumulables")
    payload = {**_stage_payload(), "accumulables": F.when(accs.isNull(), 0).otherwise(F.size(accs)).cast("int")}
    seg = _stage_lines(parsed, payload, block_lines)
    return seg.select(
        "log_id",
        "part",
        "line_no",
        "execution_id",
        "stage_id",
        "attempt",
        "num_tasks",
        "submitted_ms",
        "completed_ms",
        "duration_ms",
        "failure_reason",
        "accumulables",
    )


def _explode_accumulables(st: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    return st.select(*extra, F.posexplode("accs").alias("idx", "acc")).select(
        *extra,
        F.col("idx").cast("int").alias("idx"),
        F.col("acc.ID").alias("acc_id"),
        F.col("acc.Name").alias("name"),
        F.col("acc.Value").alias("raw_value"),
        numeric_value(F.col("acc.Value")).alias("value"),
    )


def stage_accumulables(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per accumulable of each completed stage, in list order."""
    p = _stage_payload()
    payload = {"stage_id": p["stage_id"], "attempt": p["attempt"], "accs": F.col(f"{_INFO}.Accumulables")}
    seg = _stage_lines(parsed, payload, block_lines)
    keys = ("log_id", "part", "line_no", "execution_id", "stage_id", "attempt")
    return _explode_accumulables(seg, keys).select(
        "log_id", "part", "line_no", "idx", "execution_id", "stage_id", "attempt",
        "acc_id", "name", "raw_value", "value",
    )


def _name_values(st: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Accumulables as compact ``(name, value)`` arrays, so that only names and
    decimals travel through a shuffle."""
    return st.select(
        *keys,
        F.transform(
            "accs", lambda a: F.struct(a["Name"].alias("n"), numeric_value(a["Value"]).alias("v"))
        ).alias("nv"),
    )


def sum_by_name(nv: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per ``keys`` and name, the sum over compact accumulables in ``nv``."""
    return (
        nv.select(*keys, F.inline("nv"))
        .groupBy(*keys, F.col("n").alias("name"))
        .agg(F.sum("v").cast(S.VALUE_TYPE).alias("value"))
    )


def compact_accumulables(accs) -> F.Column:
    """Names and numeric values only, so that little travels through a shuffle."""
    return F.transform(accs, lambda a: F.struct(a["Name"].alias("n"), numeric_value(a["Value"]).alias("v")))


def stage_metric_totals(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per SQL execution (by position) and accumulable name, the sum of numeric
    values over the execution's completed stages; NULL when none is numeric.

    Accumulables travel through the segmentation shuffle as compact
    ``(name, value)`` arrays; the sum is combined map-side afterwards.
    """
    payload = {"nv": compact_accumulables(F.col(f"{_INFO}.Accumulables"))}
    seg = _stage_lines(parsed, payload, block_lines).filter(F.col("execution_id").isNotNull())
    return sum_by_name(seg, ("log_id", "execution_id"))


def log_stage_totals(parsed: DataFrame) -> DataFrame:
    """Per log and accumulable name, the sum over all completed stages of the
    log, inside executions or not; no segmentation is needed."""
    return sum_by_name(_name_values(stage_rows(parsed), ("log_id",)), ("log_id",))


def stage_elapsed(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per SQL execution (by position): completed stages and summed stage time
    (completion minus submission; not wall-clock time)."""
    payload = {"duration_ms": _stage_payload()["duration_ms"]}
    seg = _stage_lines(parsed, payload, block_lines).filter(F.col("execution_id").isNotNull())
    return seg.groupBy("log_id", "execution_id").agg(
        F.count(F.lit(1)).alias("stages"), F.sum("duration_ms").alias("elapsed_ms")
    )


def log_elapsed(parsed: DataFrame) -> DataFrame:
    """Per log: completed stages and their summed stage time, every line counted."""
    return (
        stage_rows(parsed)
        .groupBy("log_id")
        .agg(F.count(F.lit(1)).alias("stages"), F.sum("duration_ms").alias("elapsed_ms"))
    )


def metric_value_quality(parsed: DataFrame, examples: int = 3) -> DataFrame:
    """Per accumulable name: counts of numeric, non-numeric, missing and
    negative values, the largest value and the smallest non-numeric samples.

    The samples are found by repeated ``min`` aggregations over the distinct
    non-numeric values, so no name's values are ever gathered in one place.
    """
    acc = _explode_accumulables(stage_rows(parsed), ())
    stats = acc.groupBy("name").agg(
        F.count(F.lit(1)).alias("values"),
        F.count("value").alias("numeric"),
        F.count_if(F.col("raw_value").isNull()).alias("missing"),
        F.count_if(F.col("raw_value").isNotNull() & F.col("value").isNull()).alias("non_numeric"),
        F.count_if(F.col("value") < 0).alias("negative"),
        F.max("value").alias("max_value"),
    )
    bad = (
        acc.filter(F.col("raw_value").isNotNull() & F.col("value").isNull())
        .select("name", F.col("raw_value").alias("raw"))
        .distinct()
    )
    picked = None
    remaining = bad
    for i in range(examples):
        m = remaining.groupBy("name").agg(F.min("raw").alias(f"x{i}"))
        m = m.withColumnRenamed("name", "_name")  # a missing name is a name like any other
        same = F.col("name").eqNullSafe(F.col("_name"))
        picked = m.withColumnRenamed("_name", "name") if picked is None else picked.join(m, same, "left").drop("_name")
        if i + 1 < examples:
            remaining = remaining.join(m, same).filter(F.col("raw") > F.col(f"x{i}")).select("name", "raw")
    sample = picked.select(
        "name",
        F.filter(F.array(*[F.col(f"x{i}") for i in range(examples)]), lambda x: x.isNotNull()).alias("examples"),
    )
    return (
        stats.join(sample, stats["name"].eqNullSafe(sample["name"]), "left")
        .select(
            stats["name"],
            "values",
            "numeric",
            "missing",
            "non_numeric",
            "negative",
            "max_value",
            F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
        )
    )


def stage_retries(parsed: DataFrame) -> DataFrame:
    """Stages that completed more than one attempt or failed one, with the
    reason of the lowest failed attempt and the time the failed attempts took.
    Identical repeated lines count once."""
    st = stage_rows(parsed, keep=("line",))
    # Identical lines are found by a 128-bit digest, so raw text never travels.
    st = st.groupBy("log_id", F.md5("line").alias("_digest")).agg(
        F.min_by(
            F.struct("stage_id", "attempt", "submitted_ms", "completed_ms", "failure_reason", "duration_ms"),
            pos_struct(),
        ).alias("s")
    ).select("log_id", "s.*")
    failed = F.col("failure_reason").isNotNull()
    groups = st.groupBy("log_id", "stage_id").agg(
        F.count_distinct("attempt").alias("attempts"),
        F.count_distinct(F.when(failed, F.col("attempt"))).alias("failed_attempts"),
        F.min_by(F.col("failure_reason"), F.when(failed, F.col("attempt"))).alias("first_failure"),
        F.sum(F.when(failed, F.col("duration_ms"))).alias("lost_ms"),
        F.min("attempt").alias("attempt"),
        F.count_if(failed).alias("_failures"),
    )
    groups = groups.filter((F.col("attempts") > 1) | (F.col("_failures") > 0))
    return attach_execution_by_id(groups, parsed).select(
        "log_id", "stage_id", "execution_id", "attempts", "failed_attempts", "first_failure", "lost_ms"
    )


def stage_busy_time(parsed: DataFrame) -> DataFrame:
    """Per SQL execution (by id): the time covered by at least one running
    stage, next to the summed stage time.

    Intervals are swept in start order within each execution; an interval adds
    only the part of it beyond the furthest end seen so far.
    """
    st = stage_rows(parsed).select("log_id", "stage_id", "attempt", "submitted_ms", "completed_ms")
    st = st.filter(
        F.col("submitted_ms").isNotNull()
        & F.col("completed_ms").isNotNull()
        & (F.col("completed_ms") >= F.col("submitted_ms"))
    )
    st = attach_execution_by_id(st, parsed).filter(F.col("execution_id").isNotNull())
    # Repeated lines count once in the union, each time in the sum.
    per = st.groupBy("log_id", "execution_id", "submitted_ms", "completed_ms").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("log_id", "execution_id").orderBy("submitted_ms", "completed_ms")
    reach = F.max("completed_ms").over(w.rowsBetween(Window.unboundedPreceding, -1))
    per = per.withColumn(
        "_new",
        F.greatest(
            F.lit(0).cast("bigint"),
            F.col("completed_ms") - F.greatest(F.col("submitted_ms"), F.coalesce(reach, F.col("submitted_ms"))),
        ),
    )
    return per.groupBy("log_id", "execution_id").agg(
        F.sum("n").alias("intervals"),
        F.min("submitted_ms").alias("first_ms"),
        F.max("completed_ms").alias("last_ms"),
        F.sum("_new").alias("busy_ms"),
        F.sum((F.col("completed_ms") - F.col("submitted_ms")) * F.col("n")).alias("summed_ms"),
    )


def skipped_stages(parsed: DataFrame) -> DataFrame:
    """Per job, stage ids announced at job start that never completed in the log."""
    jobs = events_of(parsed, S.JOB_START).select(
        "log_id",
        F.col("e.`Job ID`").alias("job_id"),
        pos_struct().alias("pos"),
        F.struct(
            F.col("e.`Stage IDs`").alias("ids"),
            F.col("e.Properties").getItem("spark.sql.execution.id").try_cast("bigint").alias("xid"),
        ).alias("j"),
    )
    first = jobs.groupBy("log_id", "job_id").agg(F.min_by("j", "pos").alias("j"))
    announced = first.select(
        "log_id", "job_id", F.explode("j.ids").alias("stage_id"), F.col("j.xid").alias("execution_id")
    ).dropDuplicates(["log_id", "job_id", "stage_id"])
    done = stage_rows(parsed).select("log_id", "stage_id").distinct()
    return announced.join(done, ["log_id", "stage_id"], "left_anti").select(
        "log_id", "job_id", "stage_id", "execution_id"
    )


def stage_accumulable_consistency(parsed: DataFrame, metric: str = "internal.metrics.executorRunTime") -> DataFrame:
    """Per stage attempt, whether the stage's run-time accumulable equals the
    sum of its distinct tasks' run times."""
    st = stage_rows(parsed).select(
        "log_id",
        "stage_id",
        "attempt",
        pos_struct().alias("pos"),
        numeric_value(
            F.get(F.filter("accs", lambda a: a["Name"] == F.lit(metric)), 0)["Value"]
        ).alias("v"),
    )
    stages = st.groupBy("log_id", "stage_id", "attempt").agg(F.min_by("v", "pos").alias("stage_run_ms"))
    tasks = events_of(parsed, S.TASK_END, keep=("line",)).select(
        "log_id",
        "line",
        F.col("e.`Stage ID`").alias("stage_id"),
        F.col("e.`Stage Attempt ID`").alias("attempt"),
        F.col("e.`Task Metrics`.`Executor Run Time`").alias("run"),
    )
    distinct_tasks = tasks.groupBy("log_id", "stage_id", "attempt", F.md5("line").alias("_digest")).agg(
        F.first("run").alias("run")
    )
    per = distinct_tasks.groupBy("log_id", "stage_id", "attempt").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("run").alias("task_run_ms")
    )
    out = stages.join(per, ["log_id", "stage_id", "attempt"], "left")
    return out.select(
        "log_id",
        "stage_id",
        "attempt",
        F.coalesce("tasks", F.lit(0)).alias("tasks"),
        "stage_run_ms",
        "task_run_ms",
        F.coalesce(F.col("stage_run_ms") == F.col("task_run_ms"), F.lit(False)).alias("consistent"),
    )


# Reference SQL (DuckDB) for the stage reports, over a ``log_lines`` view.
_STAGES_SQL = f"""WITH {LINES_SQL}, {POSITION_SQL},
st AS (
  SELECT log_id, part, line_no, file_path, execution_id, line,
    TRY_CAST(json_extract_string(line, '$."Stage Info"."Submission Time"') AS BIGINT) AS submitted_ms,
    TRY_CAST(json_extract_string(line, '$."Stage Info"."Completion Time"') AS BIGINT) AS completed_ms
  FROM pos WHERE event = 'SparkListenerStageCompleted'
),
acc AS (
  SELECT log_id, execution_id, json_extract_string(a, '$.Name') AS name,
    TRY_CAST(json_extract_string(a, '$.Value') AS DECIMAL(38,6)) AS value
  FROM (SELECT log_id, execution_id,
          unnest(json_extract(line, '$."Stage Info".Accumulables')::JSON[]) AS a FROM st)
)"""

STAGE_METRIC_TOTALS_SQL = _STAGES_SQL + """
SELECT log_id, execution_id, name, CAST(SUM(value) AS DECIMAL(38,6)) AS value
FROM acc WHERE execution_id IS NOT NULL GROUP BY ALL"""

LOG_STAGE_TOTALS_SQL = _STAGES_SQL + """
SELECT log_id, name, CAST(SUM(value) AS DECIMAL(38,6)) AS value FROM acc GROUP BY ALL"""

STAGE_ELAPSED_SQL = _STAGES_SQL + """
SELECT log_id, execution_id, COUNT(*) AS stages, CAST(SUM(completed_ms - submitted_ms) AS BIGINT) AS elapsed_ms
FROM st WHERE execution_id IS NOT NULL GROUP BY ALL"""

LOG_ELAPSED_SQL = _STAGES_SQL + """
SELECT log_id, COUNT(*) AS stages, CAST(SUM(completed_ms - submitted_ms) AS BIGINT) AS elapsed_ms
FROM st GROUP BY ALL"""

COMPLETED_STAGES_SQL = f"""WITH {LINES_SQL}, {POSITION_SQL}
SELECT log_id, part, line_no, execution_id,
  TRY_CAST(json_extract_string(line, '$."Stage Info"."Stage ID"') AS BIGINT) AS stage_id,
  TRY_CAST(json_extract_string(line, '$."Stage Info"."Stage Attempt ID"') AS INTEGER) AS attempt,
  TRY_CAST(json_extract_string(line, '$."Stage Info"."Number of Tasks"') AS INTEGER) AS num_tasks,
  TRY_CAST(json_extract_string(line, '$."Stage Info"."Submission Time"') AS BIGINT) AS submitted_ms,
  TRY_CAST(json_extract_string(line, '$."Stage Info"."Completion Time"') AS BIGINT) AS completed_ms,
  TRY_CAST(json_extract_string(line, '$."Stage Info"."Completion Time"') AS BIGINT)
    - TRY_CAST(json_extract_string(line, '$."Stage Info"."Submission Time"') AS BIGINT) AS duration_ms,
  json_extract_string(line, '$."Stage Info"."Failure Reason"') AS failure_reason,
  CAST(COALESCE(json_array_length(json_extract(line, '$."Stage Info".Accumulables')), 0) AS INTEGER) AS accumulables
FROM pos WHERE event = 'SparkListenerStageCompleted'"""

_REF = f"WITH {LINES_SQL}, {POSITION_SQL}, {EVENTS_SQL}"

STAGE_ACCUMULABLES_SQL = f"""{_REF},
acc AS (
  SELECT log_id, part, line_no, pos_exec, stage_id, attempt,
    unnest(json_extract(line, '$."Stage Info".Accumulables')::JSON[]) AS a,
    generate_subscripts(json_extract(line, '$."Stage Info".Accumulables')::JSON[], 1) - 1 AS idx
  FROM stg
)
SELECT log_id, part, line_no, CAST(idx AS INTEGER) AS idx, pos_exec AS execution_id, stage_id, attempt,
  TRY_CAST(json_extract_string(a, '$.ID') AS BIGINT) AS acc_id,
  json_extract_string(a, '$.Name') AS name,
  json_extract_string(a, '$.Value') AS raw_value,
  TRY_CAST(json_extract_string(a, '$.Value') AS DECIMAL(38,6)) AS value
FROM acc"""

STAGE_RETRIES_SQL = f"""{_REF},
d AS (
  SELECT log_id, arg_min(stage_id, o) AS stage_id, arg_min(attempt, o) AS attempt,
    arg_min_null(sub_ms, o) AS sub_ms, arg_min_null(comp_ms, o) AS comp_ms, arg_min_null(failure, o) AS failure
  FROM stg GROUP BY log_id, line
),
g AS (
  SELECT log_id, stage_id, COUNT(DISTINCT attempt) AS attempts,
    COUNT(DISTINCT attempt) FILTER (WHERE failure IS NOT NULL) AS failed_attempts,
    arg_min(failure, attempt) FILTER (WHERE failure IS NOT NULL) AS first_failure,
    CAST(SUM(comp_ms - sub_ms) FILTER (WHERE failure IS NOT NULL) AS BIGINT) AS lost_ms,
    MIN(attempt) AS low, COUNT(*) FILTER (WHERE failure IS NOT NULL) AS failures
  FROM d GROUP BY ALL
)
SELECT g.log_id, g.stage_id, w.id_exec AS execution_id, attempts, failed_attempts, first_failure, lost_ms
FROM g LEFT JOIN owners w ON w.log_id = g.log_id AND w.stage_id = g.stage_id AND w.attempt = g.low
WHERE attempts > 1 OR failures > 0"""

SKIPPED_STAGES_SQL = f"""{_REF},
jobs AS (
  SELECT log_id, TRY_CAST(json_extract_string(line, '$."Job ID"') AS BIGINT) AS job_id,
    (part, line_no, file_path) AS o,
    json_extract(line, '$."Stage IDs"') AS ids,
    TRY_CAST(json_extract_string(line, '$.Properties."spark.sql.execution.id"') AS BIGINT) AS xid
  FROM pos WHERE event = 'SparkListenerJobStart'
),
firsts AS (SELECT log_id, job_id, arg_min(ids, o) AS ids, arg_min_null(xid, o) AS xid FROM jobs GROUP BY ALL),
listed AS (
  SELECT DISTINCT log_id, job_id, TRY_CAST(unnest(ids::JSON[]) AS BIGINT) AS stage_id, xid FROM firsts
)
SELECT l.log_id, l.job_id, l.stage_id, l.xid AS execution_id FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM stg s WHERE s.log_id = l.log_id AND s.stage_id = l.stage_id)"""

METRIC_VALUE_QUALITY_SQL = f"""{_REF},
acc AS (
  SELECT json_extract_string(a, '$.Name') AS name, json_extract_string(a, '$.Value') AS raw,
    TRY_CAST(json_extract_string(a, '$.Value') AS DECIMAL(38,6)) AS value
  FROM (SELECT unnest(json_extract(line, '$."Stage Info".Accumulables')::JSON[]) AS a FROM stg)
),
bad AS (SELECT DISTINCT name, raw FROM acc WHERE raw IS NOT NULL AND value IS NULL)
SELECT name, COUNT(*) AS "values", COUNT(value) AS numeric,
  COUNT(*) FILTER (WHERE raw IS NULL) AS missing,
  COUNT(*) FILTER (WHERE raw IS NOT NULL AND value IS NULL) AS non_numeric,
  COUNT(*) FILTER (WHERE value < 0) AS negative,
  MAX(value) AS max_value,
  COALESCE((SELECT list(b.raw ORDER BY b.raw COLLATE "C")[1:3] FROM bad b WHERE b.name IS NOT DISTINCT FROM acc.name),
           []::VARCHAR[]) AS examples
FROM acc GROUP BY name"""

STAGE_BUSY_TIME_SQL = f"""{_REF},
iv AS (
  SELECT s.log_id, w.id_exec AS execution_id, s.sub_ms, s.comp_ms FROM stg s
  JOIN owners w USING (log_id, stage_id, attempt)
  WHERE w.id_exec IS NOT NULL AND s.sub_ms IS NOT NULL AND s.comp_ms IS NOT NULL AND s.comp_ms >= s.sub_ms
),
swept AS (
  SELECT *, MAX(comp_ms) OVER (PARTITION BY log_id, execution_id ORDER BY sub_ms, comp_ms
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM (SELECT DISTINCT log_id, execution_id, sub_ms, comp_ms FROM iv)
),
busy AS (
  SELECT log_id, execution_id,
    SUM(GREATEST(0, comp_ms - GREATEST(sub_ms, COALESCE(reach, sub_ms)))) AS busy_ms
  FROM swept GROUP BY ALL
)
SELECT i.log_id, i.execution_id, COUNT(*) AS intervals, MIN(sub_ms) AS first_ms, MAX(comp_ms) AS last_ms,
  CAST(ANY_VALUE(b.busy_ms) AS BIGINT) AS busy_ms, CAST(SUM(comp_ms - sub_ms) AS BIGINT) AS summed_ms
FROM iv i JOIN busy b USING (log_id, execution_id) GROUP BY i.log_id, i.execution_id"""

STAGE_ACCUMULABLE_CONSISTENCY_SQL = f"""{_REF},
st AS (
  SELECT log_id, stage_id, attempt, arg_min_null(
    TRY_CAST(json_extract_string(list_filter(json_extract(line, '$."Stage Info".Accumulables')::JSON[],
      lambda x: json_extract_string(x, '$.Name') = 'internal.metrics.executorRunTime')[1], '$.Value') AS DECIMAL(38,6)), o)
    AS stage_run_ms
  FROM stg GROUP BY ALL
),
tk AS (
  SELECT log_id, stage_id, attempt, COUNT(*) AS tasks, CAST(SUM(run_ms) AS BIGINT) AS task_run_ms
  FROM (SELECT DISTINCT log_id, stage_id, attempt, line, run_ms FROM tsk) GROUP BY ALL
)
SELECT s.log_id, s.stage_id, s.attempt, COALESCE(t.tasks, 0) AS tasks, s.stage_run_ms, t.task_run_ms,
  COALESCE(s.stage_run_ms = t.task_run_ms, false) AS consistent
FROM st s LEFT JOIN tk t ON t.log_id = s.log_id AND t.stage_id IS NOT DISTINCT FROM s.stage_id
  AND t.attempt IS NOT DISTINCT FROM s.attempt"""

HOURLY_STAGE_TIME_SQL = f"""{_REF}
SELECT CAST(floor(comp_ms / 3600000) * 3600000 AS BIGINT) AS hour_start_ms, COUNT(*) AS stages,
  COUNT(DISTINCT log_id) AS logs, CAST(SUM(comp_ms - sub_ms) AS BIGINT) AS summed_ms
FROM stg WHERE comp_ms IS NOT NULL GROUP BY ALL"""
