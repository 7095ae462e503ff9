"""SQL executions: their Start events, names, extent and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions import names as N
from eventlens.operators.parse import LINES_SQL, events_of, lines_of, pos_struct
from eventlens.operators.segment import (
    BLOCK_LINES,
    EVENTS_SQL,
    POSITION_SQL,
    attach_execution_by_id,
    segment_lines,
)
from eventlens.operators.stages import stage_rows

DEFAULT_MARKER = "--tag_"


def start_rows(parsed: DataFrame) -> DataFrame:
    """Start lines: position, execution id, decoded description and start time."""
    return events_of(parsed, S.SQL_START, keep=("exec_ref",)).select(
        "log_id",
        "part",
        "line_no",
        "file_path",
        F.col("exec_ref").alias("execution_id"),
        F.col("e.description").alias("description"),
        F.col("e.time").alias("start_ms"),
    )


def end_rows(parsed: DataFrame) -> DataFrame:
    """End lines: position, execution id, end time and error message."""
    return events_of(parsed, S.SQL_END, keep=("exec_ref",)).select(
        "log_id",
        pos_struct().alias("pos"),
        F.col("exec_ref").alias("execution_id"),
        F.col("e.time").alias("end_ms"),
        F.col("e.errorMessage").alias("error"),
    )


def sql_executions(parsed: DataFrame) -> DataFrame:
    """One row per Start line with its description and both execution names."""
    s = start_rows(parsed)
    return s.select(
        "log_id",
        "part",
        "line_no",
        "execution_id",
        "description",
        "start_ms",
        N.execution_name("execution_id", "description").alias("exec_name"),
        N.tagged_execution_name("execution_id", "description").alias("tagged_name"),
    )


def first_starts(parsed: DataFrame) -> DataFrame:
    """Per (log_id, execution_id), its first Start line in log order:
    ``description, start_ms, pos``."""
    s = start_rows(parsed).select(
        "log_id", "execution_id", pos_struct().alias("pos"), F.struct("description", "start_ms").alias("s")
    )
    return s.groupBy("log_id", "execution_id").agg(
        F.min_by("s", "pos").alias("s"), F.min("pos").alias("pos")
    ).select("log_id", "execution_id", "pos", "s.description", "s.start_ms")


def execution_labels(parsed: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Every naming key of each SQL execution, from its first Start line."""
    f = first_starts(parsed)
    out = f.select(
        "log_id",
        "execution_id",
        N.execution_name("execution_id", "description").alias("exec_name"),
        N.tagged_execution_name("execution_id", "description").alias("tagged_name"),
        N.query_tag("description").alias("tag"),
    )
    label = N.query_label("exec_name")
    return out.select(
        "log_id",
        "execution_id",
        "exec_name",
        "tagged_name",
        F.when(label != "", label)
        .otherwise(F.concat(F.lit("execId"), F.col("execution_id").cast("string")))
        .alias("query_label"),
        "tag",
        N.tag_label("tag", marker).alias("tag_label"),
    )


def execution_extent(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per execution by position: lines owned, completed stages owned and
    whether it owns an End line, from one scan in which only Start, End and
    StageCompleted lines are parsed."""
    kind = F.col("e.Event")
    seg = segment_lines(
        parsed, (S.STAGE_COMPLETED,), "", {"kind": kind}, block_lines, every_line=True
    ).filter(F.col("execution_id").isNotNull())
    return seg.groupBy("log_id", "execution_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == S.STAGE_COMPLETED).alias("completed_stages"),
        (F.count_if(F.col("kind") == S.SQL_END) > 0).alias("has_end"),
    )


def executions_with_stages(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Executions (by position) owning at least one completed stage, with the
    number of completed stage lines and of submitted attempts that never
    completed within the execution."""
    info = "e.`Stage Info`"
    seg = segment_lines(
        parsed,
        (S.STAGE_SUBMITTED, S.STAGE_COMPLETED),
        S.STAGE_COMPLETED_SCHEMA,
        {
            "done": F.col("e.Event") == S.STAGE_COMPLETED,
            "stage_id": F.col(f"{info}.`Stage ID`"),
            "attempt": F.col(f"{info}.`Stage Attempt ID`"),
        },
        block_lines,
    ).filter(F.col("execution_id").isNotNull())
    key = ["log_id", "execution_id", "stage_id", "attempt"]
    completed = seg.filter("done")
    per_exec = completed.groupBy("log_id", "execution_id").agg(F.count(F.lit(1)).alias("completed_stages"))
    pending = (
        seg.filter(~F.col("done"))
        .join(completed.select(*key).distinct(), key, "left_anti")
        .groupBy("log_id", "execution_id")
        .agg(F.count(F.lit(1)).alias("submitted_only"))
    )
    return per_exec.join(pending, ["log_id", "execution_id"], "left").select(
        "log_id", "execution_id", "completed_stages", F.coalesce("submitted_only", F.lit(0)).alias("submitted_only")
    )


def stageless_executions(parsed: DataFrame, block_lines: int = BLOCK_LINES, extent: DataFrame | None = None) -> DataFrame:
    """Executions with a Start line that own no completed stage by position,
    which per-execution reports skip.  ``extent`` is that of ``execution_extent``
    where it is known already."""
    f = first_starts(parsed)
    ext = execution_extent(parsed, block_lines) if extent is None else extent
    out = f.join(ext, ["log_id", "execution_id"], "left").filter(
        F.coalesce(F.col("completed_stages"), F.lit(0)) == 0
    )
    return out.select(
        "log_id",
        "execution_id",
        "description",
        F.coalesce("has_end", F.lit(False)).alias("has_end"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
    )


def first_end_after_start(parsed: DataFrame) -> DataFrame:
    """Per execution: its first Start and the first End with the same id after it."""
    f = first_starts(parsed)
    e = end_rows(parsed).withColumnRenamed("pos", "end_pos")
    joined = f.join(e, ["log_id", "execution_id"], "left").filter(
        F.col("end_pos").isNull() | (F.col("end_pos") > F.col("pos"))
    )
    firsts = joined.groupBy("log_id", "execution_id").agg(
        F.min_by(F.struct("end_ms", "error"), "end_pos").alias("end"), F.min("end_pos").alias("end_pos")
    )
    return f.join(firsts, ["log_id", "execution_id"], "left").select(
        "log_id", "execution_id", "pos", "start_ms", "end_pos",
        F.col("end.end_ms").alias("end_ms"), F.col("end.error").alias("error"),
    )


def execution_wall_clock(parsed: DataFrame) -> DataFrame:
    """Per execution: Start-to-End wall-clock time next to its summed stage
    time, stage and task counts (stages and tasks attributed by id)."""
    se = first_end_after_start(parsed)
    # Stage and task lines from one scan, counted per stage attempt before the
    # owner join, so the join sees one row per attempt.
    is_task = F.col("e.Event") == S.TASK_END
    info = "e.`Stage Info`"
    lines = lines_of(
        parsed,
        (S.STAGE_COMPLETED, S.TASK_END),
        "`Stage ID` BIGINT, `Stage Attempt ID` INT, `Stage Info` STRUCT<`Stage ID`: BIGINT, "
        "`Stage Attempt ID`: INT, `Submission Time`: BIGINT, `Completion Time`: BIGINT>",
    ).select(
        "log_id",
        F.when(is_task, F.col("e.`Stage ID`")).otherwise(F.col(f"{info}.`Stage ID`")).alias("stage_id"),
        F.when(is_task, F.col("e.`Stage Attempt ID`")).otherwise(F.col(f"{info}.`Stage Attempt ID`")).alias("attempt"),
        is_task.alias("is_task"),
        F.when(~is_task, F.col(f"{info}.`Completion Time`") - F.col(f"{info}.`Submission Time`")).alias("d"),
    )
    per = lines.groupBy("log_id", "stage_id", "attempt").agg(
        F.count_if(~F.col("is_task")).alias("stages"),
        F.sum("d").alias("summed"),
        F.count_if("is_task").alias("tasks"),
    )
    per = attach_execution_by_id(per, parsed).filter(F.col("execution_id").isNotNull())
    counts = per.groupBy("log_id", "execution_id").agg(
        F.sum("stages").cast("bigint").alias("stages"),
        F.sum("summed").cast("bigint").alias("summed_stage_ms"),
        F.sum("tasks").cast("bigint").alias("tasks"),
    )
    out = se.join(counts, ["log_id", "execution_id"], "left")
    return out.select(
        "log_id",
        "execution_id",
        "start_ms",
        "end_ms",
        (F.col("end_ms") - F.col("start_ms")).alias("wall_ms"),
        F.coalesce("stages", F.lit(0)).alias("stages"),
        F.coalesce("tasks", F.lit(0)).alias("tasks"),
        "summed_stage_ms",
        F.coalesce((F.col("error").isNotNull()) & (F.col("error") != ""), F.lit(False)).alias("failed"),
    )


def unterminated_executions(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Executions that started and have no End with the same id after their
    first Start, with the last time seen on their lines."""
    se = first_end_after_start(parsed).filter(F.col("end_pos").isNull())
    seg = segment_lines(
        parsed,
        None,
        "time BIGINT, `Finish Time` BIGINT, `Completion Time` BIGINT, `Task Info` STRUCT<`Finish Time`: BIGINT>, "
        "`Stage Info` STRUCT<`Completion Time`: BIGINT>",
        {
            "ms": F.greatest(
                F.col("e.time"), F.col("e.`Finish Time`"), F.col("e.`Completion Time`"), F.col("e.`Task Info`.`Finish Time`"),
                F.col("e.`Stage Info`.`Completion Time`"),
            )
        },
        block_lines,
    ).filter(F.col("execution_id").isNotNull())
    last = seg.groupBy("log_id", "execution_id").agg(F.max("ms").alias("last_line_ms"))
    return se.join(last, ["log_id", "execution_id"], "left").select(
        "log_id", "execution_id", "start_ms", "last_line_ms",
        F.endswith(F.col("log_id"), F.lit(".inprogress")).alias("in_progress"),
    )


def overlapping_executions(parsed: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Pairs of executions in one log whose Start-to-End ranges overlap.

    A range join: each interval is listed under every time bucket it touches,
    candidates meet only within a bucket, and a pair is reported only in the
    bucket holding the later of the two starts, so it appears once.
    """
    iv = execution_wall_clock(parsed).filter(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull())
    iv = iv.select("log_id", "execution_id", "start_ms", "end_ms").withColumn(
        "bucket",
        F.explode(
            F.sequence(
                F.floor(F.col("start_ms") / bucket_ms).cast("bigint"),
                F.floor(F.greatest(F.col("end_ms"), F.col("start_ms")) / bucket_ms).cast("bigint"),
            )
        ),
    )
    a = iv.alias("a")
    b = iv.alias("b")
    pairs = a.join(
        b,
        (F.col("a.log_id") == F.col("b.log_id"))
        & (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.execution_id") < F.col("b.execution_id"))
        & (F.col("a.start_ms") < F.col("b.end_ms"))
        & (F.col("b.start_ms") < F.col("a.end_ms"))
        & (F.floor(F.greatest(F.col("a.start_ms"), F.col("b.start_ms")) / bucket_ms) == F.col("a.bucket")),
    )
    return pairs.select(
        F.col("a.log_id").alias("log_id"),
        F.col("a.execution_id").alias("execution_a"),
        F.col("b.execution_id").alias("execution_b"),
        (F.least("a.end_ms", "b.end_ms") - F.greatest("a.start_ms", "b.start_ms")).alias("overlap_ms"),
        (
            ((F.col("a.start_ms") <= F.col("b.start_ms")) & (F.col("b.end_ms") <= F.col("a.end_ms")))
            | ((F.col("b.start_ms") <= F.col("a.start_ms")) & (F.col("a.end_ms") <= F.col("b.end_ms")))
        ).alias("nested"),
    )


def late_task_ends(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Task ends and stage completions whose execution by id differs from their
    execution by position, and whether that execution's End came before them."""
    from eventlens.operators.quality import stage_and_task_attribution

    rows = stage_and_task_attribution(parsed, block_lines).withColumnRenamed("execution_id", "id_execution_id")
    rows = rows.filter(
        F.col("id_execution_id").isNotNull() & ~F.col("id_execution_id").eqNullSafe(F.col("position_execution_id"))
    )
    ends = end_rows(parsed).groupBy("log_id", "execution_id").agg(F.min("pos").alias("end_pos"))
    rows = rows.join(
        ends.withColumnRenamed("execution_id", "id_execution_id"), ["log_id", "id_execution_id"], "left"
    )
    here = F.struct(F.col("part"), F.col("line_no"))
    return rows.select(
        "log_id", "part", "line_no", "event", "id_execution_id", "position_execution_id",
        F.coalesce(
            F.when(F.col("end_pos").isNotNull(), F.struct(F.col("end_pos.part"), F.col("end_pos.line_no")) < here),
            F.lit(False),
        ).alias("after_end"),
    )


# Reference SQL (DuckDB) for Start events and execution names, over a
# ``log_lines`` view.
_NAMES_SQL = """
  'execId' || CAST(execution_id AS VARCHAR) || '-'
    || substr(regexp_replace(COALESCE(description, ''), '[\\s"()*/:]', '', 'g'), 1, 20) AS exec_name,
  'execId' || CAST(execution_id AS VARCHAR) || '-sql'
    || replace(split_part(regexp_extract(COALESCE(description, ''), '^\\s*(\\S+)', 1), '_', 2), '-', '') AS tagged_name"""

_STARTS_SQL = f"""WITH {LINES_SQL},
starts AS (
  SELECT log_id, part, line_no, file_path, exec_ref AS execution_id,
    json_extract_string(line, '$.description') AS description,
    TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) AS start_ms
  FROM ev WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart'
)"""

SQL_EXECUTIONS_SQL = _STARTS_SQL + f"""
SELECT log_id, part, line_no, execution_id, description, start_ms, {_NAMES_SQL}
FROM starts"""

EXECUTION_LABELS_SQL = _STARTS_SQL + f""",
firsts AS (
  SELECT log_id, execution_id, arg_min_null(description, (part, line_no, file_path)) AS description
  FROM starts GROUP BY ALL
),
named AS (
  SELECT log_id, execution_id, {_NAMES_SQL},
    regexp_extract(COALESCE(description, ''), '^([^ |]*)', 1) AS tag
  FROM firsts
)
SELECT log_id, execution_id, exec_name, tagged_name,
  CASE WHEN regexp_extract(exec_name, '^.*execId[0-9]+-([A-Za-z0-9]*)', 1) <> ''
       THEN regexp_extract(exec_name, '^.*execId[0-9]+-([A-Za-z0-9]*)', 1)
       ELSE 'execId' || CAST(execution_id AS VARCHAR) END AS query_label,
  tag,
  CASE WHEN lower(tag) LIKE '--tag\\_%' ESCAPE '\\'
       THEN regexp_extract(substr(tag, 7), '^([A-Za-z0-9]*)', 1) END AS tag_label
FROM named"""


_REF = f"WITH {LINES_SQL}, {POSITION_SQL}, {EVENTS_SQL}"

EXECUTIONS_WITH_STAGES_SQL = f"""{_REF},
done AS (SELECT log_id, pos_exec AS execution_id, stage_id, attempt FROM stg WHERE pos_exec IS NOT NULL),
per AS (SELECT log_id, execution_id, COUNT(*) AS completed_stages FROM done GROUP BY ALL),
pending AS (
  SELECT s.log_id, s.pos_exec AS execution_id, COUNT(*) AS submitted_only FROM sub s
  WHERE s.pos_exec IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM done d WHERE d.log_id = s.log_id AND d.execution_id = s.pos_exec
      AND d.stage_id = s.stage_id AND d.attempt = s.attempt)
  GROUP BY ALL
)
SELECT p.log_id, p.execution_id, p.completed_stages, COALESCE(q.submitted_only, 0) AS submitted_only
FROM per p LEFT JOIN pending q USING (log_id, execution_id)"""

STAGELESS_EXECUTIONS_SQL = f"""{_REF},
owned AS (
  SELECT log_id, execution_id, COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE event = 'SparkListenerStageCompleted') AS stages,
    COUNT(*) FILTER (WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd') > 0 AS has_end
  FROM pos WHERE execution_id IS NOT NULL GROUP BY ALL
)
SELECT f.log_id, f.execution_id, f.description, COALESCE(w.has_end, false) AS has_end,
  COALESCE(w.lines, 0) AS lines
FROM first_starts f LEFT JOIN owned w USING (log_id, execution_id)
WHERE COALESCE(w.stages, 0) = 0"""

_FIRST_END_SQL = """
first_end AS (
  SELECT f.log_id, f.execution_id, f.start_ms, arg_min_null(e.end_ms, e.o) AS end_ms,
    arg_min_null(e.error, e.o) AS error, min(e.o) AS end_o
  FROM first_starts f LEFT JOIN ends e ON e.log_id = f.log_id AND e.execution_id = f.execution_id AND e.o > f.o
  GROUP BY ALL
)"""

EXECUTION_WALL_CLOCK_SQL = f"""{_REF}, {_FIRST_END_SQL},
st AS (
  SELECT s.log_id, w.id_exec AS execution_id, COUNT(*) AS stages, SUM(s.comp_ms - s.sub_ms) AS summed
  FROM stg s JOIN owners w USING (log_id, stage_id, attempt) WHERE w.id_exec IS NOT NULL GROUP BY ALL
),
tk AS (
  SELECT t.log_id, w.id_exec AS execution_id, COUNT(*) AS tasks
  FROM tsk t JOIN owners w USING (log_id, stage_id, attempt) WHERE w.id_exec IS NOT NULL GROUP BY ALL
)
SELECT f.log_id, f.execution_id, f.start_ms, f.end_ms, f.end_ms - f.start_ms AS wall_ms,
  COALESCE(st.stages, 0) AS stages, COALESCE(tk.tasks, 0) AS tasks,
  CAST(st.summed AS BIGINT) AS summed_stage_ms,
  COALESCE(f.error IS NOT NULL AND f.error <> '', false) AS failed
FROM first_end f LEFT JOIN st USING (log_id, execution_id) LEFT JOIN tk USING (log_id, execution_id)"""

UNTERMINATED_EXECUTIONS_SQL = f"""{_REF}, {_FIRST_END_SQL},
times AS (
  SELECT log_id, execution_id, MAX(GREATEST(
      TRY_CAST(json_extract_string(line, '$.time') AS BIGINT),
      TRY_CAST(json_extract_string(line, '$."Finish Time"') AS BIGINT),
      TRY_CAST(json_extract_string(line, '$."Completion Time"') AS BIGINT),
      TRY_CAST(json_extract_string(line, '$."Task Info"."Finish Time"') AS BIGINT),
      TRY_CAST(json_extract_string(line, '$."Stage Info"."Completion Time"') AS BIGINT))) AS last_line_ms
  FROM pos WHERE execution_id IS NOT NULL AND event IS NOT NULL
  GROUP BY ALL
)
SELECT f.log_id, f.execution_id, f.start_ms, t.last_line_ms, f.log_id LIKE '%.inprogress' AS in_progress
FROM first_end f LEFT JOIN times t USING (log_id, execution_id) WHERE f.end_o IS NULL"""

LATE_TASK_ENDS_SQL = f"""{_REF},
rows AS (
  SELECT log_id, part, line_no, o, 'SparkListenerTaskEnd' AS event, pos_exec, stage_id, attempt FROM tsk
  UNION ALL
  SELECT log_id, part, line_no, o, 'SparkListenerStageCompleted', pos_exec, stage_id, attempt FROM stg
)
SELECT r.log_id, r.part, r.line_no, r.event, w.id_exec AS id_execution_id, r.pos_exec AS position_execution_id,
  COALESCE((SELECT MIN(e.o) FROM ends e WHERE e.log_id = r.log_id AND e.execution_id = w.id_exec) < r.o, false) AS after_end
FROM rows r JOIN owners w USING (log_id, stage_id, attempt)
WHERE w.id_exec IS NOT NULL AND w.id_exec IS DISTINCT FROM r.pos_exec"""

OVERLAPPING_EXECUTIONS_SQL = f"""{_REF}, {_FIRST_END_SQL},
iv AS (SELECT log_id, execution_id, start_ms, end_ms FROM first_end WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL)
SELECT a.log_id, a.execution_id AS execution_a, b.execution_id AS execution_b,
  LEAST(a.end_ms, b.end_ms) - GREATEST(a.start_ms, b.start_ms) AS overlap_ms,
  (a.start_ms <= b.start_ms AND b.end_ms <= a.end_ms) OR (b.start_ms <= a.start_ms AND a.end_ms <= b.end_ms) AS nested
FROM iv a JOIN iv b ON a.log_id = b.log_id AND a.execution_id < b.execution_id
  AND a.start_ms < b.end_ms AND b.start_ms < a.end_ms"""

ANALYZE_EXECUTIONS_SQL = f"""{_REF},
acc AS (
  SELECT log_id, pos_exec AS execution_id, json_extract_string(a, '$.Name') AS name,
    TRY_CAST(json_extract_string(a, '$.Value') AS DECIMAL(38,6)) AS value
  FROM (SELECT log_id, pos_exec, unnest(json_extract(line, '$."Stage Info".Accumulables')::JSON[]) AS a FROM stg)
  WHERE pos_exec IS NOT NULL
)
SELECT a.log_id, a.execution_id,
  'execId' || CAST(a.execution_id AS VARCHAR) || '-'
    || substr(regexp_replace(COALESCE(f.description, ''), '[\\s"()*/:]', '', 'g'), 1, 20) AS exec_name,
  a.name, CAST(SUM(a.value) AS DECIMAL(38,6)) AS value
FROM acc a JOIN first_starts f USING (log_id, execution_id) GROUP BY ALL"""

FINISHED_EXECUTIONS_SQL = EXECUTION_WALL_CLOCK_SQL.replace(
    "FROM first_end f LEFT JOIN st USING", "FROM (SELECT * FROM first_end WHERE end_ms IS NOT NULL) f LEFT JOIN st USING"
)
