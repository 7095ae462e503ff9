"""Attributing event-log lines to SQL executions.

By position: a line belongs to the execution of the nearest Start at or before
it in log order, unless an End lies strictly between them.  A Start always
takes its own id; an End belongs to the execution it closes only when no other
marker intervenes.  This is what splitting a log into per-execution files
does, without ever matching an End to its Start.

A window over a whole log would put one log, possibly a third of all data, in
one task.  Instead every log is cut into blocks of ``block_lines`` consecutive
line numbers.  Each block's last marker and Start count are aggregated
(map-side combined, one row per block), a small window over those block rows
gives each block the marker it inherits, and a window per block finishes the
job.  Only the rows asked about and the Start/End markers are shuffled, never
whole logs.

By id: a completed stage or finished task belongs to the
``spark.sql.execution.id`` property of the first StageSubmitted line of the
same stage attempt, which is right for overlapping executions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions.keys import as_bigint
from eventlens.operators.parse import LINES_SQL, events_of, lines_of, pos_struct, typed_lines
from eventlens.storage import stored

BLOCK_LINES = 1 << 20

# Segmentation state carried between lines: is the last marker a Start, its
# execution id, and its ordinal.
CARRY_TYPE = "struct<s: boolean, x: bigint, o: bigint>"

_KEYS = ["log_id", "part", "line_no", "file_path"]


def execution_markers(parsed: DataFrame) -> DataFrame:
    """Start and End lines with their position, kind and execution id."""
    return lines_of(parsed, (S.SQL_START, S.SQL_END), "").select(
        *_KEYS,
        (F.col("e.Event") == S.SQL_START).alias("_start"),
        F.col("exec_ref").alias("_xid"),
    )


def attach_execution_by_position(
    rows: DataFrame, parsed: DataFrame, block_lines: int = BLOCK_LINES, carry_in: DataFrame | None = None
) -> DataFrame:
    """Add ``execution_id`` and ``ordinal`` (0-based rank of the owning Start in
    its log) to rows that carry ``log_id, part, line_no, file_path``.

    ``parsed`` is the output of ``parse_lines`` over the whole logs the rows
    come from; only its Start and End lines are read.  ``carry_in`` (see
    ``position_state``) gives, per log, the state left by earlier lines of the
    log that are not in ``parsed``, as when a log arrives in parts.
    """
    return _segment(rows, parsed, block_lines, carry_in)[0]


def position_state(parsed: DataFrame, block_lines: int = BLOCK_LINES, carry_in: DataFrame | None = None) -> DataFrame:
    """Per log, the state after its last line: the last Start/End marker
    (``_carry``) and the number of Starts so far (``_starts``).  Feeding it as
    ``carry_in`` with the log's next lines continues the segmentation exactly."""
    return _segment(parsed.select(*_KEYS).limit(0), parsed, block_lines, carry_in)[1]


def _segment(rows: DataFrame, parsed: DataFrame, block_lines: int, carry_in: DataFrame | None):
    payload = [c for c in rows.columns if c not in _KEYS]
    markers = execution_markers(parsed)
    null_payload = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in payload]
    # Within one position a Start marker sorts before the row itself and an
    # End marker after it, so that a Start row sees its own id and an End row
    # sees the marker before it.
    u = rows.select(
        *_KEYS,
        F.lit(1).alias("_k"),
        F.lit(False).alias("_start"),
        F.lit(None).cast("bigint").alias("_xid"),
        *payload,
    ).unionByName(
        markers.select(
            *_KEYS,
            F.when(F.col("_start"), 0).otherwise(2).alias("_k"),
            "_start",
            "_xid",
            *null_payload,
        )
    )
    return _segment_entries(u, payload, block_lines, carry_in)


def segment_lines(
    parsed: DataFrame,
    events: tuple[str, ...] | None,
    schema: str,
    payload: dict,
    block_lines: int = BLOCK_LINES,
    carry_in: DataFrame | None = None,
    every_line: bool = False,
    parse_once: bool = False,
) -> DataFrame:
    """Lines of the given event types (None: any event; with ``every_line``: all lines)
    with ``payload`` columns (expressions over the parsed struct ``e``, which
    is NULL on lines of other types), their execution by position and ordinal.

    The input is read once: the Start and End lines that drive the
    segmentation are candidates of the same scan as the rows themselves, and
    only candidate lines are parsed. With ``parse_once`` they are stored when
    parsed, as the block summaries and the rows may otherwise parse them each.
    """
    wanted = None if events is None else tuple(dict.fromkeys((*events, S.SQL_START, S.SQL_END)))
    if every_line:
        c = typed_lines(parsed, wanted, schema)
        is_row = F.lit(True)
    else:
        c = lines_of(parsed, wanted, schema)
        is_row = F.lit(True) if events is None else F.coalesce(F.col("e.Event").isin(*events), F.lit(False)) if events else F.lit(False)
    ev = F.col("e.Event")
    is_start = F.coalesce(ev == S.SQL_START, F.lit(False))
    is_marker = F.coalesce(ev.isin(S.SQL_START, S.SQL_END), F.lit(False))
    names = list(payload)
    c = c.select(
        *_KEYS,
        "exec_ref",
        is_start.alias("_ev_start"),
        is_marker.alias("_ev_marker"),
        is_row.alias("_ev_row"),
        *[F.when(is_row, e).alias(n) for n, e in payload.items()],
    )
    marker_entry = F.struct(
        F.when(F.col("_ev_start"), 0).otherwise(2).alias("_k"),
        F.col("_ev_start").alias("_start"),
        F.col("exec_ref").alias("_xid"),
    )
    row_entry = F.struct(F.lit(1).alias("_k"), F.lit(False).alias("_start"), F.lit(None).cast("bigint").alias("_xid"))
    c = stored(c) if parse_once else c
    # Each candidate gives a marker entry, a row entry, or both (a Start that is
    # also a requested row); payload travels only with row entries.
    entries = F.filter(
        F.array(F.when(F.col("_ev_marker"), marker_entry), F.when(F.col("_ev_row"), row_entry)),
        lambda x: x.isNotNull(),
    )
    u = c.select(*_KEYS, *names, F.explode(entries).alias("_entry")).select(
        *_KEYS,
        "_entry._k",
        "_entry._start",
        "_entry._xid",
        *[F.when(F.col("_entry._k") == 1, F.col(n)).alias(n) for n in names],
    )
    return _segment_entries(u, names, block_lines, carry_in)[0]


def _segment_entries(u: DataFrame, payload: list, block_lines: int, carry_in: DataFrame | None):
    """Segment entries ``keys, _k, _start, _xid, payload``: ``_k`` is 0 for a
    Start marker, 1 for a row, 2 for an End marker."""
    u = u.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block_lines)).cast("bigint"))
    u = u.withColumn("_marker", F.col("_k") != 1)
    # One shuffle places every block in one partition; the block summaries and
    # the per-block window both read that same shuffle output.
    u = u.repartition("log_id", "part", "_blk")

    # One row per block: Start count and the last marker within it.
    # Counting the payload keeps the summary reading the same columns as the
    # window, so both share one shuffle instead of scanning the input twice.
    shared = [F.count(F.struct(*payload)).alias("_rows")] if payload else []
    blocks = u.groupBy("log_id", "part", "_blk").agg(
        *shared,
        F.count_if(F.col("_marker") & F.col("_start")).alias("_n_starts"),
        F.max(
            F.when(
                F.col("_marker"),
                F.struct(
                    F.col("line_no"), F.col("file_path"), F.col("_k"), F.col("_start"), F.col("_xid")
                ),
            )
        ).alias("_last"),
    )
    if carry_in is None:
        blocks = blocks.withColumn("_carry_in", F.lit(None).cast(CARRY_TYPE)).withColumn(
            "_starts_in", F.lit(0).cast("bigint")
        )
    else:
        blocks = blocks.join(
            carry_in.select(
                "log_id", F.col("_carry").alias("_carry_in"), F.col("_starts").alias("_starts_in")
            ),
            "log_id",
            "left",
        ).withColumn("_starts_in", F.coalesce(F.col("_starts_in"), F.lit(0)).cast("bigint"))
    by_log = Window.partitionBy("log_id").orderBy("part", "_blk")
    before = by_log.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "_offset",
        (F.coalesce(F.sum("_n_starts").over(before), F.lit(0)) + F.col("_starts_in")).cast("bigint"),
    ).withColumn(
        "_last_m",
        F.when(
            F.col("_last").isNotNull(),
            F.struct(
                F.col("_last._start").alias("s"),
                F.col("_last._xid").alias("x"),
                (F.col("_offset") + F.col("_n_starts") - 1).alias("o"),
            ),
        ),
    )
    everything = by_log.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "log_id",
        "part",
        "_blk",
        "_offset",
        *(["_rows"] if payload else []),
        F.coalesce(F.last("_last_m", ignorenulls=True).over(before), F.col("_carry_in")).alias("_carry"),
        F.coalesce(F.last("_last_m", ignorenulls=True).over(everything), F.col("_carry_in")).alias("_final"),
        (F.sum("_n_starts").over(everything) + F.col("_starts_in")).cast("bigint").alias("_total"),
    )
    state = blocks.groupBy("log_id").agg(
        F.first("_final").alias("_carry"), F.first("_total").alias("_starts")
    )
    blocks = blocks.drop("_final", "_total")
    if payload:
        blocks = blocks.filter(F.col("_rows") >= 0).drop("_rows")

    u = u.join(blocks, ["log_id", "part", "_blk"], "left")
    in_block = Window.partitionBy("log_id", "part", "_blk").orderBy("line_no", "file_path", "_k")
    prior = in_block.rowsBetween(Window.unboundedPreceding, -1)
    u = u.withColumn(
        "_own",
        F.when(
            F.col("_marker"),
            F.struct(
                F.col("_start").alias("s"),
                F.col("_xid").alias("x"),
                (
                    F.col("_offset")
                    + F.coalesce(F.count_if(F.col("_marker") & F.col("_start")).over(prior), F.lit(0))
                ).alias("o"),
            ),
        ),
    )
    u = u.withColumn(
        "_m", F.coalesce(F.last("_own", ignorenulls=True).over(prior), F.col("_carry"))
    )
    out = u.filter(F.col("_k") == 1).select(
        *_KEYS,
        *payload,
        F.when(F.col("_m.s"), F.col("_m.x")).alias("execution_id"),
        F.when(F.col("_m.s") & F.col("_m.x").isNotNull(), F.col("_m.o").cast("int")).alias("ordinal"),
    )
    if carry_in is not None:
        # Logs that have no line here keep their state.
        state = state.unionByName(carry_in.select("log_id", "_carry", "_starts").join(state, "log_id", "left_anti"))
    return out, state


def segment_executions(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every line with its execution by position and that execution's ordinal."""
    return segment_lines(parsed, (), "", {}, block_lines, every_line=True).select(
        "file_path", "line_no", "log_id", "part", "execution_id", "ordinal"
    )


def stage_owners(parsed: DataFrame) -> DataFrame:
    """Execution id of each stage attempt, from its first StageSubmitted line:
    ``log_id, stage_id, attempt, execution_id``."""
    sub = events_of(parsed, S.STAGE_SUBMITTED)
    return (
        sub.select(
            "log_id",
            F.col("e.`Stage Info`.`Stage ID`").alias("stage_id"),
            F.col("e.`Stage Info`.`Stage Attempt ID`").alias("attempt"),
            as_bigint(F.col("e.Properties").getItem("spark.sql.execution.id")).alias("xid"),
            pos_struct().alias("pos"),
        )
        .groupBy("log_id", "stage_id", "attempt")
        .agg(F.min_by("xid", "pos").alias("execution_id"))
    )


def attach_execution_by_id(rows: DataFrame, parsed: DataFrame, name: str = "execution_id") -> DataFrame:
    """Add the execution by id to rows carrying ``log_id, stage_id, attempt``."""
    owners = stage_owners(parsed).withColumnRenamed("execution_id", name)
    return rows.join(owners, ["log_id", "stage_id", "attempt"], "left")


def drop_executions(parsed: DataFrame, n: int = 1, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Lines of each log without its first ``n`` executions by position; lines
    of no execution always stay.  Columns: ``file_path, line_no, line``."""
    seg = segment_lines(parsed, (), "", {"line": F.col("line")}, block_lines, every_line=True)
    return seg.filter(F.col("ordinal").isNull() | (F.col("ordinal") >= n)).select("file_path", "line_no", "line")


# Reference SQL (DuckDB): execution by position with one window per log, after
# the ``ev`` relation of ``parse.LINES_SQL``.
START = "'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart'"
END = "'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd'"
POSITION_SQL = f"""
mk AS (
  SELECT *,
    CASE WHEN event = {START} THEN {{'s': true, 'x': exec_ref,
           'o': CAST(COALESCE(SUM(CASE WHEN event = {START} THEN 1 ELSE 0 END) OVER (
                PARTITION BY log_id ORDER BY part, line_no, file_path
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER)}}
         WHEN event = {END} THEN {{'s': false, 'x': NULL::BIGINT, 'o': NULL::INTEGER}}
    END AS m
  FROM ev
),
seg AS (
  SELECT *,
    CASE WHEN event = {START} THEN m
         ELSE last_value(m IGNORE NULLS) OVER (PARTITION BY log_id ORDER BY part, line_no, file_path
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS owner
  FROM mk
),
pos AS (
  SELECT file_path, line_no, line, log_id, part, malformed, event, exec_ref,
    CASE WHEN owner.s THEN owner.x END AS execution_id,
    CASE WHEN owner.s AND owner.x IS NOT NULL THEN owner.o END AS ordinal
  FROM seg
)"""

SEGMENT_EXECUTIONS_SQL = f"""WITH {LINES_SQL}, {POSITION_SQL}
SELECT file_path, line_no, log_id, part, execution_id, ordinal FROM pos"""

SEGMENT_EXECUTIONS_BY_ID_SQL = f"""WITH {LINES_SQL}, {POSITION_SQL},
owners AS (
  SELECT log_id,
    TRY_CAST(json_extract_string(line, '$."Stage Info"."Stage ID"') AS BIGINT) AS stage_id,
    TRY_CAST(json_extract_string(line, '$."Stage Info"."Stage Attempt ID"') AS INTEGER) AS attempt,
    arg_min_null(TRY_CAST(json_extract_string(line, '$.Properties."spark.sql.execution.id"') AS BIGINT),
            (part, line_no, file_path)) AS execution_id
  FROM pos WHERE event = 'SparkListenerStageSubmitted' GROUP BY ALL
),
st AS (
  SELECT log_id, part, line_no, event, position_execution_id,
    TRY_CAST(CASE WHEN event = 'SparkListenerTaskEnd' THEN json_extract_string(line, '$."Stage ID"')
             ELSE json_extract_string(line, '$."Stage Info"."Stage ID"') END AS BIGINT) AS stage_id,
    TRY_CAST(CASE WHEN event = 'SparkListenerTaskEnd' THEN json_extract_string(line, '$."Stage Attempt ID"')
             ELSE json_extract_string(line, '$."Stage Info"."Stage Attempt ID"') END AS INTEGER) AS attempt
  FROM (SELECT *, execution_id AS position_execution_id FROM pos)
  WHERE event IN ('SparkListenerTaskEnd', 'SparkListenerStageCompleted')
)
SELECT st.log_id, part, line_no, event, st.stage_id, st.attempt, o.execution_id, position_execution_id
FROM st LEFT JOIN owners o ON st.log_id = o.log_id AND st.stage_id = o.stage_id AND st.attempt = o.attempt"""

# Reference SQL (DuckDB): typed rows of the main event types and stage owners,
# after ``pos``.  ``o`` orders lines within a log.
EVENTS_SQL = """
stg AS (
  SELECT log_id, part, line_no, file_path, line, execution_id AS pos_exec, (part, line_no, file_path) AS o,
    TRY_CAST(json_extract_string(line, '$."Stage Info"."Stage ID"') AS BIGINT) AS stage_id,
    TRY_CAST(json_extract_string(line, '$."Stage Info"."Stage Attempt ID"') AS INTEGER) AS attempt,
    TRY_CAST(json_extract_string(line, '$."Stage Info"."Submission Time"') AS BIGINT) AS sub_ms,
    TRY_CAST(json_extract_string(line, '$."Stage Info"."Completion Time"') AS BIGINT) AS comp_ms,
    json_extract_string(line, '$."Stage Info"."Failure Reason"') AS failure
  FROM pos WHERE event = 'SparkListenerStageCompleted'
),
sub AS (
  SELECT log_id, part, line_no, file_path, execution_id AS pos_exec, (part, line_no, file_path) AS o,
    TRY_CAST(json_extract_string(line, '$."Stage Info"."Stage ID"') AS BIGINT) AS stage_id,
    TRY_CAST(json_extract_string(line, '$."Stage Info"."Stage Attempt ID"') AS INTEGER) AS attempt,
    TRY_CAST(json_extract_string(line, '$.Properties."spark.sql.execution.id"') AS BIGINT) AS xid
  FROM pos WHERE event = 'SparkListenerStageSubmitted'
),
owners AS (
  SELECT log_id, stage_id, attempt, arg_min_null(xid, o) AS id_exec FROM sub GROUP BY ALL
),
tsk AS (
  SELECT log_id, part, line_no, file_path, line, execution_id AS pos_exec, (part, line_no, file_path) AS o,
    TRY_CAST(json_extract_string(line, '$."Stage ID"') AS BIGINT) AS stage_id,
    TRY_CAST(json_extract_string(line, '$."Stage Attempt ID"') AS INTEGER) AS attempt,
    json_extract_string(line, '$."Task End Reason".Reason') AS reason,
    json_extract_string(line, '$."Task End Reason"."Class Name"') AS error_class,
    TRY_CAST(json_extract_string(line, '$."Task Info".Failed') AS BOOLEAN) AS failed,
    json_extract_string(line, '$."Task Info".Host') AS host,
    json_extract_string(line, '$."Task Info".Locality') AS locality,
    json_extract(line, '$."Task Metrics"') IS NULL AS no_metrics,
    TRY_CAST(json_extract_string(line, '$."Task Metrics"."Executor Run Time"') AS BIGINT) AS run_ms,
    TRY_CAST(json_extract_string(line, '$."Task Metrics"."Executor CPU Time"') AS BIGINT) AS cpu_ns,
    TRY_CAST(json_extract_string(line, '$."Task Metrics"."Memory Bytes Spilled"') AS BIGINT) AS mem_spill,
    TRY_CAST(json_extract_string(line, '$."Task Metrics"."Disk Bytes Spilled"') AS BIGINT) AS disk_spill,
    TRY_CAST(json_extract_string(line, '$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"') AS BIGINT) AS remote_bytes,
    TRY_CAST(json_extract_string(line, '$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"') AS BIGINT) AS local_bytes,
    TRY_CAST(json_extract_string(line, '$."Task Metrics"."Shuffle Read Metrics"."Total Records Read"') AS BIGINT) AS records_read,
    TRY_CAST(json_extract_string(line, '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"') AS BIGINT) AS bytes_written
  FROM pos WHERE event = 'SparkListenerTaskEnd'
),
starts AS (
  SELECT log_id, exec_ref AS execution_id, (part, line_no, file_path) AS o,
    json_extract_string(line, '$.description') AS description,
    TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) AS start_ms
  FROM pos WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart'
),
first_starts AS (
  SELECT log_id, execution_id, min(o) AS o, arg_min_null(description, o) AS description,
    arg_min_null(start_ms, o) AS start_ms
  FROM starts GROUP BY ALL
),
ends AS (
  SELECT log_id, exec_ref AS execution_id, (part, line_no, file_path) AS o,
    TRY_CAST(json_extract_string(line, '$.time') AS BIGINT) AS end_ms,
    json_extract_string(line, '$.errorMessage') AS error
  FROM pos WHERE event = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd'
)"""

_REF = f"WITH {LINES_SQL}, {POSITION_SQL}, {EVENTS_SQL}"

DROP_FIRST_EXECUTION_SQL = f"""{_REF}
SELECT file_path, line_no, line FROM pos WHERE ordinal IS NULL OR ordinal >= 1"""
