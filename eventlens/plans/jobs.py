"""End-to-end jobs: from raw inputs to written reports.

Each job takes DataFrames in the captured layouts and returns its result of
record as a DataFrame.  When an output folder is given it also writes the
reports, and the result is worked out once, stored and returned; writers never
overwrite an existing path.  Raw lines are never cached: each written report
scans only the candidate lines it needs.  To report on the
same logs many times, ingest them once (``plans.ingest``) and use
``plans.from_events``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import names as N
from eventlens.operators import executions as X
from eventlens.operators import owned as OW
from eventlens.operators import rules as R
from eventlens.operators import slices as SL
from eventlens.operators import stages as ST
from eventlens.operators import stored as SR
from eventlens.operators.calls import DEFAULT_PREFIX, audit_calls as _audit_calls
from eventlens.operators.parse import parse_lines
from eventlens.operators.segment import BLOCK_LINES
from eventlens.sinks.reports import full_names, read_reports, write_lines, write_matrix, write_partitioned_report, write_report, write_reports
from eventlens.sources.lz4 import decode_lz4_logs, lz4_lines, lz4_quarantine
from eventlens.sources.lz4_blocks import read_lz4_files
from eventlens.sources.tables import read_log_files, written_log_id
from eventlens.storage import stored

REPORTS = ("stage", "task", "elapse")


def _reports(kinds: tuple[str, ...], stage: DataFrame, task: DataFrame, elapsed: DataFrame, by: list[str]) -> dict:
    """The chosen reports with the columns they are stored with, and their order."""
    every = {
        "stage": (stage.select(*by, F.col("name").alias("Name"), "value"), ["Name"]),
        "task": (task, ["part", "line_no"]),
        "elapse": (elapsed.select(*by, F.col("elapsed_ms").alias("elapse")), []),
    }
    return {kind: every[kind] for kind in kinds}


def analyze_log(lines: DataFrame, out_dir: str | None = None, reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """Per log, every stage accumulable totalled by name over all completed
    stages; optionally writes the chosen ``reports`` in one folder per log, all
    from one reading of the lines."""
    parsed = parse_lines(lines)
    if not out_dir:
        return ST.log_stage_totals(parsed)
    ended = stored(OW.ended_lines(parsed))
    by = ["log_id"]
    totals = stored(OW.stage_metric_totals(ended, tuple(by)))
    write_reports(_reports(reports, totals, OW.task_metrics(ended), OW.stage_elapsed(ended, tuple(by)), by), out_dir, by)
    return totals


def execution_totals(
    parsed: DataFrame, naming: str = "default", block_lines: int = BLOCK_LINES, totals: DataFrame | None = None
) -> DataFrame:
    """Stage metric totals of executions that own a completed stage, named by
    ``exec_name`` (``naming='default'``) or the tagged name (``'tagged'``).
    ``totals`` are those of ``stage_metric_totals`` where they are known already."""
    if naming not in ("default", "tagged"):
        raise ValueError(f"naming must be 'default' or 'tagged', not {naming!r}")
    labels = X.execution_labels(parsed).select(
        "log_id", "execution_id", F.col("exec_name" if naming == "default" else "tagged_name").alias("exec_name")
    )
    totals = ST.stage_metric_totals(parsed, block_lines) if totals is None else totals
    out = totals.join(labels, ["log_id", "execution_id"], "left")
    return out.select(
        "log_id",
        "execution_id",
        F.coalesce(
            "exec_name", F.concat(F.lit("execId"), F.col("execution_id").cast("string"), F.lit("-"))
        ).alias("exec_name"),
        "name",
        "value",
    )


def analyze_executions(
    lines: DataFrame,
    out_dir: str | None = None,
    naming: str = "default",
    block_lines: int = BLOCK_LINES,
    reports: tuple[str, ...] = REPORTS,
) -> DataFrame:
    """Per SQL execution with a completed stage: stage metric totals.

    With ``out_dir``: the chosen ``reports`` in one folder per execution
    (``executions/log_id=<log>/exec_name=<name>``), and the list of executions
    ``skipped`` for having no completed stage.  The logs are segmented once.
    """
    parsed = parse_lines(lines)
    if not out_dir:
        result = execution_totals(parsed, naming, block_lines)
    else:
        owned = stored(OW.owned_lines(parsed, block_lines))
        result = stored(execution_totals(parsed, naming, block_lines, OW.stage_metric_totals(owned)))
        key, by = ["log_id", "execution_id"], ["log_id", "exec_name"]
        names = result.select(*key, "exec_name").distinct()
        tasks = OW.task_metrics(owned).join(names, key)
        elapsed = OW.stage_elapsed(owned).join(names, key)
        write_reports(_reports(reports, result, tasks, elapsed, by), f"{out_dir}/executions", by)
        write_report(X.stageless_executions(parsed, block_lines, OW.execution_extent(owned)), f"{out_dir}/skipped")
    return result


def compare_elapsed(slice_lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Summed stage time per slice file; optionally writes the comparison and
    the list of slices skipped for having no completed stage."""
    parsed = parse_lines(slice_lines)
    result = SL.slice_elapsed(parsed)
    if out_dir:
        result = stored(result)
        write_report(result.orderBy("file_path"), f"{out_dir}/elapse", single_file=True)
        write_report(SL.skipped_slices(parsed), f"{out_dir}/skipped")
    return result


def ingest_lz4_logs(lz4_files: DataFrame, out_dir: str) -> DataFrame:
    """Decode compressed logs into ``<out_dir>/log_lines.parquet``, which the other jobs read as
    captured lines, and list damaged files with the reason in ``<out_dir>/quarantine``."""
    return _ingest_decoded(decode_lz4_logs(lz4_files), out_dir)


def ingest_lz4_files(spark: SparkSession, paths: list[str] | str, out_dir: str) -> DataFrame:
    """The same for compressed files in ``paths``, which may be larger than a task's memory."""
    return _ingest_decoded(read_lz4_files(spark, paths), out_dir)


def _ingest_decoded(decoded: DataFrame, out_dir: str) -> DataFrame:
    decoded = stored(decoded)
    lines = lz4_lines(decoded)
    lines.write.mode("errorifexists").parquet(f"{out_dir}/log_lines.parquet")
    write_report(lz4_quarantine(decoded), f"{out_dir}/quarantine")
    return lines.sparkSession.read.schema(lines.schema).parquet(f"{out_dir}/log_lines.parquet")


def compare_stage_metrics(lz4_files: DataFrame, out_dir: str | None = None, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Decode compressed logs and total stage metrics per execution with a
    completed stage, labelled by query; optionally writes the decoded lines, the
    quarantine and the matrix (names down, one column per execution)."""
    lines = ingest_lz4_logs(lz4_files, out_dir) if out_dir else lz4_lines(decode_lz4_logs(lz4_files))
    parsed = parse_lines(lines.select("file_path", "line_no", "line"))
    totals = execution_totals(parsed, "default", block_lines)
    label = N.query_label("exec_name")
    result = totals.select(
        "log_id",
        "execution_id",
        F.when(label != "", label)
        .otherwise(F.concat(F.lit("execId"), F.col("execution_id").cast("string")))
        .alias("label"),
        "name",
        "value",
    )
    if out_dir:
        result = stored(result)
        write_matrix(result, f"{out_dir}/matrix", "name", ["log_id", "execution_id"], "label", "value")
    return result


def compare_rules(lines: DataFrame, out_dir: str | None = None, marker: str = X.DEFAULT_MARKER) -> DataFrame:
    """Tagged rule counters in long form; optionally one matrix per measure
    (rules down, one column per tag label)."""
    parsed = parse_lines(lines)
    result = R.compare_rules(parsed, marker)
    if out_dir:
        result = stored(result)
        for measure in R.COUNTERS:
            write_matrix(result.filter(F.col("measure") == measure), f"{out_dir}/{measure}", "rule", ["log_id", "tag"], "label", "value")
    return result


def write_rule_tables(lines: DataFrame, out_dir: str | None = None, marker: str = X.DEFAULT_MARKER) -> DataFrame:
    """Rows of the four name-value tables per tagged query; optionally one
    ``Name|Value`` file per log, tag and measure, below ``<out_dir>/rules``."""
    rows = R.rule_table_rows(parse_lines(lines), marker)
    if out_dir:
        rows = stored(rows)
        out = rows.select("log_id", "file_name", F.col("rule").alias("Name"), F.col("value").alias("Value"))
        write_partitioned_report(out, f"{out_dir}/rules", ["log_id", "file_name"], ["Name"], single_files=True)
    return rows


def write_execution_slices(lines: DataFrame, out_dir: str | None = None, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Lines of every execution by position, with slice name and position;
    optionally one text file per execution, in a folder per log."""
    rows = SL.execution_slices(parse_lines(lines), block_lines)
    if out_dir:
        rows = stored(rows)
        write_lines(rows.withColumnRenamed("slice_name", "file_name"), out_dir, ["log_id", "file_name"], ["slice_line_no"])
    return rows


def time_written_slices(lines: DataFrame, out_dir: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Split logs into one file per execution below ``<out_dir>/slices``, then read those files back and time them.

    One row per slice with a completed stage. The comparison and the skipped slices are written to ``<out_dir>/times``.
    """
    write_execution_slices(lines, f"{out_dir}/slices", block_lines)
    # Opening so many small files takes longer than anything done with their lines, so it is done once.
    written = stored(read_log_files(lines.sparkSession, f"{out_dir}/slices"))
    times = compare_elapsed(written, f"{out_dir}/times")
    counts = written.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    rows = times.join(counts, "file_path").select(
        written_log_id("file_path").alias("log_id"),
        N.slice_execution_id("file_path").alias("execution_id"),
        N.file_name("file_path").alias("slice_name"),
        "label",
        "lines",
        "elapsed_ms",
    )
    return full_names(rows, f"{out_dir}/slices", ["log_id"]).select(rows.columns)


def merge_written_reports(
    lines: DataFrame, out_dir: str, reports: tuple[str, ...] = (*REPORTS, "rules"), marker: str = X.DEFAULT_MARKER
) -> DataFrame:
    """Write the chosen ``reports`` of every execution and tagged query, load them again and lay them side by side.

    Executions' reports go below ``<out_dir>/reports``, rule tables below ``<out_dir>/tables``, and one matrix per kind, names down and one
    column per report, below ``<out_dir>/merged``. Returns their cells as rows; task reports are written but not merged. All values
    come from the written files.
    """
    spark, parts = lines.sparkSession, []
    label = N.label_or_key("report")
    chosen = tuple(kind for kind in REPORTS if kind in reports)
    if chosen:
        analyze_executions(lines, f"{out_dir}/reports", reports=chosen)
    if "rules" in reports:
        write_rule_tables(lines, f"{out_dir}/tables", marker)
    merged_kinds = tuple(kind for kind in ("stage", "elapse") if kind in chosen)
    if merged_kinds:
        # An elapsed report has one field, the time.
        rows = read_reports(spark, f"{out_dir}/reports/executions", merged_kinds, "first string, second double", ["log_id", "exec_name"])
        timed = F.col("report") == "elapse"
        name, value = F.when(timed, "elapse").otherwise(F.col("first")), F.when(timed, F.col("first").try_cast("double")).otherwise(F.col("second"))
        rows = rows.select("log_id", F.col("exec_name").alias("report"), F.col("report").alias("kind"), name.alias("name"), value.alias("value"))
        parts.append(rows.withColumn("label", label))
    if "rules" in reports:
        rows = read_reports(spark, f"{out_dir}/tables/rules", None, "name string, value double", ["log_id", "file_name"])
        file = F.regexp_extract("file_name", SR.RULE_FILE, 1), F.regexp_extract("file_name", SR.RULE_FILE, 2)
        rows = rows.select("log_id", file[1].alias("report"), file[0].alias("kind"), "name", "value")
        parts.append(rows.withColumn("label", N.tag_label("report", marker)))
    merged = stored(reduce(DataFrame.unionByName, parts).select("log_id", "report", "kind", "name", "label", "value"))
    for kind in ("stage", "elapse", *(m for m, _ in R.MEASURES)):
        if kind in chosen or "rules" in reports and kind not in REPORTS:
            write_matrix(merged.where(F.col("kind") == kind), f"{out_dir}/merged/{kind}", "name", ["log_id", "report"], "label", "value")
    return merged


def audit_calls(scripts: DataFrame, out_dir: str | None = None, prefix: str = DEFAULT_PREFIX, mode: str = "full") -> DataFrame:
    """One summary line per script calling the function family."""
    result = _audit_calls(scripts, prefix, mode)
    if out_dir:
        result.select("summary").orderBy("summary").write.mode("errorifexists").text(out_dir)
    return result


def stage_metric_matrix(report_files: DataFrame, out_dir: str) -> DataFrame:
    """Stored stage reports side by side, written to ``<out_dir>/stage``: metric names down, one column per execution."""
    cells = stored(SR.stage_metric_matrix(report_files))
    write_matrix(cells, f"{out_dir}/stage", "name", ["column_path"], "label", "value")
    return cells


def elapsed_matrix(report_files: DataFrame, out_dir: str) -> DataFrame:
    """Stored elapsed times in one row, written to ``<out_dir>/elapse``, with one column per execution."""
    cells = stored(SR.elapsed_matrix(report_files))
    write_matrix(cells.withColumn("row", F.lit("elapse")), f"{out_dir}/elapse", "row", ["file_path"], "label", "elapsed_ms")
    return cells


def rule_metric_matrix(
    report_files: DataFrame,
    out_dir: str,
    marker: str = SR.DEFAULT_RULE_MARKER,
    measures: tuple[str, ...] = ("effectiverun", "totaltime", "totalrun"),
) -> DataFrame:
    """Stored rule counters, one matrix per chosen measure in ``<out_dir>/<measure>``: rules down, one column per query."""
    cells = stored(SR.rule_metric_matrix(report_files, marker))
    for measure in measures:
        write_matrix(cells.filter(F.col("measure") == measure), f"{out_dir}/{measure}", "rule", ["file_path"], "label", "value")
    return cells
