"""Every report as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder of captured inputs (see ``eventlens.sources.tables``).
Each function reads the tables it needs and returns its report as a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import calls as C
from eventlens.operators import capacity as CP
from eventlens.operators import executions as X
from eventlens.operators import jobs as JB
from eventlens.operators import labels as L
from eventlens.operators import parse as P
from eventlens.operators import paths as PA
from eventlens.operators import rules as R
from eventlens.operators import settings as SE
from eventlens.operators import segment as G
from eventlens.operators import slices as SL
from eventlens.operators import stages as ST
from eventlens.operators import stored as SR
from eventlens.operators import tasks as TK
from eventlens.operators import trees as TR
from eventlens.operators import quality as Q
from eventlens.plans import jobs as J
from eventlens.plans import ingest as I
from eventlens.sources.lz4 import decode_lz4_logs, lz4_lines
from eventlens.sources.tables import read_log_lines, read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.parse_lines(read_log_lines(spark, tables_dir))


# Lines, segmentation and ingest.

def segment_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.segment_executions(_parsed(spark, tables_dir))


def segment_executions_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.stage_and_task_attribution(_parsed(spark, tables_dir))


def drop_first_execution(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    return G.drop_executions(_parsed(spark, tables_dir), n)


def ingest_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.parsed_events(_parsed(spark, tables_dir))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.malformed_lines(_parsed(spark, tables_dir))


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.event_type_counts(_parsed(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_lines(_parsed(spark, tables_dir))


def log_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.log_inventory(_parsed(spark, tables_dir))


def write_execution_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SL.execution_slices(_parsed(spark, tables_dir))


# Stages.

def completed_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.completed_stages(_parsed(spark, tables_dir))


def stage_accumulables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.stage_accumulables(_parsed(spark, tables_dir))


def stage_metric_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.stage_metric_totals(_parsed(spark, tables_dir))


def analyze_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.analyze_log(read_log_lines(spark, tables_dir))


def analyze_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.analyze_executions(read_log_lines(spark, tables_dir))


def stage_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.stage_elapsed(_parsed(spark, tables_dir))


def log_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.log_elapsed(_parsed(spark, tables_dir))


def metric_value_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.metric_value_quality(_parsed(spark, tables_dir))


def stage_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.stage_retries(_parsed(spark, tables_dir))


def stage_busy_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.stage_busy_time(_parsed(spark, tables_dir))


def skipped_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.skipped_stages(_parsed(spark, tables_dir))


def stage_accumulable_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.stage_accumulable_consistency(_parsed(spark, tables_dir))


# Tasks.

def task_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.task_metrics(_parsed(spark, tables_dir))


def execution_shuffle_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.execution_shuffle_totals(_parsed(spark, tables_dir))


def failed_tasks_by_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.failed_tasks_by_execution(_parsed(spark, tables_dir))


def locality_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.locality_mix(_parsed(spark, tables_dir))


def task_runtime_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.task_runtime_quantiles(_parsed(spark, tables_dir))


def task_skew_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.task_skew_by_stage(_parsed(spark, tables_dir))


def executor_host_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.executor_host_load(_parsed(spark, tables_dir))


# Executions.

def sql_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.sql_executions(_parsed(spark, tables_dir))


def execution_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.execution_labels(_parsed(spark, tables_dir))


def executions_with_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.executions_with_stages(_parsed(spark, tables_dir))


def stageless_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.stageless_executions(_parsed(spark, tables_dir))


def execution_wall_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.execution_wall_clock(_parsed(spark, tables_dir))


def unterminated_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.unterminated_executions(_parsed(spark, tables_dir))


def overlapping_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.overlapping_executions(_parsed(spark, tables_dir))


def late_task_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.late_task_ends(_parsed(spark, tables_dir))


def job_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return JB.job_durations(_parsed(spark, tables_dir))


# Comparisons by query label.

def label_runtime_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.label_runtime_stats(_parsed(spark, tables_dir))


def metric_totals_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.metric_totals_by_label(_parsed(spark, tables_dir))


def elapsed_quantiles_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.elapsed_quantiles_by_label(_parsed(spark, tables_dir))


def elapsed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.elapsed_outliers(_parsed(spark, tables_dir))


def label_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.label_regressions(_parsed(spark, tables_dir))


def slowest_executions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return L.slowest_executions(_parsed(spark, tables_dir), k)


def ab_metric_diff(spark: SparkSession, tables_dir: str, log_a: str | None = None, log_b: str | None = None) -> DataFrame:
    """Two logs compared; without explicit ids, the two logs with the most
    lines are compared (ties broken by id)."""
    parsed = _parsed(spark, tables_dir)
    if log_a is None or log_b is None:
        top = (
            parsed.groupBy("log_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("log_id")).limit(2).collect()
        )
        ids = [r["log_id"] for r in top] + [None, None]
        log_a, log_b = ids[0], ids[1]
    return L.ab_metric_diff(parsed, log_a, log_b)


# Plan updates and rule metrics.

def plan_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.plan_updates(_parsed(spark, tables_dir))


def rule_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rule_metrics(_parsed(spark, tables_dir))


def rule_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rule_measures(R.rule_metrics(_parsed(spark, tables_dir)))


def attach_query_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.attach_query_tag(_parsed(spark, tables_dir))


def latest_plan_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.latest_plan_update(_parsed(spark, tables_dir))


def tagged_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.tagged_queries(_parsed(spark, tables_dir))


def compare_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.compare_rules(_parsed(spark, tables_dir))


def write_rule_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rule_table_rows(_parsed(spark, tables_dir))


def rule_cost_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rule_cost_ranking(_parsed(spark, tables_dir))


# Slices.

def read_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SL.read_slices(P.parse_lines(read_log_lines(spark, tables_dir, "slice_lines")))


def compare_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.compare_elapsed(read_log_lines(spark, tables_dir, "slice_lines"))


# Compressed logs.

def ingest_lz4_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lz4_lines(decode_lz4_logs(read_table(spark, tables_dir, "lz4_logs")))


def compare_stage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.compare_stage_metrics(read_table(spark, tables_dir, "lz4_logs"))


# Stored reports.

def read_metric_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.read_metric_tables(read_table(spark, tables_dir, "report_files"))


def trim_rule_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.trim_rule_tail(read_table(spark, tables_dir, "report_files"))


def stage_metric_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.stage_metric_matrix(read_table(spark, tables_dir, "report_files"))


def elapsed_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.elapsed_matrix(read_table(spark, tables_dir, "report_files"))


def rule_metric_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.rule_metric_matrix(read_table(spark, tables_dir, "report_files"))


def transpose_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.transpose_report(read_table(spark, tables_dir, "report_files"))


# SQL scripts.

def call_counts(spark: SparkSession, tables_dir: str, mode: str = "full") -> DataFrame:
    return C.call_counts(read_table(spark, tables_dir, "sql_scripts"), mode=mode)


def audit_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.audit_calls(read_table(spark, tables_dir, "sql_scripts"), mode="full")


def audit_calls_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.audit_calls(read_table(spark, tables_dir, "sql_scripts"), mode="short")


def udf_usage_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.usage_by_function(read_table(spark, tables_dir, "sql_scripts"))


# Detailed logs, which also tell when executors come and go and how applications were set up.

def _traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.parse_lines(read_log_lines(spark, tables_dir, "trace_lines"))


def executor_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CP.executor_timeline(_traces(spark, tables_dir))


def stage_core_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CP.stage_core_usage(_traces(spark, tables_dir))


def setting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SE.setting_changes(_traces(spark, tables_dir))


def stage_critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PA.stage_critical_path(_traces(spark, tables_dir))


def plan_operator_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.plan_operator_metrics(_traces(spark, tables_dir))


def plan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.plan_changes(_traces(spark, tables_dir))
