"""Small hand-built logs with hand-worked answers.

All event lines below are made up for the tests.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventlens.operators import calls, executions, segment, stages
from eventlens.operators.parse import parse_lines

START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"
UPDATE = "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"

SERIAL_LOG = [
    {"Event": "SparkListenerLogStart", "Spark Version": "2.4.4"},
    {"Event": START, "executionId": 1, "description": "/*sqlq1_0a1b2c3d-4e5f-6789*/ select count(*) from t", "time": 1000},
    {"Event": "SparkListenerTaskEnd", "Stage ID": 0, "Task Info": {"Task ID": 0, "Finish Time": 1390, "Locality": "NODE_LOCAL"},
     "Task Metrics": {"Executor Run Time": 300, "Executor CPU Time": 250000000,
                      "Shuffle Read Metrics": {"Fetch Wait Time": 1, "Local Blocks Fetched": 2, "Local Bytes Read": 3,
                                               "Remote Blocks Fetched": 4, "Remote Bytes Read": 5,
                                               "Remote Bytes Read To Disk": 6, "Total Records Read": 7},
                      "Shuffle Write Metrics": {"Shuffle Bytes Written": 8, "Shuffle Records Written": 9,
                                                "Shuffle Write Time": 10}}},
    {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 0, "Stage Attempt ID": 0, "Submission Time": 1000, "Completion Time": 1400,
     "Accumulables": [{"ID": 1, "Name": "number of output rows", "Value": "10"}, {"ID": 2, "Name": "number of output rows", "Value": "5"},
                      {"ID": 3, "Name": "internal.metrics.executorRunTime", "Value": 300}]}},
    {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 1, "Stage Attempt ID": 0, "Submission Time": 1100, "Completion Time": 1700,
     "Accumulables": [{"ID": 4, "Name": "number of output rows", "Value": "1"}, {"ID": 5, "Name": "internal.metrics.executorRunTime", "Value": 200}]}},
    {"Event": END, "executionId": 1, "time": 1800},
    {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 2, "Stage Attempt ID": 0, "Submission Time": 1900, "Completion Time": 1950,
     "Accumulables": [{"ID": 6, "Name": "internal.metrics.executorRunTime", "Value": 999}]}},
    {"Event": START, "executionId": 2, "description": "show tables", "time": 2000},
    {"Event": END, "executionId": 2, "time": 2010},
    {"Event": START, "executionId": 3, "description": "--tag_q2 select 1", "time": 3000},
    {"Event": "SparkListenerTaskEnd", "Stage ID": 3, "Task Info": {"Task ID": 1, "Finish Time": 3500, "Locality": "ANY"}},
    {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 3, "Stage Attempt ID": 0, "Submission Time": 3000, "Completion Time": 4000,
     "Accumulables": [{"ID": 7, "Name": "internal.metrics.executorRunTime", "Value": 700}, {"ID": 8, "Name": "note", "Value": "n/a"}]}},
]


def _lines(spark, events, path="/history/app-1"):
    rows = [(path, i, e if isinstance(e, str) else json.dumps(e)) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


@pytest.fixture()
def serial(spark):
    return parse_lines(_lines(spark, SERIAL_LOG))


@pytest.mark.parametrize("block_lines", [1, 2, 3, 5, 1 << 20])
def test_segmentation_by_position(serial, block_lines):
    seg = segment.segment_executions(serial, block_lines).orderBy("line_no").collect()
    assert [r.execution_id for r in seg] == [None, 1, 1, 1, 1, 1, None, 2, 2, 3, 3, 3]
    assert [r.ordinal for r in seg] == [None, 0, 0, 0, 0, 0, None, 1, 1, 2, 2, 2]


def test_drop_first_execution(serial):
    kept = segment.drop_executions(serial, 1, 3).orderBy("line_no").collect()
    assert [r.line_no for r in kept] == [0, 6, 7, 8, 9, 10, 11]


def test_stage_totals_and_elapsed(serial):
    totals = {(r.execution_id, r.name): r.value for r in stages.stage_metric_totals(serial, 2).collect()}
    assert totals == {
        (1, "number of output rows"): Decimal("16"),
        (1, "internal.metrics.executorRunTime"): Decimal("500"),
        (3, "internal.metrics.executorRunTime"): Decimal("700"),
        (3, "note"): None,
    }
    elapsed = {r.execution_id: (r.stages, r.elapsed_ms) for r in stages.stage_elapsed(serial, 2).collect()}
    assert elapsed == {1: (2, 1000), 3: (1, 1000)}
    whole = {r.name: r.value for r in stages.log_stage_totals(serial).collect()}
    assert whole["internal.metrics.executorRunTime"] == Decimal("2199")
    assert stages.log_elapsed(serial).collect()[0].elapsed_ms == 2050


def test_executions_with_stages_and_stageless(serial):
    kept = {r.execution_id for r in executions.executions_with_stages(serial).collect()}
    assert kept == {1, 3}
    skipped = executions.stageless_executions(serial).collect()
    assert [(r.execution_id, r.has_end, r.lines) for r in skipped] == [(2, True, 2)]


def test_execution_names(serial):
    names = {r.execution_id: (r.exec_name, r.tagged_name, r.query_label, r.tag_label)
             for r in executions.execution_labels(serial).collect()}
    assert names[1] == ("execId1-sqlq1_0a1b2c3d-4e5f-", "execId1-sql0a1b2c3d4e5f6789*/", "sqlq1", None)
    assert names[2] == ("execId2-showtables", "execId2-sql", "showtables", None)
    assert names[3] == ("execId3---tag_q2select1", "execId3-sqlq2", "execId3", "q2")


def _overlapping(spark):
    def stage(sid, xid, t):
        return [
            {"Event": "SparkListenerStageSubmitted", "Stage Info": {"Stage ID": sid, "Stage Attempt ID": 0},
             "Properties": {"spark.sql.execution.id": str(xid)}},
            {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": sid, "Stage Attempt ID": 0,
             "Submission Time": t, "Completion Time": t + 10, "Accumulables": []}},
        ]
    ev = [{"Event": START, "executionId": 1, "time": 0}, *stage(0, 1, 1),
          {"Event": START, "executionId": 2, "time": 2}, *stage(1, 1, 3),
          {"Event": END, "executionId": 1, "time": 4}, *stage(2, 2, 5),
          {"Event": END, "executionId": 2, "time": 6},
          {"Event": START, "executionId": 3, "time": 7}, *stage(3, 3, 8),
          {"Event": END, "executionId": 3, "time": 9}]
    return parse_lines(_lines(spark, ev))


def test_overlapping_executions_by_position_and_by_id(spark):
    from eventlens.operators.quality import stage_and_task_attribution

    parsed = _overlapping(spark)
    rows = stage_and_task_attribution(parsed, 4).orderBy("line_no").collect()
    assert [r.position_execution_id for r in rows] == [1, 2, None, 3]
    assert [r.execution_id for r in rows] == [1, 1, 2, 3]
    pairs = executions.overlapping_executions(parsed, bucket_ms=2).collect()
    assert [(r.execution_a, r.execution_b, r.overlap_ms, r.nested) for r in pairs] == [(1, 2, 2, False)]


RULE_DUMP = """== Physical Plan ==
LocalTableScan [a]

=== Metrics of Analyzer/Optimizer Rules ===
Total number of runs: 17
Total time: 0.0012 seconds

Rule                        Effective Time / Total Time     Effective Runs / Total Runs

example.Analyzer$Resolve    700 / 900                       2 / 12
example.ColumnPruning\t0 / 300\t\t0 / 5

trailing text
"""


def test_call_audit(spark):
    text = "lib.udf_a(x) + lib.udf_a(x), lib.udf_b(lib.udf_a(y), 2), lib2.udf_c(z), lib.udf_d(), LIB.UDF_A(x)"
    scripts = spark.createDataFrame([("/jobs/job1.sql", text), ("/jobs/none.sql", "select 1")], "file_path string, content string")
    full = calls.audit_calls(scripts, "udf_", "full").collect()
    assert [r.summary for r in full] == ["job1|2|lib.udf_a(x):1|lib.udf_b(lib.udf_a(y):1"]
    short = calls.audit_calls(scripts, "udf_", "short").collect()
    assert [r.summary for r in short] == ["job1|6|lib.udf_a:3|lib.udf_b:1|lib.udf_d:1|lib2.udf_c:1"]


def test_results_do_not_depend_on_block_size(spark, data_dir):
    from eventlens.sources.tables import read_log_lines

    parsed = parse_lines(read_log_lines(spark, f"{data_dir}/sf0.01"))
    base = segment.segment_executions(parsed)
    for b in (7, 64):
        other = segment.segment_executions(parsed, b)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    a = stages.stage_metric_totals(parsed)
    b = stages.stage_metric_totals(parsed, 5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_positional_totals_add_up_to_whole_log(spark, data_dir):
    from eventlens.sources.tables import read_log_lines

    parsed = parse_lines(read_log_lines(spark, f"{data_dir}/sf0.01"))
    st = stages.stage_rows(parsed).select("log_id", "part", "line_no", "file_path", "accs")
    seg = segment.attach_execution_by_position(st, parsed)
    outside = seg.filter(F.col("execution_id").isNull()).select(
        "log_id", F.inline(F.transform("accs", lambda a: F.struct(a["Name"].alias("name"), a["Value"].try_cast("decimal(38,6)").alias("v"))))
    )
    inside = stages.stage_metric_totals(parsed).select("log_id", "name", F.col("value").alias("v"))
    combined = inside.unionByName(outside).groupBy("log_id", "name").agg(F.sum("v").alias("value"))
    whole = stages.log_stage_totals(parsed)
    assert combined.exceptAll(whole).count() == 0 and whole.exceptAll(combined).count() == 0
