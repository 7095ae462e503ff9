"""Reports written to disk read back as the results they came from."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import jobs
from eventlens.sources.tables import read_log_lines, read_table


def test_analyze_log_writes_reports_and_refuses_overwrite(spark, data_dir, scratch_dir):
    lines = read_log_lines(spark, f"{data_dir}/sf0.001")
    out = os.path.join(scratch_dir, "log")
    totals = jobs.analyze_log(lines, out)
    back = spark.read.option("sep", "|").option("header", True).option("basePath", out).schema(
        "name string, value decimal(38,6), log_id string"
    ).csv(f"{out}/*/report=stage")
    assert back.select("log_id", "name", "value").exceptAll(totals).count() == 0
    assert totals.exceptAll(back.select("log_id", "name", "value")).count() == 0
    for log in os.listdir(out):
        if log.startswith("log_id="):
            assert {"report=stage", "report=elapse"} <= set(os.listdir(f"{out}/{log}"))
    with pytest.raises(Exception):
        jobs.analyze_log(lines, out)


def test_analyze_executions_writes_one_folder_per_execution(spark, data_dir, scratch_dir):
    lines = read_log_lines(spark, f"{data_dir}/sf0.001")
    out = os.path.join(scratch_dir, "executions")
    res = jobs.analyze_executions(lines, out)
    folders = {(r.log_id, r.exec_name) for r in res.select("log_id", "exec_name").distinct().collect()}
    back = spark.read.option("sep", "|").option("header", True).option("basePath", f"{out}/executions").csv(
        f"{out}/executions/*/*/report=stage"
    )
    written = {(r.log_id, r.exec_name) for r in back.select("log_id", "exec_name").distinct().collect()}
    assert written == folders
    assert spark.read.option("header", True).option("sep", "|").csv(f"{out}/skipped").count() >= 0


def test_slices_written_read_back_give_the_same_lines(spark, data_dir, scratch_dir):
    lines = read_log_lines(spark, f"{data_dir}/sf0.001")
    out = os.path.join(scratch_dir, "slices")
    rows = jobs.write_execution_slices(lines, out)
    back = spark.read.option("lineSep", "\n").text(out).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )
    assert back.count() == rows.count()
    assert back.select("line").exceptAll(rows.select("line")).count() == 0


def test_rule_tables_and_audit_written(spark, data_dir, scratch_dir):
    lines = read_log_lines(spark, f"{data_dir}/sf0.01")
    out = os.path.join(scratch_dir, "rules")
    rows = jobs.write_rule_tables(lines, out)
    back = spark.read.option("sep", "|").option("header", True).csv(out)
    assert back.count() == rows.count()
    scripts = read_table(spark, f"{data_dir}/sf0.01", "sql_scripts")
    audit_out = os.path.join(scratch_dir, "audit")
    res = jobs.audit_calls(scripts, audit_out)
    # A call may span lines, so its summary does too: compare whole texts.
    def flat(t):
        return t.replace("\r", "").replace("\n", "")

    text = flat("".join(r.value for r in spark.read.option("wholetext", True).text(audit_out).collect()))
    assert all(flat(r.summary) in text for r in res.collect())


def test_stored_matrices_written(spark, data_dir, scratch_dir):
    files = read_table(spark, f"{data_dir}/sf0.01", "report_files")
    out = os.path.join(scratch_dir, "matrices")
    jobs.stage_metric_matrix(files, out)
    jobs.elapsed_matrix(files, out)
    jobs.rule_metric_matrix(files, out)
    stage = spark.read.option("sep", "|").option("header", True).csv(f"{out}/stage")
    assert stage.columns[0] == "Name" and len(stage.columns) > 1
    header = stage.columns[1:]
    assert len(header) == len(set(header))


def test_raw_log_files_get_exact_line_numbers(spark, data_dir, scratch_dir):
    lines = read_log_lines(spark, f"{data_dir}/sf0.001").filter(~F.col("file_path").contains("eventlog_v2"))
    logs = os.path.join(scratch_dir, "raw")
    (
        lines.withColumn("name", F.regexp_replace(F.substring_index("file_path", "/", -1), r"\.", "_"))
        .repartition("name").sortWithinPartitions("name", "line_no")
        .select("name", "line").write.partitionBy("name").text(logs)
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        from eventlens.sources.tables import read_log_files

        numbered = read_log_files(spark, logs)
        firsts = numbered.filter(F.col("line_no") == 0).count()
        assert firsts == numbered.select("file_path").distinct().count() > 0
        assert numbered.count() == lines.count()
        per_file = numbered.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("m"))
        assert per_file.filter(F.col("n") != F.col("m") + 1).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_long_and_awkward_log_paths_come_back_unchanged(spark, scratch_dir):
    """Made-up logs of one execution each."""
    start, end = ({"Event": f"org.apache.spark.sql.execution.ui.SparkListenerSQLExecution{x}", "executionId": 3, "time": 1} for x in ("Start", "End"))
    stage = {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 1, "Stage Attempt ID": 0, "Submission Time": 1, "Completion Time": 5}}
    stage["Stage Info"]["Accumulables"] = [{"ID": 1, "Name": 'a|"b"\n c', "Value": 7}]
    start["description"] = "é|'{=}%20"
    logs = ["/h/" + "x/" * 500, "/h/" + "é" * 120, "/h/a=b%2F c~{}^", "/h/" + "x/" * 499 + "yz"]
    rows = [(log, i, json.dumps(e)) for log in logs for i, e in enumerate((start, stage, end))]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    merged = jobs.merge_written_reports(lines, os.path.join(scratch_dir, "merged"), ("stage", "elapse"))
    got = {(r.log_id, r.report, r.name, r.value) for r in merged.collect()}
    assert got == {(log, "execId3-é|'{=}%20", *v) for log in logs for v in (('a|"b"\n c', 7.0), ("elapse", 4.0))}
    times = jobs.time_written_slices(lines, os.path.join(scratch_dir, "timed")).collect()
    assert {(r.log_id, r.slice_name, r.lines, r.elapsed_ms) for r in times} == {(log, "single_event0_execId3-é|'{=}%20.txt", 3, 4) for log in logs}
