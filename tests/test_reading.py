"""Reading log files and telling malformed lines, with values worked out by hand."""

from eventlens.operators.parse import parse_lines
from eventlens.operators.stages import stage_metric_totals
from eventlens.sources.tables import read_log_files


def test_a_line_with_more_than_one_object_is_malformed(spark):
    lines = ['{"Event":"A"}', '{"Event":"A"} {"Event":"B"}', '{"Event":"A"} x }', '{"Event":"A"},{"Event":"B"}', "", '{"Event":', ' {"Event":"C"} ']
    rows = spark.createDataFrame([("/log", i, x) for i, x in enumerate(lines)], "file_path string, line_no long, line string")
    got = {r.line_no: (r.event, r.malformed) for r in parse_lines(rows).collect()}
    assert got == {0: ("A", False), 1: (None, True), 2: (None, True), 3: (None, True), 4: (None, True), 5: (None, True), 6: ("C", False)}


def test_paths_are_decoded_and_building_a_report_runs_no_job(spark, tmp_path):
    name = "app é%20 1+2"
    (tmp_path / name).write_text('{"Event":"A"}\n{"Event":"B"}\n')
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup("building"))
    spark.sparkContext.setJobGroup("building", "building a report")
    try:
        lines = read_log_files(spark, str(tmp_path))
        stage_metric_totals(parse_lines(lines))
        assert jobs() == 0
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert {(r.file_path, r.line_no) for r in lines.collect()} == {(f"{tmp_path}/{name}", 0), (f"{tmp_path}/{name}", 1)}
