"""Jobs with several reports go through their input once and derive every report from what they stored."""

from __future__ import annotations

from eventlens.operators import stages
from eventlens.operators.parse import parse_lines
from eventlens.plans import jobs
from eventlens.sources.tables import read_log_lines


def _same(got, want):
    return got.columns == want.columns and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_execution_reports_of_all_kinds_are_loaded_at_once(spark, data_dir, scratch_dir, monkeypatch):
    read, seen = jobs.read_reports, []
    monkeypatch.setattr(jobs, "read_reports", lambda spark, path, *rest: seen.append(path) or read(spark, path, *rest))
    merged = jobs.merge_written_reports(read_log_lines(spark, f"{data_dir}/sf0.001"), scratch_dir)
    assert len(seen) == len(set(seen)) == 2
    assert {"stage", "elapse"} <= {r.kind for r in merged.select("kind").distinct().collect()}
