"""Executors, cores and settings of the captured detailed logs against plain loops over the same lines."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from eventlens.functions.keys import log_id, log_part
from eventlens.plans import from_tables as T
from eventlens.plans import jobs
from eventlens.sources.tables import read_log_lines


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def _logs(spark, tables):
    """Per log its events in order."""
    rows = read_log_lines(spark, tables, "trace_lines").select(log_id("file_path"), log_part("file_path"), "line_no", "file_path", "line").collect()
    logs = defaultdict(list)
    for log, _, _, _, line in sorted(rows, key=lambda r: tuple(r)[:4]):
        try:
            event = json.loads(line)
        except ValueError:
            continue
        if isinstance(event, dict):
            logs[log].append(event)
    return logs


def _first(events, name, key):
    out = {}
    for e in events:
        if e.get("Event") == name:
            out.setdefault(key(e), e)
    return out


def _executors(events):
    """Executor id to start, removal and cores."""
    gone = _first(events, "SparkListenerExecutorRemoved", lambda e: e["Executor ID"])
    return {
        x: (e["Timestamp"], gone[x]["Timestamp"] if x in gone else float("inf"), e["Executor Info"]["Total Cores"])
        for x, e in _first(events, "SparkListenerExecutorAdded", lambda e: e["Executor ID"]).items()
    }


def test_executor_timeline(spark, tables):
    want = set()
    for log, events in _logs(spark, tables).items():
        have = _executors(events)
        times = sorted({t for a, b, _ in have.values() for t in (a, b) if t != float("inf")})
        over = [e["Timestamp"] for e in events if e.get("Event") == "SparkListenerApplicationEnd"]
        starts = [e["Task Info"] for e in events if e.get("Event") == "SparkListenerTaskStart"]
        ends = [e["Task Info"] for e in events if e.get("Event") == "SparkListenerTaskEnd"]
        for t, until in zip(times, [*times[1:], over[-1] if over else None]):
            here = {x for x, (a, b, _) in have.items() if a <= t < b}
            cores = sum(have[x][2] for x in here)
            ended = {i["Task ID"] for i in ends if i["Finish Time"] <= t}
            running = {i["Task ID"] for i in starts if i["Launch Time"] <= t and i["Executor ID"] in here} - ended
            added, removed = (sum(v[k] == t for v in have.values()) for k in (0, 1))
            want.add((log, t, until, added, removed, len(here), cores, None if until is None else cores * (until - t), len(running)))
    assert want
    assert {tuple(r) for r in T.executor_timeline(spark, tables).collect()} == want


def test_stage_core_usage(spark, tables):
    want = set()
    for log, events in _logs(spark, tables).items():
        have = _executors(events).values()
        tasks = _first(events, "SparkListenerTaskEnd", lambda e: e["Task Info"]["Task ID"]).values()
        spans = [(e["Stage ID"], e.get("Stage Attempt ID"), e["Task Info"]["Launch Time"], e["Task Info"]["Finish Time"]) for e in tasks]
        stages = _first(events, "SparkListenerStageCompleted", lambda e: (e["Stage Info"]["Stage ID"], e["Stage Info"].get("Stage Attempt ID")))
        for (stage, attempt), e in stages.items():
            a, b = e["Stage Info"].get("Submission Time"), e["Stage Info"].get("Completion Time")
            if a is None or b is None or b <= a:
                continue
            inside = lambda x, y: max(0, min(b, y) - max(a, x))
            core_ms = sum(c * inside(x, y) for x, y, c in have)
            every = sum(inside(x, y) for _, _, x, y in spans)
            own = sum(inside(x, y) for s, n, x, y in spans if (s, n) == (stage, attempt))
            want.add((log, stage, attempt, core_ms, own, every, round(every / core_ms, 9) if core_ms else None))
    assert want
    got = {(*tuple(r)[:-1], None if r.usage is None else round(r.usage, 9)) for r in T.stage_core_usage(spark, tables).collect()}
    assert got == want


def test_setting_changes(spark, tables):
    runs = defaultdict(list)
    for log, events in _logs(spark, tables).items():
        start = [e for e in events if e.get("Event") == "SparkListenerApplicationStart"]
        env = [e for e in events if e.get("Event") == "SparkListenerEnvironmentUpdate"]
        if start and env:
            runs[start[0]["App Name"]].append((start[0]["Timestamp"], log, env[0]["Spark Properties"]))
    want = set()
    for app, of_app in runs.items():
        of_app.sort(key=lambda r: r[:2])
        for (_, before, old), (_, log, new) in zip(of_app, of_app[1:]):
            want |= {(log, k, app, before, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {tuple(r) for r in T.setting_changes(spark, tables).collect()} == want


def test_written_slices_have_the_times_of_their_executions(spark, tables, scratch_dir):
    lines = read_log_lines(spark, tables)
    got = jobs.time_written_slices(lines, f"{scratch_dir}/out").collect()
    want = {tuple(r) for r in T.stage_elapsed(spark, tables).select("log_id", "execution_id", "elapsed_ms").collect()}
    assert len(got) == len(want) and {(r.log_id, r.execution_id, r.elapsed_ms) for r in got} == want
    names = {(r.log_id, r.slice_name): r.n for r in T.write_execution_slices(spark, tables).groupBy("log_id", "slice_name").agg({"*": "count"}).toDF("log_id", "slice_name", "n").collect()}
    assert all(names[r.log_id, r.slice_name] == r.lines for r in got)
