"""Dependent stages and operator trees of the captured detailed logs, against plain loops over the same lines."""

from __future__ import annotations

import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from eventlens.operators import paths, trees
from eventlens.operators.parse import parse_lines
from eventlens.plans import from_tables as T
from tests.test_capacity import _logs


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


PREFIX = "org.apache.spark.sql.execution.ui.SparkListener"


def critical_paths(events):
    """stage_id: job_id, own_ms, critical_input, path_ms, path_stages, critical"""
    own, inputs, jobs = {}, {}, {}
    for e in events:
        if e.get("Event") == "SparkListenerStageCompleted":
            s = e["Stage Info"]
            times = s.get("Submission Time"), s.get("Completion Time")
            own.setdefault(s["Stage ID"], {}).setdefault(s["Stage Attempt ID"], 0 if None in times else times[1] - times[0])
            inputs.setdefault(s["Stage ID"], set()).update(s.get("Parent IDs") or ())
        if e.get("Event") == "SparkListenerJobStart":
            for s in e["Stage IDs"]:
                jobs.setdefault(s, e["Job ID"])
    path = {}
    for s in sorted(own):
        best = min(((-path[i][1], i) for i in inputs[s] if i < s and i in own), default=None)
        before = path[best[1]] if best else (None, 0, 0)
        path[s] = (best and best[1], sum(own[s].values()) + before[1], before[2] + 1)
    critical = set()
    for job in {jobs.get(s) for s in path} - {None}:
        s = min((s for s in path if jobs.get(s) == job), key=lambda s: (-path[s][1], s))
        while s is not None:
            critical.add(s)
            s = path[s][0]
    return {s: (jobs.get(s), sum(own[s].values()), *path[s], s in critical) for s in path}


def _as_dict(df):
    return {(r.log_id, r.stage_id): tuple(r)[2:] for r in df.collect()}


def test_stage_critical_path(spark, tables):
    want = {(log, s): row for log, events in _logs(spark, tables).items() for s, row in critical_paths(events).items()}
    assert _as_dict(T.stage_critical_path(spark, tables)) == want and len(want) > 10


def test_long_chains_cross_blocks(spark):
    """Made-up logs: one chain of 300 stages, and one of random inputs with equal times."""
    rng = random.Random(3)
    logs = {"chain": [], "random": []}
    for s in range(300):
        for log, parents, ms in (("chain", [s - 1, s + 1], s % 7), ("random", rng.sample(range(300), 3), rng.randint(0, 3))):
            stage = {"Stage ID": s, "Stage Attempt ID": 0, "Submission Time": 5, "Completion Time": 5 + ms, "Parent IDs": parents}
            logs[log].append({"Event": "SparkListenerStageCompleted", "Stage Info": stage})
    for events in logs.values():
        events += [{"Event": "SparkListenerJobStart", "Job ID": j, "Stage IDs": list(range(j * 100, j * 100 + 100))} for j in range(3)]
    rows = [(log, i, json.dumps(e)) for log, events in logs.items() for i, e in enumerate(events)]
    parsed = parse_lines(spark.createDataFrame(rows, "file_path string, line_no long, line string"))
    want = {(log, s): row for log, events in logs.items() for s, row in critical_paths(events).items()}
    assert _as_dict(paths.stage_critical_path(parsed, block_stages=90)) == want
    assert want["chain", 299][4] == 300


def last_plans(events):
    plans = {}
    for e in events:
        if e.get("Event") in (f"{PREFIX}SQLExecutionStart", f"{PREFIX}SQLAdaptiveExecutionUpdate") and e.get("sparkPlanInfo"):
            plans[e["executionId"]] = e["sparkPlanInfo"]
    return plans


def operators(node, parent=None, out=None):
    out = [] if out is None else out
    me = len(out)
    out.append((me, parent, node.get("nodeName"), node.get("metrics") or []))
    for child in node.get("children") or []:
        operators(child, me, out)
    return out


def number(text):
    try:
        return Decimal(str(text)).quantize(Decimal("0.000001"))
    except ArithmeticError:
        return None


def test_plan_operator_metrics(spark, tables):
    want = Counter()
    for log, events in _logs(spark, tables).items():
        values = {}
        for e in events:
            if e.get("Event") == "SparkListenerStageCompleted":
                reported = [(a.get("ID"), a.get("Value")) for a in e["Stage Info"].get("Accumulables") or []]
            else:
                reported = e.get("accumUpdates") or [] if e.get("Event") == f"{PREFIX}DriverAccumUpdates" else []
            values.update({i: v for i, v in ((i, number(v)) for i, v in reported) if v is not None})
        for execution, plan in last_plans(events).items():
            rows, totals = [], {}
            for i, parent, name, metrics in operators(plan):
                for k, m in enumerate(metrics or [None]):
                    value = m and values.get(m["accumulatorId"])
                    unit = {"timing": 1, "nsTiming": 1_000_000}.get(m and m["metricType"])
                    ms = None if value is None or unit is None else round(value / unit, 6)
                    if ms is not None:
                        totals[i] = totals.get(i, 0) + ms
                    rows.append((i, parent, name, k if m else None, m and m["name"], m and m["metricType"], value, ms))
            for r in rows:
                rank = 1 + sum(t > totals[r[0]] for t in totals.values()) if r[0] in totals else None
                want[log, execution, *r, rank] += 1
    got = Counter(map(tuple, T.plan_operator_metrics(spark, tables).collect()))
    assert len(want) > 10 and got == want


def test_trees_of_any_depth():
    plan = '{"nodeName":"a","children":[' * 2000 + '{"nodeName":"b"}' + "]}" * 2000
    assert [(o[0], o[1]) for o in trees.flatten_plan(plan)] == [(0, None), *((i + 1, i) for i in range(2000))]


def test_plan_changes(spark, tables):
    runs = {}
    for log, events in _logs(spark, tables).items():
        plans, starts, ends = last_plans(events), {}, {}
        for e in events:
            if e.get("Event") == f"{PREFIX}SQLExecutionStart":
                starts.setdefault(e["executionId"], e)
            if e.get("Event") == f"{PREFIX}SQLExecutionEnd" and e["executionId"] in starts:
                ends.setdefault(e["executionId"], e["time"])
        for x, e in starts.items():
            if e.get("description") and x in plans:
                names = Counter(o[2] for o in operators(plans[x]))
                runs.setdefault(e["description"], []).append((e["time"], log, x, names, ends[x] - e["time"] if x in ends else None))
    want = []
    for description, rows in runs.items():
        rows.sort(key=lambda r: r[:3])
        for (_, plog, px, old, pms), (_, log, x, new, ms) in zip(rows, rows[1:]):
            if old != new:
                want.append((log, x, description, plog, px, sorted((new - old).elements()), sorted((old - new).elements()), ms, pms))
    assert sorted(map(tuple, T.plan_changes(spark, tables).collect())) == sorted(want)


@pytest.mark.parametrize("junk", ['{"a":1}', ',{"a":1}', " x}", "]}"])
def test_lines_with_more_than_one_object_count_nowhere(spark, junk):
    stage = {"Event": "SparkListenerStageCompleted", "Stage Info": {"Stage ID": 1, "Stage Attempt ID": 0, "Submission Time": 1, "Completion Time": 3}}
    rows = [("log", 0, json.dumps(stage) + " "), ("log", 1, json.dumps(stage) + junk)]
    parsed = parse_lines(spark.createDataFrame(rows, "file_path string, line_no long, line string"))
    assert [r.own_ms for r in paths.stage_inputs(parsed).collect()] == [2]
    assert paths.lines_of(parsed, None, "").count() == parsed.where("not malformed").count() == 1
