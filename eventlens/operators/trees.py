"""Operator trees of query plans, as rows: what each operator measured, and how plans change between runs."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions.keys import as_bigint, numeric_value
from eventlens.operators.executions import first_end_after_start, first_starts
from eventlens.operators.parse import lines_of, pos_struct

_OPERATOR = "struct<operator_id:int,parent_id:int,node_name:string,metrics:array<struct<name:string,accumulator_id:bigint,type:string>>>"
_DAY_MS = 86_400_000


def flatten_plan(plan: str | None) -> list[tuple]:
    """The operators of a plan's JSON text, each parent before its children and these in their order."""
    out, open_ = [], [(json.loads(plan), None)] if plan else []
    while open_:
        node, parent = open_.pop()
        metrics = [(m.get("name"), m.get("accumulatorId"), m.get("metricType")) for m in node.get("metrics") or ()]
        open_ += [(child, len(out)) for child in reversed(node.get("children") or ())]
        out.append((len(out), parent, node.get("nodeName"), metrics))
    return out


def final_plans(parsed: DataFrame) -> DataFrame:
    """Per (log_id, execution_id), the operators of the last plan among its start and plan updates."""

    def operators(plans: pd.Series) -> pd.Series:
        return plans.map(flatten_plan)

    lines = lines_of(parsed, (S.SQL_START, S.PLAN_UPDATE), "sparkPlanInfo STRING").where("e.sparkPlanInfo is not null")
    last = lines.groupBy("log_id", F.col("exec_ref").alias("execution_id")).agg(F.max_by("e.sparkPlanInfo", pos_struct()).alias("plan"))
    return last.select("log_id", "execution_id", F.pandas_udf(operators, f"array<{_OPERATOR}>")("plan").alias("operators"))


def metric_values(parsed: DataFrame) -> DataFrame:
    """Per (log_id, accumulator_id), the last numeric value that the log reports, by completed stages or by the driver."""
    stages = lines_of(parsed, (S.STAGE_COMPLETED,), S.STAGE_COMPLETED_SCHEMA).select(
        "log_id", pos_struct().alias("pos"), F.posexplode("e.`Stage Info`.Accumulables").alias("i", "a")
    )
    stages = stages.select("log_id", "pos", "i", F.col("a.ID").alias("accumulator_id"), numeric_value("a.Value").alias("value"))
    driver = lines_of(parsed, (S.DRIVER_UPDATES,), "accumUpdates ARRAY<ARRAY<STRING>>").select(
        "log_id", pos_struct().alias("pos"), F.posexplode("e.accumUpdates").alias("i", "a")
    )
    driver = driver.select("log_id", "pos", "i", as_bigint(F.get("a", F.lit(0))).alias("accumulator_id"), numeric_value(F.get("a", F.lit(1))).alias("value"))
    known = stages.unionByName(driver).where("value is not null and accumulator_id is not null")
    return known.groupBy("log_id", "accumulator_id").agg(F.max_by("value", F.struct("pos", "i")).alias("value"))


def plan_operator_metrics(parsed: DataFrame) -> DataFrame:
    """Every operator of each execution's final plan with its metrics, ranked by the time they add up to.

    Operators are numbered from 0, parents first. One without metrics has a single row, whose metric columns are null.
    """
    key = ["log_id", "execution_id"]
    rows = final_plans(parsed).select(*key, F.inline("operators")).select(
        *key, "operator_id", "parent_id", "node_name", F.posexplode_outer("metrics").alias("metric_no", "m")
    )
    rows = rows.withColumn("accumulator_id", F.col("m.accumulator_id")).join(metric_values(parsed), ["log_id", "accumulator_id"], "left")
    ms = F.when(F.col("m.type") == "timing", F.col("value")).when(F.col("m.type") == "nsTiming", (F.col("value") / 1_000_000).cast(S.VALUE_TYPE))
    rows = rows.withColumn("time_ms", ms).withColumn("total", F.sum("time_ms").over(Window.partitionBy(*key, "operator_id")))
    # Ranks count operators, not their rows: only the first row of each operator carries its total.
    order = Window.partitionBy(*key).orderBy(F.desc("total"))
    first = rows.where("coalesce(metric_no, 0) = 0 and total is not null")
    ranks = first.select(*key, "operator_id", F.rank().over(order).alias("time_rank"))
    return rows.join(ranks, [*key, "operator_id"], "left").select(
        *key, "operator_id", "parent_id", "node_name", "metric_no", F.col("m.name").alias("metric_name"), F.col("m.type").alias("metric_type"),
        "value", "time_ms", "time_rank",
    )


def with_previous(rows: DataFrame, group: str, time: str, order: list[str], keep: list[str]) -> DataFrame:
    """Rows with ``previous``: the columns ``keep`` of the one before, by ``time`` and then ``order``, in the same ``group``.

    The one before is looked up within a day, or else at the end of the last day that has any. So a
    group that holds a large part of all rows is spread over many tasks.
    """
    day = F.coalesce(F.floor(F.col(time) / _DAY_MS), F.lit(-(1 << 60)))  # unknown times come first
    rows = rows.withColumn("_day", day)
    kept, place = F.struct(*keep), F.struct(time, *order)
    days = rows.groupBy(group, "_day").agg(F.max_by(kept, place).alias("_last"))
    days = days.select(group, "_day", F.lag("_last").over(Window.partitionBy(group).orderBy("_day")).alias("_before"))
    within = Window.partitionBy(group, "_day").orderBy(time, *order)
    out = rows.withColumn("_lag", F.lag(kept).over(within)).join(days, [group, "_day"])
    return out.withColumn("previous", F.coalesce("_lag", "_before")).drop("_day", "_lag", "_before")


def _numbered(names: Column) -> Column:
    """Each name with how many equal ones stand before it in the sorted list, so that a difference of lists counts repeats."""
    return F.transform(names, lambda name, i: F.struct(name.alias("name"), (i + 1 - F.array_position(names, name)).alias("nth")))


def plan_changes(parsed: DataFrame) -> DataFrame:
    """Runs of a recurring query whose final plan has other operators than its previous run, with both run times.

    Executions with the same description, in any log, are runs of one query. Operators are compared by
    name and number; their order and nesting don't matter.
    """
    key = ["log_id", "execution_id"]
    names = F.filter(F.array_sort(F.transform("operators", lambda o: o["node_name"])), lambda n: n.isNotNull())
    plans = final_plans(parsed).select(*key, names.alias("names"))
    ends = first_end_after_start(parsed).select(*key, (F.col("end_ms") - F.col("start_ms")).alias("wall_ms"))
    starts = first_starts(parsed).where("description <> ''").select(*key, "description", "start_ms")
    runs = starts.join(plans, key).join(ends, key, "left")
    pairs = with_previous(runs, "description", "start_ms", key, [*key, "names", "wall_ms"]).where("previous is not null")
    now, then = _numbered(F.col("names")), _numbered(F.col("previous.names"))
    only = lambda a, b: F.transform(F.array_except(a, b), lambda x: x["name"])
    pairs = pairs.withColumns({"new_operators": only(now, then), "gone_operators": only(then, now)})
    return pairs.where("size(new_operators) + size(gone_operators) > 0").select(
        *key, "description", F.col("previous.log_id").alias("prev_log_id"), F.col("previous.execution_id").alias("prev_execution_id"),
        "new_operators", "gone_operators", "wall_ms", F.col("previous.wall_ms").alias("prev_wall_ms"),
    )
