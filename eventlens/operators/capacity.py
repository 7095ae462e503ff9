"""Executors and cores that applications had over time, and how busy tasks kept them.

Executors and tasks count from one time until another. Each is two changes, one up and one down, and a number at
any moment is the sum of all changes until then. Sums are worked out per minute first, so that a
long log spreads over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators.parse import lines_of, pos_struct

_TASK_INFO = (
    "`Stage ID` BIGINT, `Stage Attempt ID` INT, `Task Info` STRUCT<`Task ID`: BIGINT, `Executor ID`: STRING, "
    "`Launch Time`: BIGINT, `Finish Time`: BIGINT>"
)


def executors(parsed: DataFrame) -> DataFrame:
    """Per log and executor its cores, start, and removal (null if it stayed), by the first event of each kind."""
    events = lines_of(
        parsed,
        (S.EXECUTOR_ADDED, S.EXECUTOR_REMOVED),
        "Timestamp BIGINT, `Executor ID` STRING, `Executor Info` STRUCT<`Total Cores`: BIGINT>",
    )
    first = lambda event, value: F.min_by(value, F.when(F.col("e.Event") == event, pos_struct()))
    cores = F.coalesce(F.col("e.`Executor Info`.`Total Cores`"), F.lit(0))
    return events.groupBy("log_id", F.col("e.`Executor ID`").alias("executor_id")).agg(
        first(S.EXECUTOR_ADDED, F.col("e.Timestamp")).alias("from_ms"),
        first(S.EXECUTOR_REMOVED, F.col("e.Timestamp")).alias("to_ms"),
        first(S.EXECUTOR_ADDED, cores).alias("cores"),
    ).where("from_ms is not null")


def _changes(spans: DataFrame, **amounts: Column) -> DataFrame:
    """Every span (log_id, from_ms, to_ms) as its amounts added at its start and taken away at its end, if any."""
    spans = spans.where("to_ms is null or to_ms > from_ms")
    up = spans.select("log_id", F.col("from_ms").alias("at_ms"), *[v.alias(k) for k, v in amounts.items()])
    down = spans.where("to_ms is not null").select("log_id", F.col("to_ms").alias("at_ms"), *[(-v).alias(k) for k, v in amounts.items()])
    return up.unionByName(down)


def sums_until(changes: list[DataFrame], moments: DataFrame, names: list[str], slot_ms: int = 60_000) -> DataFrame:
    """For each distinct (log_id, at_ms) of ``moments``, the sums of all changes until and including then.

    With a column ``x`` comes ``x_ms``: the amount times the milliseconds that it has lasted by then, added up.
    """
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes)
    weighted = {f"{x}_at": F.col(x).cast("decimal(20,0)") * F.col("at_ms").cast("decimal(18,0)") for x in names}
    sums = [*names, *weighted]
    rows = rows.withColumns(weighted).groupBy("log_id", "at_ms").agg(*[F.sum(x).alias(x) for x in sums])
    asked = moments.select("log_id", "at_ms").distinct().withColumn("asked", F.lit(True))
    rows = rows.unionByName(asked, allowMissingColumns=True).withColumn("slot", F.floor(F.col("at_ms") / slot_ms))
    earlier = Window.partitionBy("log_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy("log_id", "slot").agg(*[F.sum(x).alias(x) for x in sums])
    slots = slots.select("log_id", "slot", *[F.sum(x).over(earlier).alias(f"{x}_earlier") for x in sums])
    within = Window.partitionBy("log_id", "slot").orderBy("at_ms")
    total = lambda x: F.coalesce(F.sum(x).over(within), F.lit(0)) + F.coalesce(F.col(f"{x}_earlier"), F.lit(0))
    out = rows.join(slots, ["log_id", "slot"]).select("log_id", "at_ms", "asked", *[total(x).alias(x) for x in sums])
    lasted = [(F.col(x) * F.col("at_ms").cast("decimal(18,0)") - F.col(f"{x}_at")).cast("bigint").alias(f"{x}_ms") for x in names]
    return out.where("asked").select("log_id", "at_ms", *[F.col(x).cast("bigint").alias(x) for x in names], *lasted)


def executor_timeline(parsed: DataFrame) -> DataFrame:
    """Per log and time at which executors came or went: how many, those present from then on, their cores, and running tasks.

    A row holds until the log's next one; the last holds until the application's end, or null if none is logged.
    A task runs until the first end that is logged for it, or until its executor is removed.
    """
    present = executors(parsed)
    info = F.col("e.`Task Info`")
    starts = F.when(F.col("e.Event") == S.TASK_START, F.struct(info["Launch Time"].alias("at_ms"), info["Executor ID"].alias("executor_id")))
    ends = F.when(F.col("e.Event") == S.TASK_END, info["Finish Time"])
    tasks = lines_of(parsed, (S.TASK_START, S.TASK_END), _TASK_INFO).groupBy("log_id", info["Task ID"].alias("task_id")).agg(
        F.min(starts).alias("start"), F.min(ends).alias("finish_ms")
    )
    tasks = tasks.select("log_id", "start.*", "finish_ms").join(present, ["log_id", "executor_id"]).where("at_ms is not null")
    running = tasks.select("log_id", F.greatest("at_ms", "from_ms").alias("from_ms"), F.least("finish_ms", "to_ms").alias("to_ms"))

    came = present.select("log_id", F.col("from_ms").alias("at_ms"), F.lit(1).alias("added"), F.lit(0).alias("removed"))
    went = present.where("to_ms is not null").select("log_id", F.col("to_ms").alias("at_ms"), F.lit(0).alias("added"), F.lit(1).alias("removed"))
    moves = came.unionByName(went).groupBy("log_id", "at_ms").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    changes = [_changes(present, executors=F.lit(1), cores=F.col("cores")), _changes(running, running_tasks=F.lit(1))]
    then = sums_until(changes, moves, ["executors", "cores", "running_tasks"])
    over = lines_of(parsed, (S.APP_END,), S.APP_END_SCHEMA).groupBy("log_id").agg(F.max_by("e.Timestamp", pos_struct()).alias("end_ms"))
    following = F.lead("at_ms").over(Window.partitionBy("log_id").orderBy("at_ms"))
    out = moves.withColumn("next_ms", following).join(then, ["log_id", "at_ms"]).join(over, "log_id", "left")
    out = out.withColumn("until_ms", F.coalesce("next_ms", "end_ms"))
    return out.select(
        "log_id", "at_ms", "until_ms", "added", "removed", "executors", "cores",
        (F.col("cores") * (F.col("until_ms") - F.col("at_ms"))).alias("core_ms"), "running_tasks",
    )


def stage_core_usage(parsed: DataFrame) -> DataFrame:
    """Per completed stage attempt: the core time there was while it ran, and what its own and all tasks used of it.

    Low usage beside much core time means idle cores; usage near 1 means that the application had too few. Attempts
    that lack a time, or took none, are left out. Of repeated events the first counts.
    """
    info = F.col("e.`Stage Info`")
    stages = lines_of(parsed, (S.STAGE_COMPLETED,), S.STAGE_COMPLETED_SCHEMA).groupBy(
        "log_id", info["Stage ID"].alias("stage_id"), info["Stage Attempt ID"].alias("attempt")
    ).agg(F.min_by(F.struct(info["Submission Time"].alias("begin_ms"), info["Completion Time"].alias("end_ms")), pos_struct()).alias("s"))
    stages = stages.select("log_id", "stage_id", "attempt", "s.*").where("end_ms > begin_ms")

    task = F.col("e.`Task Info`")
    tasks = lines_of(parsed, (S.TASK_END,), _TASK_INFO).groupBy("log_id", task["Task ID"].alias("task_id")).agg(
        F.min_by(
            F.struct(
                F.col("e.`Stage ID`").alias("stage_id"), F.col("e.`Stage Attempt ID`").alias("attempt"),
                task["Launch Time"].alias("from_ms"), task["Finish Time"].alias("to_ms"),
            ),
            pos_struct(),
        ).alias("t")
    ).select("log_id", "t.*").where("to_ms > from_ms")
    inside = F.greatest(F.lit(0), F.least("to_ms", "end_ms") - F.greatest("from_ms", "begin_ms"))
    key = ["log_id", "stage_id", "attempt"]
    own = tasks.join(stages, key).groupBy(*key).agg(F.sum(inside).alias("task_ms"))

    moments = stages.select("log_id", F.explode(F.array("begin_ms", "end_ms")).alias("at_ms"))
    changes = [_changes(executors(parsed), cores=F.col("cores")), _changes(tasks, tasks=F.lit(1))]
    then = sums_until(changes, moments, ["cores", "tasks"])
    at = lambda when: then.select("log_id", F.col("at_ms").alias(f"{when}_ms"), F.struct("cores_ms", "tasks_ms").alias(when))
    out = stages.join(at("begin"), ["log_id", "begin_ms"]).join(at("end"), ["log_id", "end_ms"]).join(own, key, "left")
    core_ms, all_task_ms = (F.col(f"end.{x}") - F.col(f"begin.{x}") for x in ("cores_ms", "tasks_ms"))
    return out.select(
        *key, core_ms.alias("core_ms"), F.coalesce("task_ms", F.lit(0)).alias("task_ms"), all_task_ms.alias("all_task_ms"),
        F.when(core_ms != 0, all_task_ms / core_ms).alias("usage"),
    )
