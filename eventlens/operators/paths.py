"""Chains of dependent stages: which of them bound how long a job takes.

A stage starts when its inputs are done, and inputs always have smaller ids. Stages are dealt out in blocks of consecutive ids,
each solved in one go. What a block needs from others comes from their last results, and blocks are solved again until nothing
new arrives. Chains mostly stay inside a block, so few repetitions are needed, yet a chain may be of any length and
no log has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators.parse import events_of, lines_of, pos_struct
from eventlens.storage import stored

BLOCK_STAGES = 10_000

_INFO = (
    "`Stage Info` STRUCT<`Stage ID`: BIGINT, `Stage Attempt ID`: INT, `Submission Time`: BIGINT, "
    "`Completion Time`: BIGINT, `Parent IDs`: ARRAY<BIGINT>>"
)
_KEY = ["log_id", "stage_id"]
_SOLVED = "log_id string, stage_id long, own_ms long, inputs array<long>, critical_input long, path_ms long, path_stages int"


def stage_inputs(parsed: DataFrame) -> DataFrame:
    """Per completed stage: its time over all attempts, and the completed stages whose output it reads.

    Of an attempt's lines the first counts. A missing time counts 0.
    """
    info = F.col("e.`Stage Info`")
    lines = lines_of(parsed, (S.STAGE_COMPLETED,), _INFO).select(
        "log_id",
        info["Stage ID"].alias("stage_id"),
        info["Stage Attempt ID"].alias("attempt"),
        pos_struct().alias("pos"),
        F.coalesce(info["Completion Time"] - info["Submission Time"], F.lit(0)).alias("ms"),
        F.coalesce(info["Parent IDs"], F.array().cast("array<bigint>")).alias("parents"),
    ).where("stage_id is not null")
    attempts = lines.groupBy(*_KEY, "attempt").agg(F.min_by("ms", "pos").alias("ms"), F.flatten(F.collect_set("parents")).alias("parents"))
    stages = stored(attempts.groupBy(*_KEY).agg(F.sum("ms").alias("own_ms"), F.array_distinct(F.flatten(F.collect_set("parents"))).alias("parents")))
    edges = stages.select(*_KEY, F.explode("parents").alias("input")).where("input < stage_id")
    there = stages.select("log_id", F.col("stage_id").alias("input"))
    inputs = edges.join(there, ["log_id", "input"]).groupBy(*_KEY).agg(F.array_sort(F.collect_set("input")).alias("inputs"))
    return stages.drop("parents").join(inputs, _KEY, "left").withColumn("inputs", F.coalesce("inputs", F.array().cast("array<bigint>")))


def _longest(block: pd.DataFrame) -> pd.DataFrame:
    """Longest paths to the stages of one block; ``given`` holds results of inputs in other blocks."""
    done: dict[int, tuple[int, int]] = {}
    block = block.sort_values("stage_id")
    out = []
    for stage, own, inputs, given in zip(block["stage_id"], block["own_ms"], block["inputs"], block["given"]):
        known = {g["input"]: (g["path_ms"], g["path_stages"]) for g in (given if given is not None else ())}
        best = min((-(done.get(i) or known.get(i, (0, 0)))[0], i) for i in inputs) if len(inputs) else None
        before = (0, 0) if best is None else done.get(best[1]) or known.get(best[1], (0, 0))
        done[stage] = own + before[0], 1 + before[1]
        out.append((None if best is None else best[1], *done[stage]))
    paths = pd.DataFrame(out, columns=["critical_input", "path_ms", "path_stages"], index=block.index).astype({"critical_input": "Int64"})
    return pd.concat([block[["log_id", "stage_id", "own_ms", "inputs"]], paths], axis=1)


def _marked(block: pd.DataFrame) -> pd.DataFrame:
    """Marks the critical inputs of marked stages within one block."""
    block = block.sort_values("stage_id", ascending=False)
    marked = set(block["stage_id"][block["critical"]])
    for stage, before in zip(block["stage_id"], block["critical_input"]):
        if stage in marked and not pd.isna(before):
            marked.add(int(before))
    return block.assign(critical=block["stage_id"].isin(marked), critical_input=block["critical_input"].astype("Int64"))


def _by_block(stages: DataFrame, solve: Callable[[pd.DataFrame], pd.DataFrame], schema: str, size: int) -> DataFrame:
    return stored(stages.groupBy("log_id", F.floor(F.col("stage_id") / size)).applyInPandas(solve, schema))


def longest_paths(stages: DataFrame, block_stages: int = BLOCK_STAGES) -> DataFrame:
    """Adds to each stage its slowest input and the length of the longest path that ends with it."""
    block = lambda c: F.floor(F.col(c) / block_stages)
    edges = stored(stages.select(*_KEY, F.explode("inputs").alias("input")).where(block("input") != block("stage_id")))
    given = F.lit(None).cast("array<struct<input:bigint,path_ms:bigint,path_stages:int>>")
    solved = _by_block(stages.withColumn("given", given), _longest, _SOLVED, block_stages)
    before = None
    while not edges.isEmpty():
        needed = edges.select("log_id", "input").distinct()
        now = stored(solved.select("log_id", F.col("stage_id").alias("input"), "path_ms", "path_stages").join(needed, ["log_id", "input"]))
        if before is not None and now.exceptAll(before).isEmpty():
            break
        before = now
        new = edges.join(now, ["log_id", "input"]).groupBy(*_KEY).agg(F.collect_list(F.struct("input", "path_ms", "path_stages")).alias("given"))
        solved = _by_block(stages.join(new, _KEY, "left"), _longest, _SOLVED, block_stages)
    return solved.drop("inputs")


def critical_stages(paths: DataFrame, ends: DataFrame, block_stages: int = BLOCK_STAGES) -> DataFrame:
    """Adds ``critical``: whether a stage is one of ``ends`` (log_id, stage_id) or leads to one through slowest inputs."""
    schema = "log_id string, stage_id long, own_ms long, critical_input long, path_ms long, path_stages int, critical boolean"
    columns = [f.split()[0] for f in schema.split(", ")]
    seeds = ends.select(*_KEY).distinct().withColumn("seed", F.lit(True))
    stages = paths.withColumn("critical", F.lit(False))
    while True:
        marks = F.col("critical") | F.coalesce("seed", F.lit(False))
        stages = _by_block(stages.join(seeds, _KEY, "left").withColumn("critical", marks).select(columns), _marked, schema, block_stages)
        reached = stages.where("critical").select("log_id", F.col("critical_input").alias("stage_id")).where("stage_id is not null")
        seeds = stored(reached.distinct().join(stages.where("not critical"), _KEY, "left_semi").withColumn("seed", F.lit(True)))
        if seeds.isEmpty():
            return stages


def stage_critical_path(parsed: DataFrame, block_stages: int = BLOCK_STAGES) -> DataFrame:
    """For every completed stage its longest path of dependent stages, and whether it is on the one that bounds its job.

    Only faster critical stages make a job shorter. A stage belongs to the first job that lists it; ties go to the smaller id.
    """
    jobs = events_of(parsed, S.JOB_START).select(
        "log_id", pos_struct().alias("pos"), F.col("e.`Job ID`").alias("job_id"), F.explode("e.`Stage IDs`").alias("stage_id")
    )
    jobs = jobs.groupBy(*_KEY).agg(F.min_by("job_id", "pos").alias("job_id"))
    paths = stored(longest_paths(stored(stage_inputs(parsed)), block_stages).join(jobs, _KEY, "left"))
    longest = F.max(F.struct("path_ms", (-F.col("stage_id")).alias("first"))).alias("end")
    ends = paths.where("job_id is not null").groupBy("log_id", "job_id").agg(longest).select("log_id", (-F.col("end.first")).alias("stage_id"))
    marked = critical_stages(paths.drop("job_id"), ends, block_stages)
    return marked.join(paths.select(*_KEY, "job_id"), _KEY).select(
        *_KEY, "job_id", "own_ms", "critical_input", "path_ms", "path_stages", "critical"
    )
