"""Settings of applications, compared between runs of the same job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators.parse import lines_of, pos_struct


def setting_changes(parsed: DataFrame) -> DataFrame:
    """Settings that differ from those of the application's previous run, to explain changed run times.

    Logs with the same ``App Name`` are runs of one application, in order of their start. A log without a name,
    a start or an environment is no run. A setting that only one of two runs has is null for the other.
    """
    events = lines_of(
        parsed,
        (S.APP_START, S.ENVIRONMENT),
        "`App Name` STRING, Timestamp BIGINT, `Spark Properties` MAP<STRING, STRING>",
    )
    first = lambda event, value: F.min_by(value, F.when(F.col("e.Event") == event, pos_struct()))
    runs = events.groupBy("log_id").agg(
        first(S.APP_START, F.struct(F.col("e.`App Name`").alias("app_name"), F.col("e.Timestamp").alias("at_ms"))).alias("start"),
        first(S.ENVIRONMENT, F.struct(F.col("e.`Spark Properties`").alias("settings"))).alias("env"),
    ).where("start.app_name is not null and env is not null")
    in_time = Window.partitionBy("start.app_name").orderBy("start.at_ms", "log_id")
    settings = runs.select(
        "log_id",
        "start.app_name",
        F.lag("log_id").over(in_time).alias("before"),
        F.lead("log_id").over(in_time).alias("after"),
        "env.settings",
    ).select("log_id", "app_name", "before", "after", F.explode("settings").alias("setting", "value"))
    new = settings.where("before is not null").select(
        "log_id", "setting", "app_name", F.col("before").alias("prev_log_id"), F.col("value").alias("new_value")
    )
    old = settings.where("after is not null").select(
        F.col("after").alias("log_id"), "setting", "app_name", F.col("log_id").alias("prev_log_id"), F.col("value").alias("old_value")
    )
    both = new.join(old, ["log_id", "setting", "app_name", "prev_log_id"], "full_outer")
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "log_id", "setting", "app_name", "prev_log_id", "old_value", "new_value"
    )
