"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, how often the mix takes it. The rates are those that differ least from
the documents' prior preferences, in relative entropy per word, while each source yields its target.
They have the form ``min(most, prior * exp(tilt of the source))``. The tilts solve a convex dual problem by Newton's
method; a step needs two sums per source, which Spark takes over words already summed by source and prior.

Rates become whole copies. Documents are ordered by a hash over the fraction of their rate and get one
copy more, in that order, until their source has its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.columns import words
from eventlens.llm.storage import stored

_BINS = 1 << 14  # of the order in which documents get one copy more


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in code point order, null last, weigh ``weights`` in turn and share the sum of all sizes. No target
    exceeds ``most`` times its source's size; what is left over is shared again by weight.
    """
    everything = Window.partitionBy()
    sizes = sizes.withColumn("k", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    sizes = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[F.col("k") % len(weights)])
    sizes = sizes.withColumn("top", most * F.col("source_size"))
    # In this order sources reach their limit as the share of one unit of weight rises.
    before = Window.orderBy(F.col("top") / F.col("weight"), "k").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("top").over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sizes = sizes.withColumn("full", left * F.col("weight") >= F.col("top") * weight)
    part = lambda value, full: F.coalesce(F.sum(F.when(F.col("full") == full, F.col(value))).over(everything), F.lit(0.0))
    unit = (F.sum("source_size").over(everything) - part("top", True)) / part("weight", False)
    target = F.when(F.col("full"), F.col("top")).otherwise(F.col("weight") * unit)
    return sizes.select("source", "source_size", target.alias("target"))


def _rate(most: float) -> Column:
    return F.least(F.lit(float(most)), F.col("__prior") * F.exp("tilt"))


def tilts(groups: DataFrame, targets: DataFrame, most: float, tolerance: float = 1e-6, steps: int = 30) -> DataFrame:
    """Adds ``tilt`` to each source's target. ``groups``: (source, __prior, size), the words of each prior in a source."""
    first = F.when(F.col("target") > 0, F.log(F.col("target") / F.greatest("source_size", F.lit(1)))).otherwise(-50.0)
    state = stored(targets.withColumn("tilt", first))
    for _ in range(steps):
        t = state.withColumnRenamed("source", "of")
        rows = groups.join(t, F.col("source").eqNullSafe(F.col("of"))).withColumn("taken", F.col("size") * _rate(most))
        sums = rows.groupBy("source", "source_size", "target", "tilt").agg(
            F.sum("taken").alias("taken"), F.sum(F.when(_rate(most) < most, F.col("taken")).otherwise(0.0)).alias("slope")
        )
        miss = F.col("target") - F.col("taken")
        step = F.when(F.col("slope") > 0, F.greatest(F.lit(-2.0), F.least(F.lit(2.0), miss / F.col("slope")))).otherwise(
            F.when(miss < -tolerance * F.col("target"), -1.0).otherwise(0.0)
        )
        state = stored(sums.select("source", "source_size", "target", (F.col("tilt") + step).alias("tilt"), (F.abs(miss) > tolerance * F.col("target")).alias("open")))
        if not state.where("open").head(1):
            break
    return state.drop("open")


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, key: str = "doc_id", source: str = "source", text: str = "text", prior: Column | None = None) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target``, ``copies`` and ``taken``, replacing columns of these names.

    ``copies`` is how often the mix takes a document, from 0 to ``most``, and ``taken`` its words. A null text has no words.
    Rows without a source form a source of their own. ``prior`` is how much a document is preferred, 1 by default. The same
    input gives the same mix. Only the table of sources, one row each, is ever sorted as a whole.
    """
    prior = F.lit(1.0) if prior is None else F.greatest(prior.cast("double"), F.lit(1e-6))
    docs = docs.withColumn("size", F.size(words(F.coalesce(F.col(text).cast("string"), F.lit("")))).cast("long"))
    luck = (F.xxhash64(F.col(key).cast("string"), F.lit("copy")).bitwiseAND((1 << 52) - 1) / float(1 << 52)).alias("__luck")
    small = stored(docs.select(F.col(source).alias("source"), "size", prior.alias("__prior"), luck))
    groups = stored(small.groupBy("source", "__prior").agg(F.sum("size").alias("size")))
    sizes = groups.groupBy("source").agg(F.sum("size").alias("source_size"))
    state = tilts(groups, source_targets(sizes, weights, most), most).withColumnRenamed("source", "__source")

    fraction = lambda: _rate(most) - F.floor(_rate(most))
    turn = lambda: F.when(fraction() > 0, F.col("__luck") / fraction()).otherwise(float("inf"))
    rows = small.where("size > 0").join(state, F.col("source").eqNullSafe(F.col("__source"))).withColumn("turn", turn())
    rows = rows.withColumn("bin", F.least(F.col("turn") * (_BINS // 4), F.lit(float(_BINS))).cast("int"))
    bins = rows.groupBy("__source", "target", "bin").agg(
        F.sum(F.when(F.col("turn") < float("inf"), F.col("size")).otherwise(0)).alias("more"), F.sum(F.col("size") * F.floor(_rate(most))).alias("sure")
    )
    by_source = Window.partitionBy("__source")
    so_far = F.sum("more").over(by_source.orderBy("bin"))
    bins = bins.withColumns({"room": F.col("target") - F.sum("sure").over(by_source), "so_far": so_far})
    cut = bins.where("so_far > room").groupBy("__source").agg(F.min_by(F.struct("bin", (F.col("room") - F.col("so_far") + F.col("more")).alias("room")), "bin").alias("cut"))
    cut = stored(cut.select(F.col("__source").alias("of"), "cut.*"))
    last = rows.select("source", "size", "turn", F.col("bin").alias("own")).join(cut, F.col("source").eqNullSafe(F.col("of")) & (F.col("own") == F.col("bin")))
    filled = F.sum("size").over(Window.partitionBy("of").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, 0))
    last = last.withColumn("fits", filled - F.col("size") / 2 <= F.col("room")).groupBy("of", "bin").agg(F.max(F.when(F.col("fits"), F.col("turn"))).alias("until"))
    until = F.when(F.col("of_bin").isNull(), float("1e300")).otherwise(F.coalesce("until", F.col("of_bin") / float(_BINS // 4) - 1e-12))
    last = last.withColumnRenamed("bin", "of_bin")
    none = F.array().cast("array<struct<luck:double,size:long,by:int>>")
    plan = state.join(last, F.col("__source").eqNullSafe(F.col("of")), "left").select("__source", "source_size", "target", "tilt", until.alias("until"), none.alias("changes"))

    def copies() -> Column:
        changed = F.filter("changes", lambda c: (c["luck"] == F.col("__luck")) & (c["size"] == F.col("size")))
        by = F.aggregate(changed, F.lit(0), lambda total, c: total + c["by"])
        return (F.floor(_rate(most)) + F.when(turn() <= F.col("until"), 1).otherwise(0) + by).cast("long")

    for _ in range(2):  # one document more or less brings a small source closer to its target
        plan = stored(plan)
        rows = small.join(plan, F.col("source").eqNullSafe(F.col("__source"))).withColumn("copies", copies())
        miss = plan.join(
            rows.groupBy(F.col("__source").alias("of")).agg(F.sum(F.col("copies") * F.col("size")).alias("taken")), F.col("__source").eqNullSafe(F.col("of"))
        ).select("of", (F.col("target") - F.col("taken")).alias("miss"))
        rows = rows.join(miss, F.col("__source").eqNullSafe(F.col("of")))
        after = F.col("copies") + F.signum("miss")
        gap = F.abs(F.abs("miss") - F.col("size"))
        change = F.struct(gap.alias("gap"), F.col("__luck").alias("luck"), "size", F.signum("miss").cast("int").alias("by"))
        best = rows.where(after.between(0, most) & (gap < F.abs("miss"))).groupBy("of").agg(F.min(change).alias("best"))
        one = F.array(F.struct("best.luck", "best.size", "best.by"))
        plan = plan.join(best, F.col("__source").eqNullSafe(F.col("of")), "left").withColumn("changes", F.when(F.col("best").isNull(), F.col("changes")).otherwise(F.concat("changes", one))).drop("of", "best")
    plan = stored(plan)

    docs = docs.drop("source_size", "target", "copies", "taken").withColumns({"__prior": prior, "__luck": luck})
    docs = docs.join(plan, F.col(source).eqNullSafe(F.col("__source")), "left")
    docs = docs.withColumn("copies", F.greatest(F.lit(0), F.least(copies(), F.lit(most))))
    return docs.withColumn("taken", F.col("copies") * F.col("size")).drop("__source", "tilt", "until", "changes", "__prior", "__luck")


def preference(text: Column) -> Column:
    """Half for texts under 200 characters, which teach a model little, and 1 for longer ones."""
    return F.when(F.length(text) < 200, 0.5).otherwise(1.0)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2 and 3 in turn, and short texts count half."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs, prior=preference(F.col("text"))).select("doc_id", "size", "source_size", "target", "taken", "copies")
