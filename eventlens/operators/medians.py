"""Exact medians of groups of any size.

Spark's own ``median`` gathers all values of a group in one task. Here values are first counted by ranges of 2^16, and the
counts tell which range holds the middle one. Only the values in that range are then counted one by one. So a task
gets counts of a group's ranges or of the values in one range, never all its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE_BITS = 16


def middle_sums(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, the number of values and the sum of the two in the middle, which is twice the median: ``key, n, middle``.

    ``value`` is a whole number; for an odd count the one in the middle counts twice. Rows without a key or value don't
    count. ``rows`` is read twice, so store it first if it is costly.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, F.col(value).cast("long").alias("_v"))
    rows = rows.withColumn("_range", F.shiftright("_v", _RANGE_BITS))
    count = F.count(F.lit(1)).alias("_c")
    start = F.col("_upto") - F.col("_c")

    ranges = rows.groupBy(key, "_range").agg(count).withColumns(
        {"n": F.sum("_c").over(Window.partitionBy(key)), "_upto": F.sum("_c").over(Window.partitionBy(key).orderBy("_range"))}
    )
    middle = F.array(F.expr("(n - 1) div 2"), F.expr("n div 2"))
    ranks = F.transform(F.filter(middle, lambda r: (r >= start) & (r < F.col("_upto"))), lambda r: r - start)
    ranges = ranges.select(key, "_range", "n", ranks.alias("_ranks")).where(F.size("_ranks") > 0)

    values = rows.join(ranges, [key, "_range"]).groupBy(key, "_range", "n", "_ranks", "_v").agg(count)
    values = values.withColumn("_upto", F.sum("_c").over(Window.partitionBy(key, "_range").orderBy("_v")))
    hits = F.size(F.filter("_ranks", lambda r: (r >= start) & (r < F.col("_upto"))))
    return values.groupBy(key, "n").agg(F.sum(F.col("_v") * hits).alias("middle"))
