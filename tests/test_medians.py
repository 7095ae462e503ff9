"""Exact medians against Python's own."""

import random
import statistics
from collections import defaultdict

from eventlens.operators.medians import middle_sums


def test_medians_equal_plain_ones(spark):
    rng = random.Random(5)
    rows = [("hot", rng.randint(0, 1 << 40)) for _ in range(3000)] + [("ties", 7)] * 10 + [("below", v) for v in (-5, -(1 << 50), 3, 1 << 60)]
    rows += [(f"k{rng.randint(0, 30)}", rng.randint(-20, 20) << rng.randint(0, 30)) for _ in range(400)] + [("one", 4), ("none", None), (None, 3)]
    groups = defaultdict(list)
    for k, v in rows:
        if k is not None and v is not None:
            groups[k].append(v)
    want = {k: (len(v), statistics.median_low(v) + statistics.median_high(v)) for k, v in groups.items()}
    df = spark.createDataFrame(rows, "label string, ms long")
    assert {r.label: (r.n, r.middle) for r in middle_sums(df, "label", "ms").collect()} == want
    assert middle_sums(df.limit(0), "label", "ms").count() == 0
