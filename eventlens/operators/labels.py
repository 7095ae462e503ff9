"""Comparisons of executions across runs and logs, by query label.

The same query runs many times, in many applications.  Its label (such as
``sqlq8``, taken from the execution's name) groups those runs so that their
summed stage time and stage metrics can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.operators.executions import execution_labels, first_starts
from eventlens.operators.medians import middle_sums
from eventlens.operators.parse import LINES_SQL
from eventlens.operators.segment import BLOCK_LINES, EVENTS_SQL, POSITION_SQL
from eventlens.operators.stages import stage_elapsed, stage_metric_totals
from eventlens.storage import stored

_EXEC = ["log_id", "execution_id"]


def labelled_runs(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Summed stage time of every execution owning a completed stage, with its
    query label: ``log_id, execution_id, query_label, stages, elapsed_ms``."""
    labels = execution_labels(parsed).select(*_EXEC, "query_label", "exec_name")
    return stage_elapsed(parsed, block_lines).join(labels, _EXEC, "left")


def label_runtime_stats(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per query label: runs, runs with a time, logs, and min, max, total and
    mean summed stage time."""
    runs = labelled_runs(parsed, block_lines).filter(F.col("query_label").isNotNull())
    out = runs.groupBy("query_label").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("elapsed_ms").alias("runs_with_time"),
        F.count_distinct("log_id").alias("logs"),
        F.min("elapsed_ms").alias("min_ms"),
        F.max("elapsed_ms").alias("max_ms"),
        F.sum("elapsed_ms").alias("total_ms"),
    )
    return out.withColumn(
        "mean_ms", F.when(F.col("runs_with_time") > 0, F.col("total_ms") / F.col("runs_with_time"))
    )


def metric_totals_by_label(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per query label and metric name: the total over all runs and the number
    of executions contributing."""
    labels = execution_labels(parsed).select(*_EXEC, "query_label")
    t = stage_metric_totals(parsed, block_lines).join(labels, _EXEC)
    return t.groupBy("query_label", "name").agg(
        F.count(F.lit(1)).alias("executions"), F.sum("value").cast(S.VALUE_TYPE).alias("value")
    )


def ab_metric_diff(parsed: DataFrame, log_a: str, log_b: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Two logs compared query by query: per label and metric, both totals and
    their difference (b - a)."""
    sub = parsed.filter(F.col("log_id").isin(log_a, log_b))
    labels = execution_labels(sub).select(*_EXEC, "query_label")
    t = stage_metric_totals(sub, block_lines).join(labels, _EXEC)
    per = t.groupBy("query_label", "name").agg(
        F.sum(F.when(F.col("log_id") == log_a, F.col("value"))).cast(S.VALUE_TYPE).alias("value_a"),
        F.sum(F.when(F.col("log_id") == log_b, F.col("value"))).cast(S.VALUE_TYPE).alias("value_b"),
    )
    return per.withColumn("diff", (F.col("value_b") - F.col("value_a")).cast(S.VALUE_TYPE))


def elapsed_quantiles_by_label(parsed: DataFrame, block_lines: int = BLOCK_LINES, accuracy: int = 10000) -> DataFrame:
    """Per query label: runs and approximate median and 95th percentile of the
    summed stage time, from a bounded quantile sketch per label."""
    runs = labelled_runs(parsed, block_lines).filter(
        F.col("elapsed_ms").isNotNull() & F.col("query_label").isNotNull()
    )
    out = runs.groupBy("query_label").agg(
        F.count(F.lit(1)).alias("runs"), F.percentile_approx("elapsed_ms", [0.5, 0.95], accuracy).alias("q")
    )
    return out.select("query_label", "runs", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"))


def elapsed_outliers(
    parsed: DataFrame, block_lines: int = BLOCK_LINES, min_runs: int = 5, threshold: float = 3.0
) -> DataFrame:
    """Runs far above their label's typical time: more than ``threshold``
    median absolute deviations above the median, for labels with at least
    ``min_runs`` runs.  Medians are exact, and no task holds all runs of a label."""
    runs = stored(
        labelled_runs(parsed, block_lines)
        .filter(F.col("elapsed_ms").isNotNull() & F.col("query_label").isNotNull())
        .select("query_label", *_EXEC, "elapsed_ms")
    )
    med = stored(middle_sums(runs, "query_label", "elapsed_ms").filter(F.col("n") >= min_runs))
    # Medians can end in a half, so deviations are counted in halves to stay whole numbers.
    dev = runs.join(med, "query_label").withColumn("_halves", F.abs(2 * F.col("elapsed_ms") - F.col("middle")))
    mad = middle_sums(dev, "query_label", "_halves").select("query_label", (F.col("middle") / 4).alias("mad_ms"))
    out = dev.withColumn("median_ms", F.col("middle") / 2).join(mad, "query_label").filter(
        (F.col("mad_ms") > 0) & (F.col("elapsed_ms") > F.col("median_ms") + threshold * F.col("mad_ms"))
    )
    return out.select(
        "query_label", "log_id", "execution_id", "elapsed_ms",
        F.col("median_ms").cast("double"), F.col("mad_ms").cast("double"),
        ((F.col("elapsed_ms") - F.col("median_ms")) / F.col("mad_ms")).cast("double").alias("score"),
    )


def label_regressions(parsed: DataFrame, block_lines: int = BLOCK_LINES, factor: float = 1.5) -> DataFrame:
    """Each run compared with the previous run of its label, ordered by start
    time; a run regressed when it took ``factor`` times as long."""
    runs = labelled_runs(parsed, block_lines).filter(F.col("query_label").isNotNull())
    starts = first_starts(parsed).select(*_EXEC, "start_ms")
    runs = runs.join(starts, _EXEC, "left")
    w = Window.partitionBy("query_label").orderBy(
        F.col("start_ms").asc_nulls_last(), F.col("log_id"), F.col("execution_id")
    )
    runs = runs.withColumn("prev_elapsed_ms", F.lag("elapsed_ms").over(w))
    runs = runs.withColumn(
        "ratio",
        F.when(
            F.col("prev_elapsed_ms") != 0, F.col("elapsed_ms").cast("double") / F.col("prev_elapsed_ms")
        ),
    )
    return runs.select(
        "query_label", "log_id", "execution_id", "start_ms", "elapsed_ms", "prev_elapsed_ms", "ratio",
        F.coalesce(F.col("ratio") >= factor, F.lit(False)).alias("regressed"),
    )


def slowest_executions(parsed: DataFrame, k: int = 10, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Per log, the ``k`` executions with the largest summed stage time."""
    runs = labelled_runs(parsed, block_lines).filter(F.col("elapsed_ms").isNotNull())
    w = Window.partitionBy("log_id").orderBy(F.col("elapsed_ms").desc(), F.col("execution_id").asc())
    ranked = runs.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("log_id", "rank", "execution_id", "exec_name", "elapsed_ms")


# Reference SQL (DuckDB) for comparisons by query label.
_RUNS_SQL = f"""WITH {LINES_SQL}, {POSITION_SQL}, {EVENTS_SQL},
elapsed AS (
  SELECT log_id, pos_exec AS execution_id, COUNT(*) AS stages, CAST(SUM(comp_ms - sub_ms) AS BIGINT) AS elapsed_ms
  FROM stg WHERE pos_exec IS NOT NULL GROUP BY ALL
),
names AS (
  SELECT log_id, execution_id, start_ms,
    'execId' || CAST(execution_id AS VARCHAR) || '-'
      || substr(regexp_replace(COALESCE(description, ''), '[\\s"()*/:]', '', 'g'), 1, 20) AS exec_name
  FROM first_starts
),
labels AS (
  SELECT *, CASE WHEN regexp_extract(exec_name, '^.*execId[0-9]+-([A-Za-z0-9]*)', 1) <> ''
    THEN regexp_extract(exec_name, '^.*execId[0-9]+-([A-Za-z0-9]*)', 1)
    ELSE 'execId' || CAST(execution_id AS VARCHAR) END AS query_label
  FROM names
),
runs AS (SELECT e.*, l.query_label, l.exec_name, l.start_ms FROM elapsed e JOIN labels l USING (log_id, execution_id))"""

LABEL_RUNTIME_STATS_SQL = _RUNS_SQL + """
SELECT query_label, COUNT(*) AS runs, COUNT(elapsed_ms) AS runs_with_time, COUNT(DISTINCT log_id) AS logs,
  MIN(elapsed_ms) AS min_ms, MAX(elapsed_ms) AS max_ms, CAST(SUM(elapsed_ms) AS BIGINT) AS total_ms,
  CASE WHEN COUNT(elapsed_ms) > 0 THEN CAST(SUM(elapsed_ms) AS DOUBLE) / COUNT(elapsed_ms) END AS mean_ms
FROM runs GROUP BY query_label"""

SLOWEST_EXECUTIONS_SQL = _RUNS_SQL + """
SELECT log_id, rank, execution_id, exec_name, elapsed_ms FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY log_id ORDER BY elapsed_ms DESC, execution_id) AS INTEGER) AS rank
  FROM runs WHERE elapsed_ms IS NOT NULL
) WHERE rank <= 10"""

LABEL_REGRESSIONS_SQL = _RUNS_SQL + """
SELECT query_label, log_id, execution_id, start_ms, elapsed_ms, prev_elapsed_ms,
  CASE WHEN prev_elapsed_ms <> 0 THEN CAST(elapsed_ms AS DOUBLE) / prev_elapsed_ms END AS ratio,
  COALESCE(CASE WHEN prev_elapsed_ms <> 0 THEN CAST(elapsed_ms AS DOUBLE) / prev_elapsed_ms END >= 1.5, false) AS regressed
FROM (
  SELECT *, lag(elapsed_ms) OVER (PARTITION BY query_label ORDER BY start_ms NULLS LAST, log_id, execution_id)
    AS prev_elapsed_ms
  FROM runs
)"""

ELAPSED_OUTLIERS_SQL = _RUNS_SQL + """,
r AS (SELECT * FROM runs WHERE elapsed_ms IS NOT NULL),
med AS (SELECT query_label, COUNT(*) AS n, median(elapsed_ms) AS median_ms FROM r GROUP BY ALL HAVING COUNT(*) >= 5),
dev AS (SELECT r.*, m.median_ms, abs(r.elapsed_ms - m.median_ms) AS d FROM r JOIN med m USING (query_label)),
mad AS (SELECT query_label, median(d) AS mad_ms FROM dev GROUP BY ALL)
SELECT query_label, log_id, execution_id, elapsed_ms, CAST(median_ms AS DOUBLE) AS median_ms,
  CAST(mad_ms AS DOUBLE) AS mad_ms, CAST((elapsed_ms - median_ms) / mad_ms AS DOUBLE) AS score
FROM dev JOIN mad USING (query_label)
WHERE mad_ms > 0 AND elapsed_ms > median_ms + 3 * mad_ms"""

METRIC_TOTALS_BY_LABEL_SQL = _RUNS_SQL + """,
acc AS (
  SELECT log_id, pos_exec AS execution_id, json_extract_string(a, '$.Name') AS name,
    TRY_CAST(json_extract_string(a, '$.Value') AS DECIMAL(38,6)) AS value
  FROM (SELECT log_id, pos_exec, unnest(json_extract(line, '$."Stage Info".Accumulables')::JSON[]) AS a FROM stg)
  WHERE pos_exec IS NOT NULL
),
totals AS (SELECT log_id, execution_id, name, SUM(value) AS value FROM acc GROUP BY ALL)
SELECT query_label, name, COUNT(*) AS executions, CAST(SUM(value) AS DECIMAL(38,6)) AS value
FROM totals JOIN labels USING (log_id, execution_id) GROUP BY ALL"""
