"""Event logs written by a real local Spark application, plain and LZ4-compressed."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from eventlens.operators import executions, stages
from eventlens.operators.parse import parse_lines
from eventlens.sources.lz4 import decode_lz4_logs, lz4_lines, lz4_quarantine
from eventlens.sources.tables import read_binary_files, read_log_files

APP = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession
    log_dir, codec = sys.argv[1], sys.argv[2]
    b = (SparkSession.builder.master("local[2]").appName("eventlog-writer")
         .config("spark.ui.enabled", "false")
         .config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.dir", log_dir)
         .config("spark.sql.shuffle.partitions", "4"))
    if codec != "none":
        b = b.config("spark.eventLog.compress", "true").config("spark.eventLog.compression.codec", codec)
    else:
        b = b.config("spark.eventLog.compress", "false")
    spark = b.getOrCreate()
    df = spark.range(0, 20000).selectExpr("id % 7 AS k", "id AS v")
    df.groupBy("k").sum("v").collect()
    spark.sql("SELECT /*q1*/ count(*) FROM range(1000) a JOIN range(1000) b ON a.id = b.id").collect()
    spark.stop()
    """
)


def _write_log(tmp: str, codec: str) -> str:
    log_dir = os.path.join(tmp, codec)
    os.makedirs(log_dir, exist_ok=True)
    script = os.path.join(tmp, "app.py")
    with open(script, "w") as f:
        f.write(APP)
    subprocess.run([sys.executable, script, log_dir, codec], check=True, timeout=600,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    return log_dir


@pytest.fixture(scope="module")
def real_logs(tmp_path_factory):
    tmp = str(tmp_path_factory.mktemp("eventlogs"))
    return {"none": _write_log(tmp, "none"), "lz4": _write_log(tmp, "lz4"), "zstd": _write_log(tmp, "zstd")}


def test_lz4_log_decodes_to_parseable_lines(spark, real_logs):
    files = read_binary_files(spark, real_logs["lz4"], glob="*.lz4")
    assert files.count() >= 1
    decoded = decode_lz4_logs(files)
    assert lz4_quarantine(decoded).count() == 0
    lines = lz4_lines(decoded).select("file_path", "line_no", "line")
    parsed = parse_lines(lines)
    assert lines.count() > 10
    assert parsed.filter("malformed").count() == 0
    assert executions.sql_executions(parsed).count() >= 2


def test_zstd_rolling_log_reads_like_plain(spark, real_logs):
    plain = parse_lines(read_log_files(spark, real_logs["none"], glob="events_*"))
    packed = parse_lines(read_log_files(spark, real_logs["zstd"], glob="events_*"))
    assert packed.filter("malformed").count() == 0
    assert _job_and_stage_counts(packed) == _job_and_stage_counts(plain)


def _job_and_stage_counts(parsed):
    wanted = ("SparkListenerJobStart", "SparkListenerStageCompleted")
    return sorted((r.event, r["count"]) for r in parsed.groupBy("event").count().collect() if r.event in wanted)
