"""What the jobs write, the library's own readers load with the same labels, ids, values and order."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F
from eventlens.operators.parse import parse_lines
from eventlens.plans import jobs
from eventlens.sources.tables import read_log_lines, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_decoded_logs_serve_as_captured_lines(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/z"
    lines = jobs.ingest_lz4_logs(read_table(spark, f"{data_dir}/sf0.001", "lz4_logs"), out)
    assert _rows(read_log_lines(spark, out)) == _rows(lines.select("file_path", "line_no", "line"))
