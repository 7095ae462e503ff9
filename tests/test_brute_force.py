"""Reports without reference SQL, checked against brute-force versions and
exact round trips."""

from __future__ import annotations

import math
import struct

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from eventlens.operators import labels
from eventlens.operators.parse import parse_lines
from eventlens.plans import from_tables as T
from eventlens.sources import lz4
from eventlens.sources.tables import read_log_lines


def _within_rank_window(values, got, q):
    """``got`` is a value of ``values`` whose 1-based rank lies within
    ceil(0.01 n) of ceil(q n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_elapsed_quantiles_within_rank_window(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    got = {r.query_label: r for r in T.elapsed_quantiles_by_label(spark, tables).collect()}
    runs: dict = {}
    for r in labels.labelled_runs(parse_lines(read_log_lines(spark, tables))).collect():
        if r.elapsed_ms is not None and r.query_label is not None:
            runs.setdefault(r.query_label, []).append(r.elapsed_ms)
    assert set(got) == set(runs)
    for k, values in runs.items():
        assert got[k].runs == len(values)
        assert _within_rank_window(values, got[k].p50_ms, 0.5)
        assert _within_rank_window(values, got[k].p95_ms, 0.95)


def test_ab_metric_diff_matches_per_log_totals(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    diff = T.ab_metric_diff(spark, tables)
    rows = diff.collect()
    assert rows
    totals = T.metric_totals_by_label(spark, tables)
    labels_all = {r.query_label for r in totals.collect()}
    assert {r.query_label for r in rows} <= labels_all
    for r in rows:
        if r.value_a is not None and r.value_b is not None:
            assert r.diff == r.value_b - r.value_a
        else:
            assert r.diff is None


def _block(payload: bytes, compress: bool) -> bytes:
    check = xxhash.xxh32_intdigest(payload, seed=0x9747B28C) & 0x0FFFFFFF
    if compress:
        body = pa.compress(payload, codec="lz4_raw", asbytes=True)
        token = 0x25
    else:
        body, token = payload, 0x15
    return b"LZ4Block" + struct.pack("<BIII", token, len(body), len(payload), check) + body


END_BLOCK = b"LZ4Block" + struct.pack("<BIII", 0x15, 0, 0, 0)


def test_lz4_block_stream_decoding(spark):
    # Made-up log lines; the second one spans two blocks.
    text = '{"Event":"A"}\n{"Event":"B","x":"' + "y" * 50 + '"}\n{"Event":"C"}\n'
    raw = text.encode()
    good = _block(raw[:30], True) + _block(raw[30:], False) + END_BLOCK
    cut = good[:-10]
    corrupt = bytearray(good)
    corrupt[len(_block(raw[:30], True)) + 25] ^= 0xFF
    bad_magic = b"XXXXXXXX" + good[8:]
    files = spark.createDataFrame(
        [("/a/good.lz4", good), ("/a/cut.lz4", cut), ("/a/corrupt.lz4", bytes(corrupt)), ("/a/magic.lz4", bad_magic)],
        "file_path string, content binary",
    )
    decoded = lz4.decode_lz4_logs(files)
    lines = lz4.lz4_lines(decoded).orderBy("line_no").collect()
    assert [r.line for r in lines] == text.split("\n")[:-1]
    assert {r.file_path for r in lines} == {"/a/good"}
    reasons = {r.source_path: r.reason for r in lz4.lz4_quarantine(decoded).collect()}
    assert reasons == {"/a/cut.lz4": "cut short", "/a/corrupt.lz4": "bad checksum", "/a/magic.lz4": "bad magic"}


def test_compare_stage_metrics_equals_per_execution_totals_of_decoded_lines(spark, data_dir):
    from eventlens.plans.jobs import execution_totals

    tables = f"{data_dir}/sf0.01"
    got = T.compare_stage_metrics(spark, tables)
    lines = T.ingest_lz4_logs(spark, tables).select("file_path", "line_no", "line")
    want = execution_totals(parse_lines(lines)).select("log_id", "execution_id", "name", "value")
    assert got.select("log_id", "execution_id", "name", "value").exceptAll(want).count() == 0
    assert want.exceptAll(got.select("log_id", "execution_id", "name", "value")).count() == 0
    assert got.filter(F.col("label") == "").count() == 0
