"""Compressed logs read in parts, against decoding each file whole."""

import random
import struct

import pyarrow as pa
import pytest
import xxhash

from eventlens.plans import jobs
from eventlens.sources.lz4 import CHECKSUM_MASK, CHECKSUM_SEED, COMPRESSED, HEADER, MAGIC, RAW, decode_lz4_logs
from eventlens.sources.lz4_blocks import read_lz4_files
from eventlens.sources.tables import read_binary_files

END = MAGIC + struct.pack(HEADER, RAW, 0, 0, 0)


def block(data, method):
    body = data if method == RAW else pa.compress(data, codec="lz4_raw", asbytes=True)
    return MAGIC + struct.pack(HEADER, method, len(body), len(data), xxhash.xxh32_intdigest(data, seed=CHECKSUM_SEED) & CHECKSUM_MASK) + body


def stream(data, rng, most=700):
    out = []
    while data:
        size = rng.randint(1, most)
        out.append(block(data[:size], rng.choice([RAW, COMPRESSED])))
        data = data[size:]
    return b"".join(out) + END


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_ingested_files_keep_lines_and_faults(spark, scratch_dir):
    good = stream(b"a\nb\n", random.Random(1), 3)
    for name, data in {"good": good, "cut": good[:-3]}.items():  # made up; the second one is cut on purpose
        with open(f"{scratch_dir}/{name}.lz4", "wb") as f:
            f.write(data)
    lines = jobs.ingest_lz4_files(spark, scratch_dir, f"{scratch_dir}/out")
    assert sorted((r.file_path, r.line_no, r.line) for r in lines.collect()) == [(f"{scratch_dir}/good", 0, "a"), (f"{scratch_dir}/good", 1, "b")]
    assert "cut short" in "".join(r.value for r in spark.read.text(f"{scratch_dir}/out/quarantine").collect())


def test_parts_equal_whole_files(spark, scratch_dir, small_splits):
    rng = random.Random(3)
    words = ["é🙂", "at LZ4BlockInputStream.read", "LZ4Block" * 3, "x" * 2500, "", "{}", "\r"]  # made up; some hold the mark of a block
    text = "\n".join(" ".join(rng.choice(words) for _ in range(rng.randint(0, 4))) for _ in range(400)).encode()
    good = stream(text, rng)
    damaged = bytearray(good)  # damaged on purpose, as are the files below
    damaged[len(good) // 2] ^= 255
    files = {
        "good": good, "ended": stream(text + b"\n", rng), "blank": stream(b"\n\n\n", rng, 1), "nothing": END, "one": stream(b"a", rng),
        "invalid": stream(b"a\xff\nb", rng), "after": good + b"more", "damaged": bytes(damaged), "cut": good[: len(good) // 2], "no end": good[: -len(END)],
        "half end": good[:-5], "gap": block(b"ab\n", RAW) + b"?" + good, "early": b"?" + good, "other": b"plain text, longer than a header", "short": b"plain",
        "length": MAGIC + struct.pack(HEADER, RAW, 1 << 30, 1 << 30, 0) + good, "tail": block(b"ab\n", RAW) + b"?",
        "two faults": block(b"ab\n", RAW)[:-1] + b"??", "mark alone": MAGIC, "mark in lengths": MAGIC * 4,
        "method": MAGIC + struct.pack(HEADER, 0x30, 2, 2, 0) + b"ab" + good,
    }
    for name, data in files.items():
        with open(f"{scratch_dir}/{name}.lz4", "wb") as f:
            f.write(data)
    key = lambda r: (r.source_path, -1 if r.line_no is None else r.line_no)
    got = sorted(read_lz4_files(spark, scratch_dir).collect(), key=key)
    want = sorted(decode_lz4_logs(read_binary_files(spark, scratch_dir)).collect(), key=key)
    faults = lambda rows: {r.source_path.rsplit("/", 1)[1]: r.error for r in rows if r.error}
    assert faults(got) == faults(want)
    assert list(map(tuple, got)) == list(map(tuple, want))
