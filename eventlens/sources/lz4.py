"""Decoding LZ4-compressed event logs.

Spark writes compressed event logs in the LZ4 block-stream layout: a series of
blocks, each

    magic ``LZ4Block`` (8 bytes) | token (1 byte) | compressed length |
    original length | checksum (three little-endian uint32) | payload

where the token's high nibble says whether the payload is stored raw (0x10) or
LZ4-compressed (0x20), and the checksum is xxHash32 (seed 0x9747B28C) of the
original bytes, masked to 28 bits.  A block with both lengths 0 ends the
stream.

Decoding runs in ``mapInArrow``: each input row is one compressed file, each
file is decoded on an executor with pyarrow's LZ4 codec and xxhash, and lines
are emitted in Arrow batches of bounded size.  A file that is cut short or
corrupted yields no lines and one quarantine row with the reason.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's decoder by value, so executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"LZ4Block"
HEADER = "<BIII"
HEADER_LEN = len(MAGIC) + struct.calcsize(HEADER)
RAW = 0x10
COMPRESSED = 0x20
CHECKSUM_SEED = 0x9747B28C
CHECKSUM_MASK = 0x0FFFFFFF
# Largest block lz4-java writes is 32 MB; anything larger is corrupt.
MAX_BLOCK = 1 << 25

DECODED = (
    "source_path string, file_path string, line_no bigint, line string, error string"
)
_OUT_SCHEMA = pa.schema(
    [
        ("source_path", pa.string()),
        ("file_path", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
        ("error", pa.string()),
    ]
)
_BATCH_LINES = 8192


class StreamError(ValueError):
    """A compressed stream that cannot be decoded, with the reason."""


def _xxh32(data: bytes) -> int:
    import xxhash

    return xxhash.xxh32_intdigest(data, seed=CHECKSUM_SEED)


def decode_stream(data: bytes) -> bytes:
    """The original bytes of one LZ4 block stream; raises ``StreamError``."""
    out = []
    pos = 0
    n = len(data)
    while True:
        if pos + HEADER_LEN > n:
            raise StreamError("cut short")
        if data[pos : pos + len(MAGIC)] != MAGIC:
            raise StreamError("bad magic")
        token, clen, olen, checksum = struct.unpack_from(HEADER, data, pos + len(MAGIC))
        pos += HEADER_LEN
        method = token & 0xF0
        if clen == 0 and olen == 0:
            return b"".join(out)
        if method not in (RAW, COMPRESSED) or olen > MAX_BLOCK or clen > MAX_BLOCK:
            raise StreamError("bad length")
        if method == RAW and clen != olen:
            raise StreamError("bad length")
        if pos + clen > n:
            raise StreamError("cut short")
        payload = data[pos : pos + clen]
        pos += clen
        if method == RAW:
            block = bytes(payload)
        else:
            try:
                block = pa.decompress(payload, decompressed_size=olen, codec="lz4_raw", asbytes=True)
            except (OSError, ValueError, pa.ArrowException) as exc:
                raise StreamError("bad length") from exc
            if len(block) != olen:
                raise StreamError("bad length")
        if (_xxh32(block) & CHECKSUM_MASK) != checksum:
            raise StreamError("bad checksum")
        out.append(block)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {f.name: [] for f in _OUT_SCHEMA}

    def flush():
        batch = pa.RecordBatch.from_pydict(cols, schema=_OUT_SCHEMA)
        for v in cols.values():
            v.clear()
        return batch

    for batch in batches:
        paths = batch.column("file_path").to_pylist()
        contents = batch.column("content")
        for i, src in enumerate(paths):
            raw = contents[i].as_py()
            target = src[: -len(".lz4")] if src is not None and src.endswith(".lz4") else src
            try:
                if raw is None:
                    raise StreamError("cut short")
                text = decode_stream(raw).decode("utf-8", errors="replace")
            except StreamError as exc:
                for k, v in (("source_path", src), ("file_path", target), ("line_no", None), ("line", None), ("error", str(exc))):
                    cols[k].append(v)
                continue
            lines = text.split("\n")
            if lines and lines[-1] == "":
                lines.pop()
            for no, line in enumerate(lines):
                cols["source_path"].append(src)
                cols["file_path"].append(target)
                cols["line_no"].append(no)
                cols["line"].append(line)
                cols["error"].append(None)
                if len(cols["line"]) >= _BATCH_LINES:
                    yield flush()
    if cols["source_path"]:
        yield flush()


def decode_lz4_logs(files: DataFrame) -> DataFrame:
    """Decode compressed files (``file_path, content``) into lines and
    quarantine rows: ``source_path, file_path, line_no, line, error``."""
    return files.select("file_path", "content").mapInArrow(_decode_batches, DECODED)


def lz4_lines(decoded: DataFrame) -> DataFrame:
    """Decoded lines: ``source_path, file_path, line_no, line``."""
    return decoded.filter(F.col("error").isNull()).select("source_path", "file_path", "line_no", "line")


def lz4_quarantine(decoded: DataFrame) -> DataFrame:
    """Files that could not be decoded: ``source_path, reason``."""
    return decoded.filter(F.col("error").isNotNull()).select("source_path", F.col("error").alias("reason"))
