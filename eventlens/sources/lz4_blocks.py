"""Reading LZ4-compressed event logs of any size, with many tasks for one file.

``lz4.decode_lz4_logs`` decodes a whole file in one task and needs it in memory. Here Spark's text reader splits
the files itself, with the mark that opens each compressed block as its line separator. An index of the blocks'
lengths, without their content, tells which pieces belong together, since compressed content may hold the mark
too. Blocks are then decoded independently, and only the lines that cross a block's border are put together.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources.lz4 import COMPRESSED, HEADER, HEADER_LEN, MAGIC, MAX_BLOCK, RAW, StreamError, decode_stream
from eventlens.sources.tables import _plain_path
from eventlens.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package installed

_HEAD = struct.calcsize(HEADER)
_END = MAGIC + struct.pack(HEADER, RAW, 0, 0, 0)
_PLACE = ["source_path", "split", "seq"]
_INDEX = "source_path string, split long, seq long, block long, at long, error string"
_BLOCK = "source_path string, block long, breaks long, parts array<binary>, error string"

# Hadoop picks a codec for other LZ4 framing by the ending .lz4. One that changes nothing, for a longer ending that no log has,
# hides it, and files without a codec can be split. Spark's bundled Hadoop client has the second name of the setting.
_AS_IT_IS = {"io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"} | dict.fromkeys(
    ["io.compress.passthrough.extension", "org.apache.hadoop.shaded.io.compress.passthrough.extension"], ".!.lz4"
)


def _indexed(file: pa.Table) -> pa.Table:
    """Numbers one file's complete blocks in order, from the size and head of each piece.

    The first row also has the first fault in the blocks' lengths, ``at`` twice the number of the block it is in, or one more if it follows that block.
    """
    file = file.sort_by([("split", "ascending"), ("seq", "ascending")])
    sizes, heads = file.column("size").to_pylist(), file.column("head").to_pylist()
    blocks: list[int | None] = [None] * len(sizes)
    place, fault = -1, None
    if sizes[0]:  # nothing may stand before the first mark
        fault = "bad magic" if sum(sizes) + len(MAGIC) * (len(sizes) - 1) >= HEADER_LEN else "cut short"
    at, block = 1, 0
    while not fault:
        place, first = 2 * block, at
        have, head = (sizes[at], heads[at]) if at < len(sizes) else (0, b"")
        while len(head) < _HEAD and at + 1 < len(sizes):
            at += 1
            head, have = head + MAGIC + heads[at], have + len(MAGIC) + sizes[at]
        if len(head) < _HEAD:
            fault = "cut short"
            break
        token, packed, size, _ = struct.unpack_from(HEADER, head)
        if packed == size == 0:
            break
        method = token & 0xF0
        if max(packed, size) > MAX_BLOCK or method not in (RAW, COMPRESSED) or (method == RAW and packed != size):
            fault = "bad length"
            break
        while have < _HEAD + packed and at + 1 < len(sizes):
            at += 1
            have += len(MAGIC) + sizes[at]
        left = have - _HEAD - packed
        if left < 0:
            fault = "cut short"
            break
        blocks[first : at + 1] = [block] * (at + 1 - first)
        if left:  # what follows doesn't start with the mark
            place, fault = place + 1, "cut short" if at + 1 == len(sizes) and left < HEADER_LEN else "bad magic"
        at, block = at + 1, block + 1
    first_only = lambda value: [value if fault else None] + [None] * (len(sizes) - 1)
    columns = {name: file.column(name) for name in _PLACE} | {"block": pa.array(blocks, pa.int64())}
    return pa.table({**columns, "at": pa.array(first_only(place), pa.int64()), "error": pa.array(first_only(fault), pa.string())})


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's text, cut at its line breaks, or why it can't be decoded."""
    names = ["source_path", "block", "breaks", "parts", "error"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.string()]
    for batch in batches:
        for path, block, body in zip(*(batch.column(c) for c in ("source_path", "block", "body"))):
            data = body.as_py()
            end = _HEAD + struct.unpack_from(HEADER, data)[1]  # bytes after it are a fault that the index has
            try:
                parts, error = decode_stream(MAGIC + data[:end] + _END).split(b"\n"), None
            except StreamError as fault:
                parts, error = [], str(fault)
            row = path.as_py(), block.as_py(), max(len(parts) - 1, 0), parts, error
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)


def read_lz4_files(spark: SparkSession, paths: list[str] | str, glob: str = "*.lz4") -> DataFrame:
    """Lines of compressed log files and quarantine rows: ``source_path, file_path, line_no, line, error``.

    The rows are those of ``lz4.decode_lz4_logs``: a file that is cut short or damaged has no lines and one row with the first
    fault. Files are split by ``spark.sql.files.maxPartitionBytes``. Empty files have no rows, since the text reader sees nothing in them. A
    file name that has a space or an exclamation mark right before ``.lz4`` isn't supported.
    """
    reader = spark.read.options(**_AS_IT_IS).option("recursiveFileLookup", True).option("pathGlobFilter", glob)
    pieces = stored(
        reader.option("lineSep", MAGIC.decode()).text(paths).select(
            _plain_path(F.col("_metadata.file_path")).alias("source_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("seq"),
            F.col("value").cast("binary").alias("body"),
        )
    )
    sizes = pieces.select(*_PLACE, F.octet_length("body").cast("long").alias("size"), F.substring("body", 1, _HEAD).alias("head"))
    index = stored(sizes.groupBy("source_path").applyInArrow(_indexed, _INDEX))
    good = index.where("block is not null")

    # A block of one piece is decoded where it is. Only blocks whose content holds the mark are gathered, piece by piece.
    pieces_of = good.groupBy("source_path", "block").agg(F.count(F.lit(1)).alias("n"))
    bodies = pieces.join(good.select(*_PLACE, "block").join(pieces_of, ["source_path", "block"]), _PLACE)
    joined = bodies.where("n > 1").groupBy("source_path", "block").agg(F.sort_array(F.collect_list(F.struct("split", "seq", "body"))).alias("p"))
    mark = F.lit(MAGIC)
    joined = joined.select("source_path", "block", F.aggregate(F.slice("p", 2, F.size("p")), F.col("p")[0]["body"], lambda a, b: F.concat(a, mark, b["body"])).alias("body"))
    whole = bodies.where("n = 1").select("source_path", "block", "body").unionByName(joined)
    blocks = stored(whole.mapInArrow(_decoded, _BLOCK))

    faults = index.where("error is not null").select("source_path", "at", "error")
    faults = faults.unionByName(blocks.where("error is not null").select("source_path", (2 * F.col("block")).alias("at"), "error"))
    faults = faults.groupBy("source_path").agg(F.min_by("error", "at").alias("error"))

    before = Window.partitionBy("source_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("source_path", "block", F.coalesce(F.sum("breaks").over(before), F.lit(0)).alias("start"))
    parts = blocks.join(starts, ["source_path", "block"]).join(faults, "source_path", "left_anti")
    parts = parts.select("source_path", "block", "start", "breaks", F.posexplode("parts").alias("i", "part")).withColumn("line_no", F.col("start") + F.col("i"))
    inner = (F.col("i") > 0) & (F.col("i") < F.col("breaks"))
    # A line at a block's border may go on in the next one; its last part is the one that a line break ends.
    edges = parts.where(~inner).groupBy("source_path", "line_no").agg(
        F.sort_array(F.collect_list(F.struct("block", "part"))).alias("p"), F.max(F.col("i") < F.col("breaks")).alias("ended")
    )
    edges = edges.select("source_path", "line_no", "ended", F.aggregate("p", F.lit(b""), lambda a, b: F.concat(a, b["part"])).alias("part"))
    edges = edges.where(F.col("ended") | (F.octet_length("part") > 0)).drop("ended")
    lines = parts.where(inner).select("source_path", "line_no", "part").unionByName(edges)
    text = F.make_valid_utf8(F.col("part").cast("string")).alias("line")
    rows = lines.select("source_path", "line_no", text).unionByName(faults, allowMissingColumns=True)
    return rows.select("source_path", F.regexp_replace("source_path", r"\.lz4$", "").alias("file_path"), "line_no", "line", "error")
