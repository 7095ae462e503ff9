"""Reading captured inputs: Parquet tables of lines and files, or raw files.

A folder of captured inputs holds one Parquet table per input kind:
``log_lines`` and ``slice_lines`` (one row per line: ``file_path, line_no,
line``), ``lz4_logs`` (one row per compressed file), ``sql_scripts`` and
``report_files`` (one row per file: ``file_path, content``).  The raw-file
readers produce the same layouts from files on a file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import schemas as S


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One captured table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_log_lines(spark: SparkSession, tables_dir: str, name: str = "log_lines") -> DataFrame:
    """Event-log lines: ``file_path, line_no, line``."""
    return read_table(spark, tables_dir, name).select("file_path", "line_no", "line")


def _decoded(text):
    return F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _plain_path(uri):
    """The path as the file system names it: Spark's metadata has it percent-encoded.

    A part file in a folder ``file_name=<name>``, as the writers of slices and rule tables leave it, is the file ``<name>``.
    """
    path = _decoded(F.regexp_replace(uri, r"^file:(//)?", ""))
    written = r"^(.*/)file_name=([^/]*)/part-[^/]*$"
    name = F.regexp_extract(path, written, 2)
    name = F.replace(F.coalesce(_decoded(name), name), F.lit("/"), F.lit("%2F"))
    return F.when(name != "", F.concat(F.regexp_extract(path, written, 1), name)).otherwise(path)


def written_log_id(path):
    """The log whose reports or slices the writers put below a folder ``log_id=<log>``."""
    return _decoded(F.regexp_extract(path, r"/log_id=([^/]*)/", 1))


def read_log_files(spark: SparkSession, paths: list[str] | str, glob: str | None = None) -> DataFrame:
    """Event-log text files read into the ``file_path, line_no, line`` layout.

    Spark splits large files into blocks read in parallel.  Line numbers are
    exact: each block's lines are numbered in read order, and every block is
    offset by the line counts of the blocks before it in the same file, so no
    file is ever read or ordered in a single task.  Folders are read
    recursively, so a history folder with rolling logs (``eventlog_v2_*``
    folders of ``events_<n>_*`` parts) is read whole; ``glob`` filters file
    names (for example ``events_*``).
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = (
        reader.text(paths)
        .select(
            F.col("_metadata.file_path").alias("_uri"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
            F.col("value").alias("line"),
        )
    )
    raw = raw.withColumn("file_path", _plain_path(F.col("_uri")))
    counts = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy("file_path", "_block").orderBy("_seq")
    return (
        raw.join(counts.drop("_n"), ["file_path", "_block"])
        .withColumn("line_no", (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
        .select("file_path", "line_no", "line")
    )


def read_whole_files(spark: SparkSession, paths: list[str] | str, glob: str | None = None) -> DataFrame:
    """Text files read whole, one row each: ``file_path, content``."""
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(paths, wholetext=True)  # as an option it would be overridden by this argument's default
    return df.select(
        _plain_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("value").alias("content"),
    )


def read_binary_files(spark: SparkSession, paths: list[str] | str, glob: str | None = None) -> DataFrame:
    """Binary files, one row each: ``file_path, content, length``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(paths)
    return df.select(
        F.regexp_replace("path", r"^file:(//)?", "").alias("file_path"),
        "content",
        "length",
    )


LAYOUTS = {"log_lines": S.LOG_LINES, "whole_files": S.WHOLE_FILES, "binary_files": S.BINARY_FILES}
