"""Naming keys of SQL executions, slices and report files.

Reports are filed and compared under names derived from an execution's id and
description.  All of these are built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.keys import _col, file_name

# Whitespace in the Unicode sense (Java's \s with UNICODE_CHARACTER_CLASS).
_WS = r"(?U)\s"


def execution_name(execution_id: Column | str, description: Column | str) -> Column:
    """``execId<id>-`` plus the first 20 characters of the description after
    deleting double quotes, whitespace and ``( ) * / :``."""
    cleaned = F.regexp_replace(F.coalesce(_col(description), F.lit("")), r'(?U)[\s"()*/:]', "")
    return F.concat(F.lit("execId"), _col(execution_id).cast("string"), F.lit("-"), F.substring(cleaned, 1, 20))


def tagged_execution_name(execution_id: Column | str, description: Column | str) -> Column:
    """``execId<id>-sql`` plus the second '_' field of the description's first
    word, with hyphens deleted; ``sql`` alone when there is no such field."""
    first_word = F.regexp_extract(F.coalesce(_col(description), F.lit("")), r"(?U)^\s*(\S+)", 1)
    second = F.split_part(first_word, F.lit("_"), F.lit(2))
    return F.concat(
        F.lit("execId"), _col(execution_id).cast("string"), F.lit("-sql"), F.translate(second, "-", "")
    )


def query_label(name: Column | str) -> Column:
    """The run of ASCII letters and digits directly after the last
    ``execId<digits>-`` in a name, such as ``sqlq8``; may be empty."""
    return F.regexp_extract(_col(name), r"(?s)^.*execId[0-9]+-([A-Za-z0-9]*)", 1)


def execution_key(name: Column | str) -> Column:
    """The last ``execId<digits>`` part of a name; empty when there is none."""
    return F.regexp_extract(_col(name), r"(?s)^.*(execId[0-9]+)", 1)


def label_or_key(name: Column | str) -> Column:
    """``query_label`` of a name, or its ``execId<digits>`` part when empty."""
    label = query_label(name)
    return F.when(label != "", label).otherwise(execution_key(name))


def query_tag(description: Column | str) -> Column:
    """A description up to its first space or '|'; empty when absent."""
    return F.regexp_extract(F.coalesce(_col(description), F.lit("")), r"^([^ |]*)", 1)


def starts_with_marker(tag: Column | str, marker: str) -> Column:
    """Whether a tag starts with a marker, ignoring case."""
    return F.startswith(F.lower(_col(tag)), F.lit(marker.lower()))


def tag_label(tag: Column | str, marker: str) -> Column:
    """The run of ASCII letters and digits right after a leading marker (case
    of the marker ignored); NULL when the tag does not start with it."""
    rest = F.substring(_col(tag), len(marker) + 1, 1 << 30)
    return F.when(starts_with_marker(tag, marker), F.regexp_extract(rest, r"^([A-Za-z0-9]*)", 1))


def slice_label(path: Column | str) -> Column:
    """Third '_' field of a file's name cut before its first '.'; empty if none."""
    stem = F.substring_index(file_name(path), ".", 1)
    return F.split_part(stem, F.lit("_"), F.lit(3))


def slice_execution_id(path: Column | str) -> Column:
    """The digits after ``execId`` in a file's name, as bigint."""
    digits = F.regexp_extract(file_name(path), r"execId([0-9]+)", 1)
    return digits.try_cast("bigint")


def file_stem(path: Column | str) -> Column:
    """A file's name without its folder and its last extension."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0, F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)


def parent_dir(path: Column | str) -> Column:
    """A path without its last component."""
    return F.regexp_replace(_col(path), r"/[^/]*$", "")
