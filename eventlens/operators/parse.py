"""Parsing event-log lines.

``parse_lines`` reads every line once, for the fields all reports need: the
log it belongs to, its position, its event and whether it parses at all.
``events_of`` then keeps one event type and parses the rest of its fields with
that type's declared schema, after the filter, so only the lines a report uses
are parsed in full and only the fields it selects survive column pruning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens import schemas as S
from eventlens.functions.keys import as_bigint, log_id, log_part

_MARKED = "array<struct<Event:string,executionId:string,_end:int>>"

# Columns that order lines within a log: its part, then its line number.
ORDER = ("part", "line_no", "file_path")


def _stripped(line: Column) -> Column:
    """The line without surrounding whitespace. Trimming a set of characters goes through the whole text, so lines that need none skip it."""
    bare = F.startswith(line, F.lit("{")) & F.endswith(line, F.lit("}"))
    return F.when(bare, line).otherwise(F.trim(line, F.lit(" \t\r\n")))


def object_shaped(line: Column) -> Column:
    """The line, stripped of surrounding whitespace, starts with '{' and ends
    with '}': a necessary condition for one JSON object (trailing text after
    an object is malformed)."""
    stripped = _stripped(line)
    return F.startswith(stripped, F.lit("{")) & F.endswith(stripped, F.lit("}"))


def envelope(line: Column) -> Column:
    """The fields that every event may have, or NULL unless the line is exactly one JSON object.

    With a mark behind it, the line is a list of two just if it holds one object.
    """
    pair = F.from_json(F.concat(F.lit("["), line, F.lit(',{"_end":1}]')), _MARKED)
    one = (F.size(pair) == 2) & (F.get(pair, F.lit(1))["_end"] == 1)
    return F.when(one & object_shaped(line), F.get(pair, F.lit(0)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Attach log keys and the event envelope to raw lines.

    Input has ``file_path, line_no, line``.  Output adds ``log_id``, ``part``,
    ``event`` (NULL for malformed lines and objects without ``Event``),
    ``malformed`` (the line is not exactly one JSON object) and ``exec_ref``
    (the ``executionId`` field as bigint, for SQL execution events).

    Everything is lazy: operators that read only some event types go through
    ``events_of``, which never evaluates the envelope of other lines.
    """
    env = envelope(F.col("line"))
    malformed = F.col("_env").isNull()
    return (
        lines.withColumn("_env", env)
        .withColumn("malformed", F.coalesce(malformed, F.lit(True)))
        .select(
            "file_path",
            "line_no",
            "line",
            log_id("file_path").alias("log_id"),
            log_part("file_path").alias("part"),
            F.when(~F.col("malformed"), F.col("_env.Event")).alias("event"),
            "malformed",
            F.when(~F.col("malformed"), as_bigint(F.col("_env.executionId"))).alias("exec_ref"),
        )
    )


def _typed(events: tuple[str, ...] | None, schema: str) -> tuple[Column, Column]:
    """Whether a line may be one of ``events`` (None: any event), and its fields by ``schema``.

    A line can only be such an event if its text contains the event's name, so that plain substring test comes
    before any JSON is parsed. The parsed text ends in one more field, ``_end``. Of two objects on a line the
    first lacks it, which gives malformed lines away without a second parse.
    """
    stripped = _stripped(F.col("line"))
    marked = F.concat(F.substring(stripped, F.lit(1), F.length(stripped) - 1), F.lit(',"_end":1}'))
    fields = ", ".join(x for x in ("Event STRING", "executionId STRING", schema, "_end INT") if x)
    named = [F.contains(F.col("line"), F.lit(ev)) for ev in events or ()]
    needle = reduce(Column.__or__, named) if named else F.lit(True)
    return needle & object_shaped(F.col("line")), F.from_json(marked, fields)


def _is_one_of(events: tuple[str, ...] | None) -> Column:
    known = F.col("e.Event").isNotNull() if events is None else F.col("e.Event").isin(*events)
    return (F.col("e._end") == 1) & known


def lines_of(parsed: DataFrame, events: tuple[str, ...] | None, schema: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines whose event is one of ``events`` (None: any), parsed with ``schema`` into the
    struct ``e`` (which also holds ``Event``), with ``exec_ref``. Malformed lines are left out."""
    candidate, typed = _typed(events, schema)
    cols = ["log_id", "part", "line_no", "file_path", *[k for k in keep if k != "exec_ref"]]
    # The parsed struct comes out of a generator, so that the optimizer cannot
    # push the event test (or null checks on fields) below the parse as extra
    # copies of it: every candidate line is parsed exactly once.
    return (
        parsed.filter(candidate)
        .select(*cols, F.inline(F.array(F.struct(typed.alias("e")))))
        .filter(_is_one_of(events))
        .withColumn("exec_ref", as_bigint(F.col("e.executionId")))
    )


def typed_lines(parsed: DataFrame, events: tuple[str, ...] | None, schema: str) -> DataFrame:
    """Every line, with the struct ``e`` parsed by ``schema`` only on lines
    that may be one of ``events`` (NULL elsewhere), and ``exec_ref``.

    The parse sits in a conditional, so lines that cannot be such an event
    are never parsed; the generator keeps the optimizer from copying it.
    """
    candidate, typed = _typed(events, schema)
    return (
        parsed.select("log_id", "part", "line_no", "file_path", "line", F.inline(F.array(F.struct(F.when(candidate, typed).alias("e")))))
        .withColumn("e", F.when(_is_one_of(events), F.col("e")))
        .withColumn("exec_ref", as_bigint(F.col("e.executionId")))
    )


def events_of(parsed: DataFrame, event: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of one event type, with its fields parsed into the struct ``e``
    by that type's declared schema, and ``exec_ref``.

    Keeps the position columns ``log_id, part, line_no, file_path`` plus any
    columns named in ``keep``.
    """
    schema = S.EVENT_SCHEMAS[event]
    schema = ", ".join(f for f in _fields(schema) if not f.startswith("executionId "))
    return lines_of(parsed, (event,), schema, keep)


def _fields(ddl: str) -> list[str]:
    """Top-level fields of a DDL string (commas inside <> do not split)."""
    out, depth, cur = [], 0, []
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        out.append("".join(cur).strip())
    return out


def pos_struct(prefix: str = "") -> Column:
    """Log order of a line as one comparable struct."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ORDER])


# Reference SQL (DuckDB) over a ``log_lines`` view: the same keys, event and
# malformed flag, computed with DuckDB's JSON functions.  Used to test the
# Spark operators; it orders whole logs in one window, which suits a check on
# one machine but not the cluster.
LINES_SQL = """
raw AS (
  SELECT file_path, line_no, line,
    CASE WHEN regexp_matches(file_path, '^.*/eventlog_v2_[^/]*/[^/]*$')
         THEN regexp_extract(file_path, '^(.*/eventlog_v2_[^/]*)/[^/]*$', 1)
         ELSE file_path END AS log_id,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_path, '[^/]*$', 0),
             '^events_([0-9]+)_', 1), '') AS INTEGER), 0) AS part,
    COALESCE(json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT', false) AS ok
  FROM log_lines
),
ev AS (
  SELECT file_path, line_no, line, log_id, part, NOT ok AS malformed,
    CASE WHEN ok THEN json_extract_string(line, '$.Event') END AS event,
    CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.executionId') AS BIGINT) END AS exec_ref
  FROM raw
)"""
