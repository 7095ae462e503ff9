"""Declared schemas of the inputs.

Event logs are JSON lines discriminated by their ``Event`` field.  Every event
type the library reads is parsed with its own declared schema below, never an
inferred one, so a field that a Spark version does not write is simply NULL and
an event type that a log lacks yields an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Spark listener event names, as written in the ``Event`` field.
SQL_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
SQL_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"
PLAN_UPDATE = "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"
JOB_START = "SparkListenerJobStart"
APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
LOG_START = "SparkListenerLogStart"
ENVIRONMENT = "SparkListenerEnvironmentUpdate"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
TASK_START = "SparkListenerTaskStart"
DRIVER_UPDATES = "org.apache.spark.sql.execution.ui.SparkListenerDriverAccumUpdates"

# The line that opens a Catalyst rule-metrics dump inside plan text.
RULE_MARKER = "=== Metrics of Analyzer/Optimizer Rules ==="

# Raw inputs: event-log lines and whole files.
LOG_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
WHOLE_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)
BINARY_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("length", T.LongType()),
    ]
)

# Fields every line is parsed for: which event it is, and the SQL execution id
# that Start, End and plan-update events carry.  The corrupt-record column is
# how the JSON reader reports a line that is not one JSON object.
CORRUPT = "_corrupt_record"
ENVELOPE = f"Event STRING, executionId STRING, {CORRUPT} STRING"

SQL_START_SCHEMA = "executionId STRING, description STRING, time BIGINT"
SQL_END_SCHEMA = "executionId STRING, time BIGINT, errorMessage STRING"
PLAN_UPDATE_SCHEMA = "executionId STRING, physicalPlanDescription STRING"

_ACCUMULABLES = "Accumulables: ARRAY<STRUCT<ID: BIGINT, Name: STRING, Value: STRING>>"
_STAGE_INFO = (
    "STRUCT<`Stage ID`: BIGINT, `Stage Attempt ID`: INT, `Number of Tasks`: INT, "
    "`Submission Time`: BIGINT, `Completion Time`: BIGINT, `Failure Reason`: STRING, "
    f"{_ACCUMULABLES}>"
)
STAGE_COMPLETED_SCHEMA = f"`Stage Info` {_STAGE_INFO}"
STAGE_SUBMITTED_SCHEMA = f"`Stage Info` {_STAGE_INFO}, Properties MAP<STRING, STRING>"

_SHUFFLE_READ = (
    "STRUCT<`Fetch Wait Time`: BIGINT, `Local Blocks Fetched`: BIGINT, "
    "`Local Bytes Read`: BIGINT, `Remote Blocks Fetched`: BIGINT, "
    "`Remote Bytes Read`: BIGINT, `Remote Bytes Read To Disk`: BIGINT, "
    "`Total Records Read`: BIGINT>"
)
_SHUFFLE_WRITE = (
    "STRUCT<`Shuffle Bytes Written`: BIGINT, `Shuffle Records Written`: BIGINT, "
    "`Shuffle Write Time`: BIGINT>"
)
TASK_END_SCHEMA = (
    "`Stage ID` BIGINT, `Stage Attempt ID` INT, "
    "`Task End Reason` STRUCT<Reason: STRING, `Class Name`: STRING>, "
    "`Task Info` STRUCT<`Task ID`: BIGINT, Host: STRING, Locality: STRING, "
    "`Finish Time`: BIGINT, Failed: BOOLEAN>, "
    "`Task Metrics` STRUCT<`Executor Run Time`: BIGINT, `Executor CPU Time`: BIGINT, "
    "`Memory Bytes Spilled`: BIGINT, `Disk Bytes Spilled`: BIGINT, "
    f"`Shuffle Read Metrics`: {_SHUFFLE_READ}, `Shuffle Write Metrics`: {_SHUFFLE_WRITE}>"
)
JOB_START_SCHEMA = "`Job ID` BIGINT, `Stage IDs` ARRAY<BIGINT>, Properties MAP<STRING, STRING>"
APP_START_SCHEMA = "`App Name` STRING, `App ID` STRING, Timestamp BIGINT"
APP_END_SCHEMA = "Timestamp BIGINT"
LOG_START_SCHEMA = "`Spark Version` STRING"

EVENT_SCHEMAS = {
    SQL_START: SQL_START_SCHEMA,
    SQL_END: SQL_END_SCHEMA,
    PLAN_UPDATE: PLAN_UPDATE_SCHEMA,
    STAGE_SUBMITTED: STAGE_SUBMITTED_SCHEMA,
    STAGE_COMPLETED: STAGE_COMPLETED_SCHEMA,
    TASK_END: TASK_END_SCHEMA,
    JOB_START: JOB_START_SCHEMA,
    APP_START: APP_START_SCHEMA,
    APP_END: APP_END_SCHEMA,
    LOG_START: LOG_START_SCHEMA,
}

# Accumulable values are summed exactly, above 2^53 too.
VALUE_TYPE = T.DecimalType(38, 6)
