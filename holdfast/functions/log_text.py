"""Format and parse run log lines: ``yyyy-MM-dd HH:mm:ss,SSS | LEVEL | message``.

A line in this format with a valid timestamp starts a log entry. Any other line, such as a traceback
or a printed table, is a continuation of the previous entry.
"""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The field separator and the recognized message prefixes.
SEPARATOR = " | "
RUN_STARTED = "PIPELINE RUN STARTED"
RUN_COMPLETED = "PIPELINE RUN COMPLETED"
RUN_FAILED = "PIPELINE RUN FAILED"
ROWS_READ = "INGESTION: success | rows="
STAGES = ("INGESTION", "PREPROCESSING", "EDA", "TRAINING", "EVALUATION", "MLOPS")

_LOG_PREFIX_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} \| [A-Z]++ \| "
_TIME_WIDTH = len("yyyy-MM-dd HH:mm:ss,SSS")
_LEVEL_START = _TIME_WIDTH + len(SEPARATOR) + 1


def format_line(timestamp: datetime, level: str, message: str) -> str:
    """Format a timestamp, level and message as a log line."""
    formatted_time = (
        f"{timestamp:%Y-%m-%d %H:%M:%S},{timestamp.microsecond // 1000:03d}"
    )
    return SEPARATOR.join([formatted_time, level, message])


def is_log_line(line: Column, *prefixes: str) -> Column:
    """Return whether a line matches the log format and its message starts with one of ``prefixes``, if given."""
    return line.rlike(f"{_LOG_PREFIX_PATTERN}(?:{'|'.join(map(re.escape, prefixes))})")


def parse_timestamp(line: Column) -> Column:
    """Parse the timestamp of a line that passes :func:`is_log_line`; null if the timestamp is invalid."""
    return F.replace(
        F.substring(line, 1, _TIME_WIDTH), F.lit(","), F.lit(".")
    ).try_cast("timestamp_ntz")


def stamp_time(line: Column) -> Column:
    """Return the timestamp of a line that starts a log entry, or null for any other line."""
    return F.when(is_log_line(line), parse_timestamp(line))


def level_of(line: Column) -> Column:
    """Extract the level from a line that starts a log entry."""
    return F.substring_index(F.substr(line, F.lit(_LEVEL_START)), SEPARATOR, 1)


def message_of(line: Column) -> Column:
    """Extract the message from a line that starts a log entry, including any further separators."""
    return F.substr(line, F.locate(SEPARATOR, line, _LEVEL_START) + len(SEPARATOR))


def parse_stage(message: Column) -> Column:
    """Extract the leading uppercase stage name before ``:`` or `` [``; null if there is none."""
    return F.nullif(F.regexp_extract(message, r"\A([A-Z]++)(?::| \[)", 1), F.lit(""))


def parse_run_status(message: Column) -> Column:
    """Return ``started``, ``success`` or ``failed`` for a run start or end message, otherwise null."""
    return (
        F.when(message.startswith(RUN_STARTED), "started")
        .when(message.startswith(RUN_COMPLETED), "success")
        .when(message.startswith(RUN_FAILED), "failed")
    )


def parse_error_message(message: Column) -> Column:
    """Extract the trimmed text after the first colon; null if there is no colon."""
    colon_position = F.instr(message, ":")
    return F.when(colon_position > 0, F.trim(F.substr(message, colon_position + 1)))
