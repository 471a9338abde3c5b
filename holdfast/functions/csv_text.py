"""Column expressions for parsing CSV lines with RFC 4180 quoting.

Spark's CSV reader silently repairs malformed quoting and matches columns by position. The exports
require strict quoting and columns resolved by name from each file's header.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, matching pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "N/A",
    "NA",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_QUOTED_SPAN_PATTERN = r'"[^"]*+"?'


def trim_line(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    needs_trim = line.startswith("\ufeff") | line.endswith("\r")
    return F.when(needs_trim, F.regexp_replace(line, r"\A\uFEFF|\r\z", "")).otherwise(
        line
    )


def is_well_quoted(line: Column) -> Column:
    """Return whether every field either has no quotes or is fully quoted with embedded quotes doubled."""
    return ~line.contains('"') | line.rlike(_VALID_LINE_PATTERN)


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside quotes."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_SPAN_PATTERN, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def split_fields(line: Column) -> Column:
    """Split a line with valid quoting into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",", -1)
    )


def field_value(field: Column) -> Column:
    """Return the field, or null if it is one of ``NULL_TOKENS``."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def header_key(name: Column) -> Column:
    """Normalize a header name for comparison by lowercasing it and removing underscores."""
    # Column names are ASCII, and ``F.lower`` takes over a second to load its Unicode tables.
    return F.translate(name, f"{ascii_uppercase}_", ascii_lowercase)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
