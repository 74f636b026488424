"""Strict parsers for raw string columns. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers in report fields. They are matched exactly, before any trimming.
MISSING_MARKERS = (
    "",
    "NULL",
    "null",
    "S/D",
    "SD",
    "sd",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Casts alone are too lenient: they accept "7d" and "inf" as numbers and "2024" as a date.
_NUMBER_PATTERN = r"^[ \t]*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+[ \t]*+\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
# Fast path: hours and weights are nearly always one of these, and a set lookup is cheaper than the regex.
_SMALL_NUMBERS = tuple(str(value) for value in range(24))


def unless_missing(text: str) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(f"CASE WHEN {text} NOT IN ({markers}) THEN {text} END")


def number(text: str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces or tabs."""
    value = f"try_cast({text} AS DOUBLE)"
    return F.expr(
        f"CASE WHEN {text} IN {_SMALL_NUMBERS} THEN try_cast({text} AS INT)"
        f" WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('inf') THEN {value} END"
    )


def whole_number(text: str) -> Column:
    """Parse a number and truncate it toward zero, returning null on 32-bit integer overflow."""
    return F.expr(
        f"CASE WHEN {text} IN {_SMALL_NUMBERS} THEN try_cast({text} AS INT)"
        f" WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast(try_cast({text} AS DOUBLE) AS INT) END"
    )


def parse_iso_date(text: str) -> Column:
    """Parse a valid year-month-day date with no surrounding characters. Month and day may have one digit."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"
    )
