"""Column expressions that parse one CSV line held in a string column.

Landed files arrive as a table of physical lines, so parsing is a projection over
that table: every expression here is a built-in Spark function and runs inside
whole-stage code generation, with no Python per row.

Quoting follows common CSV: a field holding a comma or a double quote is wrapped in
double quotes and its inner quotes are doubled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field and the comma before it, read from the left: text without commas, and quoted
# stretches in which commas do not count.  A quote that is never closed reaches to the end
# of the line.  Possessive repeats neither backtrack nor recurse, whatever the line holds.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'

INT_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return, if any."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))).otherwise(line)


def unquote(field: Column) -> Column:
    """Remove the wrapping quotes of a quoted field and undouble inner quotes."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """The unquoted fields of a CSV line, as an array of strings."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), unquote)


def empty_to_null(value: Column) -> Column:
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


def parse_int(text: Column) -> Column:
    """A 32-bit decimal integer (optional minus, digits), else NULL."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """A decimal number (optional minus, digits, optional fraction) as a double, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_bad_int(text: Column) -> Column:
    """True for a non-empty field that is not a 32-bit decimal integer."""
    return (text != F.lit("")) & (~text.rlike(INT_PATTERN) | text.try_cast("int").isNull())


def is_bad_decimal(text: Column) -> Column:
    """True for a non-empty field that is not a decimal number."""
    return (text != F.lit("")) & ~text.rlike(DECIMAL_PATTERN)
