"""Column expressions that split CSV lines and parse text strictly into typed values.

Everything here is a built-in Spark expression, so it runs in the JVM inside whole-stage
code generation; no Python runs per row.

CSV rules implemented by `csv_fields`: comma separator; a field that starts with a double
quote is quoted until the next lone quote, with a doubled quote standing for one quote;
characters after the closing quote are kept; a quote inside an unquoted field is literal;
an unclosed quote runs to the end of the line; nothing is trimmed. These are the rules of
Python's `csv` module with its default dialect, which the tests use as the brute-force check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its comma. The line is prefixed with a comma so that every match
# consumes one separator and no match is empty. Possessive quantifiers keep the regex linear
# on very long fields.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+(?:"|\z)[^,]*+|[^,]*+)'
# A quoted field: its content, an optional closing quote, and text after it.
_QUOTED_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'

# Byte-order mark that may start a file's first line.
BOM = "\ufeff"

# Strict number and time formats. \z is the very end; $ would allow a line break after it.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
# An integer argument as typed by a caller: optional minus then digits, nothing else.
SIGNED_DIGITS_PATTERN = r"^-?[0-9]+\z"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return from a line."""
    # Few lines have either, and looking at an end is much cheaper than a regex over the line.
    no_cr = F.when(line.endswith("\r"), F.regexp_replace(line, r"\r\z", "")).otherwise(line)
    return F.when(no_cr.startswith(BOM), F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def raw_csv_fields(line: Column) -> Column:
    """The fields of a CSV line as written (quotes not yet removed), as array<string>."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def unquote_field(field: Column) -> Column:
    """Decode one raw CSV field: remove quoting and undouble inner quotes."""
    content = F.regexp_extract(field, _QUOTED_PATTERN, 1)
    rest = F.regexp_extract(field, _QUOTED_PATTERN, 2)
    return F.when(
        field.startswith('"'), F.concat(F.regexp_replace(content, '""', '"'), rest)
    ).otherwise(field)


def csv_fields(line: Column) -> Column:
    """The decoded fields of a CSV line as array<string>; empty fields stay ''.

    Only lines with a quote need the regular expressions.
    """
    return F.when(line.contains('"'), F.transform(raw_csv_fields(line), unquote_field)).otherwise(F.split(line, ","))


def empty_to_null(value: Column) -> Column:
    return F.when(value == "", F.lit(None)).otherwise(value)


def parse_long(text: Column) -> Column:
    """Optional sign and digits within 64 bits, else NULL."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Optional sign and digits within 32 bits, else NULL."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Decimal or exponent notation, else NULL (no NaN, Infinity or hex forms)."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with a space or 'T', as TIMESTAMP_NTZ; invalid dates give NULL."""
    # The pattern fixes every part's position, so plain substrings extract them.
    spans = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    part = [F.substring(text, start, length).cast("int") for start, length in spans]
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5]),
    )


def parse_as(text: Column, type_name: str) -> Column:
    """Parse text as one of 'int', 'bigint', 'double', 'timestamp_ntz' or 'string'."""
    if type_name == "int":
        return parse_int(text)
    if type_name == "bigint":
        return parse_long(text)
    if type_name == "double":
        return parse_double(text)
    if type_name == "timestamp_ntz":
        return parse_timestamp(text)
    if type_name == "string":
        return text
    raise ValueError(f"unsupported column type {type_name!r}")


def parse_signed_int(text: Column) -> Column:
    """An argument written as an optional '-' then digits within 32 bits, else NULL."""
    return F.when(text.rlike(SIGNED_DIGITS_PATTERN), text.try_cast("int"))
