"""Strict parsers that convert strings to typed values.

Spark's casts are lenient: they accept ``2017-11`` as a date and ``inf`` or ``1f`` as a number.
These parsers validate the format first and return null for invalid input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

NOT_A_NUMBER = "NaN"

_DIGITS_PATTERN = r"\A[0-9]++\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def clean_field(text: Column) -> Column:
    """Trim spaces, then strip one pair of enclosing quotes. Return null if the result is empty."""
    trimmed = F.trim(text)
    is_quoted = trimmed.startswith('"') & trimmed.endswith('"') & (trimmed != '"')
    unquoted = F.when(
        is_quoted, F.substring(trimmed, 2, F.length(trimmed) - 2)
    ).otherwise(trimmed)
    return F.when(~trimmed.isin("", '""'), unquoted)


def parse_identifier(text: Column) -> Column:
    """Parse unsigned ASCII digits as a bigint."""
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as a finite double. Sign, decimal point and exponent are optional."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_day(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, from year 1 onwards."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def cast_or_fail(value: Column, data_type: DataType) -> Column:
    """Cast ``value`` to ``data_type``, raising on invalid input even when ANSI mode is off."""
    converted = value.try_cast(data_type)
    error_message = F.concat(
        F.lit(f"Not a {data_type.simpleString()}: "), value.cast("string")
    )
    is_invalid = value.isNotNull() & converted.isNull()
    return F.when(is_invalid, F.raise_error(error_message)).otherwise(converted)
