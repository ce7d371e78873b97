"""Conversion of raw JSON values to the staging types.

Raw values reach these helpers as text: a JSON string's decoded content, or the
literal text of a JSON number.  Numbers may arrive either way.  The rules:

* a value that is NULL, or empty after trimming, converts to NULL;
* integer columns take an optional sign and digits only, within the column's
  range (32-bit ``int``, 64-bit ``bigint``);
* double columns take decimal numbers, with or without an exponent;
* decimal(18,0) columns take any number and round it to a whole number, half
  away from zero (200.5 gives 201).

Each helper returns ``(value, ok)``: ``ok`` is false only when a non-empty value
fails to convert, so a legitimately missing value is not an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _blank_to_null(raw: Column) -> Column:
    trimmed = F.trim(raw)
    return F.when(trimmed != "", trimmed)


def _result(text: Column, value: Column) -> tuple[Column, Column]:
    ok = text.isNull() | value.isNotNull()
    return value, ok


def to_whole(raw: Column, dtype: str = "int") -> tuple[Column, Column]:
    """A whole number of type ``int`` or ``bigint``, or NULL when it does not fit."""
    text = _blank_to_null(raw)
    value = F.when(text.rlike(WHOLE_NUMBER), text.try_cast(dtype))
    return _result(text, value)


def to_double(raw: Column) -> tuple[Column, Column]:
    text = _blank_to_null(raw)
    return _result(text, F.when(text.rlike(NUMBER), text.try_cast("double")))


def to_decimal0(raw: Column) -> tuple[Column, Column]:
    """Any number, rounded half away from zero to decimal(18,0)."""
    text = _blank_to_null(raw)
    return _result(text, F.when(text.rlike(NUMBER), text.try_cast("decimal(18,0)")))


def byte_length(s: Column) -> Column:
    """Length of a string in UTF-8 bytes (129 two-byte characters are 258 bytes)."""
    return F.octet_length(s)
