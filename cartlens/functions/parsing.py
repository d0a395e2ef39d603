"""Strict parsing of strings into typed values.

Spark's casts are permissive: '1d' parses as a number and '2018' as a timestamp. Exports are
validated against their documented formats instead, and anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cartlens.functions import ColumnOrName, as_column
from cartlens.functions.labels import SCORE_LABELS

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
PADDED_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"


def parse_value(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse an exported field as `data_type`; null if it does not match the expected format."""
    text = as_column(text)
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return when(text.rlike(_NUMBER_PATTERN), value)
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return when(text.rlike(_TIMESTAMP_PATTERN), value)
    return value


def parse_score(text: ColumnOrName) -> Column:
    """Parse a manually entered score: ' 4 ' and '04' become 4; '4.0' and 'n/a' become null."""
    text = as_column(text).cast("string")
    return when(text.rlike(PADDED_INTEGER_PATTERN), text.try_cast("long"))


def is_clean_score(text: ColumnOrName) -> Column:
    """Return whether a raw score is exactly one of the digits 1 to 5."""
    return as_column(text).isin([str(score) for score in SCORE_LABELS])
