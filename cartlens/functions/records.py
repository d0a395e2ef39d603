"""Split CSV text stored in a column into records and fields.

A quote opens a quoted field only at the start of the field. All quantifiers are possessive, so
matching takes linear time and constant stack space regardless of input length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, regexp_replace

from cartlens.functions import ColumnOrName, as_column

_QUOTED_PATTERN = r'(?:"[^"]*+")*+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}[^,\n]*+"
_RECORD_END_PATTERN = r"(?:\n|\z)"
_RECORD_PATTERN = rf"(?!\r?{_RECORD_END_PATTERN})({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+){_RECORD_END_PATTERN}"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:{_QUOTED_PATTERN}(?!")[^,\n]*+[,\n])*+{_QUOTED_PATTERN}"'
)


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into raw records, including the header and skipping blank lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 1)


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into raw fields, preserving quotes."""
    terminated = concat(regexp_replace(record, r"\r\z", ""), lit(","))
    return regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1)


def has_unclosed_quote(text: ColumnOrName) -> Column:
    """Return whether CSV text ends inside a quoted field, which may indicate a truncated file."""
    return as_column(text).rlike(_UNCLOSED_QUOTE_PATTERN)
