"""Expressions for field splitting, strict numeric parsing and building feature text.

Spark's casts accept ``7d``, ``NaN`` and ``0x1p3``, which are invalid in a data file. The casts are
otherwise strict, so rejecting non-numeric characters beforehand is sufficient.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, get, split, when
from pyspark.sql.types import ArrayType, DataType

from scorekit.functions.vectors import is_finite

_NUMERIC_CHARS_PATTERN = r"\A[-+.0-9eE ]*+\z"


def split_fields(line: Column, separator: str) -> Column:
    """Split on a literal separator, preserving empty fields. Quoting is not supported."""
    return split(line, re.escape(separator), -1)


def select_fields(fields: Column, positions: Mapping[str, int | range]) -> list[Column]:
    """Select and alias fields by 0-based index or range. Missing fields are null."""
    return [
        (
            F.slice(fields, position.start + 1, len(position))
            if isinstance(position, range)
            else get(fields, position)
        ).alias(name)
        for name, position in positions.items()
    ]


def cast_fields(fields: Column, data_type: DataType) -> Column:
    """Cast an array of string fields to a numeric array.

    If any field is not a decimal number that fits ``data_type``, the result is null or contains
    a null or infinite value.
    """
    has_only_numeric_chars = concat_ws("", fields).rlike(_NUMERIC_CHARS_PATTERN)
    return when(has_only_numeric_chars, fields.try_cast(ArrayType(data_type)))


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMERIC_CHARS_PATTERN) & is_finite(number), number)


def feature_text(*columns: str) -> Column:
    """Concatenate columns with spaces, skipping nulls. Integers render as ``15``, not ``15.0``."""
    return concat_ws(" ", *columns)
