"""Helpers for embedding model parameters in a query plan without a JVM call per value."""

import json
import re
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

_PLAIN_TEXT_PATTERN = re.compile(r"[\w .-]*", re.ASCII)


def nested_literal(value: Any, data_type: str) -> Column:
    """Return a nested list or dict as a column; Catalyst folds it into a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def sql_name(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Render any string as a SQL expression unaffected by escaping or substitution settings."""
    if _PLAIN_TEXT_PATTERN.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
