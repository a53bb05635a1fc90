"""Delimited line formats, and parsing of lines into typed rows or rejection reasons.

The input is any DataFrame with a ``line`` column. Its other columns pass through.
"""

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    format_string,
    get,
    inline,
    lit,
    raise_error,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from scorekit.functions.fields import cast_fields, select_fields, split_fields
from scorekit.functions.literals import sql_name
from scorekit.functions.vectors import all_finite, is_finite
from scorekit.sources import schemas


@dataclass(frozen=True)
class LineFormat:
    """The delimited record format of a feed.

    Attributes:
        feed: Name of the feed, as used in reports.
        separator: Literal field delimiter.
        schema: The fields in order. An array column spans ``vector_size`` fields.
        vector_size: Number of fields in the array column, if there is one.
        optional_fields: Number of trailing string fields that may be omitted.
        header_marker: Substring that identifies a header line anywhere in the input.
        label: Name of the label column, whose values must be 0 or 1.
    """

    feed: str
    separator: str
    schema: StructType
    vector_size: int = 0
    optional_fields: int = 0
    header_marker: str | None = None
    label: str | None = None


ELEMENTS = LineFormat("elements", ", ", schemas.ELEMENT)
READINGS = LineFormat("readings", ",", schemas.READING, header_marker="Date")
CONNECTIONS = LineFormat("connections", ",", schemas.CONNECTION, optional_fields=1)
LABELED_POINTS = LineFormat(
    "labeled_points",
    " ",
    schemas.LABELED_POINT,
    schemas.LABELED_POINT_SIZE,
    label="label",
)
POINTS = LineFormat("points", " ", schemas.POINT, schemas.POINT_SIZE)

ALL_FORMATS = (ELEMENTS, READINGS, CONNECTIONS, LABELED_POINTS, POINTS)


def get_feed_format(feed: str) -> LineFormat:
    """Return the line format for the given feed name."""
    formats = {line_format.feed: line_format for line_format in ALL_FORMATS}
    if feed not in formats:
        raise ValueError(f"The feed must be one of {', '.join(formats)}, not {feed!r}")
    return formats[feed]


@dataclass(frozen=True)
class _FieldGroup:
    """Adjacent fields of the same type. Casting them as one array keeps generated code small."""

    name: str
    positions: range
    field_type: DataType
    columns: list[str]

    @property
    def is_numeric(self) -> bool:
        return not isinstance(self.field_type, StringType)

    def typed(self) -> Column:
        fields = col(self.name)
        if self.is_numeric:
            fields = cast_fields(fields, self.field_type)
        return fields.alias(self.name)


def _group_adjacent_fields(line_format: LineFormat) -> list[_FieldGroup]:
    groups, start = [], 0
    for data_type, fields in groupby(
        line_format.schema, key=lambda field: field.dataType
    ):
        group_name = f"_from_{start}"
        names = [sql_name(field.name) for field in fields]
        if isinstance(data_type, ArrayType):
            (vector_name,) = names
            count = line_format.vector_size
            data_type = data_type.elementType
            columns = [f"{group_name} AS {vector_name}"]
        else:
            count = len(names)
            columns = [
                f"get({group_name}, {index}) AS {name}"
                for index, name in enumerate(names)
            ]
        groups.append(
            _FieldGroup(group_name, range(start, start + count), data_type, columns)
        )
        start += count
    return groups


def drop_header_lines(lines: DataFrame, marker: str) -> DataFrame:
    """Drop every line containing ``marker``, since concatenated files have multiple headers."""
    return lines.filter(~col("line").contains(marker))


def validate_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Drop headers, then add the format's typed columns and a rejection ``reason`` to every line.

    ``reason`` is null for a valid line, otherwise the first of ``empty``, ``field_count``,
    ``bad_number`` and ``bad_label`` that applies. ``line`` is kept for rejected lines only.
    """
    if line_format.header_marker:
        lines = drop_header_lines(lines, line_format.header_marker)
    groups = _group_adjacent_fields(line_format)
    fields = col("_fields")
    split_df = lines.withColumn(
        "_fields", split_fields(col("line"), line_format.separator)
    ).select(
        *lines.columns,
        size(fields).alias("_n_split"),
        *select_fields(fields, {group.name: group.positions for group in groups}),
    )
    # Predicate pushdown through a projection would repeat the split for every field a later filter
    # references. The generator blocks pushdown, so each line is split and cast only once.
    record = struct(
        col("_n_split").alias("_n_fields"), *[group.typed() for group in groups]
    )
    typed_df = split_df.select(*lines.columns, inline(array(record))).selectExpr(
        "*", *[column for group in groups for column in group.columns]
    )
    return (
        typed_df.withColumn("reason", _build_rejection_reason(line_format, groups))
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
        .drop("_n_fields", *[group.name for group in groups])
    )


def _build_rejection_reason(
    line_format: LineFormat, groups: list[_FieldGroup]
) -> Column:
    max_fields = groups[-1].positions.stop
    has_valid_count = col("_n_fields").between(
        max_fields - line_format.optional_fields, max_fields
    )
    reason = when(coalesce("line", lit("")) == "", "empty").when(
        ~has_valid_count, "field_count"
    )
    for group in groups:
        if group.is_numeric:
            # The higher-order function also splits the generated method here. With forty fields,
            # a single method would be too large for the JIT compiler.
            is_valid = forall(group.name, lambda value: is_finite(value.cast("double")))
            reason = reason.when(~is_valid.eqNullSafe(True), "bad_number")
    if line_format.label:
        label = col(line_format.label)
        reason = reason.when((label != 0) & (label != 1), "bad_label")
    return reason


def count_lines_by_dimension(
    lines: DataFrame, line_format: LineFormat
) -> dict[int, int]:
    """Count the point lines that would be valid for each feature dimension."""
    numbers = cast_fields(
        split_fields(col("line"), line_format.separator), DoubleType()
    )
    # The generator blocks predicate pushdown, so the filters do not repeat the cast.
    parsed_df = lines.select(explode(array(numbers)).alias("numbers"))
    if line_format.label:
        parsed_df = parsed_df.filter(
            (get("numbers", 0) == 0) | (get("numbers", 0) == 1)
        )
    dimension = size("numbers") - (1 if line_format.label else 0)
    return dict(
        parsed_df.filter(all_finite(col("numbers")) & (dimension > 0))
        .groupBy(dimension)
        .count()
        .collect()
    )


def filter_valid_rows(validated_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid typed rows. With ``strict``, a malformed line fails the job."""
    is_valid = col("reason").isNull()
    if strict:
        message = format_string("Malformed line (%s): %s", "reason", "line")
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    return validated_df.filter(is_valid).drop("reason", "line")


def rejected_lines(validated_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reasons."""
    return validated_df.filter(col("reason").isNotNull()).drop(
        *line_format.schema.names
    )


def parse_lines(
    lines: DataFrame, line_format: LineFormat, strict: bool = False
) -> DataFrame:
    """Parse ``line`` into typed columns. Drop malformed lines, or fail on them if ``strict``."""
    return filter_valid_rows(validate_lines(lines, line_format), strict)
