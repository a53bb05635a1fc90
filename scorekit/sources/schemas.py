"""Explicit schemas for all records and tables, so readers never need schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP_NTZ = TimestampNTZType()
_VECTOR = ArrayType(_DOUBLE)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


# Feature dimensions of labelled points, clustering points and term count vectors.
LABELED_POINT_SIZE = 16
POINT_SIZE = 6
TERM_VECTOR_SIZE = 10_000

ELEMENT = _build_schema(
    tag=_STRING,
    tag_code=_INT,
    x=_INT,
    y=_INT,
    offset_x=_INT,
    offset_y=_INT,
    width=_INT,
    height=_INT,
    text_length=_INT,
    kind=_STRING,
)
READING = _build_schema(
    reading_date=_STRING,
    reading_time=_STRING,
    target_temp=_INT,
    actual_temp=_INT,
    system_id=_LONG,
    system_age=_INT,
    building_id=_LONG,
)
CONNECTION = _build_schema(
    f0=_DOUBLE,
    protocol=_STRING,
    service=_STRING,
    flag=_STRING,
    **{f"f{position}": _DOUBLE for position in range(4, 41)},
    outcome=_STRING,
)
LABELED_POINT = _build_schema(label=_DOUBLE, features=_VECTOR)
POINT = _build_schema(features=_VECTOR)
TREE_NODE = _build_schema(
    node_id=_INT,
    field=_STRING,
    threshold=_DOUBLE,
    categories=ArrayType(_STRING),
    left_id=_INT,
    right_id=_INT,
    leaf_class=_DOUBLE,
)

TABLES = {
    "page_elements": _concat_schemas(
        _build_schema(
            element_id=_LONG,
            page_id=_LONG,
            site_id=_LONG,
            dataset=_STRING,
            captured_at=_TIMESTAMP_NTZ,
        ),
        ELEMENT,
    ),
    "element_lines": _build_schema(
        line_id=_LONG, page_id=_LONG, dataset=_STRING, line=_STRING
    ),
    "feed_lines": _build_schema(
        line_id=_LONG, feed=_STRING, dataset=_STRING, file_name=_STRING, line=_STRING
    ),
    "page_texts": _build_schema(page_id=_LONG, body=_STRING),
    "score_log": _build_schema(
        element_id=_LONG, model=_STRING, scored_at=_TIMESTAMP_NTZ, probability=_DOUBLE
    ),
    "hvac_readings": _concat_schemas(
        _build_schema(reading_id=_LONG),
        READING,
        _build_schema(received_at=_TIMESTAMP_NTZ),
    ),
    "system_requests": _build_schema(request_id=_LONG, system_info=_STRING),
    "net_connections": _concat_schemas(
        _build_schema(
            connection_id=_LONG,
            sensor_id=_LONG,
            dataset=_STRING,
            seen_at=_TIMESTAMP_NTZ,
        ),
        CONNECTION,
    ),
    "labeled_points": _concat_schemas(
        _build_schema(point_id=_LONG, dataset=_STRING), LABELED_POINT
    ),
    "plain_points": _concat_schemas(_build_schema(point_id=_LONG), POINT),
    "sparse_points": _build_schema(
        point_id=_LONG,
        dataset=_STRING,
        label=_DOUBLE,
        vector_size=_INT,
        indices=ArrayType(_INT),
        entries=_VECTOR,
    ),
    "saved_models": _build_schema(
        model_id=_LONG,
        kind=_STRING,
        intercept=_DOUBLE,
        weights=_VECTOR,
        centres=ArrayType(_VECTOR),
        nodes=ArrayType(TREE_NODE),
    ),
    "documents": _build_schema(doc_id=_LONG, text=_STRING),
    "labels": _build_schema(doc_id=_LONG, quality=_INT),
}
