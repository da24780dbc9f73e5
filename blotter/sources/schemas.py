"""Declared input schemas. Nothing is inferred; numbers and timestamps arrive as strings."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT = StringType()

RAW_SCHEMA = _build_schema(
    id=LongType(),
    case_number=_TEXT,
    date_text=_TEXT,
    year_text=_TEXT,
    iucr=_TEXT,
    primary_type=_TEXT,
    description=_TEXT,
    fbi_code=_TEXT,
    block=_TEXT,
    location_description=_TEXT,
    beat=_TEXT,
    district=_TEXT,
    ward=_TEXT,
    community_area=_TEXT,
    x_coordinate=_TEXT,
    y_coordinate=_TEXT,
    latitude=_TEXT,
    longitude=_TEXT,
    arrest=BooleanType(),
    domestic=BooleanType(),
    updated_on=_TEXT,
)

DELIVERY_SCHEMA = StructType(
    _build_schema(
        load_seq=LongType(), batch_no=IntegerType(), loaded_at=TimestampNTZType()
    ).fields
    + RAW_SCHEMA.fields
)

CSV_LINE_SCHEMA = _build_schema(file_name=_TEXT, line_no=IntegerType(), line_text=_TEXT)

RULE_SCHEMA = _build_schema(
    rule_id=LongType(),
    target_column=_TEXT,
    match_kind=_TEXT,
    match_text=_TEXT,
    rule_label=_TEXT,
    rule_rank=IntegerType(),
)


class SchemaMismatchError(ValueError):
    """Raised when an input doesn't match its declared schema."""


def require_schema(actual_schema: StructType, expected_schema: StructType) -> None:
    """Raise `SchemaMismatchError` on missing, extra or duplicate columns, or mismatched types.

    Column order and case are ignored.
    """
    actual_cols, expected_cols = (
        sorted(
            f"{field.name.lower()} {field.dataType.simpleString()}" for field in schema
        )
        for schema in (actual_schema, expected_schema)
    )
    if actual_cols != expected_cols:
        missing = [col for col in expected_cols if col not in actual_cols]
        unexpected = [
            col
            for col in actual_cols
            if actual_cols.count(col) > expected_cols.count(col)
        ]
        raise SchemaMismatchError(
            f"Missing columns: {missing}; unexpected columns: {unexpected}"
        )
