"""Explicit table schemas. Types are never inferred, so they are consistent across environments."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The nine fields of a shop event, in the order of the CSV export.
_EVENT = {
    "event_time": TimestampType(),
    "event_type": StringType(),
    "product_id": LongType(),
    "category_id": LongType(),
    "category_code": StringType(),
    "brand": StringType(),
    "price": DoubleType(),
    "user_id": LongType(),
    "user_session": StringType(),
}
_RAW_EVENT = _EVENT | {"event_time": StringType()}
_DELIVERY = {"delivery_id": LongType(), "received_at": TimestampType()}
_TIMING = {"analysis": StringType(), "seconds": DoubleType()}

EVENT_COLUMNS = tuple(_EVENT)

EVENTS = _build_schema(_EVENT)
RAW_EVENTS = _build_schema(_RAW_EVENT)
DELIVERIES = _build_schema(_DELIVERY | _EVENT)
RAW_DELIVERIES = _build_schema(_DELIVERY | _RAW_EVENT)
EXPORT_LINES = _build_schema(
    {"file_name": StringType(), "line_no": LongType(), "line_text": StringType()}
)

SINGLE_RUN_TIMINGS = _build_schema(_TIMING)
MANY_RUN_TIMINGS = _build_schema({"run_id": LongType()} | _TIMING)
TAGGED_TIMINGS = _build_schema(
    {"run_id": LongType(), "implementation": StringType()} | _TIMING
)
