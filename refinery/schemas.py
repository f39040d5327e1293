"""Schemas for the raw datasets and their supporting tables."""

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_delivery_schema(schema: StructType) -> StructType:
    """Build the schema for a dataset's incremental deliveries by prepending ``update_id`` and ``batch_date``."""
    return StructType(
        record(update_id=WHOLE, batch_date=DateType()).fields + schema.fields
    )


BUSINESS_SCHEMA = record(
    business_id=TEXT,
    name=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    postal_code=TEXT,
    latitude=REAL,
    longitude=REAL,
    stars=REAL,
    review_count=WHOLE,
    is_open=WHOLE,
    attributes=record(ByAppointmentOnly=TEXT),
    categories=TEXT,
    hours=TEXT,
)
CHECKIN_SCHEMA = record(business_id=TEXT, date=TEXT)
REVIEW_SCHEMA = record(
    review_id=TEXT,
    user_id=TEXT,
    business_id=TEXT,
    stars=REAL,
    useful=WHOLE,
    funny=WHOLE,
    cool=WHOLE,
    text=TEXT,
    date=TEXT,
)
TIP_SCHEMA = record(
    user_id=TEXT, business_id=TEXT, text=TEXT, date=TEXT, compliment_count=WHOLE
)
USER_SCHEMA = record(
    user_id=TEXT,
    name=TEXT,
    review_count=WHOLE,
    member_since=TEXT,
    useful=WHOLE,
    funny=WHOLE,
    cool=WHOLE,
    elite=TEXT,
    friends=TEXT,
    fans=WHOLE,
    average_stars=REAL,
)

DATASET_SCHEMAS = {
    "business": BUSINESS_SCHEMA,
    "checkin": CHECKIN_SCHEMA,
    "review": REVIEW_SCHEMA,
    "tip": TIP_SCHEMA,
    "user": USER_SCHEMA,
}

# Alternative field names used by some JSON exports, keyed by dataset and field.
FieldAliases = Mapping[str, Mapping[str, str]]
FIELD_ALIASES = {"business": {"stars": "Stars", "review_count": "Review_count"}}

INPUT_TABLES = {
    **{f"{dataset}_raw": schema for dataset, schema in DATASET_SCHEMAS.items()},
    "business_updates": build_delivery_schema(BUSINESS_SCHEMA),
    "review_updates": build_delivery_schema(REVIEW_SCHEMA),
    "user_updates": build_delivery_schema(USER_SCHEMA),
    "star_corrections": record(
        correction_id=WHOLE, user_id=TEXT, business_id=TEXT, stars=REAL
    ),
    "json_lines": record(line_id=WHOLE, dataset=TEXT, file_name=TEXT, line=TEXT),
    "stop_words": record(word=TEXT),
}

# Sort order for updates to the same record; the one with the highest values is the latest.
DELIVERY_ORDER = ("batch_date", "update_id")
