"""Explicit input schemas. Schema inference is not used, so a plate such as 00123 stays a string."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Ticket, person and vehicle schemas, with fields in source order.
TICKET_SCHEMA = _record(
    id=StringType(),
    license_plate=StringType(),
    officer_id=StringType(),
    recorded_mph_over_limit=LongType(),
    school_zone_ind=BooleanType(),
    speed_limit=LongType(),
    ticket_time=StringType(),
    work_zone_ind=BooleanType(),
)
PERSON_SCHEMA = _record(
    id=StringType(),
    first_name=StringType(),
    last_name=StringType(),
    sex=StringType(),
    address=StringType(),
    phone_number=StringType(),
    profession=StringType(),
    company=StringType(),
    date_of_birth=DateType(),
)
AUTOMOBILE_SCHEMA = _record(
    person_id=StringType(),
    license_plate=StringType(),
    vin=StringType(),
    color=StringType(),
    year=LongType(),
)

TICKET_FIELDS = tuple(TICKET_SCHEMA.names)
PERSON_FIELDS = tuple(PERSON_SCHEMA.names)
AUTOMOBILE_FIELDS = tuple(AUTOMOBILE_SCHEMA.names)

TICKET_DOCUMENT_SCHEMA = _record(speeding_tickets=ArrayType(TICKET_SCHEMA))
DELIVERED_TICKET_SCHEMA = StructType(
    [*TICKET_SCHEMA, StructField("delivered_at", TimestampType())]
)
TICKET_BATCH_SCHEMA = _record(
    batch_id=LongType(),
    delivered_at=TimestampType(),
    speeding_tickets=ArrayType(TICKET_SCHEMA),
)
RAW_FILE_SCHEMA = _record(file_name=StringType(), content=StringType())

TABLE_SCHEMAS = {
    "tickets": DELIVERED_TICKET_SCHEMA,
    "people": PERSON_SCHEMA,
    "automobiles": AUTOMOBILE_SCHEMA,
    "ticket_batches": TICKET_BATCH_SCHEMA,
    "ticket_files": RAW_FILE_SCHEMA,
    "people_files": RAW_FILE_SCHEMA,
    "automobile_files": RAW_FILE_SCHEMA,
}


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema with every field as a string, for reading raw values before casting."""
    return _record(**dict.fromkeys(schema.names, StringType()))
