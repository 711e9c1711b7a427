"""Schemas of the tables that the library reads, and shared column lists."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable columns."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


MOVEMENTS = build_schema(
    movement_id=LONG,
    process_code=STRING,
    booking=STRING,
    etd=TIMESTAMP_NTZ,
    confirmed_at=TIMESTAMP_NTZ,
    closed_at=TIMESTAMP_NTZ,
    origin_id=LONG,
    destination_id=LONG,
    vessel_id=LONG,
    voyage_id=LONG,
    client_id=LONG,
    reason_id=LONG,
    owner_id=LONG,
    booking_staff_id=LONG,
    cs_staff_id=LONG,
)

SOURCE_SCHEMAS = {
    "movements": MOVEMENTS,
    "movement_services": build_schema(
        movement_id=LONG, service_type=LONG, supplier_id=LONG
    ),
    "movement_equipment": build_schema(movement_id=LONG, equipment_type_id=LONG),
    "movement_legs": build_schema(
        movement_id=LONG, location_id=LONG, vessel_id=LONG, etd=TIMESTAMP_NTZ
    ),
    "parties": build_schema(party_id=LONG, name=STRING),
    "voyages": build_schema(voyage_id=LONG, name=STRING),
    "ports": build_schema(location_id=LONG, name=STRING),
    "staff": build_schema(staff_id=LONG, email=STRING),
    "code_lists": build_schema(code_id=LONG, kind=STRING, name=STRING),
}

# An open shipment as stored in the monitor's state.
SHIPMENT = build_schema(
    process_code=STRING,
    etd=TIMESTAMP_NTZ,
    origin_port=STRING,
    vessel=STRING,
    transship_etd=TIMESTAMP_NTZ,
    transship_ports=STRING,
    transship_vessels=STRING,
    owner_email=STRING,
    booking_email=STRING,
    cs_email=STRING,
    carrier=STRING,
    client=STRING,
    transfer_reason=STRING,
    voyage=STRING,
    booking=STRING,
    containers=STRING,
)

# A shipment snapshot with the cycle ID and timestamp of the poll that captured it.
POLL = build_schema(*build_schema(cycle_id=LONG, polled_at=TIMESTAMP_NTZ), *SHIPMENT)

CHANGE_LOG = build_schema(
    cycle_id=LONG,
    logged_at=TIMESTAMP_NTZ,
    process_code=STRING,
    carrier=STRING,
    client=STRING,
    field=STRING,
    old_value=STRING,
    new_value=STRING,
    owner_email=STRING,
    booking_email=STRING,
    cs_email=STRING,
    transfer_reason=STRING,
    booking=STRING,
    containers=STRING,
    origin_port=STRING,
)

MAIL_MESSAGES = build_schema(
    message_id=STRING,
    mailbox=STRING,
    received_at=TIMESTAMP_NTZ,
    subject=STRING,
    is_read=BOOLEAN,
    has_attachments=BOOLEAN,
    attachments=ArrayType(build_schema(id=STRING, name=STRING, content=BINARY)),
)

TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "shipment_snapshots": POLL,
    "change_log": CHANGE_LOG,
    "mail_messages": MAIL_MESSAGES,
}

# Fields tracked in the change log, in reporting order.
TRACKED_FIELDS = ("vessel", "etd", "transship_vessels", "transship_etd", "voyage")
DATE_FIELDS = ("etd", "transship_etd")
TRANSSHIP_FIELDS = ("transship_vessels", "transship_etd")
