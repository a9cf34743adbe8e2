"""Explicit input schemas. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def column(name: str, data_type: DataType, comment: str, unit: str = "") -> StructField:
    """Build a nullable field with its catalog comment and unit of measure as metadata."""
    return StructField(name, data_type, True, {"comment": comment, "unit": unit})


MESSAGE = StructType(
    [
        column("mmsi", STRING, "Emitter id: nine digits, leading zeros matter."),
        column("event_time", TIMESTAMP, "When the position was taken."),
        column("lat", DOUBLE, "Latitude in degrees, WGS84."),
        column("lon", DOUBLE, "Longitude in degrees, WGS84."),
        column("sog", DOUBLE, "Speed over ground in knots; 102.3 means not available."),
        column(
            "cog", DOUBLE, "Course over ground in degrees; 360 means not available."
        ),
        column("heading", DOUBLE, "True heading in degrees; 511 means not available."),
        column("vessel_name", STRING, "Name as the vessel transmits it."),
        column("imo", STRING, "IMO ship number."),
        column("call_sign", STRING, "Radio call sign."),
        column("vessel_type", INT, "Type code from 0 to 99; 0 means not available."),
        column("nav_status", INT, "Navigation status; 15 means not defined."),
        column("length_m", DOUBLE, "Length in metres."),
        column("width_m", DOUBLE, "Width in metres."),
        column("draft_m", DOUBLE, "Draft in metres."),
        column("cargo", STRING, "Cargo code."),
        column("transceiver_class", STRING, "Class of the transceiver, A or B."),
    ]
)

SOURCE_FILE = column(
    "source_file", STRING, "Name of the landed file that brought the message."
)
BATCH_NO = column(
    "batch_no", LONG, "Ingestion batch that took the file; higher is later."
)
LANDED_AT = column("landed_at", TIMESTAMP, "When the file landed.")
EVENT_DAY = column("event_day", DATE, "UTC day of the event.")

RECEIVED_MESSAGE = StructType([*MESSAGE, SOURCE_FILE, BATCH_NO, LANDED_AT])

MESSAGE_2025 = (
    "mmsi bigint, base_date_time timestamp, longitude double, latitude double, sog float, "
    "cog float, heading int, vessel_name string, imo string, call_sign string, vessel_type int, "
    "nav_status int, length_m int, width_m int, draft_m float, cargo int, transceiver string"
)
CSV_LINE = "file_name string, batch_no bigint, line_no bigint, line_text string"
ARCHIVE = "archive_name string, feed_day date, zip_bytes binary"
SECTOR_REQUEST = "request_id bigint, wanted_day date, lat double, lon double"
PORT_INDEX = "port_number string, port_name string, country string, latitude string, longitude string"
VESSEL_TYPE = "type_code bigint, type_name string, type_group string"
