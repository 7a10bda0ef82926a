"""Schemas and fixed vocabularies of the readings service."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

# An item as sent inside an envelope; every field is nullable and typed strictly.
ITEM_SCHEMA = StructType([
    StructField("borehole_number", StringType()),
    StructField("instrument", StringType()),
    StructField("surface_level", DoubleType()),
    StructField("northing", IntegerType()),
    StructField("easting", IntegerType()),
    StructField("reading", DoubleType()),
    StructField("timestamp", StringType()),
])
ITEM_FIELD_NAMES = [f.name for f in ITEM_SCHEMA.fields]

# Name of the column from_json fills with the raw text of a record it could not
# parse completely.
CORRUPT_COLUMN = "_corrupt_record"

ENVELOPE_SCHEMA = StructType([
    StructField("instruments", IntegerType()),
    StructField("units", StringType()),
    StructField("timezone", StringType()),
    StructField("items", ArrayType(ITEM_SCHEMA)),
])

# A flat, cleaned reading.  Coordinates widen to 64-bit integers.
READING_SCHEMA = StructType([
    StructField("boreholeNumber", StringType()),
    StructField("instrument", StringType()),
    StructField("surfaceLevel", DoubleType()),
    StructField("northing", LongType()),
    StructField("easting", LongType()),
    StructField("reading", DoubleType()),
    StructField("ts", StringType()),
])
READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]

# Rename of item fields to reading fields.
ITEM_TO_READING = {
    "borehole_number": "boreholeNumber",
    "instrument": "instrument",
    "surface_level": "surfaceLevel",
    "northing": "northing",
    "easting": "easting",
    "reading": "reading",
    "timestamp": "ts",
}

# The history table: a serial id and the reading under lower-case names.
RECORD_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("boreholenumber", StringType()),
    StructField("instrument", StringType()),
    StructField("surfacelevel", DoubleType()),
    StructField("northing", LongType()),
    StructField("easting", LongType()),
    StructField("reading", DoubleType()),
    StructField("ts", StringType()),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
RECORD_VALUE_COLUMNS = RECORD_COLUMNS[1:]

# Text limits of the history table, in characters.
RECORD_TEXT_LIMITS = {"boreholenumber": 10, "instrument": 20, "ts": 30}

# The five instrument types the service knows; each has its own topic.
KNOWN_INSTRUMENTS = (
    "water_standpipe",
    "piezometer",
    "settlement_marker",
    "extensometer",
    "strain_gauge",
)

# Name of the raw topic every feed publishes to.
RAW_TOPIC = "monitoring"

# Columns of a log topic as a consumer sees it.
TOPIC_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# A file of the landing folder with its whole text.
LANDED_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("feed", StringType()),
    StructField("modified", TimestampType()),
    StructField("size", LongType()),
    StructField("content", StringType()),
])
