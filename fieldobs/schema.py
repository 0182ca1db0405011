"""The observation record: column names, raw and typed schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of an observation record, in the record's order.
RECORD_COLUMNS = [
    "speciesCode",
    "comName",
    "sciName",
    "locId",
    "locName",
    "obsDt",
    "howMany",
    "lat",
    "lng",
    "obsValid",
    "obsReviewed",
    "locationPrivate",
    "subId",
]

# The header line of a snapshot file that holds exactly the record's fields.
RECORD_HEADER = ",".join(RECORD_COLUMNS)

# Typed form of each record field.
TYPED_TYPES = {
    "speciesCode": T.StringType(),
    "comName": T.StringType(),
    "sciName": T.StringType(),
    "locId": T.StringType(),
    "locName": T.StringType(),
    "obsDt": T.TimestampType(),
    "howMany": T.LongType(),
    "lat": T.DoubleType(),
    "lng": T.DoubleType(),
    "obsValid": T.BooleanType(),
    "obsReviewed": T.BooleanType(),
    "locationPrivate": T.BooleanType(),
    "subId": T.StringType(),
}

# Columns whose text must be converted when a record is typed, in record order.
CAST_COLUMNS = [c for c in RECORD_COLUMNS if not isinstance(TYPED_TYPES[c], T.StringType)]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RECORD_COLUMNS])
TYPED_SCHEMA = T.StructType([T.StructField(c, TYPED_TYPES[c], True) for c in RECORD_COLUMNS])

RAW_DDL = ", ".join(f"`{c}` string" for c in RECORD_COLUMNS)
TYPED_DDL = ", ".join(f"`{c}` {TYPED_TYPES[c].simpleString()}" for c in RECORD_COLUMNS)

# Point type of the map table: longitude first.
GEOGRAPHY_TYPE = T.StructType([T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType())])

# Descriptor type names and the Spark types they load as.
DESCRIPTOR_TYPES = {
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "INTEGER": T.LongType(),
    "FLOAT": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
}

# Snapshot names of the two feeds.
FEED_RECENT = "recent_observations"
FEED_NOTABLE = "recent_notable_observations"
