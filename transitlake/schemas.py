"""Raw table schemas and the timetable members that feed them.

A feed is a ZIP of header-first CSV members. Four members are loaded; each maps
to one raw table whose columns are the member's wanted columns in a fixed
order, typed, followed by ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wanted columns per member, in table order (the GTFS field names).
ROUTE_COLUMNS = ("route_id", "agency_id", "route_short_name", "route_long_name", "route_type")
STOP_COLUMNS = ("stop_id", "stop_name", "stop_lat", "stop_lon")
TRIP_COLUMNS = ("route_id", "service_id", "trip_id", "trip_headsign", "direction_id")
STOP_TIME_COLUMNS = ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence")

# Table name -> member file name at the archive root, in load order.
TABLE_MEMBERS = {
    "routes": "routes.txt",
    "stops": "stops.txt",
    "trips": "trips.txt",
    "stop_times": "stop_times.txt",
}
MEMBER_TABLES = {member: table for table, member in TABLE_MEMBERS.items()}

WANTED_COLUMNS = {
    "routes": ROUTE_COLUMNS,
    "stops": STOP_COLUMNS,
    "trips": TRIP_COLUMNS,
    "stop_times": STOP_TIME_COLUMNS,
}

# The widest member has five wanted columns; parsed records carry c1..c5.
MAX_WANTED = max(len(cols) for cols in WANTED_COLUMNS.values())

# Non-text columns; everything else is text.
TYPED_COLUMNS = {
    "stop_lat": T.DoubleType(),
    "stop_lon": T.DoubleType(),
    "stop_sequence": T.IntegerType(),
}


def raw_schema(table: str) -> T.StructType:
    """Typed schema of a raw table: the wanted columns plus ``loaded_at``."""
    fields = [
        T.StructField(name, TYPED_COLUMNS.get(name, T.StringType()), True)
        for name in WANTED_COLUMNS[table]
    ]
    fields.append(T.StructField("loaded_at", T.TimestampNTZType(), True))
    return T.StructType(fields)


RAW_TABLES = tuple(TABLE_MEMBERS)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType(), False),
        T.StructField("feed_name", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)
