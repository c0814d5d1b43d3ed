"""Display labels for GTFS codes. Codes compare as exact text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# GTFS route_type codes with their mode names; any other code is "Unknown".
ROUTE_TYPE_LABELS = (
    ("0", "Tram / Streetcar"),
    ("1", "Subway / Metro"),
    ("2", "Rail"),
    ("3", "Bus"),
    ("4", "Ferry"),
    ("5", "Cable Car"),
    ("7", "Funicular"),
)

# GTFS direction_id codes; any other code, NULL included, is "Unknown".
DIRECTION_LABELS = (
    ("0", "Outbound"),
    ("1", "Inbound"),
)

UNKNOWN = "Unknown"


def _label(col: Column, pairs: tuple[tuple[str, str], ...]) -> Column:
    expr = None
    for code, label in pairs:
        expr = (F if expr is None else expr).when(col == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def route_type_label(col: Column) -> Column:
    """Mode name of a route_type code."""
    return _label(col, ROUTE_TYPE_LABELS)


def direction_label(col: Column) -> Column:
    """Outbound / Inbound / Unknown for a direction_id code."""
    return _label(col, DIRECTION_LABELS)
