"""Service-day clock texts (``H:MM:SS``) as seconds.

GTFS times count from the start of the service day, so hours may pass 24
(``25:10:00`` is 1:10 the next morning). Texts that are not such a time read
as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^\s*(\d+):([0-5]\d):([0-5]\d)\s*$"


def clock_seconds(col: Column) -> Column:
    """Seconds after the start of the service day, or NULL for other texts and for hours beyond any clock.

    One pattern match validates the text; the three fields are then split on
    ':' and cast (casts ignore the surrounding spaces), avoiding one regular
    expression per field.
    """
    parts = F.split(col, ":")
    hours = F.element_at(parts, 1).try_cast("long")
    minutes = F.element_at(parts, 2).try_cast("long")
    seconds = F.element_at(parts, 3).try_cast("long")
    return F.when(
        col.rlike(CLOCK_PATTERN), F.try_add(F.try_multiply(hours, F.lit(3600)), minutes * 60 + seconds)
    )


def clock_hour(at: Column) -> Column:
    """The start of the clock hour that holds a timestamp without time zone."""
    return at - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(at), F.extract(F.lit("SECOND"), at))


def clock_text(seconds: Column) -> Column:
    """Seconds as zero-padded ``HH:MM:SS`` (hours may pass 24 and exceed two digits)."""
    hours = F.floor(seconds / 3600)
    minutes = F.floor((seconds % 3600) / 60)
    secs = seconds % 60
    return F.when(
        seconds.isNotNull(),
        F.format_string("%02d:%02d:%02d", hours, minutes, secs),
    )
