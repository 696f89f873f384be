"""Scalar conversions used by the flattening and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The wall clock the curated table is kept in.
ARGENTINA_ZONE = "America/Argentina/Buenos_Aires"

# The eight compass points, clockwise from north, each a 45-degree sector
# centred on its bearing; north covers [337.5, 360) and [0, 22.5).
COMPASS_LABELS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
UNKNOWN_DIRECTION = "Unknown"

KELVIN_OFFSET = 273.15



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_celsius(kelvin: Column) -> Column:
    """Kelvin to Celsius, rounded half away from zero to two decimals.

    There is no range check: 0 K gives -273.15. NULL stays NULL.
    """
    return F.round(kelvin.cast("double") - F.lit(KELVIN_OFFSET), 2)


def compass_point(degrees: Column) -> Column:
    """Wind bearing in degrees to one of eight compass labels.

    Sectors include their lower bound. Values are not wrapped: anything below
    22.5 or from 337.5 up, such as -90 or 450, is 'N'. NULL is 'Unknown'.
    """
    d = degrees.cast("double")
    sector = F.floor((d + F.lit(22.5)) / F.lit(45.0)).cast("int")
    labels = F.array(*[F.lit(x) for x in COMPASS_LABELS])
    return (
        F.when(d.isNull(), F.lit(UNKNOWN_DIRECTION))
        .when((d < 22.5) | (d >= 337.5), F.lit("N"))
        .otherwise(F.get(labels, sector))
    )


def epoch_to_utc_ntz(epoch_seconds: Column) -> Column:
    """Epoch seconds to the UTC wall clock as TIMESTAMP_NTZ, in any session zone."""
    return F.timestamp_add("SECOND", epoch_seconds.cast("bigint"), _epoch_ntz())


def epoch_to_local(epoch_seconds: Column, zone: str = ARGENTINA_ZONE) -> Column:
    """Epoch seconds to the wall clock of `zone` as TIMESTAMP_NTZ.

    The result does not depend on the session time zone, and it follows the
    zone's history (Buenos Aires kept summer time in 2008, for instance).
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_utc_ntz(epoch_seconds))


def primary_condition(weather: Column, field: str) -> Column:
    """A field of the first element of the conditions array.

    An empty or NULL array gives NULL without error, also under ANSI mode.
    """
    return F.get(weather, 0).getField(field)


def redact_api_key(text: Column) -> Column:
    """Masks the value of every `appid` query parameter in a URL or message."""
    return F.regexp_replace(text, r"(?i)(appid=)[^&\s'\"]*", "$1***")


def start_of_hour(wall_clock: Column) -> Column:
    """A TIMESTAMP_NTZ cut to the hour, whatever the session's time zone does at that hour."""
    return F.make_timestamp_ntz(F.year(wall_clock), F.month(wall_clock), F.day(wall_clock), F.hour(wall_clock), F.lit(0), F.lit(0))
