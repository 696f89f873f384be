"""Column -> Column helpers: unit, compass, clock and condition conversions.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
never call Python per row. None depends on the session time zone or ANSI mode.
"""

from meteoflow.functions.conversions import (
    ARGENTINA_ZONE,
    COMPASS_LABELS,
    compass_point,
    epoch_to_local,
    epoch_to_utc_ntz,
    primary_condition,
    redact_api_key,
    to_celsius,
)

__all__ = [
    "ARGENTINA_ZONE",
    "COMPASS_LABELS",
    "compass_point",
    "epoch_to_local",
    "epoch_to_utc_ntz",
    "primary_condition",
    "redact_api_key",
    "to_celsius",
]
