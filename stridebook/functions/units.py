"""Unit conversions and pace calculation."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Training log conversion factors. Health distances are multiplied by METERS_TO_MILES and run
# distances are divided by METERS_PER_MILE. They are not exact reciprocals, so keep both.
GRAMS_TO_POUNDS = 0.00220462
METERS_TO_MILES = 0.000621371
METERS_PER_MILE = 1609.34
SECONDS_PER_MINUTE = 60

# Standard race distances in metres, shortest first.
RACE_METRES = {"5k": 5000.0, "10k": 10000.0, "half": 21097.5, "marathon": 42195.0}


def to_pounds(grams: Column) -> Column:
    """Convert body weight from grams to pounds."""
    return grams * GRAMS_TO_POUNDS


def health_miles(metres: Column) -> Column:
    """Convert a distance measured by a phone or watch from metres to miles."""
    return metres * METERS_TO_MILES


def run_miles(metres: Column) -> Column:
    """Convert a distance reported by the activity service from metres to miles."""
    return metres / METERS_PER_MILE


def to_kilometres(metres: Column) -> Column:
    """Convert metres to kilometres."""
    return metres / 1000


def minutes(seconds: Column) -> Column:
    """Convert seconds to decimal minutes."""
    return seconds / SECONDS_PER_MINUTE


def pace(seconds: Column, metres: Column) -> Column:
    """Return pace in decimal minutes per mile, or 0 if distance <= 0, regardless of duration."""
    miles = run_miles(metres)
    return when(miles > 0, minutes(seconds) / miles).when(miles <= 0, 0.0)
