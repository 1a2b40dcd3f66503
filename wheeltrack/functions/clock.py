"""The whole-second clock that the audits run on."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, when

from wheeltrack.functions.columns import column
from wheeltrack.functions.numbers import single_precision

MAX_TIME_S = 1e12
HOUR_S = 3600

# A vehicle that is silent for longer than this has been switched off.
TRIP_BREAK_S = 300


def is_valid_time(time_s: Column | str = "time_s") -> Column:
    """Rules out null, NaN and absurd times, in a form that reaches the Parquet scan."""
    seconds = column(time_s).cast("double")
    return (seconds > -MAX_TIME_S) & (seconds < MAX_TIME_S)


def to_tick(time_s: Column | str = "time_s", compat: bool = False) -> Column:
    """The time truncated toward zero, or null if it is not valid.

    With `compat` it is first rounded to a 32-bit float, as in the text reports.
    """
    seconds = column(time_s).cast("double")
    rounded = single_precision(seconds) if compat else seconds
    return when(is_valid_time(seconds), rounded.try_cast("long"))


def to_hour(seconds: Column | str = "time_s") -> Column:
    return floor(column(seconds) / HOUR_S)


def interval_start(seconds: Column | str, width_s: int) -> Column:
    """The time rounded down to a multiple of `width_s`."""
    return floor(column(seconds) / width_s) * width_s
