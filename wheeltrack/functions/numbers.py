"""Validation and conversion of numbers that may be null, NaN, infinite or unparsed strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, when

from wheeltrack.functions.columns import column, full_match

# Validate strings before casting, since Spark also accepts forms such as "1d", "0x1p3" and "inf".
DECIMAL = r" *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *"
NON_FINITE = r"NaN|-?Infinity"
INTEGER = r"[+-]?[0-9]+"


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that it fails comparisons; in Spark, `NaN > 10` is true."""
    return nanvl(value, lit(None).cast("double"))


def non_negative(value: Column | str) -> Column:
    """Return the value if it is finite and non-negative, otherwise null."""
    return when(is_finite(value) & (column(value) >= 0), column(value))


def single_precision(value: Column | str) -> Column:
    """Round to the nearest 32-bit float and return it as a double."""
    return column(value).cast("float").cast("double")


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign, exponent and padding; return null if invalid."""
    value = when(full_match(text, DECIMAL), column(text).try_cast("double"))
    return when(is_finite(value), value)


def parse_number(text: Column | str) -> Column:
    """Parse a decimal, `NaN`, `Infinity` or `-Infinity`; return null if invalid."""
    return when(
        full_match(text, f"{DECIMAL}|{NON_FINITE}"), column(text).try_cast("double")
    )


def parse_int(text: Column | str) -> Column:
    """Parse a 32-bit integer without padding; return null if invalid."""
    return when(full_match(text, INTEGER), column(text).try_cast("int"))
