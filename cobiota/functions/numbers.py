"""Numeric column expressions for weights and abundances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches text that is invalid in decimal or scientific notation. A plain cast would also accept "1d" and "0x1p3".
_NOT_DECIMAL = r"[^0-9eE+.\s-][^\t]*"


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is NaN or infinite, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def sign_of(weight: Column | str) -> Column:
    """Return the sign as -1, 0 or 1, or null for a missing or non-finite weight."""
    return F.signum(finite_or_null(weight)).cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid or non-finite."""
    return finite_or_null(F.regexp_replace(text, _NOT_DECIMAL, "?").try_cast("double"))


def parse_decimals(line: Column) -> Column:
    """Parse a tab-separated line into doubles. Invalid fields become null and overflowing values become infinite."""
    return F.split(F.regexp_replace(line, _NOT_DECIMAL, "?"), "\t").try_cast(
        "array<double>"
    )


def format_decimal(value: Column) -> Column:
    """Format a number as a string that round-trips exactly, omitting the trailing ``.0`` of whole numbers."""
    return F.regexp_replace(value.cast("string"), r"\.0$", "")
