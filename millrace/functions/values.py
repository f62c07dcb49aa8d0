"""Column expressions for converting tabular values and building composite keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    expr,
    floor,
    lit,
    nanvl,
    octet_length,
    pmod,
    unix_micros,
)
from pyspark.sql.types import ArrayType, DataType, TimestampNTZType, TimestampType

MINUTES_PER_DAY = 1440


def as_number(value: Column, data_type: DataType) -> Column:
    """Cast to double, replacing NaN with null. Timestamps become epoch seconds regardless of session time zone."""
    if isinstance(data_type, TimestampNTZType):
        epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return (value - epoch).cast("decimal(24, 6)").cast("double")
    if isinstance(data_type, TimestampType):
        return unix_micros(value) / 1e6
    return nanvl(value.cast("double"), lit(None).cast("double"))


def as_category(value: Column, data_type: DataType) -> Column:
    """Cast to string. Array elements are joined in order into a single comma-separated value."""
    if isinstance(data_type, ArrayType):
        return array_join(value.cast("array<string>"), ",", "")
    return value.cast("string")


def minute_of_day(epoch_seconds: Column) -> Column:
    """Return the minute of the UTC day (0 to 1439), including for timestamps before 1970."""
    # Apply the modulo while the value is still a double, so no finite timestamp causes an integer overflow.
    return pmod(
        floor((epoch_seconds / 60) % MINUTES_PER_DAY), lit(MINUTES_PER_DAY)
    ).cast("int")


def composite_key(*parts: Column) -> Column:
    """Build a null-safe string key that is equal for two rows if and only if all their parts are equal.

    Parts are length-prefixed, so delimiters inside values cannot cause collisions. A single
    part is returned unchanged.
    """
    if len(parts) == 1:
        return parts[0]
    length_prefixed = [
        concat(octet_length(part).cast("string"), lit(":"), part) for part in parts
    ]
    return concat(*[coalesce(part, lit("-")) for part in length_prefixed])
