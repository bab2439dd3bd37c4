"""Integer event-time arithmetic and UTC calendar periods, independent of the session time zone."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from rillwork.functions.expressions import Expression, as_column, quoted
from rillwork.functions.numbers import MAX_LONG, floor_to, truncating_divide

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
UNITS = {"second": SECOND, "minute": MINUTE, "hour": HOUR, "day": DAY}

# The last millisecond of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_999

# Sentinel tick value that marks the end of the input.
END_OF_TIME = MAX_LONG

# A fixed duration, or an expression for a per-row duration in milliseconds.
Duration = timedelta | Expression


@dataclass(frozen=True)
class Clock:
    """Converts a time column to integer ticks for exact time arithmetic.

    Timestamp columns use microsecond ticks; TIMESTAMP_NTZ is treated as local time with no
    daylight saving adjustment. Integer columns hold epoch milliseconds.
    """

    column: str
    tick: timedelta
    conversion: str

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Clock":
        """Create a clock based on the data type of `column`."""
        data_type = df.schema[column].dataType
        if isinstance(data_type, TimestampType):
            return cls(column, MICROSECOND, "unix_micros({})")
        if isinstance(data_type, TimestampNTZType):
            seconds = "CAST({} - TIMESTAMP_NTZ '1970-01-01' AS decimal(19,6))"
            return cls(column, MICROSECOND, f"bigint({seconds} * 1000000)")
        if isinstance(data_type, IntegralType):
            return cls(column, MILLISECOND, "bigint({})")
        raise TypeError(
            f"{column} must be a timestamp or an integer, not {data_type.typeName()}"
        )

    @property
    def microseconds(self) -> str:
        """SQL expression for the time column in microseconds."""
        return f"({self.conversion.format(quoted(self.column))} * {self.tick // MICROSECOND})"

    def ticks(self, struct_sql: str | None = None) -> Column:
        """Return the time in ticks, read from the row or the struct that `struct_sql` refers to."""
        time_sql = (
            f"{struct_sql}.{quoted(self.column)}" if struct_sql else quoted(self.column)
        )
        return F.expr(self.conversion.format(time_sql))

    def span(self, duration: Duration) -> Column:
        """Convert a duration to ticks."""
        if isinstance(duration, timedelta):
            return F.lit(duration // self.tick).cast("bigint")
        return as_column(duration).cast("bigint") * (MILLISECOND // self.tick)


def period_start(ts: Expression, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of `duration` that contains `ts`."""
    return F.timestamp_micros(
        floor_to(F.unix_micros(as_column(ts)), duration // MICROSECOND)
    )


def utc_date(ts: Expression) -> Column:
    """Return the UTC date of a timestamp."""
    day_us = DAY // MICROSECOND
    epoch_days = truncating_divide(
        floor_to(F.unix_micros(as_column(ts)), day_us), F.lit(day_us)
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def from_epoch_ms(epoch_ms: Expression) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    epoch_ms = as_column(epoch_ms)
    return F.when(epoch_ms.between(0, MAX_EPOCH_MS), F.timestamp_millis(epoch_ms))
