"""UTC date and timestamp expressions, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default timestamp that jobs write to rows. It is fixed to make runs reproducible;
# scheduled runs pass their own.
DEFAULT_RUN_TIME = datetime(2024, 4, 1, tzinfo=UTC)

MICROS_PER_HOUR = 3_600_000_000


def timestamp_literal(time: datetime) -> Column:
    """Create a timestamp literal, treating a naive ``time`` as UTC."""
    return F.lit(time if time.tzinfo else time.replace(tzinfo=UTC))


def to_utc_ntz(time: Column | str) -> Column:
    """Convert ``time`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )


def utc_day(time: Column | str) -> Column:
    return to_utc_ntz(time).cast("date")


def utc_hour(time: Column | str) -> Column:
    """Truncate ``time`` to the start of its UTC hour."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
