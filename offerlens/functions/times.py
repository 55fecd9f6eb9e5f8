"""Local timestamp arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestamp_diff`` convert to the session time zone first, which shifts timestamps that fall
into a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    floor,
    hour,
    lit,
    make_dt_interval,
    to_date,
    weekday,
    when,
)

from offerlens.functions.expressions import ColumnOrName, as_column

ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def seconds(count: int) -> Column:
    """Return a day-time interval of ``count`` seconds."""
    return make_dt_interval(secs=lit(count))


def time_bucket_index(moment: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``moment``, counting from 0001-01-01."""
    elapsed_seconds = (
        as_column(moment) - lit("0001-01-01").cast("timestamp_ntz")
    ).cast("bigint")
    return floor(elapsed_seconds / bucket_seconds)


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate ``moment`` to the hour."""
    return to_date(moment).cast("timestamp_ntz") + make_dt_interval(hours=hour(moment))


def week_start(moment: ColumnOrName) -> Column:
    """Return the Monday on or before ``moment``."""
    day = to_date(moment)
    return date_sub(day, weekday(day))


def microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    elapsed = (as_column(end) - as_column(start)).cast("decimal(19,6)")
    return (elapsed * 1_000_000).cast("bigint")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, returning null if invalid."""
    return when(
        as_column(text).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        as_column(text).try_cast("date"),
    )
