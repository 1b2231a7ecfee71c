"""Column expressions shared by the jobs. All run inside whole-stage codegen.

Hour keys are ``timestamp_ntz`` values holding UTC wall-clock time; every job
pins the session to UTC (``wattcast.session.prepare_session``) so casts between zoned
and NTZ timestamps do not shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted for export timestamps: plain UTC text, or ISO text with an offset.
PLAIN_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
OFFSET_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"



def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN is a missing value; NULL keeps it out of sums, means and extremes."""
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_utc_time(c) -> Column:
    """Parse export or feed time text into a UTC ``timestamp_ntz``.

    Accepts ``yyyy-MM-dd HH:mm:ss`` (already UTC) and
    ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or ``+HH:MM``, which is converted
    to UTC. Anything else, including NULL, gives NULL.
    """
    c = col_(c)
    instant = F.when(
        c.rlike(PLAIN_TIME_SHAPE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))
    ).when(
        c.rlike(OFFSET_TIME_SHAPE),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )
    return instant.cast("timestamp_ntz")


def epoch_seconds_ntz(c) -> Column:
    """Seconds since the epoch of a UTC ``timestamp_ntz``."""
    return F.unix_seconds(col_(c).cast("timestamp"))


def ntz_from_epoch(c) -> Column:
    """UTC ``timestamp_ntz`` from epoch seconds."""
    return F.timestamp_seconds(col_(c)).cast("timestamp_ntz")


def to_ntz(c) -> Column:
    """An instant (``timestamp``) as UTC wall-clock ``timestamp_ntz``."""
    return col_(c).cast("timestamp_ntz")


def hours_between(later, earlier) -> Column:
    """Whole hours from ``earlier`` to ``later`` (both NTZ or both instants), floored."""
    secs = F.unix_seconds(col_(later).cast("timestamp")) - F.unix_seconds(
        col_(earlier).cast("timestamp")
    )
    return F.floor(secs / 3600).cast("long")


def plus_hours(c, n) -> Column:
    """``c`` shifted by ``n`` hours; ``n`` may be a column."""
    n = col_(n) if not isinstance(n, int) else F.lit(n)
    return F.timestamp_add("HOUR", n, col_(c))


def is_weekend(time_col) -> Column:
    """Saturday or Sunday by the UTC date (``weekday``: Monday is 0)."""
    return F.weekday(col_(time_col)) > 4


def renewable_totals(df):
    """Add ``volume_wind = land + sea`` and ``volume_green = sun + wind``.

    A missing term makes the total missing, on purpose: a partial sum would
    look like a real, low production figure.
    """
    return df.withColumn(
        "volume_wind", F.col("volume_land_wind") + F.col("volume_sea_wind")
    ).withColumn("volume_green", F.col("volume_sun") + F.col("volume_wind"))


def hour_grid(start, end_inclusive) -> Column:
    """Every whole hour from ``start`` to ``end_inclusive``; empty when start > end."""
    s, e = col_(start), col_(end_inclusive)
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 HOUR"))).otherwise(
        F.array()
    )
