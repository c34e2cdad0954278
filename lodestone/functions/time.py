"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(ts: Column, tz: str) -> Column:
    """``ts`` as a zone-free timestamp that shows the wall clock in ``tz``.

    ``hour``, ``to_date`` and ``date_trunc`` applied to the result therefore
    give the hour, day or week in ``tz`` whatever the session zone is.
    """
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    in_utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), in_utc)
