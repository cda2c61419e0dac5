"""Publication stamps: 12 digits ``yyyyMMddHHmm`` without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stamp_time(stamp: Column) -> Column:
    """The stamp as a zone-free timestamp, or null unless it is 12 ASCII digits
    forming a real calendar minute."""
    ok = F.coalesce(stamp.rlike(r"^[0-9]{12}\z"), F.lit(False))

    def part(start: int, length: int) -> Column:
        return F.substring(stamp, start, length).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                    part(11, 2), F.lit(0))
    return F.when(ok, made)


def is_valid_stamp(stamp: Column) -> Column:
    """True when the stamp is 12 ASCII digits forming a real calendar minute."""
    return stamp_time(stamp).isNotNull()


def stamp_day(stamp: Column) -> Column:
    """Calendar date of a valid stamp, null otherwise."""
    return F.to_date(stamp_time(stamp))
