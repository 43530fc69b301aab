"""Timestamp and date parsing for landed text columns.

All parsing assumes the session time zone is UTC (see ``acceltide.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acceltide.functions.numeric import col_

# ISO date and time with a 'T', optional fraction of up to six digits.
ISO_T = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
# Date and time separated by a space, whole seconds.
ISO_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Ways in which stamps say that they are UTC.
ZULU = r"Z$"
ZULU_OR_OFFSET = r"(Z|\+00:00Z?)$"


def parse_collection_time(c) -> Column:
    """On-demand collection stamps: 'YYYY-MM-DDTHH:MM:SS[.ffffff]' or
    'YYYY-MM-DD HH:MM:SS', read as UTC; any other text gives NULL."""
    s = col_(c)
    ok = s.rlike(ISO_T) | s.rlike(ISO_SPACE)
    return F.when(ok, s.try_cast("timestamp"))


def parse_utc_stamp(c, designator: str = ZULU) -> Column:
    """Spot stamps: ISO 'T' layout with an optional fraction and an optional
    ``designator`` at the end, read as UTC. Other text, also with another
    offset, gives NULL."""
    s = F.regexp_replace(col_(c), designator, "")
    return F.when(s.rlike(ISO_T), s.try_cast("timestamp"))


def utc_day(c) -> Column:
    """Calendar day of a timestamp in UTC."""
    return F.to_date(col_(c))


def midnight(day) -> Column:
    """Midnight UTC at the start of a date."""
    return col_(day).cast("timestamp")


def parse_mixed_date(c) -> Column:
    """Dates written as 'YYYY-MM-DD', 'YYYY/MM/DD' or 'YYYY-MM-DD 00:00:00';
    other text gives NULL."""
    s = F.trim(col_(c))
    return F.coalesce(
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd")),
        F.when(s.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(s, "yyyy/MM/dd")),
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
               F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))),
    )


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    micros = F.unix_micros(col_(later)) - F.unix_micros(col_(earlier))
    return micros.cast("double") / F.lit(3.6e9)
