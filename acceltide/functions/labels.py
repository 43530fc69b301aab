"""Display labels for prices and changes.

Labels are for people; compare numbers, not labels, since ``format_string``
rounds ties away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from acceltide.functions.numeric import col_

NOT_AVAILABLE = "N/A"


def price_label(price) -> Column:
    """'$1.23'; 'N/A' when missing."""
    p = col_(price)
    return F.when(p.isNull(), F.lit(NOT_AVAILABLE)).otherwise(F.format_string("$%.2f", p))


def hourly_label(price) -> Column:
    """'$1.23/hr'; 'N/A' when missing."""
    p = col_(price)
    return F.when(p.isNull(), F.lit(NOT_AVAILABLE)).otherwise(F.format_string("$%.2f/hr", p))


def headline_label(price) -> Column:
    """'$1.2K' above 1000, else whole dollars such as '$12'; 'N/A' when missing."""
    p = col_(price)
    return (F.when(p.isNull(), F.lit(NOT_AVAILABLE))
            .when(p > 1000, F.format_string("$%.1fK", p / 1000))
            .otherwise(F.format_string("$%.0f", p)))


def range_label(low, high, empty: str = "No pricing") -> Column:
    """'$0.526-$12.290', or ``empty`` when there is no positive price."""
    lo, hi = col_(low), col_(high)
    return F.when(lo.isNull() | hi.isNull(), F.lit(empty)).otherwise(F.format_string("$%.3f-$%.3f", lo, hi))


def direction(change) -> Column:
    """'up' when the change is zero or positive, 'down' when negative."""
    c = col_(change)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c >= 0, F.lit("up")).otherwise(F.lit("down"))


def change_label(change) -> Column:
    """'12.5% ↑' or '3.0% ↓'; empty when missing."""
    c = col_(change)
    arrow = F.when(c >= 0, F.lit("↑")).otherwise(F.lit("↓"))
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.format_string("%.1f%% ", F.abs(c)), arrow))
