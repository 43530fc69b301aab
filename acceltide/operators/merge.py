"""Joining spot medians and the stress index onto the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.functions.numeric import round_half_even
from acceltide.operators.quality import SUMMARY_KEY

SPOT_DERIVED = ["spot_discount_median", "spot_spread_abs", "spot_spread_pct"]


def spot_discount(df: DataFrame, od: str = "median_price_per_accel_hour_ondemand",
                  spot: str = "median_price_per_accel_hour_spot") -> DataFrame:
    """Discount and spreads from the (already rounded) medians.

    With spot present and od > 0: d = 1 - spot/od; discount = d to 4 places,
    absolute spread od - spot to 4, percent spread 100*d (unrounded d) to 2,
    all half to even. Otherwise all three are NULL; negatives stay."""
    o, s = F.col(od), F.col(spot)
    ok = s.isNotNull() & F.coalesce(o > 0, F.lit(False))
    d = F.lit(1.0) - s / o
    return df.withColumns({
        "spot_discount_median": F.when(ok, round_half_even(d, 4)),
        "spot_spread_abs": F.when(ok, round_half_even(o - s, 4)),
        "spot_spread_pct": F.when(ok, round_half_even(F.lit(100.0) * d, 2)),
    })


def merge_spot(ondemand_summary: DataFrame, spot_summary: DataFrame) -> DataFrame:
    """Left join of the spot median onto every on-demand summary row on the
    full key, regional and 'ALL' rows alike; spot-only keys drop and the row
    count equals the left side's."""
    right = spot_summary.select(*SUMMARY_KEY, "median_price_per_accel_hour_spot")
    joined = ondemand_summary.join(right, SUMMARY_KEY, "left")
    return spot_discount(joined)
