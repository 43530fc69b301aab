"""Spot savings on every cloud against the on-demand price in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acceltide.functions.numeric import round_half_even
from acceltide.operators.catalogs import collect_gcp_ondemand

SERIES = ["cloud", "region", "accelerator_type", "accelerator_model"]


def gcp_rows_of(pages: DataFrame, usage_type: str) -> DataFrame:
    """Observations of the catalog's SKUs with one usage type, in any case."""
    kept = F.filter("skus", lambda s: F.lower(s["category"]["usageType"]) == usage_type.lower())
    return collect_gcp_ondemand(pages.withColumn("skus", kept))


def azure_rows_of(observations: DataFrame, spot: bool) -> DataFrame:
    """Azure observations of spot capacity, or those of neither spot nor low
    priority; the provider tells them apart by name only."""
    name = F.lower("vm_sku")
    return observations.where(name.contains("spot") if spot else ~name.contains("spot") & ~name.contains("low priority"))


def prices(observations: DataFrame, price_col: str = "price_per_accel_hour") -> DataFrame:
    return observations.select("date", *SERIES, F.col(price_col).alias("price"))


def spot_discounts(spot: DataFrame, ondemand: DataFrame) -> DataFrame:
    """Median spot price per date and series, and what it saves against the
    latest on-demand median up to that date.

    Both tables have a ``date``, the series columns and a ``price`` per row. They
    are united and reduced to one row per series and date; a window over these
    few rows then carries the last on-demand price forward, so no row is
    compared with a range of others. Without an on-demand price so far the last
    three columns are NULL."""
    both = spot.withColumn("is_spot", F.lit(True)).unionByName(ondemand.withColumn("is_spot", F.lit(False)))
    is_spot = F.col("is_spot")
    days = both.groupBy("date", *SERIES).agg(
        F.count_if(is_spot).alias("spot_rows"), F.median(F.when(is_spot, F.col("price"))).alias("spot_price"),
        F.median(F.when(~is_spot, F.col("price"))).alias("price"))
    offer = F.when(F.col("price").isNotNull(), F.struct("date", "price"))
    in_force = F.last(offer, ignorenulls=True).over(Window.partitionBy(*SERIES).orderBy("date"))
    found = days.withColumn("offer", in_force).where("spot_rows > 0")
    discount = 1 - F.try_divide("spot_price", F.col("offer.price"))
    return found.select("date", *SERIES, "spot_rows", "spot_price", F.col("offer.date").alias("ondemand_date"),
                        F.col("offer.price").alias("ondemand_price"), round_half_even(discount, 4).alias("discount"))
