"""Daily price summaries per key and per-cloud 'ALL' rollups.

The 'ALL' rows are computed from the observations themselves (their price
counts summed over regions), never from regional medians, and never across
clouds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.functions.numeric import round_half_even
from acceltide.operators.quality import SUMMARY_KEY
from acceltide.operators.quantiles import LERP, MIDPOINT, quantiles_from_counts, value_counts

ROLLUP_KEY = [c for c in SUMMARY_KEY if c != "region"]
ALL_REGION = "ALL"


def _grouped(obs: DataFrame):
    return obs.groupingSets([SUMMARY_KEY, ROLLUP_KEY], *SUMMARY_KEY)


def _region_label():
    return F.when(F.col("_g") == 1, F.lit(ALL_REGION)).otherwise(F.col("region")).alias("region")


def price_summary(obs: DataFrame, price: str = "price_per_accel_hour", suffix: str = "ondemand",
                  count_name: str = "num_instances", places: int = 4) -> DataFrame:
    """Per key and per-cloud 'ALL' rollup: row count, median and the p10 and
    p90 of ``price`` (linear interpolation), rounded half to even.

    Rows are counted per (key, price) once; the 'ALL' level sums those counts
    over regions, so both levels come from one compact table of distinct
    prices and share one exact quantile pass."""
    return summary_from_counts(value_counts(obs, SUMMARY_KEY, price), suffix, count_name, places)


def summary_from_counts(counts: DataFrame, suffix: str = "ondemand", count_name: str = "num_instances",
                        places: int | None = 4) -> DataFrame:
    """``price_summary`` from a per-key ``value_counts`` table; with ``places``
    None its prices are not rounded."""
    def price(name):
        return F.col(name) if places is None else round_half_even(name, places)

    # Each count feeds its regional group and its cloud's 'ALL' group.
    levels = F.explode(F.array(
        F.struct(F.col("region").alias("_r"), F.lit(0).alias("_g")),
        F.struct(F.lit(None).cast("string").alias("_r"), F.lit(1).alias("_g"))))
    both = counts.select(*ROLLUP_KEY, "_v", "_c", levels.alias("_l"))
    counts = (both.groupBy(*ROLLUP_KEY, F.col("_l._r").alias("region"), F.col("_l._g").alias("_g"), "_v")
              .agg(F.sum("_c").alias("_c")))
    specs = [("_p50", 0.5, MIDPOINT), ("_p10", 0.1, LERP), ("_p90", 0.9, LERP)]
    q = quantiles_from_counts(counts, [*SUMMARY_KEY, "_g"], specs, count_name)
    return q.select(
        "date", "cloud", _region_label(), "accelerator_type", "accelerator_model",
        F.col(count_name),
        price("_p50").alias(f"median_price_per_accel_hour_{suffix}"),
        price("_p10").alias(f"p10_price_per_accel_hour_{suffix}"),
        price("_p90").alias(f"p90_price_per_accel_hour_{suffix}"),
    )


def spot_summary(obs: DataFrame) -> DataFrame:
    """``price_summary`` over spot prices per accelerator-hour."""
    return price_summary(obs, "price_per_accel_hour_spot", "spot", "num_instances_spot")


def approx_price_summary(obs: DataFrame, price: str = "price_per_accel_hour",
                         accuracy: int = 10000) -> DataFrame:
    """The same groups with approximate quantiles (a mergeable sketch whose
    rank error is at most n/accuracy), for fast scans of long histories."""
    q = F.percentile_approx(F.col(price), [0.1, 0.5, 0.9], accuracy)
    agg = _grouped(obs).agg(F.grouping("region").alias("_g"),
                            F.count(F.lit(1)).alias("num_instances"), q.alias("_q"))
    return agg.select(
        "date", "cloud", _region_label(), "accelerator_type", "accelerator_model",
        "num_instances",
        F.col("_q")[0].alias("approx_p10"), F.col("_q")[1].alias("approx_median"),
        F.col("_q")[2].alias("approx_p90"))
