"""Price bands of a trailing window, answered from one stored summary per day.

A day's summary holds mergeable sketches of its prices and SKUs, whose size doesn't
depend on how many observations the day had. Any window of days is a merge of their
summaries, so old observations are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acceltide.session import materialize
from acceltide.sources.sinks import write_partitions
from acceltide.streaming.files import path_exists

SERIES = ["cloud", "accelerator_model"]
# Sizes at which a price's rank is well within one percent and a SKU count within five.
PRICE_SKETCH, SKU_SKETCH = 800, 14


def day_summaries(cleaned: DataFrame) -> DataFrame:
    """One row per date, cloud and model: the number of observations and the
    sketches of ``price_per_accel_hour`` and ``sku``."""
    return cleaned.groupBy("date", *SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("price_per_accel_hour", PRICE_SKETCH).alias("prices"),
        F.hll_sketch_agg("sku", SKU_SKETCH).alias("skus"))


def store_days(spark: SparkSession, cleaned: DataFrame, path: str) -> None:
    """Add the days of ``cleaned`` to the summaries at ``path``, or replace them.
    Files are kept by month; other days of the touched months are carried over."""
    days = day_summaries(cleaned).withColumn("month", F.trunc("date", "month"))
    if path_exists(spark, path):
        days = materialize(days)
        stored = spark.read.parquet(path).join(days.select("month").distinct(), "month", "left_semi")
        kept = stored.join(days.select("date").distinct(), "date", "left_anti")
        days = materialize(days.unionByName(kept))
    write_partitions(days.hint("rebalance", "month"), path, ["month"])


def price_bands(days: DataFrame, window_days: int = 365) -> DataFrame:
    """For each stored day, cloud and model: the observations, approximate price
    quantiles and number of SKUs of the ``window_days`` that end with it."""
    number = F.datediff("date", F.lit("1970-01-01")).cast("long")
    window = Window.partitionBy(*SERIES).orderBy("day").rangeBetween(1 - window_days, 0)
    merged = days.withColumn("day", number).select(
        "date", *SERIES, F.sum("n").over(window).alias("num_instances"),
        F.kll_merge_agg_double("prices").over(window).alias("prices"), F.hll_union_agg("skus").over(window).alias("skus"))
    quantiles = {"approx_p10": 0.1, "approx_median": 0.5, "approx_p90": 0.9}
    return merged.select(
        "date", *SERIES, "num_instances",
        *[F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in quantiles.items()],
        F.coalesce(F.hll_sketch_estimate("skus"), F.lit(0)).cast("double").alias("approx_skus"))
