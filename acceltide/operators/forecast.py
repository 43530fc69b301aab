"""Price forecasts and spot estimates learned from the summary.

Both are plain Spark aggregates: no model object leaves the cluster.

Forecast: each 'ALL' series is forecast flat at the median of its last
``window`` points. Daily medians of a mixed SKU population jitter around
slowly moving list prices, so a recent median is a robust level estimate
that beats repeating the last point.

Spot estimate: a model's spot prices gather around a few levels, one for each
size of machine, and the on-demand price of a row hardly tells which one applies. A
median falls between the levels. The estimate is the price with the least
median relative error over the model's known rows instead, or over all
known rows for a model without any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acceltide.operators.summary import ALL_REGION

ONDEMAND_PRICE = "median_price_per_accel_hour_ondemand"
SPOT_PRICE = "median_price_per_accel_hour_spot"


def forecast_series(summary: DataFrame, horizon: int = 30, window: int = 30,
                    min_rows: int = 90, price: str = ONDEMAND_PRICE) -> DataFrame:
    """Per 'ALL' series with at least ``min_rows`` points: ``horizon`` daily
    forecasts after its last date, each the median of its last ``window``
    points."""
    series = summary.filter((F.col("region") == ALL_REGION) & F.col(price).isNotNull()).select(
        "cloud", "accelerator_model", "date", F.col(price).alias("p"))
    w = Window.partitionBy("cloud", "accelerator_model").orderBy(F.desc("date"))
    recent = series.select("*", F.row_number().over(w).alias("_k"),
                           F.count(F.lit(1)).over(Window.partitionBy("cloud", "accelerator_model"))
                           .alias("_n"))
    level = (recent.filter((F.col("_n") >= min_rows) & (F.col("_k") <= window))
             .groupBy("cloud", "accelerator_model")
             .agg(F.max("date").alias("_last"), F.percentile("p", 0.5).alias("_level")))
    steps = level.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return steps.select("cloud", "accelerator_model", F.col("horizon").cast("int").alias("horizon"),
                        F.date_add("_last", F.col("horizon")).alias("date"),
                        F.col("_level").alias("forecast_price")).filter(F.col("forecast_price") > 0)


def typical_prices(known: DataFrame, candidates: int = 60) -> DataFrame:
    """Per model, and with NULL for all models together, the spot price with the
    least median relative error over the rows that have one. Candidates are spread
    evenly over the sorted prices; ties go to the lower one."""
    prices = known.filter(F.col(SPOT_PRICE) > 0).select("accelerator_model", F.col(SPOT_PRICE).alias("s"))
    prices = prices.unionByName(prices.withColumn("accelerator_model", F.lit(None).cast("string")))
    counts = prices.groupBy("accelerator_model", "s").agg(F.count(F.lit(1)).alias("n"))
    shares = F.array(*[F.lit((k + 0.5) / candidates) for k in range(candidates)])
    levels = prices.groupBy("accelerator_model").agg(F.percentile_approx("s", shares, F.lit(10_000)).alias("levels"))
    levels = levels.select(F.col("accelerator_model").alias("model"), F.explode(F.array_distinct("levels")).alias("level"))
    tried = counts.join(levels, F.col("accelerator_model").eqNullSafe(F.col("model"))).groupBy("model", "level").agg(
        F.percentile(F.abs(F.col("level") / F.col("s") - 1), F.lit(0.5), F.col("n")).alias("error"))
    return tried.groupBy("model").agg(F.min(F.struct("error", "level"))["level"].alias("typical"))


def estimate_spot(targets: DataFrame, known: DataFrame) -> DataFrame:
    """Estimated spot median for each target row, from rows that have one."""
    typical = typical_prices(known)
    overall = typical.where("model is null").select(F.col("typical").alias("overall"))
    found = (targets.join(typical, F.col("accelerator_model") == F.col("model"), "left")
             .join(F.broadcast(overall), F.lit(True), "left"))  # one row
    return found.select("date", "cloud", "region", "accelerator_type", "accelerator_model", ONDEMAND_PRICE,
                        F.coalesce("typical", "overall").alias("estimated_spot"))


def estimate_missing_spot(summary: DataFrame, cloud: str = "aws") -> DataFrame:
    """Spot estimates for a cloud's summary rows that lack spot data."""
    rows = summary.filter(F.col("cloud") == cloud)
    targets = rows.filter(F.col(SPOT_PRICE).isNull())
    # 'ALL' rows pool the prices of the others.
    est = estimate_spot(targets, rows.filter(F.col(SPOT_PRICE).isNotNull() & (F.col("region") != ALL_REGION)))
    return est.filter(F.col("estimated_spot") > 0)
