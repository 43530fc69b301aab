"""The AWS price summary with published instead of assumed GPU counts.

Landed prices per accelerator divide by a count that goes by instance family, so
a machine with eight GPUs can look eight times too dear. Offer files publish the
real count of each instance type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.functions.numeric import nan_to_null, parse_decimal
from acceltide.operators.quality import SUMMARY_KEY, drop_invalid_prices, drop_null_keys, kept_counts
from acceltide.operators.summary import ALL_REGION, summary_from_counts
from acceltide.plans.summary_plan import cleaned_counts
from acceltide.sources.ondemand import file_family, read_ondemand

PRICE = "price_per_accel_hour"


def published_counts(products: DataFrame) -> DataFrame:
    """``type`` (lower case) and ``gpus``: the GPU count above 0 that most
    products of the instance type state, the larger one on ties."""
    stated = products.select(F.lower("attributes.instanceType").alias("type"), parse_decimal("attributes.gpu").alias("gpus"))
    votes = stated.where("type is not null and gpus > 0").groupBy("type", "gpus").count()
    return votes.groupBy("type").agg(F.max_by("gpus", F.struct("count", "gpus")).alias("gpus"))


def restated_summary(landed: DataFrame, products: DataFrame) -> DataFrame:
    """Daily quantiles, not rounded, of landed AWS prices restated with published
    counts; types without one keep their price. ``restated_rows`` of the
    ``num_instances`` were restated, ``landed_median`` is the median without that.
    """
    aws = landed.where(file_family("source_file") == "aws")
    counts = published_counts(products)
    joined = aws.join(counts, F.lower("instance_type") == counts["type"], "left")
    price = nan_to_null("price_hour_ondemand") / F.col("gpus")
    known = F.col("gpus").isNotNull()
    # Old files keep the price per accelerator in a column of their own.
    names = [c for c in (PRICE, "price_per_gpu_hour") if c in landed.columns]
    restated = joined.withColumns({c: F.when(known, price).otherwise(F.col(c)) for c in names})
    rows = (read_ondemand(restated.select(*landed.columns))
            .join(counts.select("type"), F.lower("sku") == F.col("type"), "left")
            .withColumn("restated", F.col("type").isNotNull().cast("int")))
    valid = drop_null_keys(drop_invalid_prices(rows, PRICE))
    kept = kept_counts(valid.groupBy(*SUMMARY_KEY, F.col(PRICE).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"), F.sum("restated").alias("restated")))
    both = kept.withColumn("region", F.explode(F.array("region", F.lit(ALL_REGION))))
    changed = both.groupBy(*SUMMARY_KEY).agg(F.sum("restated").alias("restated_rows"))
    before = summary_from_counts(cleaned_counts(read_ondemand(aws), PRICE), places=None).select(
        *SUMMARY_KEY, F.col("median_price_per_accel_hour_ondemand").alias("landed_median"))
    now = summary_from_counts(kept, places=None)
    quantiles = [c for c in now.columns if c not in (*SUMMARY_KEY, "num_instances")]
    return (now.join(changed, SUMMARY_KEY).join(before, SUMMARY_KEY, "left")
            .select(*SUMMARY_KEY, "num_instances", "restated_rows", *quantiles, "landed_median"))
