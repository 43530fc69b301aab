"""Typed spot observations and spot price ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acceltide.functions.numeric import nan_to_null, parse_decimal
from acceltide.functions.timestamps import ZULU_OR_OFFSET, parse_utc_stamp, utc_day
from acceltide.sources.tables import SPOT_REQUIRED, require_columns, with_columns_if_missing

# Output layout of ``read_spot``.
SPOT_COLUMNS = ["source_file", "timestamp_utc", "date", "cloud", "pricing_type", "region",
                "instance_type", "accelerator_type", "accelerator_model", "accelerator_count",
                "price_hour_spot", "price_per_accel_hour_spot", "availability_zone",
                "spot_timestamp", "num_samples", "data_source"]

# Layout of landed spot files, observed and estimated.
LANDED_SPOT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ["source_file", "timestamp_utc", "cloud", "pricing_type", "region", "instance_type",
      "accelerator_type", "accelerator_model"]]
    + [T.StructField(c, T.DoubleType()) for c in
       ["accelerator_count", "price_hour_spot", "price_per_accel_hour_spot"]]
    + [T.StructField("availability_zone", T.StringType()), T.StructField("spot_timestamp", T.StringType()),
       T.StructField("num_samples", T.LongType()), T.StructField("data_source", T.StringType()),
       T.StructField("note", T.StringType())])

# Layout of landed spot ticks as polled.
TICK_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("availability_zone", T.StringType()),
    T.StructField("instance_type", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("spot_price", T.StringType()),
    T.StructField("tick_time", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Columns that identify one tick; polls deliver the same tick repeatedly.
TICK_KEY = ["region", "availability_zone", "instance_type", "product_description", "tick_time"]


def read_spot(landed: DataFrame) -> DataFrame:
    """Type landed spot rows, observed and estimated, into one table.

    One row per input row. Stamps are ISO text with an optional 'Z'; those of the
    latest tick may also end in '+00:00' or '+00:00Z'. ``date`` is the UTC day; NaN prices become
    NULL and infinities stay.
    """
    require_columns(landed, SPOT_REQUIRED, "spot history")
    df = with_columns_if_missing(landed, {
        "source_file": "string", "availability_zone": "string", "spot_timestamp": "string",
        "num_samples": "bigint", "data_source": "string"})
    ts = parse_utc_stamp("timestamp_utc")
    return df.select(
        F.col("source_file"),
        ts.alias("timestamp_utc"),
        utc_day(ts).alias("date"),
        "cloud", "pricing_type", "region", "instance_type", "accelerator_type",
        "accelerator_model",
        F.col("accelerator_count").cast("double").alias("accelerator_count"),
        nan_to_null(F.col("price_hour_spot").cast("double")).alias("price_hour_spot"),
        nan_to_null(F.col("price_per_accel_hour_spot").cast("double")).alias("price_per_accel_hour_spot"),
        F.col("availability_zone"),
        parse_utc_stamp("spot_timestamp", ZULU_OR_OFFSET).alias("spot_timestamp"),
        F.col("num_samples").cast("bigint").alias("num_samples"),
        F.col("data_source"),
    )


def read_spot_ticks(landed: DataFrame) -> DataFrame:
    """Ticks with a numeric price: the text trimmed and read as a decimal
    number; NULL, empty or non-numeric text gives NULL, zero stays 0."""
    require_columns(landed, [f.name for f in TICK_SCHEMA.fields], "spot ticks")
    return landed.select(
        "region", "availability_zone", "instance_type", "product_description",
        parse_decimal("spot_price").alias("spot_price"),
        F.col("tick_time").cast("timestamp").alias("tick_time"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
    )
