"""Typed on-demand observations from landed daily price files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acceltide.functions.numeric import nan_to_null
from acceltide.functions.rules import ONDEMAND_FAMILIES
from acceltide.functions.timestamps import parse_collection_time, utc_day
from acceltide.sources.tables import (ONDEMAND_REQUIRED, require_columns, unknown_columns,
                                      with_columns_if_missing)

# Optional columns of the landed layouts, with their types.
ONDEMAND_OPTIONAL = {
    "instance_type": "string", "vm_sku": "string", "sku_id": "string",
    "machine_type": "string", "price_hour_ondemand": "double", "price_hour_payg": "double",
    "usage_unit": "string", "resource_family": "string",
    "gpu_model": "string", "num_gpus": "double", "price_per_gpu_hour": "double",
}

# Columns each family's files may carry; anything else is schema drift.
COMMON_COLUMNS = ["source_file", "timestamp_utc", "cloud", "region", "accelerator_type",
                  "accelerator_model", "accelerator_count", "price_per_accel_hour"]
FAMILY_COLUMNS = {
    "aws": COMMON_COLUMNS + ["instance_type", "price_hour_ondemand"],
    "azure": COMMON_COLUMNS + ["vm_sku", "price_hour_payg"],
    "gcp": COMMON_COLUMNS + ["sku_id", "machine_type", "price_hour_ondemand", "usage_unit",
                             "resource_family"],
}

# Layout of landed on-demand files, all families and layouts together.
LANDED_ONDEMAND_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ["source_file", "timestamp_utc", "cloud", "region", "instance_type", "vm_sku", "sku_id",
      "machine_type", "accelerator_type", "accelerator_model"]]
    + [T.StructField(c, T.DoubleType()) for c in
       ["accelerator_count", "price_hour_ondemand", "price_hour_payg", "price_per_accel_hour"]]
    + [T.StructField("usage_unit", T.StringType()), T.StructField("resource_family", T.StringType()),
       T.StructField("gpu_model", T.StringType()), T.StructField("num_gpus", T.DoubleType()),
       T.StructField("price_per_gpu_hour", T.DoubleType())])

# What current files call a column, and what legacy files called it.
LEGACY_NAMES = {"accelerator_model": "gpu_model", "accelerator_count": "num_gpus",
                "price_per_accel_hour": "price_per_gpu_hour"}

# Output layout of ``read_ondemand``.
OBSERVATION_COLUMNS = ["source_file", "timestamp_utc", "date", "cloud", "region", "sku",
                       "accelerator_type", "accelerator_model", "accelerator_count",
                       "price_per_accel_hour"]


def file_family(source_file) -> F.Column:
    """Cloud named by a landed file's name (the part after the last '/')."""
    name = F.substring_index(F.col(source_file) if isinstance(source_file, str) else source_file, "/", -1)
    expr = None
    for prefix, cloud in ONDEMAND_FAMILIES:
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(cloud)) if expr is None else expr.when(cond, F.lit(cloud))
    return expr


def read_ondemand(landed: DataFrame) -> DataFrame:
    """Type landed on-demand rows into the observation layout.

    One row per input row (repeated rows stay). The cloud comes from the file
    family when absent; legacy AWS and Azure rows, which carry ``gpu_model``,
    ``num_gpus`` and ``price_per_gpu_hour`` instead of the accelerator columns,
    are upgraded; NaN prices become NULL while infinities stay, so that
    validation can reject them. ``date`` is the UTC day of the parsed collection time.
    """
    require_columns(landed, ["source_file", "timestamp_utc", "region"], "on-demand history")
    for current, legacy in LEGACY_NAMES.items():
        if legacy not in landed.columns:
            require_columns(landed, [current], "on-demand history")
    known = set(ONDEMAND_REQUIRED) | set(ONDEMAND_OPTIONAL) | {"source_file"}
    unknown_columns(landed, known)
    df = with_columns_if_missing(landed, {
        **ONDEMAND_OPTIONAL, "cloud": "string", "accelerator_type": "string",
        "accelerator_model": "string", "accelerator_count": "double",
        "price_per_accel_hour": "double"})
    family = file_family("source_file")
    legacy = family.isin("aws", "azure") & F.col("accelerator_type").isNull()
    price = nan_to_null("price_per_accel_hour")
    ts = parse_collection_time("timestamp_utc")
    return df.select(
        F.col("source_file"),
        ts.alias("timestamp_utc"),
        utc_day(ts).alias("date"),
        F.coalesce(F.col("cloud"), family).alias("cloud"),
        F.col("region"),
        F.when(family == "aws", F.col("instance_type"))
         .when(family == "azure", F.col("vm_sku"))
         .when(family == "gcp", F.col("sku_id")).alias("sku"),
        F.when(legacy, F.lit("GPU")).otherwise(F.col("accelerator_type")).alias("accelerator_type"),
        F.when(legacy, F.coalesce("accelerator_model", "gpu_model"))
         .otherwise(F.col("accelerator_model")).alias("accelerator_model"),
        F.when(legacy, F.coalesce("accelerator_count", "num_gpus"))
         .otherwise(F.col("accelerator_count")).alias("accelerator_count"),
        F.when(legacy, F.coalesce(price, nan_to_null("price_per_gpu_hour")))
         .otherwise(price).alias("price_per_accel_hour"),
    )
