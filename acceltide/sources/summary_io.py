"""Reading a stored daily summary back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acceltide.functions.timestamps import parse_mixed_date

# Layout of the daily price summary.
SUMMARY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("cloud", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("accelerator_type", T.StringType()),
    T.StructField("accelerator_model", T.StringType()),
    T.StructField("num_instances", T.LongType()),
    T.StructField("median_price_per_accel_hour_ondemand", T.DoubleType()),
    T.StructField("p10_price_per_accel_hour_ondemand", T.DoubleType()),
    T.StructField("p90_price_per_accel_hour_ondemand", T.DoubleType()),
    T.StructField("median_price_per_accel_hour_spot", T.DoubleType()),
    T.StructField("spot_discount_median", T.DoubleType()),
    T.StructField("spot_spread_abs", T.DoubleType()),
    T.StructField("spot_spread_pct", T.DoubleType()),
    T.StructField("stress_core", T.DoubleType()),
])
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]


def read_summary(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a stored summary. Text files are read as strings and typed per
    column, so dates written as 'YYYY-MM-DD', 'YYYY/MM/DD' or
    'YYYY-MM-DD 00:00:00' all parse and other text becomes NULL; empty cells
    give NULL."""
    if fmt != "csv":
        return spark.read.format(fmt).load(path).select(*SUMMARY_COLUMNS)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in SUMMARY_SCHEMA.fields])
    raw = spark.read.option("header", "true").schema(text_schema).csv(path)
    cols = []
    for f in SUMMARY_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == "date":
            cols.append(parse_mixed_date(c).alias("date"))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.when(c != "", c).alias(f.name))
        else:
            cols.append(F.trim(c).try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)
