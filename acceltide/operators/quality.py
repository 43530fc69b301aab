"""Validation and cleaning of price observations.

Cleaning has three steps: drop invalid prices, drop rows with a NULL in the
group key, then drop per-group IQR outliers. The IQR bounds are exact group
quartiles (``acceltide.operators.quantiles``: counts per distinct price with
map-side combining, then order statistics) joined back on the key.
The bounds table has one row per group, so adaptive execution broadcasts it
when its measured size is small and otherwise uses a skew-aware sort-merge
join; a hot group never has to fit in one task's window buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acceltide.functions.numeric import valid_price
from acceltide.functions.rules import HIGH_PRICE_THRESHOLD
from acceltide.operators.quantiles import LERP, group_quantiles, with_group_quantiles
from acceltide.sources.tables import ONDEMAND_REQUIRED, SPOT_REQUIRED, require_columns

# Group key of daily price summaries and of outlier detection.
SUMMARY_KEY = ["date", "cloud", "region", "accelerator_type", "accelerator_model"]


def drop_invalid_prices(df: DataFrame, price: str) -> DataFrame:
    """Keep rows whose price is present, finite and strictly positive."""
    return df.filter(valid_price(price))


def drop_null_keys(df: DataFrame, keys=SUMMARY_KEY) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def iqr_bounds(df: DataFrame, price: str, keys=SUMMARY_KEY, k: float = 1.5) -> DataFrame:
    """Per group: row count and the inclusive IQR fences from linearly
    interpolated quartiles (position q*(n-1), repeated rows counted)."""
    stats = group_quantiles(df, keys, price, [("_q1", 0.25, LERP), ("_q3", 0.75, LERP)], "group_rows")
    p25, p75 = F.col("_q1"), F.col("_q3")
    iqr = p75 - p25
    return stats.select(*keys, "group_rows",
                        (p25 - F.lit(k) * iqr).alias("lower_bound"),
                        (p75 + F.lit(k) * iqr).alias("upper_bound"))


def kept_counts(counts: DataFrame, keys=SUMMARY_KEY, k: float = 1.5, min_rows: int = 4) -> DataFrame:
    """The IQR step applied to a ``value_counts`` table: the (key, price,
    count) entries that survive cleaning, with any further columns. Summaries
    need only these counts, so raw rows are shuffled once, already combined per distinct price."""
    keys = list(keys)
    stats = with_group_quantiles(counts, keys, [("_q1", 0.25, LERP), ("_q3", 0.75, LERP)], "group_rows")
    iqr = F.col("_q3") - F.col("_q1")
    v = F.col("_v")
    inside = (v >= F.col("_q1") - F.lit(k) * iqr) & (v <= F.col("_q3") + F.lit(k) * iqr)
    return stats.filter((F.col("group_rows") < min_rows) | inside).select(*counts.columns)


def with_iqr_flag(df: DataFrame, price: str, keys=SUMMARY_KEY, k: float = 1.5,
                  min_rows: int = 4) -> DataFrame:
    """Attach ``lower_bound``, ``upper_bound`` and ``is_outlier``. Groups with
    fewer than ``min_rows`` rows have no outliers. Keys must be non-NULL."""
    bounds = iqr_bounds(df, price, keys, k)
    p = F.col(price)
    inside = (p >= F.col("lower_bound")) & (p <= F.col("upper_bound"))
    return (df.join(bounds, list(keys), "inner")
            .withColumn("is_outlier", (F.col("group_rows") >= min_rows) & ~inside))


def iqr_filter(df: DataFrame, price: str, keys=SUMMARY_KEY, k: float = 1.5,
               min_rows: int = 4) -> DataFrame:
    """Keep rows within their group's IQR fences; small groups stay whole."""
    cols = df.columns
    return with_iqr_flag(df, price, keys, k, min_rows).filter(~F.col("is_outlier")).select(*cols)


def clean_prices(df: DataFrame, price: str, keys=SUMMARY_KEY, k: float = 1.5,
                 min_rows: int = 4) -> DataFrame:
    """Drop invalid prices, NULL keys and per-group IQR outliers, in that
    order. Repeated rows are kept as often as they occur. An input with no
    valid row gives an empty table of the same layout."""
    require_columns(df, [price, *keys], "observations")
    valid = drop_null_keys(drop_invalid_prices(df, price), keys)
    return iqr_filter(valid, price, keys, k, min_rows)


def cleaning_status(df: DataFrame, price: str, keys=SUMMARY_KEY, k: float = 1.5,
                    min_rows: int = 4) -> DataFrame:
    """Every input row with ``status``: 'invalid', 'null_key', 'outlier' or
    'kept', and its group's bounds where it reached the IQR step."""
    ok_price = valid_price(price)
    ok_key = F.lit(True)
    for c in keys:
        ok_key = ok_key & F.col(c).isNotNull()
    early = (df.filter(~(ok_price & ok_key))
             .withColumn("status", F.when(~ok_price, F.lit("invalid")).otherwise(F.lit("null_key")))
             .withColumn("lower_bound", F.lit(None).cast("double"))
             .withColumn("upper_bound", F.lit(None).cast("double")))
    flagged = with_iqr_flag(df.filter(ok_price & ok_key), price, keys, k, min_rows)
    tagged = flagged.withColumn(
        "status", F.when(F.col("is_outlier"), F.lit("outlier")).otherwise(F.lit("kept")))
    cols = [*df.columns, "status", "lower_bound", "upper_bound"]
    return tagged.select(*cols).unionByName(early.select(*cols))


def iqr_outliers(df: DataFrame, price: str, keys=SUMMARY_KEY, k: float = 1.5,
                 min_rows: int = 4) -> DataFrame:
    """Rows the IQR step removes, with their group's unrounded bounds."""
    valid = drop_null_keys(drop_invalid_prices(df, price), keys)
    cols = df.columns
    return (with_iqr_flag(valid, price, keys, k, min_rows)
            .filter(F.col("is_outlier")).select(*cols, "lower_bound", "upper_bound"))


def cleaning_audit(df: DataFrame, price: str, keys=SUMMARY_KEY) -> DataFrame:
    """One row of counts: initial, invalid, NULL-key, outlier and final rows,
    and the share retained."""
    st = F.col("status")
    counts = cleaning_status(df, price, keys).agg(
        F.count(F.lit(1)).alias("initial_rows"),
        F.count_if(st == "invalid").alias("invalid_rows"),
        F.count_if(st == "null_key").alias("null_key_rows"),
        F.count_if(st == "outlier").alias("outlier_rows"),
        F.count_if(st == "kept").alias("final_rows"))
    return counts.withColumn(
        "retained_pct",
        F.when(F.col("initial_rows") > 0,
               F.lit(100.0) * F.col("final_rows") / F.col("initial_rows")))


def invalid_reason(count: str = "accelerator_count", price: str = "price_per_accel_hour",
                   model: str = "accelerator_model", region: str = "region") -> Column:
    """First failing on-demand rule, in the order count, price, model, region;
    NULL for a valid row. A NULL count is valid."""
    return (F.when(F.coalesce(F.col(count) <= 0, F.lit(False)), F.lit("count"))
            .when(~valid_price(price), F.lit("price"))
            .when(F.col(model).isNull(), F.lit("model"))
            .when(F.col(region).isNull(), F.lit("region")))


def validate_ondemand(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split on-demand observations into (valid rows, quarantined rows with
    ``reason``). Every row lands in exactly one of the two."""
    require_columns(df, [c for c in ONDEMAND_REQUIRED if c != "timestamp_utc"], "observations")
    tagged = df.withColumn("reason", invalid_reason())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantined


def validate_spot(df: DataFrame) -> DataFrame:
    """Spot rules: count > 0 (NULL fails), both prices > 0 (NULL and NaN fail,
    +infinity passes), model and instance type present; a NULL region passes."""
    require_columns(df, SPOT_REQUIRED, "spot observations")
    def positive(c):
        x = F.col(c)
        return F.coalesce((x > 0) & ~F.isnan(x), F.lit(False))
    return df.filter(F.coalesce(F.col("accelerator_count") > 0, F.lit(False))
                     & positive("price_hour_spot") & positive("price_per_accel_hour_spot")
                     & F.col("accelerator_model").isNotNull()
                     & F.col("instance_type").isNotNull())


def assert_cloud_label(df: DataFrame, cloud: str) -> DataFrame:
    """Fail the job, when it runs, if any row's cloud is not ``cloud``.

    The check is an expression in the plan (``raise_error``), so it costs no
    extra pass over the data."""
    c = F.col("cloud")
    bad = c.isNull() | (c != F.lit(cloud))
    return df.withColumn("cloud", F.when(bad, F.raise_error(
        F.concat(F.lit(f"cloud label is not '{cloud}': "), F.coalesce(c, F.lit("NULL")))))
        .otherwise(c))


def high_price_alerts(df: DataFrame, price: str = "price_per_accel_hour",
                      threshold: float = HIGH_PRICE_THRESHOLD) -> DataFrame:
    """Rows priced strictly above the threshold (+infinity included, NULL
    and NaN not); removes nothing elsewhere."""
    p = F.col(price)
    return df.filter(F.coalesce((p > F.lit(threshold)) & ~F.isnan(p), F.lit(False)))
