"""Audit and report aggregates over observations and the daily summary.

All are grouped aggregates with map-side combining. Model lists use
``collect_set`` over the distinct model names of a group, which the catalog
bounds (tens of names), not the row count.

Reports on cleaned prices take ``cleaned``, the counts per (day, cloud, region,
type, model) and price that cleaning keeps: price ``_v`` and rows ``_c``. Raw
rows are shuffled once for these counts and never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acceltide.functions.numeric import is_finite, round_half_even
from acceltide.functions.rules import MAIN_GPU_MODELS
from acceltide.operators.quantiles import (LERP, MIDPOINT, group_quantiles, quantiles_from_counts,
                                           with_group_quantiles)
from acceltide.operators.summary import ALL_REGION


def _sorted_list(c) -> F.Column:
    return F.array_join(F.sort_array(F.collect_set(c)), ", ")


def _positive_finite(c) -> F.Column:
    x = F.col(c)
    return F.when(is_finite(x) & (x > 0), x)


def load_audit(obs: DataFrame) -> DataFrame:
    """Rows, distinct models and types per file, per cloud and in total."""
    agg = obs.rollup("cloud", "source_file").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("accelerator_model").alias("models"),
        F.count_distinct("accelerator_type").alias("types"))
    level = (F.when(F.col("_gid") == 0, F.lit("file"))
             .when(F.col("_gid") == 1, F.lit("cloud")).otherwise(F.lit("total")))
    return agg.select(level.alias("level"), "cloud", "source_file", "rows", "models", "types")


def discover_models(obs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Models before and after cleaning with their row counts."""
    before = (obs.filter(F.col("accelerator_model").isNotNull())
              .groupBy("accelerator_model").agg(F.count(F.lit(1)).alias("rows_before")))
    after = cleaned.groupBy("accelerator_model").agg(F.sum("_c").alias("rows_after"))
    return (before.join(after, "accelerator_model", "left")
            .select("accelerator_model", "rows_before",
                    F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after")))


def region_breakdown(obs: DataFrame) -> DataFrame:
    """Per cloud and region: distinct SKUs, sorted models, valid price range."""
    price = _positive_finite("price_per_accel_hour")
    return (obs.filter(F.col("region").isNotNull()).groupBy("cloud", "region").agg(
        F.count_distinct("sku").alias("skus"),
        _sorted_list("accelerator_model").alias("models"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price")))


def type_breakdown(obs: DataFrame) -> DataFrame:
    """Per accelerator type: sorted models, distinct (cloud, region) pairs,
    valid price range."""
    price = _positive_finite("price_per_accel_hour")
    pair = F.when(F.col("cloud").isNotNull() & F.col("region").isNotNull(),
                  F.struct("cloud", "region"))
    return (obs.filter(F.col("accelerator_type").isNotNull()).groupBy("accelerator_type").agg(
        _sorted_list("accelerator_model").alias("models"),
        F.count_distinct(pair).alias("regions"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price")))


def summary_counts(summary: DataFrame) -> DataFrame:
    """Summary rows per type and cloud, and how many are 'ALL' rows."""
    return summary.groupBy("accelerator_type", "cloud").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("region") == ALL_REGION).alias("all_rows"))


def spot_coverage(summary: DataFrame) -> DataFrame:
    """Rows with spot data, all rows, and the plain mean discount."""
    return summary.agg(
        F.count("median_price_per_accel_hour_spot").alias("rows_with_spot"),
        F.count(F.lit(1)).alias("total_rows"),
        F.avg("spot_discount_median").alias("mean_discount"))


def stress_audit(summary: DataFrame, short: int = 30) -> DataFrame:
    """Series count, series shorter than ``short`` rows, rows with stress.
    Counted per (cloud, model) first, then totalled: two combined aggregates."""
    per_series = summary.groupBy("cloud", "accelerator_model").agg(
        F.count_if(F.col("region") == ALL_REGION).alias("n"),
        F.count("stress_core").alias("stressed"))
    return per_series.agg(
        F.count_if(F.col("n") > 0).alias("series"),
        F.count_if((F.col("n") > 0) & (F.col("n") < short)).alias("short_series"),
        F.coalesce(F.sum("stressed"), F.lit(0)).cast("bigint").alias("rows_with_stress"))


def dataset_overview(cleaned: DataFrame) -> DataFrame:
    """Rows, priced share, providers and date range of cleaned data."""
    return cleaned.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_v") > 0, F.col("_c"))), F.lit(0)).alias("priced_rows"),
        _sorted_list("cloud").alias("providers"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    ).select("total_rows", "priced_rows",
             F.when(F.col("total_rows") > 0,
                    F.lit(100.0) * F.col("priced_rows") / F.col("total_rows")).alias("priced_pct"),
             "providers", "first_date", "last_date")


def regional_coverage(cleaned: DataFrame) -> DataFrame:
    """Per cloud: distinct regions and rows."""
    per_region = cleaned.groupBy("cloud", "region").agg(F.sum("_c").alias("rows"))
    return per_region.groupBy("cloud").agg(F.count("region").alias("regions"), F.sum("rows").alias("rows"))


def model_frequency(cleaned: DataFrame) -> DataFrame:
    """Rows per model, most frequent first, with a distinct rank. The ranking
    window has no partition, but runs over one row per model."""
    counts = cleaned.groupBy("accelerator_model").agg(F.sum("_c").alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc_nulls_first("accelerator_model"))
    return counts.select("accelerator_model", "rows", F.row_number().over(w).alias("rank"))


def _price_counts(cleaned: DataFrame, keys) -> DataFrame:
    """Rows per group and price, over all dates."""
    return cleaned.filter(F.col("_v") > 0).groupBy(*keys, "_v").agg(F.sum("_c").alias("_c"))


def model_price_stats(cleaned: DataFrame) -> DataFrame:
    """Per cloud and model: count, min, median, max and sample deviation of
    positive prices, to 3 places half to even."""
    keys = ["cloud", "accelerator_model"]
    group = Window.partitionBy(*keys)
    prices = with_group_quantiles(_price_counts(cleaned, keys), keys, [("median", 0.5, MIDPOINT)], "rows")
    mean = F.sum(F.col("_v") * F.col("_c")).over(group) / F.col("rows")
    squares = F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("_mean"), 2))
    return (prices.withColumn("_mean", mean).groupBy(*keys, "rows", "median").agg(
        F.min("_v").alias("_min"), F.max("_v").alias("_max"), squares.alias("_squares")).select(
        *keys, "rows",
        round_half_even("_min", 3).alias("min_price"),
        round_half_even("median", 3).alias("median_price"),
        round_half_even("_max", 3).alias("max_price"),
        round_half_even(F.when(F.col("rows") > 1, F.sqrt(F.col("_squares") / (F.col("rows") - 1))), 3)
        .alias("std_price")))


def main_models(cleaned: DataFrame, models=MAIN_GPU_MODELS) -> DataFrame:
    """Price counts of the main GPU models."""
    return cleaned.filter(F.col("accelerator_model").isin(list(models)))


def price_box_stats(cleaned: DataFrame, models=MAIN_GPU_MODELS, k: float = 1.5) -> DataFrame:
    """Box-plot numbers per model and cloud: quartiles, whiskers at the
    farthest prices within k*IQR of the box, and the outlier count."""
    keys = ["accelerator_model", "cloud"]
    prices = with_group_quantiles(_price_counts(main_models(cleaned, models), keys), keys,
                                  [("q1", 0.25, LERP), ("median", 0.5, LERP), ("q3", 0.75, LERP)], "rows")
    p, reach = F.col("_v"), F.lit(k) * (F.col("q3") - F.col("q1"))
    inside = (p >= F.col("q1") - reach) & (p <= F.col("q3") + reach)
    return prices.groupBy(*keys, "rows", "q1", "median", "q3").agg(
        F.min(F.when(inside, p)).alias("whisker_low"),
        F.max(F.when(inside, p)).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(F.col("_c"))).alias("outliers"))


def regional_median(cleaned: DataFrame, model: str = "H100") -> DataFrame:
    """Median price of one model per cloud and region over all dates."""
    keys = ["cloud", "region"]
    return quantiles_from_counts(_price_counts(main_models(cleaned, [model]), keys), keys,
                                 [("median_price", 0.5, MIDPOINT)], "rows")


def price_histogram(cleaned: DataFrame, bins: int = 20, models=MAIN_GPU_MODELS) -> DataFrame:
    """Equal-width histogram per cloud over the cloud's own price range; the
    last bin is closed and a zero range is widened by 0.5 on each side. All
    bins are reported, empty ones with 0 rows."""
    rows = _price_counts(main_models(cleaned, models), ["cloud"])
    p = F.col("_v")
    rng = rows.groupBy("cloud").agg(F.min(p).alias("_min"), F.max(p).alias("_max"))
    same = F.col("_min") == F.col("_max")
    rng = rng.select("cloud",
                     F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                     F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    edge = lambda b: F.col("lo") + b * F.col("w")
    raw = F.floor((p - F.col("lo")) / F.col("w")).cast("int")
    # Correct the float estimate against the exact bin edges.
    fixed = (F.when(p < edge(raw), raw - 1)
             .when(p >= edge(raw + 1), raw + 1).otherwise(raw))
    b = F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))
    counts = rows.join(rng, "cloud").groupBy("cloud", b.alias("bin")).agg(F.sum("_c").alias("rows"))
    grid = rng.select("cloud", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["cloud", "bin"], "left")
            .select("cloud", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_high"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def instance_counts(cleaned: DataFrame, models=MAIN_GPU_MODELS) -> DataFrame:
    """Rows of the main GPU models per cloud and model."""
    return main_models(cleaned, models).groupBy("cloud", "accelerator_model").agg(F.sum("_c").alias("rows"))


def approx_distinct_skus(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per cloud and region: HyperLogLog++ estimate of distinct SKUs and the
    exact row count."""
    return obs.groupBy("cloud", "region").agg(
        F.approx_count_distinct("sku", rsd).cast("double").alias("approx_skus"),
        F.count(F.lit(1)).alias("rows"))


def check_cloud_labels(landed: DataFrame, family) -> DataFrame:
    """Current-layout rows whose cloud is NULL or differs from the file
    family's name, counted per file and cloud value."""
    current = landed.filter(F.col("gpu_model").isNull() & F.col("num_gpus").isNull()
                            & F.col("price_per_gpu_hour").isNull())
    fam = family
    bad = current.select("source_file", fam.alias("family_cloud"), "cloud").filter(
        F.col("cloud").isNull() | ~F.col("cloud").eqNullSafe(F.col("family_cloud")))
    return bad.groupBy("source_file", "family_cloud", "cloud").agg(F.count(F.lit(1)).alias("rows"))


def schema_drift(landed: DataFrame, family, family_columns: dict) -> DataFrame:
    """Per file, columns outside its family's known layout that hold a value,
    with the number of non-NULL values. Counted per file first (one small row per
    file), then unpivoted."""
    cols = [c for c in landed.columns if c != "source_file"]
    per_file = landed.groupBy("source_file", family.alias("_family")).agg(
        *[F.count(c).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null_rows"))
                      for c in cols])
    long = per_file.select("source_file", "_family", F.explode(pairs).alias("_p")).select(
        "source_file", "_family", "_p.column_name", "_p.non_null_rows")
    known = None
    for fam, known_cols in family_columns.items():
        cond = (F.col("_family") == fam) & F.col("column_name").isin(known_cols)
        known = cond if known is None else known | cond
    return long.filter(~F.coalesce(known, F.lit(False)) & (F.col("non_null_rows") > 0)).select(
        "source_file", "column_name", F.col("non_null_rows").cast("bigint").alias("non_null_rows"))


def spot_discount_by_region(summary: DataFrame) -> DataFrame:
    """Where spot capacity is cheapest: per cloud, region and model, the days
    with a spot discount and the median, lowest and highest discount over
    those days (regional rows; the per-cloud 'ALL' rows form their own
    region)."""
    rows = summary.filter(F.col("spot_discount_median").isNotNull())
    keys = ["cloud", "region", "accelerator_model"]
    q = group_quantiles(rows, keys, "spot_discount_median", [("median_discount", 0.5, MIDPOINT)], "days_with_spot")
    extremes = rows.groupBy(*keys).agg(F.min("spot_discount_median").alias("min_discount"),
                                       F.max("spot_discount_median").alias("max_discount"))
    return q.join(extremes, keys).select(*keys, "days_with_spot", "median_discount", "min_discount", "max_discount")
