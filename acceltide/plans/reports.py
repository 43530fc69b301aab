"""The scheduled daily run, the end-of-run report, forecasts and estimates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acceltide.operators import forecast as fc
from acceltide.operators import reports as rep
from acceltide.operators.quality import validate_ondemand
from acceltide.plans import jobs
from acceltide.plans import summary_plan as plan
from acceltide.sources import sinks
from acceltide.session import materialize, shared_work_dir
from acceltide.sources.ondemand import OBSERVATION_COLUMNS

log = logging.getLogger(__name__)

RUN_STATUS_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("error", T.StringType())])


def _as_observations(collected: DataFrame, sku_col: str, source_col: str) -> DataFrame:
    return collected.select(F.col(source_col).alias("source_file"), "timestamp_utc", "date", "cloud",
                            "region", F.col(sku_col).alias("sku"), "accelerator_type",
                            "accelerator_model", "accelerator_count", "price_per_accel_hour")


def daily_collection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every collector, then rebuild the summary; a failing provider is
    reported and does not stop the others.

    Each collector's observations are stored by cloud and day (a rerun
    replaces those partitions); the summary is rebuilt from the landed
    history plus the freshly collected observations and replaced whole. Landed
    files with a cloud label other than their family's fail their check and stay
    out of the summary.
    Returns one status row per step."""
    out = out_dir or shared_work_dir(spark, "daily_run")
    status, fresh, spot_days = [], [], None
    collectors = [
        ("aws_ondemand", lambda: jobs.collect_aws_ondemand(spark, tables_dir, f"{out}/ondemand_aws"),
         "instance_type", "offer_file"),
        ("azure_ondemand", lambda: jobs.collect_azure_ondemand(spark, tables_dir, f"{out}/ondemand_azure"),
         "vm_sku", "page_url"),
        ("gcp_ondemand", lambda: jobs.collect_gcp_ondemand(spark, tables_dir, f"{out}/ondemand_gcp"),
         "sku_id", "page_token"),
    ]
    for name, run, sku_col, source_col in collectors:
        try:
            df = run()
            status.append((name, "ok", df.count(), None))
            fresh.append(_as_observations(df, sku_col, source_col))
        except Exception as exc:
            log.error("collector %s failed: %s", name, exc)
            status.append((name, "failed", None, str(exc)))
    try:
        daily = jobs.collect_aws_spot_daily(spark, tables_dir, f"{out}/spot_daily")
        status.append(("aws_spot_daily", "ok", daily.count(), None))
        spot_days = daily
    except Exception as exc:
        log.error("spot collector failed: %s", exc)
        status.append(("aws_spot_daily", "failed", None, str(exc)))
    mislabelled = materialize(jobs.check_cloud_labels(spark, tables_dir).select("source_file").distinct())
    found = mislabelled.count()
    if found:
        log.error("%d files carry cloud labels other than their family's and are left out", found)
    status.append(("cloud_labels", "failed" if found else "ok", found, f"{found} files left out" if found else None))
    try:
        history = jobs.ondemand_obs(spark, tables_dir).select(*OBSERVATION_COLUMNS)
        history = history.join(mislabelled, "source_file", "left_anti").select(*OBSERVATION_COLUMNS)
        for df in fresh:
            history = history.unionByName(df.select(*OBSERVATION_COLUMNS))
        spot = jobs.spot_obs(spark, tables_dir)
        if spot_days is not None:  # days that no landed file covers yet
            new = spot_days.join(spot.select("date").distinct(), "date", "left_anti")
            spot = spot.unionByName(new.select(*[c for c in spot.columns if c in new.columns]), allowMissingColumns=True)
        summary = plan.build_summary(history, spot)
        _, bad = validate_ondemand(history)
        bad.write.mode("overwrite").parquet(f"{out}/quarantine")
        sinks.write_summary(summary, f"{out}/summary")
        summary = spark.read.parquet(f"{out}/summary")
        status.append(("summary", "ok", summary.count(), None))
    except Exception as exc:
        log.error("summary rebuild failed: %s", exc)
        status.append(("summary", "failed", None, str(exc)))
    return spark.createDataFrame(status, RUN_STATUS_SCHEMA)


def _lines(section: str, order: int, df: DataFrame, text: F.Column, sort_cols) -> DataFrame:
    w = Window.partitionBy(F.lit(section)).orderBy(*sort_cols)
    return df.select(F.lit(order).alias("section_order"), F.lit(section).alias("section"),
                     F.row_number().over(w).alias("line"), text.alias("text"))


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-of-run text report over cleaned on-demand data: overview,
    model frequencies, price statistics per cloud and model, and regional
    coverage, as (section, line, text) rows in reading order."""
    cleaned = materialize(jobs.cleaned_prices(spark, tables_dir))
    overview = rep.dataset_overview(cleaned)
    freq = rep.model_frequency(cleaned)
    stats = rep.model_price_stats(cleaned)
    cover = rep.regional_coverage(cleaned)
    parts = [
        _lines("overview", 1, overview, F.format_string(
            "rows %d, priced %d (%.1f%%), providers %s, dates %s to %s",
            "total_rows", "priced_rows", F.coalesce("priced_pct", F.lit(0.0)),
            F.coalesce("providers", F.lit("")), F.col("first_date").cast("string"),
            F.col("last_date").cast("string")), [F.lit(1)]),
        _lines("model_frequency", 2, freq, F.format_string(
            "%d. %s: %d rows", "rank", F.coalesce("accelerator_model", F.lit("(none)")), "rows"),
            ["rank"]),
        _lines("price_stats", 3, stats, F.format_string(
            "%s %s: n=%d min=%.3f median=%.3f max=%.3f std=%s", "cloud",
            F.coalesce("accelerator_model", F.lit("(none)")), "rows", "min_price", "median_price",
            "max_price", F.coalesce(F.format_number("std_price", 3), F.lit("n/a"))),
            ["cloud", "accelerator_model"]),
        _lines("regional_coverage", 4, cover, F.format_string(
            "%s: %d regions, %d rows", F.coalesce("cloud", F.lit("(none)")), "regions", "rows"),
            ["cloud"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", "line", "text", "section_order").orderBy("section_order", "line") \
        .drop("section_order")


def forecast_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day forecasts of each cloud and model's daily 'ALL' median."""
    return fc.forecast_series(plan.ondemand_summary(jobs.ondemand_obs(spark, tables_dir)))


def estimate_missing_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot medians estimated for AWS summary rows without spot data."""
    aws = materialize(jobs.daily_summary(spark, tables_dir).filter("cloud = 'aws'"))
    return fc.estimate_missing_spot(aws)
