"""Jobs over a folder of landed tables.

Each function takes a SparkSession and the folder that holds the landed
Parquet tables (``<name>.parquet``) and returns the job's result as a
DataFrame. Jobs that store a result write it to ``out_path``, by default a new
folder in the cluster's shared storage, and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acceltide.functions.rules import TRACKED_SPOT_REGIONS
from acceltide.operators import bands
from acceltide.operators import catalogs as cat
from acceltide.operators import dashboard as dash
from acceltide.operators import discounts as disc
from acceltide.operators import page_runs as runs
from acceltide.operators import spot_pools as pools
from acceltide.operators import quality as q
from acceltide.operators import reports as rep
from acceltide.operators import spot as sp
from acceltide.operators.gpu_counts import restated_summary
from acceltide.operators.spot_revisions import price_revisions
from acceltide.operators.summary import approx_price_summary as approx_summary
from acceltide.operators.timeseries import stress_components as components
from acceltide.operators.timeseries import stress_index as stress
from acceltide.plans import summary_plan as plan
from acceltide.session import materialize, shared_work_dir
from acceltide.sources import sinks
from acceltide.sources.catalogs import read_aws_offers as flatten_offers
from acceltide.sources.catalogs import read_azure_items as flatten_azure
from acceltide.sources.catalogs import read_gcp_skus as flatten_gcp
from acceltide.sources.ondemand import FAMILY_COLUMNS, file_family
from acceltide.sources.ondemand import read_ondemand as type_ondemand
from acceltide.sources.spot import read_spot as type_spot
from acceltide.sources.spot import read_spot_ticks as type_ticks
from acceltide.sources.tables import load_table, with_columns_if_missing
from acceltide.streaming.files import path_exists
from acceltide.streaming.spot_stream import store_ticks

# ---------------------------------------------------------------- inputs

def ondemand_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_ondemand(load_table(spark, tables_dir, "ondemand_history"))


def spot_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_spot(load_table(spark, tables_dir, "spot_history"))


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_ticks(load_table(spark, tables_dir, "spot_ticks"))


def cleaned_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned on-demand rows, counted per summary key and price."""
    return plan.cleaned_counts(ondemand_obs(spark, tables_dir), "price_per_accel_hour")


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-column daily price summary built from the landed tables."""
    return plan.build_summary(ondemand_obs(spark, tables_dir), spot_obs(spark, tables_dir))


# ---------------------------------------------------------------- readers

def read_ondemand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed on-demand rows as typed observations."""
    return ondemand_obs(spark, tables_dir)


def read_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed spot rows, observed and estimated, typed."""
    return spot_obs(spark, tables_dir)


def read_spot_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed spot ticks with a numeric price."""
    return ticks(spark, tables_dir)


def read_aws_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offer products joined to their terms, one row per price dimension."""
    return flatten_offers(load_table(spark, tables_dir, "aws_offer_products"),
                          load_table(spark, tables_dir, "aws_offer_terms"))


def read_azure_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of all landed Azure retail price pages."""
    return flatten_azure(load_table(spark, tables_dir, "azure_price_pages"))


def read_gcp_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs of all landed GCP catalog pages, first price tier resolved."""
    return flatten_gcp(load_table(spark, tables_dir, "gcp_sku_pages"))


def read_summary(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read a stored summary back; text dates in mixed layouts are parsed."""
    from acceltide.sources.summary_io import read_summary as read_stored
    return read_stored(spark, path, fmt)


# ---------------------------------------------------------------- cleaning

def clean_ondemand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-demand observations without invalid prices, NULL keys or outliers."""
    return plan.clean_ondemand(ondemand_obs(spark, tables_dir))


def clean_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot observations without invalid prices, NULL keys or outliers."""
    return plan.clean_spot(spot_obs(spark, tables_dir))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-demand rows the IQR rule removes, with their group's bounds."""
    return q.iqr_outliers(ondemand_obs(spark, tables_dir), "price_per_accel_hour")


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each on-demand cleaning step removes."""
    return q.cleaning_audit(ondemand_obs(spark, tables_dir), "price_per_accel_hour")


def quarantine_invalid_ondemand(spark: SparkSession, tables_dir: str,
                                quarantine_path: str | None = None) -> DataFrame:
    """Valid on-demand rows; invalid ones go to a quarantine table with the
    first failing rule."""
    valid, bad = q.validate_ondemand(ondemand_obs(spark, tables_dir))
    bad.write.mode("overwrite").parquet(quarantine_path or shared_work_dir(spark, "quarantine"))
    return valid


def validate_spot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot observations that pass the spot rules."""
    return q.validate_spot(spot_obs(spark, tables_dir))


def high_price_alerts(spark: SparkSession, tables_dir: str,
                      threshold: float = q.HIGH_PRICE_THRESHOLD) -> DataFrame:
    """On-demand rows priced above 200 per accelerator-hour, before cleaning.

    A row can only qualify if one of its raw price columns exceeds the
    threshold, so that weaker test is applied first, where the Parquet scan
    can use it to skip row groups."""
    landed = with_columns_if_missing(load_table(spark, tables_dir, "ondemand_history"),
                                     {"price_per_accel_hour": "double", "price_per_gpu_hour": "double"})
    t = F.lit(threshold)
    maybe = (F.col("price_per_accel_hour") > t) | (F.col("price_per_gpu_hour") > t)
    return q.high_price_alerts(type_ondemand(landed.filter(maybe)), threshold=threshold)


def check_cloud_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose rows carry a cloud label other than their family's."""
    return rep.check_cloud_labels(load_table(spark, tables_dir, "ondemand_history"),
                                  file_family("source_file"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns outside each file family's known layout that hold values."""
    return rep.schema_drift(load_table(spark, tables_dir, "ondemand_history"),
                            file_family("source_file"), FAMILY_COLUMNS)


# ---------------------------------------------------------------- summaries

def ondemand_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily on-demand quantiles per key and per-cloud 'ALL' rollup."""
    return plan.ondemand_summary(ondemand_obs(spark, tables_dir))


def spot_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spot quantiles per key and per-cloud 'ALL' rollup."""
    return plan.spot_price_summary(spot_obs(spark, tables_dir))


def approx_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily on-demand quantiles for long histories."""
    return approx_summary(plan.clean_ondemand(ondemand_obs(spark, tables_dir)))


def price_bands(spark: SparkSession, tables_dir: str, days_path: str | None = None) -> DataFrame:
    """On-demand price bands of the trailing year for every day, from the day
    summaries at ``days_path``, to which the landed days are added first."""
    days_path = days_path or shared_work_dir(spark, "price-days")
    bands.store_days(spark, plan.clean_ondemand(ondemand_obs(spark, tables_dir)), days_path)
    return bands.price_bands(spark.read.parquet(days_path))


def merge_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-demand summary with spot median, discount and spreads."""
    return plan.merged_summary(ondemand_obs(spark, tables_dir), spot_obs(spark, tables_dir))


def stress_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series metrics and their rolling z-scores."""
    return components(plan.ondemand_summary(ondemand_obs(spark, tables_dir)))


def stress_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily market stress per cloud and model."""
    return stress(plan.ondemand_summary(ondemand_obs(spark, tables_dir)))


def build_summary(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The 14-column daily price summary, which replaces the stored one whole."""
    summary = daily_summary(spark, tables_dir)
    out_path = out_path or shared_work_dir(spark, "summary")
    sinks.write_summary(summary, out_path)
    return spark.read.parquet(out_path)


def cheapest_cloud_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest cloud per day and model."""
    return dash.cheapest_cloud_by_model(plan.ondemand_summary(ondemand_obs(spark, tables_dir)))


# ---------------------------------------------------------------- dashboard

def region_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.region_scope(daily_summary(spark, tables_dir))


def latest_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.latest_price_change(daily_summary(spark, tables_dir))


def series_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.series_change(daily_summary(spark, tables_dir))


def overall_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.overall_change(daily_summary(spark, tables_dir))


def price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.price_series(daily_summary(spark, tables_dir))


def available_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.available_models(daily_summary(spark, tables_dir))


def price_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.price_cards(daily_summary(spark, tables_dir))


def price_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.price_table(daily_summary(spark, tables_dir))


def dashboard_page(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """All figures of the dashboard page, answered from the summary stored at
    ``summary_path``; without a path the summary is built and stored first."""
    stored = spark.read.parquet(summary_path) if summary_path else build_summary(spark, tables_dir)
    return dash.dashboard_page(stored)


def top_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.top_discounts(daily_summary(spark, tables_dir))


def top_stress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.top_stress(daily_summary(spark, tables_dir))


# ---------------------------------------------------------------- reports

def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.load_audit(ondemand_obs(spark, tables_dir))


def discover_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = ondemand_obs(spark, tables_dir)
    return rep.discover_models(obs, plan.cleaned_counts(obs, "price_per_accel_hour"))


def region_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.region_breakdown(ondemand_obs(spark, tables_dir))


def type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.type_breakdown(ondemand_obs(spark, tables_dir))


def summary_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.summary_counts(daily_summary(spark, tables_dir))


def spot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.spot_coverage(daily_summary(spark, tables_dir))


def stress_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.stress_audit(daily_summary(spark, tables_dir))


def spot_discount_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.spot_discount_by_region(daily_summary(spark, tables_dir))


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.dataset_overview(cleaned_prices(spark, tables_dir))


def regional_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.regional_coverage(cleaned_prices(spark, tables_dir))


def model_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.model_frequency(cleaned_prices(spark, tables_dir))


def model_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.model_price_stats(cleaned_prices(spark, tables_dir))


def price_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.price_box_stats(cleaned_prices(spark, tables_dir))


def regional_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.regional_median(cleaned_prices(spark, tables_dir))


def price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.price_histogram(cleaned_prices(spark, tables_dir))


def instance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.instance_counts(cleaned_prices(spark, tables_dir))


def approx_distinct_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.approx_distinct_skus(ondemand_obs(spark, tables_dir))


# ---------------------------------------------------------------- catalogs

def first_usd_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.first_usd_price(load_table(spark, tables_dir, "aws_offer_terms"))


def classify_aws_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instance types seen in offers and spot ticks, classified."""
    offers = load_table(spark, tables_dir, "aws_offer_products").select(
        F.col("attributes.instanceType").alias("instance_type"))
    seen = offers.unionByName(load_table(spark, tables_dir, "spot_ticks").select("instance_type"))
    return cat.classify_aws_catalog(seen)


def classify_azure_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.classify_azure_catalog(read_azure_items(spark, tables_dir))


def classify_gcp_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.classify_gcp_catalog(load_table(spark, tables_dir, "gcp_sku_pages"))


def offer_join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.offer_join_audit(load_table(spark, tables_dir, "aws_offer_products"),
                                load_table(spark, tables_dir, "aws_offer_terms"))


def sku_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.sku_price_changes(load_table(spark, tables_dir, "aws_offer_products"),
                                 load_table(spark, tables_dir, "aws_offer_terms"))


def offer_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-demand price of every AWS SKU in every offer publication."""
    return cat.offer_price_history(load_table(spark, tables_dir, "aws_offer_archive"))


def aws_location_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.aws_location_mapping(load_table(spark, tables_dir, "aws_offer_products"),
                                    load_table(spark, tables_dir, "aws_locations"))


def stored_days(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A stored table with the columns of ``like``; empty when nothing was stored."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns) if path_exists(spark, path) else like.limit(0)


def _collected(spark: SparkSession, df: DataFrame, name: str, out_path: str | None) -> DataFrame:
    """Store observations by cloud and day (a rerun replaces those partitions)
    and return the stored rows."""
    out_path = out_path or shared_work_dir(spark, name)
    sinks.write_snapshot(df, out_path)
    return stored_days(spark, out_path, df)


def collect_aws_ondemand(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """AWS offer files to validated observations, stored by cloud and day."""
    df = cat.collect_aws_ondemand(load_table(spark, tables_dir, "aws_offer_products"),
                                  load_table(spark, tables_dir, "aws_offer_terms"),
                                  load_table(spark, tables_dir, "aws_locations"))
    return _collected(spark, df, "aws_ondemand", out_path)


def restate_gpu_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The AWS price summary with the GPU counts that offer files publish."""
    return restated_summary(load_table(spark, tables_dir, "ondemand_history"),
                            load_table(spark, tables_dir, "aws_offer_products"))


def collect_azure_ondemand(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Azure retail pages to validated observations, stored by cloud and day."""
    df = cat.collect_azure_ondemand(read_azure_items(spark, tables_dir))
    return _collected(spark, df, "azure_ondemand", out_path)


def collect_gcp_ondemand(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """GCP catalog pages to validated observations, stored by cloud and day."""
    df = cat.collect_gcp_ondemand(load_table(spark, tables_dir, "gcp_sku_pages"))
    return _collected(spark, df, "gcp_ondemand", out_path)


# ---------------------------------------------------------------- spot

def dedupe_spot_ticks(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Distinct spot ticks, added to those stored at ``out_path``."""
    return store_ticks(spark, ticks(spark, tables_dir), out_path or shared_work_dir(spark, "spot_ticks"))


def collect_aws_spot_daily(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Tracked spot ticks to daily medians, stored one partition per day."""
    daily = sp.collect_spot_daily(ticks(spark, tables_dir))
    out_path = out_path or shared_work_dir(spark, "aws_spot_daily")
    sinks.write_spot_days(daily, out_path)
    return stored_days(spark, out_path, daily)


def spot_lookback_run(spark: SparkSession, tables_dir: str, end=None, out_path: str | None = None) -> DataFrame:
    """One scheduled run at ``end``; by default at midnight after the last
    tick's day, so the window is the final seven full days of the history. It
    replaces the stored partitions of these days."""
    t = ticks(spark, tables_dir)
    if end is None:
        end = t.agg(F.date_add(F.to_date(F.max("tick_time")), 1).cast("timestamp")).first()[0]
    daily = sp.lookback_run(t, end)
    out_path = out_path or shared_work_dir(spark, "spot_lookback")
    sinks.write_partitions(daily, out_path, ["date"])
    return sp.days_before(stored_days(spark, out_path, daily), end)


def spot_region_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, models and price range per region on the latest day of spot prices."""
    return sp.region_breakdown(materialize(sp.collect_spot_daily(ticks(spark, tables_dir))))


def late_tick_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.late_tick_report(sp.dedupe_ticks(ticks(spark, tables_dir)))


def spot_tick_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.tick_quality(load_table(spark, tables_dir, "spot_ticks"))


def spot_outages_at_bid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how long a bid at the planner's price would have lost each pool."""
    return pools.outages_at_bid(ticks(spark, tables_dir), load_table(spark, tables_dir, "spot_rate_card"))


def spot_monthly_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of an instance that runs all month, per pool, and its price's spread."""
    return pools.monthly_cost(ticks(spark, tables_dir))


def spot_zone_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of always running in a region's cheapest zone, against staying in the best one."""
    return pools.zone_moves(ticks(spark, tables_dir))


def spot_price_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that each daily spot price has had, and when it was known."""
    return price_revisions(ticks(spark, tables_dir))


def multicloud_spot_discount(spark: SparkSession, tables_dir: str, spot_path: str | None = None) -> DataFrame:
    """Spot savings per day, region and model on all clouds. The spot prices of
    all clouds are stored as one table at ``spot_path``, which a rerun replaces."""
    azure = materialize(cat.collect_azure_ondemand(read_azure_items(spark, tables_dir)))
    gcp = load_table(spark, tables_dir, "gcp_sku_pages")
    aws = cat.collect_aws_ondemand(*(load_table(spark, tables_dir, n) for n in
                                     ("aws_offer_products", "aws_offer_terms", "aws_locations")))
    spot = (disc.prices(sp.collect_spot_daily(ticks(spark, tables_dir)), "price_per_accel_hour_spot")
            .unionByName(disc.prices(disc.azure_rows_of(azure, spot=True)))
            .unionByName(disc.prices(disc.gcp_rows_of(gcp, "Preemptible"))))
    spot_path = spot_path or shared_work_dir(spark, "spot-prices")
    spot.write.mode("overwrite").parquet(spot_path)
    ondemand = (disc.prices(aws).unionByName(disc.prices(disc.azure_rows_of(azure, spot=False)))
                .unionByName(disc.prices(disc.gcp_rows_of(gcp, "OnDemand"))))
    return disc.spot_discounts(spark.read.parquet(spot_path), ondemand)


def catalog_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download runs of the Azure and GCP catalogs, and whether each is complete."""
    azure = runs.catalog_pages(load_table(spark, tables_dir, "azure_price_pages"), "azure", "page_url", "next_page_link", "items")
    gcp = runs.catalog_pages(load_table(spark, tables_dir, "gcp_sku_pages"), "gcp", "page_token", "next_page_token", "skus")
    return runs.run_audit(azure.unionByName(gcp))


def approx_daily_spot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.approx_daily_spot(sp.dedupe_ticks(ticks(spark, tables_dir)))


def fill_spot_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed daily spot rows completed with rate-card estimates."""
    # Read twice below: for the range of days, then for the gaps.
    observed = materialize(sp.collect_spot_daily(ticks(spark, tables_dir)))
    first, last = observed.agg(F.min("date"), F.max("date")).first()
    filled = sp.fill_spot_estimates(observed, load_table(spark, tables_dir, "spot_rate_card"),
                                    first or "1970-01-01", last or "1970-01-01", TRACKED_SPOT_REGIONS)
    return filled if first else filled.limit(0)


def latest_spot_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot rows of the most recent landed day."""
    obs = spot_obs(spark, tables_dir)
    latest = obs.agg(F.max("date").alias("date"))
    return obs.join(latest, "date", "left_semi").select(*obs.columns)


def spot_estimate_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spot_estimate_overlap(spot_obs(spark, tables_dir))
