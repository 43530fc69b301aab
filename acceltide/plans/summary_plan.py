"""The flagship job: observations to the 14-column daily price summary."""

from __future__ import annotations

from pyspark.sql import DataFrame

from acceltide.operators.merge import merge_spot
from acceltide.operators.quality import (SUMMARY_KEY, clean_prices, drop_invalid_prices, drop_null_keys,
                                         kept_counts)
from acceltide.operators.quantiles import value_counts
from acceltide.operators.summary import summary_from_counts
from acceltide.operators.timeseries import with_stress
from acceltide.sources.summary_io import SUMMARY_COLUMNS
from acceltide.sources.tables import ONDEMAND_REQUIRED, SPOT_REQUIRED, require_columns


def clean_ondemand(obs: DataFrame) -> DataFrame:
    """Cleaned on-demand observations."""
    return clean_prices(obs, "price_per_accel_hour")


def clean_spot(obs: DataFrame) -> DataFrame:
    """Cleaned spot observations; estimates and observed rows of one key and
    day form one group."""
    return clean_prices(obs, "price_per_accel_hour_spot")


def cleaned_counts(obs: DataFrame, price: str) -> DataFrame:
    """Counts per (key, price) of the rows that cleaning keeps."""
    valid = drop_null_keys(drop_invalid_prices(obs, price))
    return kept_counts(value_counts(valid, SUMMARY_KEY, price))


def ondemand_summary(obs: DataFrame) -> DataFrame:
    """Daily on-demand quantiles per key plus the per-cloud 'ALL' rollup,
    from the compact counts of cleaned rows."""
    return summary_from_counts(cleaned_counts(obs, "price_per_accel_hour"))


def spot_price_summary(obs: DataFrame) -> DataFrame:
    """Daily spot quantiles per key plus the per-cloud 'ALL' rollup."""
    return summary_from_counts(cleaned_counts(obs, "price_per_accel_hour_spot"), "spot",
                               "num_instances_spot")


def merged_summary(ondemand_obs: DataFrame, spot_obs: DataFrame | None) -> DataFrame:
    """On-demand summary with spot median, discount and spreads."""
    od = ondemand_summary(ondemand_obs)
    if spot_obs is None:
        spot = spot_price_summary(_empty_spot(ondemand_obs))
    else:
        spot = spot_price_summary(spot_obs)
    return merge_spot(od, spot)


def build_summary(ondemand_obs: DataFrame, spot_obs: DataFrame | None = None) -> DataFrame:
    """Clean, summarise, merge spot and attach the stress index.

    Inputs are typed observations (``read_ondemand`` and ``read_spot``). One
    lazy plan without repeated branches: per input one raw shuffle of price
    counts, exact quantiles on those counts, the spot join on the compact
    summaries, then the series windows. An input that cleaning empties gives
    an empty table of the same layout.
    """
    require_columns(ondemand_obs, ONDEMAND_REQUIRED + ["date"], "on-demand observations")
    if spot_obs is not None:
        require_columns(spot_obs, SPOT_REQUIRED + ["date"], "spot observations")
    od = ondemand_summary(ondemand_obs)
    spot = spot_price_summary(spot_obs if spot_obs is not None else _empty_spot(ondemand_obs))
    return with_stress(merge_spot(od, spot)).select(*SUMMARY_COLUMNS)


def _empty_spot(like: DataFrame) -> DataFrame:
    from acceltide.sources.spot import SPOT_COLUMNS
    from pyspark.sql import functions as F
    types = {"source_file": "string", "timestamp_utc": "timestamp", "date": "date",
             "cloud": "string", "pricing_type": "string", "region": "string",
             "instance_type": "string", "accelerator_type": "string",
             "accelerator_model": "string", "accelerator_count": "double",
             "price_hour_spot": "double", "price_per_accel_hour_spot": "double",
             "availability_zone": "string", "spot_timestamp": "timestamp",
             "num_samples": "bigint", "data_source": "string"}
    return like.limit(0).select(*[F.lit(None).cast(types[c]).alias(c) for c in SPOT_COLUMNS])
