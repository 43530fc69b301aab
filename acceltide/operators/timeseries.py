"""Per-series price metrics and the market stress index.

A series is the 'ALL' rows of one (cloud, accelerator_model), ordered by date.
Offsets and frames count rows, not days. All metrics are stacked window
expressions over the same partitioning and order, so Spark evaluates them
with one shuffle and one sort. The 'ALL' table has one row per day, cloud and
model, so its size grows with the time span, not with the observation volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acceltide.operators.summary import ALL_REGION

SERIES_KEY = ["cloud", "accelerator_model"]
STRESS_WEIGHTS = (0.4, 0.4, 0.2)


def all_series(summary: DataFrame, price: str = "median_price_per_accel_hour_ondemand") -> DataFrame:
    """The per-cloud 'ALL' rows as (date, cloud, accelerator_model, P)."""
    return (summary.filter(F.col("region") == ALL_REGION)
            .select("date", "cloud", "accelerator_model", F.col(price).alias("P")))


def _rolling_z(x: str, frame, n, min_periods: int):
    """(x - mean) / sample deviation over the frame, ignoring NULLs; 0 when x
    is NULL, the deviation is 0 or undefined, or there are fewer than
    min(min_periods, n // 2) values."""
    col = F.col(x)
    mean = F.avg(col).over(frame)
    sd = F.stddev_samp(col).over(frame)
    cnt = F.count(col).over(frame)
    need = F.least(F.lit(min_periods), F.floor(n / 2))
    ok = col.isNotNull() & (cnt >= need) & sd.isNotNull() & (sd > 0)
    return F.when(ok, (col - mean) / sd).otherwise(F.lit(0.0))


def _with_metrics(df: DataFrame, partition, price: str, lag: int, drawdown_rows: int,
                  z_rows: int, min_periods: int) -> DataFrame:
    """Add the series metrics and z-scores of ``price`` per ``partition``
    ordered by date. Stacked windows over one partitioning and order share
    a single shuffle and sort."""
    w = Window.partitionBy(*partition).orderBy("date")
    P = F.col(price)
    p_lag = F.lag(P, lag).over(w)
    p_lag2 = F.lag(P, 2 * lag).over(w)
    peak = F.max(P).over(w.rowsBetween(-(drawdown_rows - 1), 0))
    metrics = [f"roc_{lag}", f"dd_{drawdown_rows}", f"accel_{lag}"]
    base = df.select(
        "*",
        F.when(p_lag > 0, (P - p_lag) / p_lag).alias(metrics[0]),
        F.when(peak > 0, (P - peak) / peak).alias(metrics[1]),
        ((P - F.lit(2.0) * p_lag + p_lag2) / F.lit(float(lag))).alias(metrics[2]),
        F.count(F.lit(1)).over(Window.partitionBy(*partition)).alias("_n"))
    frame = w.rowsBetween(-(z_rows - 1), 0)
    return base.select("*", *[_rolling_z(m, frame, F.col("_n"), min_periods).alias(f"z_{m}")
                              for m in metrics]).drop("_n")


def _stress(weights) -> F.Column:
    a, b, c = weights
    core = (F.lit(-a) * F.col("z_roc_30") - F.lit(b) * F.col("z_dd_365") - F.lit(c) * F.col("z_accel_30"))
    # Adding 0.0 turns a negative zero from the weighted sum into 0.0.
    return core + F.lit(0.0)


def stress_components(summary: DataFrame, lag: int = 30, drawdown_rows: int = 365,
                      z_rows: int = 180, min_periods: int = 30,
                      price: str = "median_price_per_accel_hour_ondemand") -> DataFrame:
    """Rate of change, drawdown and acceleration of each 'ALL' series, and
    their rolling z-scores."""
    out = _with_metrics(all_series(summary, price), SERIES_KEY, "P", lag, drawdown_rows, z_rows, min_periods)
    metrics = [f"roc_{lag}", f"dd_{drawdown_rows}", f"accel_{lag}"]
    return out.select("date", "cloud", "accelerator_model", *metrics, *[f"z_{m}" for m in metrics])


def stress_index(summary: DataFrame, weights=STRESS_WEIGHTS,
                 price: str = "median_price_per_accel_hour_ondemand") -> DataFrame:
    """stress_core = -w1*z(roc_30) - w2*z(dd_365) - w3*z(accel_30), unrounded;
    higher means more downside price stress. Never NULL."""
    comp = stress_components(summary, price=price)
    return comp.select("date", "cloud", "accelerator_model", _stress(weights).alias("stress_core"))


def with_stress(summary: DataFrame, weights=STRESS_WEIGHTS,
                price: str = "median_price_per_accel_hour_ondemand") -> DataFrame:
    """The summary with ``stress_core`` on every row: the value of its
    (date, cloud, model) 'ALL' row, NULL when there is none.

    No branch and no join: the series windows are partitioned by cloud, model
    and whether the row is an 'ALL' row, so 'ALL' rows form their own series
    (values computed for regional rows are discarded), and a second window
    over (date, cloud, model) copies the 'ALL' value to the regional rows.
    Regional rows sit in singleton partitions of the first windows, so the
    sliding frames only work on the 'ALL' series."""
    is_all = F.coalesce(F.col("region") == ALL_REGION, F.lit(False))
    # Regional rows each get a partition of their own, so the sliding frames
    # only do work on the 'ALL' series.
    own_part = F.when(~is_all, F.struct("region", "accelerator_type", "date"))
    flagged = summary.withColumns({"_all": is_all, "_part": own_part})
    metrics = _with_metrics(flagged, [*SERIES_KEY, "_all", "_part"], price, 30, 365, 180, 30)
    own = F.when(F.col("_all"), _stress(weights))
    spread = F.max(own).over(Window.partitionBy("date", *SERIES_KEY))
    return metrics.select(*summary.columns, spread.alias("stress_core"))
