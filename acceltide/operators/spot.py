"""Spot tick processing: de-duplication, daily rollups, estimates, audits.

Daily polls look back seven days, so one tick arrives several times. Ticks are
first reduced to one row per tick key (a map-side combined aggregate: at most a
few input rows per key), then rolled up per region, instance type and UTC day.
Every aggregate here is mergeable or an exact ``percentile`` whose partial
buffer holds one entry per distinct price, so a hot instance type adds work
to its tasks but never has to fit whole in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.functions.classify import classify_aws
from acceltide.functions.numeric import DECIMAL_TEXT, parse_decimal, per_accelerator, stripped
from acceltide.functions.rules import (TRACKED_SPOT_PRODUCT, TRACKED_SPOT_REGIONS,
                                       TRACKED_SPOT_TYPES)
from acceltide.functions.timestamps import hours_between, midnight, utc_day
from acceltide.sources.spot import TICK_KEY

# Layout of the daily spot table.
DAILY_SPOT_COLUMNS = ["region", "instance_type", "date", "timestamp_utc", "cloud", "pricing_type",
                      "accelerator_type", "accelerator_model", "accelerator_count",
                      "price_hour_spot", "price_per_accel_hour_spot", "availability_zone",
                      "spot_timestamp", "num_samples"]

# How long after the end of its day a tick still counts for that day.
LATENESS_DAYS = 7


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick key from typed ticks (``read_spot_ticks``).

    ``spot_price`` comes from the latest delivery (ties: highest price, NULLs
    last), ``first_fetched_at`` is the earliest delivery and ``fetch_count``
    counts the input rows, exact copies included.

    Rows are hash-partitioned by tick key once; the per-delivery and per-tick
    aggregates both run on that partitioning as hash aggregates with
    fixed-width buffers (a tick key has only a handful of rows)."""
    return distinct_from_deliveries(tick_deliveries(ticks))


def tick_deliveries(ticks: DataFrame) -> DataFrame:
    """Ticks reduced to one row per tick key and delivery time, with the
    number of copies in that delivery and its highest price.

    This is the stored form of the tick history: merging a delivery into it
    keeps the larger copy count per (key, fetched_at), so storing the same
    input again, or any part of it, changes nothing.

    Rows are partitioned by tick key first: hardly any repeat within one part
    of the input, so grouping them there would only fill memory."""
    return ticks.repartition(*TICK_KEY).groupBy(*TICK_KEY, "fetched_at").agg(
        F.count(F.lit(1)).alias("copies"), F.max("spot_price").alias("spot_price"))


def merge_deliveries(*tables: DataFrame) -> DataFrame:
    """Idempotent merge of delivery tables (see ``tick_deliveries``)."""
    cols = [*TICK_KEY, "fetched_at", "copies", "spot_price"]
    both = tables[0].select(*cols)
    for t in tables[1:]:
        both = both.unionByName(t.select(*cols))
    return both.repartition(*TICK_KEY).groupBy(*TICK_KEY, "fetched_at").agg(
        F.max("copies").alias("copies"), F.max("spot_price").alias("spot_price"))


def distinct_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """The distinct-tick view of a delivery table: the price of the latest
    delivery (one row per delivery, so the ordering has no ties)."""
    return deliveries.groupBy(*TICK_KEY).agg(
        F.max_by("spot_price", "fetched_at").alias("spot_price"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.sum("copies").cast("bigint").alias("fetch_count"),
    ).select(*TICK_KEY, "spot_price", "first_fetched_at", "fetch_count")


def select_tracked(ticks: DataFrame, regions=TRACKED_SPOT_REGIONS, types=TRACKED_SPOT_TYPES,
                   product: str = TRACKED_SPOT_PRODUCT) -> DataFrame:
    """Tracked product, regions and instance types. The columns are part of
    the tick key, so this filter is applied before de-duplication and reaches
    the Parquet scan."""
    return ticks.filter((F.col("product_description") == product)
                        & F.col("region").isin(list(regions))
                        & F.col("instance_type").isin(list(types)))


def daily_spot(distinct_ticks: DataFrame) -> DataFrame:
    """Daily spot rows from distinct ticks with a price.

    Per region, instance type and UTC day, zones pooled: the median price
    (mean of the middle two for even counts), the tick count, the latest tick
    time and its zone (ties to the greatest zone name), priced per
    accelerator with the AWS rules. Rows with count <= 0 or a price <= 0
    drop."""
    priced = distinct_ticks.filter(F.col("spot_price").isNotNull())
    day = utc_day("tick_time")
    agg = priced.groupBy("region", "instance_type", day.alias("date")).agg(
        F.median("spot_price").alias("price_hour_spot"),
        F.count(F.lit(1)).alias("num_samples"),
        F.max("tick_time").alias("spot_timestamp"),
        F.max_by("availability_zone", F.struct("tick_time", "availability_zone"))
         .alias("availability_zone"))
    cls = classify_aws("instance_type")
    out = agg.select(
        "region", "instance_type", "date",
        midnight("date").alias("timestamp_utc"),
        F.lit("aws").alias("cloud"), F.lit("spot").alias("pricing_type"),
        cls["accelerator_type"].alias("accelerator_type"),
        cls["accelerator_model"].alias("accelerator_model"),
        cls["accelerator_count"].alias("accelerator_count"),
        "price_hour_spot",
        F.try_divide(F.col("price_hour_spot"), cls["accelerator_count"]).alias("price_per_accel_hour_spot"),
        "availability_zone", "spot_timestamp", "num_samples")
    return out.filter((F.col("accelerator_count") > 0) & (F.col("price_hour_spot") > 0)
                      & (F.col("price_per_accel_hour_spot") > 0)).select(*DAILY_SPOT_COLUMNS)


def collect_spot_daily(ticks: DataFrame) -> DataFrame:
    """Tracked spot ticks (typed) to the daily spot table."""
    return daily_spot(dedupe_ticks(select_tracked(ticks)))


def counted_rows(ticks: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Rows delivered no later than ``lateness_days`` after the end of the UTC
    day of their tick; later rows are ignored for daily results."""
    return ticks.filter(F.col("fetched_at") <= late_limit(lateness_days))


def late_rows(ticks: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Rows delivered after the lateness limit of their tick's day."""
    return ticks.filter(F.col("fetched_at") > late_limit(lateness_days))


def late_limit(lateness_days: int = LATENESS_DAYS):
    """End of the tick's UTC day plus the allowed lateness."""
    day_end = midnight(F.date_add(utc_day("tick_time"), 1))
    return day_end + F.make_dt_interval(F.lit(lateness_days))


def lookback_run(ticks: DataFrame, end, days: int = 7) -> DataFrame:
    """One scheduled run at ``end``: daily rows of the trailing window
    [end - days, end) from the rows delivered by ``end``. The partly covered
    first day is left out, so a stored full day is never replaced by a
    partial one."""
    end_ts = F.lit(end).cast("timestamp")
    start_ts = end_ts - F.make_dt_interval(F.lit(days))
    window = ticks.filter((F.col("fetched_at") <= end_ts) & (F.col("tick_time") >= start_ts)
                          & (F.col("tick_time") < end_ts))
    return days_before(collect_spot_daily(window), end, days)


def days_before(daily: DataFrame, end, days: int = 7) -> DataFrame:
    """Daily rows of the UTC days that start in [end - days, end)."""
    end_ts = F.lit(end).cast("timestamp")
    start = midnight("date")
    return daily.filter((start >= end_ts - F.make_dt_interval(F.lit(days))) & (start < end_ts))


def fill_spot_estimates(observed: DataFrame, rate_card: DataFrame, first_day, last_day,
                        regions=TRACKED_SPOT_REGIONS) -> DataFrame:
    """Observed daily rows plus rate-card estimates for every tracked region,
    classified rate-card instance type and day in [first_day, last_day] that
    has no observed row. An observed row is never replaced.

    The estimate grid is generated per rate-card row with ``explode`` over the
    region list and the day sequence, so its size is exactly the output's."""
    cls = classify_aws("instance_type")
    card = (rate_card.select("instance_type", "spot_price_hour")
            .withColumn("_c", cls).filter(F.col("_c.accelerator_model").isNotNull()))
    grid = card.select(
        "instance_type", "spot_price_hour", "_c",
        F.explode(F.array(*[F.lit(r) for r in regions])).alias("region")).select(
        "*", F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
        .alias("date"))
    missing = grid.join(observed.select("region", "instance_type", "date"),
                        ["region", "instance_type", "date"], "left_anti")
    estimates = missing.select(
        "region", "instance_type", "date", midnight("date").alias("timestamp_utc"),
        F.lit("aws").alias("cloud"), F.lit("spot_estimated").alias("pricing_type"),
        F.col("_c.accelerator_type").alias("accelerator_type"),
        F.col("_c.accelerator_model").alias("accelerator_model"),
        F.col("_c.accelerator_count").alias("accelerator_count"),
        F.col("spot_price_hour").alias("price_hour_spot"),
        F.try_divide(F.col("spot_price_hour"), F.col("_c.accelerator_count")).alias("price_per_accel_hour_spot"),
        F.lit(None).cast("string").alias("availability_zone"),
        F.lit(None).cast("timestamp").alias("spot_timestamp"),
        F.lit(None).cast("bigint").alias("num_samples"),
        F.lit("rate_card").alias("data_source"))
    obs = observed.select(*DAILY_SPOT_COLUMNS, F.lit(None).cast("string").alias("data_source"))
    return obs.unionByName(estimates)


def late_tick_report(distinct_ticks: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per UTC day and region: distinct ticks first delivered after the
    lateness limit, and the greatest delay in hours."""
    day = utc_day("tick_time")
    limit = midnight(F.date_add(day, 1)) + F.make_dt_interval(F.lit(lateness_days))
    late = distinct_ticks.filter(F.col("first_fetched_at") > limit)
    return late.groupBy(day.alias("date"), "region").agg(
        F.count(F.lit(1)).alias("late_ticks"),
        F.max(hours_between("first_fetched_at", "tick_time")).alias("max_delay_hours"))


def tick_quality(raw_ticks: DataFrame) -> DataFrame:
    """Per region and instance type: rows, NULL, unreadable and zero prices,
    and rows repeating a tick key. Counted per tick key first, then summed,
    so both aggregates combine map-side."""
    t = stripped("spot_price")
    readable = t.rlike(DECIMAL_TEXT)
    price = parse_decimal("spot_price")
    per_key = raw_ticks.groupBy(*TICK_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("spot_price").isNull()).alias("nulls"),
        F.count_if(F.col("spot_price").isNotNull() & ~readable).alias("unreadable"),
        F.count_if(F.coalesce(price == 0, F.lit(False))).alias("zeros"))
    return per_key.groupBy("region", "instance_type").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("nulls").cast("bigint").alias("null_price_rows"),
        F.sum("unreadable").cast("bigint").alias("unreadable_rows"),
        F.sum("zeros").cast("bigint").alias("zero_price_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"))


def approx_daily_spot(distinct_ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily medians for every region, type and product, from a
    mergeable quantile sketch; ``num_samples`` is exact."""
    priced = distinct_ticks.filter(F.col("spot_price").isNotNull())
    return priced.groupBy("region", "instance_type", "product_description",
                          utc_day("tick_time").alias("date")).agg(
        F.count(F.lit(1)).alias("num_samples"),
        F.percentile_approx("spot_price", 0.5, accuracy).alias("approx_median_price"))


def latest_board(priced_ticks: DataFrame) -> DataFrame:
    """Current price per region, zone, instance type and product: the tick
    with the latest tick time, then latest delivery, then highest price."""
    key = ["region", "availability_zone", "instance_type", "product_description"]
    best = priced_ticks.filter(F.col("spot_price").isNotNull()).groupBy(*key).agg(
        F.max(F.struct("tick_time", "fetched_at", "spot_price")).alias("_b"))
    return board_columns(best.select(*key, F.col("_b.tick_time").alias("tick_time"),
                                     F.col("_b.fetched_at").alias("fetched_at"),
                                     F.col("_b.spot_price").alias("spot_price")))


def board_columns(df: DataFrame) -> DataFrame:
    """Classify and price a board of latest ticks per accelerator."""
    cls = classify_aws("instance_type")
    return df.select("region", "availability_zone", "instance_type", "product_description",
                     "tick_time", "spot_price",
                     cls["accelerator_model"].alias("accelerator_model"),
                     cls["accelerator_count"].alias("accelerator_count"),
                     per_accelerator(F.col("spot_price"), cls["accelerator_count"])
                     .alias("price_per_accel_hour"))


def spot_estimate_overlap(spot_obs: DataFrame) -> DataFrame:
    """Where the landed files hold observed and estimated rows for the same
    date, region and instance type: row counts and medians of each kind."""
    p = F.col("price_hour_spot")
    rows = spot_obs.filter(p.isNotNull() & ~F.isnan(p) & (F.abs(p) < F.lit(float("inf"))) & (p > 0)
                           & F.col("date").isNotNull() & F.col("region").isNotNull()
                           & F.col("instance_type").isNotNull())
    obs = F.col("pricing_type") == "spot"
    est = F.col("pricing_type") == "spot_estimated"
    agg = rows.groupBy("date", "region", "instance_type").agg(
        F.count_if(obs).alias("observed_rows"),
        F.count_if(est).alias("estimated_rows"),
        F.percentile(F.when(obs, p), 0.5).alias("observed_price"),
        F.percentile(F.when(est, p), 0.5).alias("estimated_price"))
    both = agg.filter((F.col("observed_rows") > 0) & (F.col("estimated_rows") > 0))
    return both.withColumn("ratio", F.col("estimated_price") / F.col("observed_price"))


def region_breakdown(daily: DataFrame) -> DataFrame:
    """Per region, what the latest day of the whole table holds. Regions whose
    rows are all older are left out."""
    latest = daily.agg(F.max("date").alias("date"))
    price = "price_per_accel_hour_spot"
    return daily.join(F.broadcast(latest), "date").groupBy("region", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_join(F.array_sort(F.collect_set("accelerator_model")), ", ").alias("models"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price"))
