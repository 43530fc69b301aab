"""What was known of each daily spot price at any time.

Polls look back several days, and some ticks arrive weeks late, so a day's median
changes after the day. A backtest that reads the final value knows too much.

Ticks are reduced to changes: at which delivery a price began or ceased to count
for its day. Summed per day, price and delivery these are few, and only they are
spread over the deliveries during which they held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acceltide.functions.classify import classify_aws
from acceltide.functions.timestamps import utc_day
from acceltide.operators.spot import select_tracked, tick_deliveries
from acceltide.sources.spot import TICK_KEY

DAY = ["region", "instance_type", "date"]


def price_changes(ticks: DataFrame) -> DataFrame:
    """Per day, price and delivery: by how much the number of the day's ticks with
    that price changed. A tick has the price of its latest delivery so far."""
    deliveries = tick_deliveries(ticks.where("fetched_at is not null"))
    before = F.lag("spot_price").over(Window.partitionBy(*TICK_KEY).orderBy("fetched_at"))
    moved = deliveries.withColumn("before", before).where(~F.col("spot_price").eqNullSafe(F.col("before")))
    sides = F.explode(F.array(F.struct(F.col("spot_price").alias("price"), F.lit(1).alias("change")),
                              F.struct(F.col("before").alias("price"), F.lit(-1).alias("change"))))
    return (moved.select("region", "instance_type", utc_day("tick_time").alias("date"), "fetched_at", sides.alias("s"))
            .where("s.price is not null").groupBy(*DAY, F.col("s.price").alias("price"), "fetched_at")
            .agg(F.sum("s.change").alias("change")).where("change != 0"))


def price_revisions(ticks: DataFrame) -> DataFrame:
    """Every value of the daily spot table (``collect_spot_daily``) over time.

    ``known_from`` is the delivery that brought the value, ``known_until`` the one
    that replaced it, NULL for the present value. A day that lost its price has a
    row with a NULL price and no samples."""
    day = Window.partitionBy(*DAY)
    price = Window.partitionBy(*DAY, "price").orderBy("fetched_at")
    # A day has as many deliveries as polls brought something new for it.
    held = (price_changes(select_tracked(ticks))
            .withColumn("deliveries", F.collect_set("fetched_at").over(day))
            .withColumn("until", F.lead("fetched_at").over(price))
            .withColumn("n", F.sum("change").over(price)))
    during = F.filter("deliveries", lambda t: (t >= F.col("fetched_at")) & (F.col("until").isNull() | (t < F.col("until"))))
    values = (held.select(*DAY, "price", "n", F.explode(during).alias("known_from")).groupBy(*DAY, "known_from")
              .agg(F.percentile("price", 0.5, F.col("n")).alias("price"), F.sum("n").alias("n")))
    count = classify_aws("instance_type")["accelerator_count"]
    listed = F.coalesce((F.col("n") > 0) & (F.col("price") > 0) & (count > 0), F.lit(False))
    known = values.select(*DAY, "known_from", F.when(listed, F.col("price")).alias("price_hour_spot"),
                          F.when(listed, F.col("n")).otherwise(0).alias("num_samples"))
    in_order = Window.partitionBy(*DAY).orderBy("known_from")
    last = F.lag(F.struct("price_hour_spot", "num_samples"), 1).over(in_order)
    nothing = F.struct(F.lit(None).cast("double").alias("price_hour_spot"), F.lit(0).cast("long").alias("num_samples"))
    new = known.withColumn("last", F.coalesce(last, nothing)).where(
        ~F.struct("price_hour_spot", "num_samples").eqNullSafe(F.col("last")))
    return new.select(*DAY, "known_from", F.lead("known_from").over(in_order).alias("known_until"),
                      "price_hour_spot", "num_samples")
