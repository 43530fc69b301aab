"""What a spot pool would have cost, and when a bid would have lost it.

A pool is one zone, instance type and product. Its price steps at each tick and
holds until the next one; the last tick's price holds for no time yet. Ticks are reduced to
one per tick key first, so the shuffle by pool moves each of them once, however
often polls delivered it; everything after that keeps this partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acceltide.functions.numeric import round_half_even
from acceltide.operators.spot import dedupe_ticks
from acceltide.session import materialize

POOL = ["region", "availability_zone", "instance_type", "product_description"]
MICROS_PER_HOUR = 3.6e9


def price_steps(ticks: DataFrame) -> DataFrame:
    """Each pool's priced ticks (typed, delivered any number of times) with the
    time of the next one in ``until``, NULL for the last."""
    priced = dedupe_ticks(ticks).where("spot_price > 0").select(*POOL, "tick_time", "spot_price")
    return priced.withColumn("until", F.lead("tick_time").over(Window.partitionBy(*POOL).orderBy("tick_time")))


def outages_at_bid(ticks: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Per pool with a rate-card price: how often and for how long its spot price
    was above that bid.

    An outage is a run of ticks above the bid, as long as possible, and also
    counts at the very start or end of a history."""
    bids = rate_card.select("instance_type", F.col("spot_price_hour").alias("bid_price"))
    steps = price_steps(ticks.join(bids, "instance_type", "left_semi")).join(bids, "instance_type")
    in_order = Window.partitionBy(*POOL).orderBy("tick_time")
    above = F.col("spot_price") > F.col("bid_price")
    micros = F.coalesce(F.unix_micros("until") - F.unix_micros("tick_time"), F.lit(0))
    marked = steps.select(*POOL, "bid_price", "tick_time", above.alias("above"), micros.alias("micros"))
    begins = F.col("above") & ~F.coalesce(F.lag("above").over(in_order), F.lit(False))
    numbered = marked.withColumn("begins", begins.cast("int")).withColumn("outage", F.sum("begins").over(in_order))
    lost = F.sum(F.when(F.col("above"), F.col("micros")).otherwise(0))
    per_outage = numbered.groupBy(*POOL, "bid_price", "outage").agg(
        F.count("*").alias("ticks"), F.sum("begins").alias("begins"), F.sum("micros").alias("micros"), lost.alias("lost"))
    return per_outage.groupBy(*POOL, "bid_price").agg(
        F.sum("ticks").alias("ticks"), F.sum("begins").alias("outages"),
        (F.sum("micros") / MICROS_PER_HOUR).alias("hours_observed"), (F.sum("lost") / MICROS_PER_HOUR).alias("hours_lost"),
        (F.max("lost") / MICROS_PER_HOUR).alias("longest_outage_hours"))


def monthly_cost(ticks: DataFrame) -> DataFrame:
    """Per pool and UTC month in which a price held: the hours covered, what an
    instance cost that ran throughout, and the time-weighted mean and spread of
    its price. A price that holds across months counts in each for its part."""
    steps = price_steps(ticks).where("until is not null")
    last_month = F.trunc(F.col("until") - F.expr("interval 1 microsecond"), "month")
    months = F.sequence(F.trunc("tick_time", "month"), last_month, F.expr("interval 1 month"))
    parts = steps.withColumn("month", F.explode(months))
    begin = F.greatest(F.col("tick_time"), F.col("month").cast("timestamp"))
    end = F.least(F.col("until"), F.add_months("month", 1).cast("timestamp"))
    parts = parts.withColumn("micros", F.unix_micros(end) - F.unix_micros(begin))
    # Distances are taken from the mean itself, as sums of squares lose small spreads.
    month = Window.partitionBy(*POOL, "month")
    paid = F.col("spot_price") * F.col("micros")
    parts = parts.withColumn("mean", F.sum(paid).over(month) / F.sum("micros").over(month))
    squares = F.sum(F.col("micros") * F.pow(F.col("spot_price") - F.col("mean"), 2))
    return parts.groupBy(*POOL, "month").agg(
        (F.sum("micros") / MICROS_PER_HOUR).alias("hours"), (F.sum(paid) / MICROS_PER_HOUR).alias("cost_usd"),
        (F.sum(paid) / F.sum("micros")).alias("mean_price"),
        round_half_even(F.sqrt(squares / F.sum("micros")), 4).alias("stddev_price"),
        F.min("spot_price").alias("min_price"), F.max("spot_price").alias("max_price"))


def zone_moves(ticks: DataFrame) -> DataFrame:
    """Per region, instance type and product offered in several zones: the cost of
    the cheapest single zone and of always moving to the zone that is cheapest.

    Compared is the time in which all zones have a price, up to the last tick.
    ``moves`` counts changes of the cheapest zone; equal prices go to the first name.

    Each tick stays one row. Read in order of time, it carries the prices that hold
    in all zones of its group, in one column for each, in order of name.
    """
    group = [c for c in POOL if c != "availability_zone"]
    # Groups get numbers, as those are quicker to shuffle and sort by than three names.
    groups = materialize(
        ticks.select(*POOL).distinct().groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("availability_zone"))).alias("names"))
        .where(F.size("names") > 1).withColumn("group", F.monotonically_increasing_id()))
    widest = groups.agg(F.max(F.size("names"))).first()[0] or 1
    pools = groups.select("group", *[F.col(c).alias(f"_{c}") for c in group], F.posexplode("names").alias("place", "name"))
    pools = pools.withColumn("_availability_zone", F.col("name.availability_zone"))
    priced = dedupe_ticks(ticks).where("spot_price > 0").join(
        F.broadcast(pools), [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in POOL])
    in_order = Window.partitionBy("group").orderBy("tick_time")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prices = [f"price_{i}" for i in range(widest)]
    held = priced.select(
        "group", "tick_time", (F.unix_micros(F.lead("tick_time").over(in_order)) - F.unix_micros("tick_time")).alias("micros"),
        *[F.last(F.when(F.col("place") == i, F.col("spot_price")), ignorenulls=True).over(so_far).alias(p) for i, p in enumerate(prices)])
    # Of ticks at one moment the last one has all prices, and only it lasts.
    held = held.where("micros is null or micros > 0").withColumns({
        "zones": sum((F.col(p).isNotNull().cast("long") for p in prices), F.lit(0)), "low": F.array_min(F.array(*prices))})
    held = held.withColumn("leader", F.coalesce(*[F.when(F.col(p) == F.col("low"), i) for i, p in enumerate(prices)]))
    held = held.withColumns({"zones_before": F.lag("zones").over(in_order), "leader_before": F.lag("leader").over(in_order)})
    moved = F.expr("micros is not null and zones_before = zones and leader_before != leader")

    def paid(price: str) -> Column:
        """Cost in whole billionths: such sums don't depend on their order, so equal costs stay equal."""
        return F.sum((F.col(price) * 1e9 + 0.5).cast("long").cast("decimal(19,0)") * F.col("micros").cast("decimal(18,0)"))

    # The last tick holds for no time, but tells how many zones there are in the end.
    sums = held.groupBy("group", "zones").agg(F.sum("micros").alias("micros"), F.count_if(moved).alias("moves"),
                                              paid("low").alias("moving_cost"), *[paid(p).alias(p) for p in prices])
    most = F.max("zones").over(Window.partitionBy("group"))
    whole = sums.withColumn("most", most).where("zones = most and zones > 1 and micros > 0")
    costs = F.array(*[F.when(F.col(p).isNotNull(), F.struct(F.col(p).alias("cost"), F.lit(i).alias("place"))) for i, p in enumerate(prices)])
    found = whole.withColumn("best", F.array_min(costs)).join(F.broadcast(groups), "group")
    usd = 1e9 * MICROS_PER_HOUR
    return found.select(*group, "zones", (F.col("micros") / MICROS_PER_HOUR).alias("hours"),
                        F.col("names")[F.col("best.place")]["availability_zone"].alias("best_zone"),
                        (F.col("best.cost").cast("double") / usd).alias("best_zone_cost"),
                        (F.col("moving_cost").cast("double") / usd).alias("moving_cost"), "moves")
