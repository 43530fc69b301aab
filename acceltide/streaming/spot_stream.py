"""Spot tick streams: the daily spot table and the latest-price board.

Both jobs consume landed tick files with ``trigger(availableNow=True)`` (or
any trigger the caller starts them with) and ``foreachBatch``. Every write a
batch makes is keyed by the batch id or is a dynamic overwrite of the
partitions it recomputes, so a batch replayed after a failure rewrites the
same files, and the checkpoint makes a restart resume without loss or double
counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acceltide.functions.timestamps import utc_day
from acceltide.operators import spot as sp
from acceltide.session import materialize
from acceltide.sources.sinks import write_partitions
from acceltide.sources.spot import TICK_KEY, TICK_SCHEMA, read_spot_ticks
from acceltide.streaming.files import landed_stream, path_exists, read_partitions, run_to_end

BOARD_KEY = ["region", "availability_zone", "instance_type", "product_description"]


def _touched_days(df: DataFrame, col: str = "day") -> list:
    """Distinct days of a micro-batch; bounded by the days one delivery spans."""
    return [r[0] for r in df.select(col).distinct().collect() if r[0] is not None]


def stream_daily_spot(spark: SparkSession, landing: str, store: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      lateness_days: int = sp.LATENESS_DAYS) -> DataFrame:
    """Keep ``<store>/daily`` equal to the daily spot table over all counted
    ticks received, restating each day a batch touches.

    Per batch: rows delivered more than ``lateness_days`` after their day
    ended go to ``<store>/late``; the rest are stored as deliveries under
    ``<store>/ticks`` (partitioned by tick day and batch, so a replayed batch
    overwrites its own files and a repeated delivery merges away); then the
    daily rows of the touched days are recomputed from all stored deliveries
    of those days. Returns the stored daily table."""
    ticks_dir, daily_dir, late_dir = f"{store}/ticks", f"{store}/daily", f"{store}/late"

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = read_spot_ticks(batch)
        late = sp.late_rows(typed, lateness_days).withColumn("batch", F.lit(batch_id))
        write_partitions(late, late_dir, ["batch"])
        counted = sp.counted_rows(typed, lateness_days)
        deliveries = (sp.tick_deliveries(counted)
                      .withColumn("day", utc_day("tick_time"))
                      .withColumn("batch", F.lit(batch_id)))
        write_partitions(deliveries.hint("rebalance", "day"), ticks_dir, ["day", "batch"])
        days = _touched_days(deliveries)
        if not days:
            return
        stored = read_partitions(spark, ticks_dir, "day", days)
        merged = sp.merge_deliveries(stored)
        daily = sp.daily_spot(sp.select_tracked(sp.distinct_from_deliveries(merged)))
        # A row without a region marks each touched day, so that a day whose last price went is replaced too.
        touched = spark.createDataFrame([(d,) for d in days], "date date")
        marked = daily.unionByName(touched, allowMissingColumns=True)
        write_partitions(marked.hint("rebalance", "date"), daily_dir, ["date"])

    stream = landed_stream(spark, landing, TICK_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    if not path_exists(spark, daily_dir):
        return sp.daily_spot(sp.dedupe_ticks(read_spot_ticks(spark.createDataFrame([], TICK_SCHEMA))))
    return spark.read.parquet(daily_dir).filter("region is not null").select(*sp.DAILY_SPOT_COLUMNS)


def stream_latest_spot_board(spark: SparkSession, landing: str, store: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the current spot price per region, zone, instance type and
    product as a keyed table, upserted per batch.

    Each batch writes a new version ``<store>/board/v=<batch_id>``: the
    previous version with the batch's better ticks replacing their keys. A
    tick older than the stored one for its key does not replace it. Returns
    the latest version, classified and priced per accelerator."""
    board_dir = f"{store}/board"

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = read_spot_ticks(batch).filter(F.col("spot_price").isNotNull())
        best = typed.groupBy(*BOARD_KEY).agg(
            F.max(F.struct("tick_time", "fetched_at", "spot_price")).alias("_b"))
        if path_exists(spark, board_dir):
            prev_v = (spark.read.parquet(board_dir).filter(F.col("v") < batch_id)
                      .agg(F.max("v")).first()[0])
            if prev_v is not None:
                prev = spark.read.parquet(board_dir).filter(F.col("v") == prev_v).select(*BOARD_KEY, "_b")
                best = prev.unionByName(best).groupBy(*BOARD_KEY).agg(F.max("_b").alias("_b"))
        write_partitions(best.withColumn("v", F.lit(batch_id)), board_dir, ["v"])

    stream = landed_stream(spark, landing, TICK_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return latest_board_version(spark, board_dir)


def latest_board_version(spark: SparkSession, board_dir: str) -> DataFrame:
    """The newest stored board version, with its public columns."""
    if not path_exists(spark, board_dir):
        empty = read_spot_ticks(spark.createDataFrame([], TICK_SCHEMA))
        return sp.latest_board(empty)
    stored = spark.read.parquet(board_dir)
    latest = stored.agg(F.max("v")).first()[0]
    rows = stored.filter(F.col("v") == latest).select(
        *BOARD_KEY, F.col("_b.tick_time").alias("tick_time"),
        F.col("_b.spot_price").alias("spot_price"))
    return sp.board_columns(rows)


def store_ticks(spark: SparkSession, ticks: DataFrame, store: str) -> DataFrame:
    """Store typed ticks as deliveries below ``store``, by month, and return the
    distinct-tick table over everything stored. Storing the same input
    again, or any part of it, leaves the result unchanged."""
    month = F.trunc("tick_time", "month")
    deliveries = sp.tick_deliveries(ticks)
    if path_exists(spark, store):
        deliveries = materialize(deliveries)
        months = _touched_days(deliveries.select(month.alias("day")))
        existing = spark.read.parquet(store).filter(F.col("month").isin(months))
        deliveries = materialize(sp.merge_deliveries(existing, deliveries))
    write_partitions(deliveries.withColumn("month", month).hint("rebalance", "month"), store, ["month"])
    return sp.distinct_from_deliveries(spark.read.parquet(store).repartition(*TICK_KEY))


__all__ = ["stream_daily_spot", "stream_latest_spot_board", "store_ticks"]
