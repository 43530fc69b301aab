"""Writers for observation snapshots, daily spot partitions and the summary.

Partitioned writes use dynamic partition overwrite: a rerun replaces exactly
the partitions it produces and leaves every other stored partition alone,
which makes each write idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acceltide.session import materialize
from acceltide.streaming.files import path_exists


def _writer(df: DataFrame, fmt: str):
    w = df.write.format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    return w


def write_partitions(df: DataFrame, path: str, partition_by, fmt: str = "parquet") -> None:
    """Replace the stored partitions present in ``df``; keep the others."""
    (_writer(df, fmt)
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .save(path))


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store observations partitioned by cloud and UTC day; a rerun for a
    provider and day replaces that snapshot."""
    write_partitions(df.hint("rebalance", "cloud", "date"), path, ["cloud", "date"], fmt)


def write_spot_days(daily: DataFrame, path: str) -> None:
    """Store daily spot rows, one partition per day, replacing only the days
    present. A day stays as stored when the stored one rests on more ticks,
    as a run may cover a day in part."""
    spark = daily.sparkSession
    if path_exists(spark, path):
        daily = materialize(daily)
        ticks = F.sum("num_samples")
        stored = spark.read.parquet(path).groupBy("date").agg(ticks.alias("stored"))
        fuller = daily.groupBy("date").agg(ticks.alias("new")).join(stored, "date").where("stored > new")
        # Stored first, as the rows to keep may not depend on the folder that is written to.
        daily = materialize(daily.join(fuller, "date", "left_anti"))
    # A stated number of partitions stays as it is, so that several tasks write the day files.
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_partitions(daily.repartition(writers, "date"), path, ["date"])


def write_summary(summary: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole stored summary."""
    _writer(summary, fmt).mode("overwrite").save(path)
