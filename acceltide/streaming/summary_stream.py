"""Incremental refresh of the daily summary, and streaming price alerts.

``refresh_summary`` consumes landed on-demand and spot files, one checkpointed
query per feed (a feed with nothing landed is skipped and delays nothing).
Per batch it stores the received rows partitioned by date and batch, rebuilds the summary rows of exactly the dates the batch touched from
everything stored for those dates (quantiles and IQR fences cannot be merged
from partial results, and one date is the smallest exact unit), then
recomputes the stress index over all stored 'ALL' rows (a table of one row
per day, cloud and model) and rewrites the final summary.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acceltide.operators.quality import high_price_alerts
from acceltide.operators.timeseries import with_stress
from acceltide.plans.summary_plan import merged_summary
from acceltide.sources.ondemand import LANDED_ONDEMAND_SCHEMA, OBSERVATION_COLUMNS, read_ondemand
from acceltide.sources.sinks import write_partitions, write_summary
from acceltide.sources.spot import LANDED_SPOT_SCHEMA, SPOT_COLUMNS, read_spot
from acceltide.sources.summary_io import SUMMARY_COLUMNS, SUMMARY_SCHEMA
from acceltide.streaming.files import landed_stream, path_exists, run_to_end

log = logging.getLogger(__name__)


def refresh_summary(spark: SparkSession, ondemand_landing: str, spot_landing: str, store: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<store>/summary`` equal to the batch summary over every row
    received. Each provider feed is its own checkpointed query, so a feed
    whose folder has no files yet is skipped and delays nothing. Returns the
    stored summary."""
    obs_dir, base_dir, summary_dir = f"{store}/observations", f"{store}/base", f"{store}/summary"
    feeds = [
        ("ondemand", ondemand_landing, LANDED_ONDEMAND_SCHEMA, read_ondemand, OBSERVATION_COLUMNS),
        ("spot", spot_landing, LANDED_SPOT_SCHEMA, read_spot, SPOT_COLUMNS),
    ]

    def stored(kind: str, dates, columns) -> DataFrame | None:
        path = f"{obs_dir}/{kind}"
        if not path_exists(spark, path):
            return None
        return spark.read.parquet(path).filter(F.col("date").isin(dates)).select(*columns)

    def make_process(kind: str):
        def process(batch: DataFrame, batch_id: int) -> None:
            # Rows without a date carry no summary key; cleaning would drop them.
            rows = batch.filter(F.col("date").isNotNull()).withColumn("batch", F.lit(batch_id))
            write_partitions(rows.hint("rebalance", "date"), f"{obs_dir}/{kind}", ["date", "batch"])
            dates = [r[0] for r in rows.select("date").distinct().collect()]
            if dates:
                od_rows = stored("ondemand", dates, OBSERVATION_COLUMNS)
                if od_rows is not None:
                    spot_rows = stored("spot", dates, SPOT_COLUMNS)
                    rebuilt = merged_summary(od_rows, spot_rows)
                    write_partitions(rebuilt.hint("rebalance", "date"), base_dir, ["date"])
            if path_exists(spark, base_dir):
                base = spark.read.parquet(base_dir)
                write_summary(with_stress(base).select(*SUMMARY_COLUMNS), summary_dir)
        return process

    for kind, landing, schema, reader, _columns in feeds:
        if not path_exists(spark, landing, recursive=True):
            log.info("no files landed yet for the %s feed; skipped", kind)
            continue
        stream = reader(landed_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger))
        query = (stream.writeStream.foreachBatch(make_process(kind))
                 .option("checkpointLocation", f"{checkpoint}/{kind}")
                 .trigger(availableNow=True).start())
        run_to_end(query)
    if not path_exists(spark, summary_dir):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.parquet(summary_dir).select(*SUMMARY_COLUMNS)


def stream_price_alerts(spark: SparkSession, ondemand_landing: str, alerts: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append on-demand rows priced above the alert threshold to a Parquet
    sink as files land. The file sink commits each batch once, so a restart
    neither drops nor repeats alerts. Returns the alert table."""
    od = read_ondemand(landed_stream(spark, ondemand_landing, LANDED_ONDEMAND_SCHEMA,
                                     max_files_per_trigger=max_files_per_trigger))
    query = (high_price_alerts(od).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(alerts))
    run_to_end(query)
    return spark.read.parquet(alerts).select(*OBSERVATION_COLUMNS)
