"""Alerts on sudden spot price moves, from the tick stream.

Each pool's current tick is kept as the stream's own state, keyed by pool, so a batch costs
what it delivers, not what has been seen before. The state and the alerts written are
tied to the same checkpoint: a restart neither drops nor repeats one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from acceltide.operators.spot_pools import POOL
from acceltide.sources.spot import TICK_SCHEMA, read_spot_ticks
from acceltide.streaming.files import landed_stream, run_to_end

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Times as microseconds, which state and pandas both hold exactly.
VALUES = ["tick_time", "fetched_at", "spot_price", "previous_tick_time", "previous_price"]
ALERT = ", ".join([f"{c} string" for c in POOL] + [f"{c} {'double' if 'price' in c else 'long'}" for c in VALUES])


def find_jumps(factor: float):
    """The stateful step: a pool's new ticks against its current one."""
    def step(pool: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ticks = pd.concat(list(batches)).sort_values(["fetched_at", "tick_time", "spot_price"], ascending=[True, True, False])
        time, price = state.get if state.exists else (None, None)
        alerts = []
        for row in ticks[["tick_time", "fetched_at", "spot_price"]].itertuples(index=False):
            if time is not None and row.tick_time <= time:
                continue
            if time is not None and (row.spot_price >= factor * price or factor * row.spot_price <= price):
                alerts.append((*pool, *row, time, price))
            time, price = int(row.tick_time), float(row.spot_price)
        state.update((time, price))
        if alerts:
            yield pd.DataFrame(alerts, columns=[*POOL, *VALUES])
    return step


def stream_spot_jumps(spark: SparkSession, landing: str, alerts: str, checkpoint: str, factor: float = 2.0,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert below ``alerts`` whenever a pool's price has changed by
    ``factor`` or more, up or down, from one tick to the next.

    Tick files have to land in the order of their polls. Inside a batch, rows count by
    poll, tick time and falling price. Ticks that aren't later than the pool's
    current one change nothing, so repeated and late deliveries raise no alerts; nor do
    rows without a price above 0. Returns all alerts so far."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    ticks = read_spot_ticks(landed_stream(spark, landing, TICK_SCHEMA, max_files_per_trigger=max_files_per_trigger))
    ticks = ticks.where("spot_price > 0").withColumns({c: F.unix_micros(c) for c in ("tick_time", "fetched_at")})
    found = ticks.groupBy(*POOL).applyInPandasWithState(
        find_jumps(factor), ALERT, "tick_time long, price double", "append", GroupStateTimeout.NoTimeout)
    found = found.withColumns({c: F.timestamp_micros(c) for c in ("tick_time", "fetched_at", "previous_tick_time")})
    run_to_end(found.writeStream.format("parquet").option("path", alerts).option("checkpointLocation", checkpoint)
               .outputMode("append").trigger(availableNow=True).start())
    return spark.read.schema(found.schema).parquet(alerts)
