import datetime as dt

from acceltide.operators import spot as sp
from acceltide.plans.summary_plan import build_summary
from acceltide.sources.ondemand import LANDED_ONDEMAND_SCHEMA, read_ondemand
from acceltide.sources.spot import LANDED_SPOT_SCHEMA, TICK_SCHEMA, read_spot, read_spot_ticks
from acceltide.streaming.spot_stream import store_ticks, stream_daily_spot, stream_latest_spot_board
from acceltide.streaming.summary_stream import refresh_summary, stream_price_alerts

D0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def tick_rows():
    """Made-up polls: repeats, a late tick within 7 days and one beyond it."""
    rows = []
    for day in range(4):
        t = D0 + dt.timedelta(days=day)
        fetch = t + dt.timedelta(hours=20)
        rows += [("us-east-1", "us-east-1a", "g5.xlarge", "Linux/UNIX", f"{1 + day}.0", t, fetch),
                 ("us-east-1", "us-east-1b", "g5.xlarge", "Linux/UNIX", f"{2 + day}.5", t + dt.timedelta(hours=1), fetch),
                 ("us-east-1", "us-east-1a", "g5.xlarge", "Linux/UNIX", f"{1 + day}.0", t, fetch + dt.timedelta(days=1))]
    rows.append(("us-east-1", "us-east-1c", "g5.xlarge", "Linux/UNIX", "9.0", D0, D0 + dt.timedelta(days=5)))
    rows.append(("us-east-1", "us-east-1c", "g5.xlarge", "Linux/UNIX", "50.0", D0 + dt.timedelta(hours=2),
                 D0 + dt.timedelta(days=20)))
    rows.append(("eu-west-1", "eu-west-1a", "p5.48xlarge", "Linux/UNIX", "n/a", D0, D0 + dt.timedelta(days=1)))
    return rows


def land(spark, rows, schema, path, groups):
    """Write rows as one file per group (by row index)."""
    for i, g in enumerate(groups):
        spark.createDataFrame([rows[j] for j in g], schema).coalesce(1).write.parquet(f"{path}/d{i:03d}")


def as_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_daily_spot_stream_equals_batch_over_counted_rows(spark, scratch):
    rows = tick_rows()
    groups = [list(range(0, 5)), list(range(5, 9)), list(range(9, len(rows))), list(range(0, 3))]
    land(spark, rows, TICK_SCHEMA, f"{scratch}/landing", groups[:2])
    stream_daily_spot(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt", max_files_per_trigger=1)
    # Restart after a stop; later deliveries include a repeat of the first file's rows.
    land(spark, rows, TICK_SCHEMA, f"{scratch}/landing2", [])
    for i, g in enumerate(groups[2:], start=2):
        spark.createDataFrame([rows[j] for j in g], TICK_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/d{i:03d}")
    out = stream_daily_spot(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt",
                            max_files_per_trigger=1)
    typed = read_spot_ticks(spark.createDataFrame(rows, TICK_SCHEMA))
    expected = sp.collect_spot_daily(sp.counted_rows(typed))
    assert as_set(out, sp.DAILY_SPOT_COLUMNS) == as_set(expected, sp.DAILY_SPOT_COLUMNS)
    late = spark.read.parquet(f"{scratch}/store/late")
    assert late.count() == 1


def test_latest_board_keeps_newest_tick(spark, scratch):
    rows = tick_rows()
    # Deliver the newest ticks first, older ones after: they must not replace them.
    land(spark, rows, TICK_SCHEMA, f"{scratch}/landing", [list(range(6, len(rows))), list(range(0, 6))])
    out = stream_latest_spot_board(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt",
                                   max_files_per_trigger=1)
    expected = sp.latest_board(read_spot_ticks(spark.createDataFrame(rows, TICK_SCHEMA)))
    cols = ["region", "availability_zone", "instance_type", "product_description", "tick_time", "spot_price",
            "accelerator_model", "accelerator_count", "price_per_accel_hour"]
    assert as_set(out, cols) == as_set(expected, cols)


def ondemand_rows():
    """Made-up landed on-demand rows for two files and two days."""
    out = []
    for day, f in [(1, "aws_gpu_prices_2024-03-01.csv"), (2, "aws_gpu_prices_2024-03-02.csv")]:
        for i, p in enumerate([2.0, 2.5, 3.0, 3.5, 400.0]):
            out.append((f"landing/{f}", f"2024-03-0{day}T06:00:00", "aws", "us-east-1", "p5.48xlarge", None, None,
                        None, "GPU", "H100", 8.0, p * 8, None, p, None, None, None, None, None))
    return out


def spot_rows():
    return [("aws_gpu_spot_prices_2024-03-01.csv", "2024-03-01T00:00:00Z", "aws", "spot", "us-east-1",
             "p5.48xlarge", "GPU", "H100", 8.0, 8.0, 1.0, "us-east-1a", "2024-03-01T10:00:00+00:00Z", 3, None, None)]


def test_refresh_summary_equals_batch(spark, scratch):
    od, spot = ondemand_rows(), spot_rows()
    land(spark, od, LANDED_ONDEMAND_SCHEMA, f"{scratch}/od", [list(range(0, 5))])
    out1 = refresh_summary(spark, f"{scratch}/od", f"{scratch}/spot", f"{scratch}/store", f"{scratch}/ckpt")
    assert out1.count() == 2
    land(spark, spot, LANDED_SPOT_SCHEMA, f"{scratch}/spot", [[0]])
    for i, g in enumerate([list(range(5, 10))], start=1):
        spark.createDataFrame([od[j] for j in g], LANDED_ONDEMAND_SCHEMA).coalesce(1).write.parquet(f"{scratch}/od/d{i:03d}")
    out = refresh_summary(spark, f"{scratch}/od", f"{scratch}/spot", f"{scratch}/store", f"{scratch}/ckpt")
    batch = build_summary(read_ondemand(spark.createDataFrame(od, LANDED_ONDEMAND_SCHEMA)),
                          read_spot(spark.createDataFrame(spot, LANDED_SPOT_SCHEMA)))
    assert as_set(out, batch.columns) == as_set(batch, batch.columns)
    assert out.filter("median_price_per_accel_hour_spot is not null").count() == 2


def test_price_alerts_restart_neither_drops_nor_repeats(spark, scratch):
    od = ondemand_rows()
    land(spark, od, LANDED_ONDEMAND_SCHEMA, f"{scratch}/od", [list(range(0, 5))])
    stream_price_alerts(spark, f"{scratch}/od", f"{scratch}/alerts", f"{scratch}/ckpt")
    spark.createDataFrame(od[5:], LANDED_ONDEMAND_SCHEMA).coalesce(1).write.parquet(f"{scratch}/od/d001")
    out = stream_price_alerts(spark, f"{scratch}/od", f"{scratch}/alerts", f"{scratch}/ckpt")
    assert sorted(r.price_per_accel_hour for r in out.collect()) == [400.0, 400.0]


def test_refresh_restart_between_deliveries_of_one_date(spark, scratch):
    od = ondemand_rows()
    # Day 1 arrives in two files with a stop in between; day 2 and a repeat of a row follow.
    spark.createDataFrame(od[0:2], LANDED_ONDEMAND_SCHEMA).coalesce(1).write.parquet(f"{scratch}/od/d000")
    refresh_summary(spark, f"{scratch}/od", f"{scratch}/spot", f"{scratch}/store", f"{scratch}/ckpt")
    spark.createDataFrame(od[2:5], LANDED_ONDEMAND_SCHEMA).coalesce(1).write.parquet(f"{scratch}/od/d001")
    spark.createDataFrame(od[5:] + od[:1], LANDED_ONDEMAND_SCHEMA).coalesce(1).write.parquet(f"{scratch}/od/d002")
    out = refresh_summary(spark, f"{scratch}/od", f"{scratch}/spot", f"{scratch}/store", f"{scratch}/ckpt",
                          max_files_per_trigger=1)
    batch = build_summary(read_ondemand(spark.createDataFrame(od + od[:1], LANDED_ONDEMAND_SCHEMA)))
    assert as_set(out, batch.columns) == as_set(batch, batch.columns)


def test_ticks_are_grouped_after_they_are_dealt_out(spark, scratch):
    """Tick keys hardly repeat within one part of the input, so a task that reads groups nothing."""
    ticks = read_spot_ticks(spark.createDataFrame(tick_rows(), TICK_SCHEMA))
    for out in (sp.tick_deliveries(ticks), sp.dedupe_ticks(ticks), sp.merge_deliveries(sp.tick_deliveries(ticks)), store_ticks(spark, ticks, scratch + "/t")):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert plan.rindex("Aggregate") < plan.rindex("Exchange")
