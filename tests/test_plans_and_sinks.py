import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from acceltide.plans import jobs
from acceltide.plans.summary_plan import build_summary
from acceltide.sources import sinks
from acceltide.sources.ondemand import LANDED_ONDEMAND_SCHEMA, read_ondemand
from acceltide.sources.summary_io import SUMMARY_COLUMNS, read_summary


def sf(data_root, name="sf0.001"):
    return os.path.join(data_root, name)


def test_summary_shape_and_laws(spark, data_root):
    s = jobs.daily_summary(spark, sf(data_root)).cache()
    assert s.columns == SUMMARY_COLUMNS
    key = ["date", "cloud", "region", "accelerator_type", "accelerator_model"]
    assert s.groupBy(*key).count().filter("count > 1").count() == 0
    assert s.filter("p10_price_per_accel_hour_ondemand > median_price_per_accel_hour_ondemand "
                    "or median_price_per_accel_hour_ondemand > p90_price_per_accel_hour_ondemand").count() == 0
    regional = (s.filter("region <> 'ALL'").groupBy("date", "cloud", "accelerator_type", "accelerator_model")
                .agg(F.sum("num_instances").alias("n")))
    alls = s.filter("region = 'ALL'").select("date", "cloud", "accelerator_type", "accelerator_model",
                                             F.col("num_instances").alias("n"))
    assert regional.exceptAll(alls).count() == 0 and alls.exceptAll(regional).count() == 0
    spread = s.groupBy("date", "cloud", "accelerator_model").agg(F.countDistinct("stress_core").alias("k"))
    assert spread.filter("k > 1").count() == 0


def test_summary_without_spot_and_empty_input(spark, data_root):
    od = jobs.ondemand_obs(spark, sf(data_root))
    no_spot = build_summary(od, None)
    assert no_spot.count() == jobs.daily_summary(spark, sf(data_root)).count()
    assert no_spot.filter("median_price_per_accel_hour_spot is not null").count() == 0
    empty = build_summary(od.filter(F.lit(False)), jobs.spot_obs(spark, sf(data_root)))
    assert empty.count() == 0 and empty.columns == SUMMARY_COLUMNS


def test_summary_rejects_missing_columns(spark, data_root):
    od = jobs.ondemand_obs(spark, sf(data_root)).drop("region")
    with pytest.raises(ValueError, match="region"):
        build_summary(od)


def test_plans_stay_in_the_jvm(spark, data_root):
    plan = jobs.daily_summary(spark, sf(data_root))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_parquet_scan_is_pruned(spark, data_root):
    df = jobs.high_price_alerts(spark, sf(data_root))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "gpu_model" in plan and "machine_type" not in plan


def test_snapshot_rerun_replaces_partitions(spark, data_root, scratch):
    df = jobs.collect_aws_ondemand(spark, sf(data_root, "sf0.01"), out_path=f"{scratch}/obs")
    first = df.count()
    again = jobs.collect_aws_ondemand(spark, sf(data_root, "sf0.01"), out_path=f"{scratch}/obs")
    assert again.count() == first > 0


def test_summary_text_round_trip_with_mixed_dates(spark, data_root, scratch):
    s = jobs.daily_summary(spark, sf(data_root))
    sinks.write_summary(s, f"{scratch}/csv", fmt="csv")
    back = read_summary(spark, f"{scratch}/csv")
    assert back.exceptAll(s).count() == 0 and s.exceptAll(back).count() == 0
    # Made-up text rows with the three date layouts and one unreadable date.
    lines = ["date,cloud,region,accelerator_type,accelerator_model,num_instances,"
             "median_price_per_accel_hour_ondemand,p10_price_per_accel_hour_ondemand,"
             "p90_price_per_accel_hour_ondemand,median_price_per_accel_hour_spot,spot_discount_median,"
             "spot_spread_abs,spot_spread_pct,stress_core",
             "2024-01-02,aws,ALL,GPU,H100,3,1.5,1.0,2.0,,,,,0.0",
             "2024/01/03,aws,ALL,GPU,H100,3,1.5,1.0,2.0,0.5,0.6667,1.0,66.67,0.1",
             "2024-01-04 00:00:00,aws,ALL,GPU,H100,3,1.5,1.0,2.0,,,,,",
             "yesterday,aws,ALL,GPU,H100,3,1.5,1.0,2.0,,,,,"]
    os.makedirs(f"{scratch}/mixed")
    with open(f"{scratch}/mixed/part.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_summary(spark, f"{scratch}/mixed").collect()
    assert [r.date for r in rows] == [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4), None]
    assert rows[1].spot_discount_median == 0.6667 and rows[0].median_price_per_accel_hour_spot is None


def test_legacy_layout_and_family_cloud(spark):
    # Made-up landed rows: one legacy AWS row, one current row missing its cloud.
    rows = [("x/aws_gpu_prices_2023-01-01.csv", "2023-01-01T06:00:00", None, "us-east-1", "p3.2xlarge", None,
             None, None, None, None, None, 3.06, None, None, None, None, "V100", 1.0, 3.06),
            ("x/azure_gpu_prices_2024-01-01.csv", "2024-01-01 06:00:00", None, "eastus", None, "NC6s_v3", None,
             None, "GPU", "V100", 1.0, None, 3.0, float("nan"), None, None, None, None, None)]
    out = read_ondemand(spark.createDataFrame(rows, LANDED_ONDEMAND_SCHEMA)).collect()
    assert (out[0].cloud, out[0].accelerator_type, out[0].accelerator_model, out[0].price_per_accel_hour,
            out[0].sku) == ("aws", "GPU", "V100", 3.06, "p3.2xlarge")
    assert (out[1].cloud, out[1].price_per_accel_hour, out[1].sku, out[1].date) == (
        "azure", None, "NC6s_v3", dt.date(2024, 1, 1))
