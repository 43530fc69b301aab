"""Jobs that store their result: what is stored, and what a rerun replaces."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from acceltide.plans import jobs
from acceltide.plans.reports import daily_collection
from acceltide.sources.ondemand import read_ondemand
from acceltide.sources.sinks import write_spot_days
from acceltide.sources.tables import load_table


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [jobs.collect_aws_ondemand, jobs.collect_azure_ondemand, jobs.collect_gcp_ondemand,
                                 jobs.collect_aws_spot_daily, jobs.spot_lookback_run, jobs.dedupe_spot_ticks,
                                 jobs.build_summary])
def test_rerun_gives_the_same_stored_rows(spark, tables_dir, scratch, job):
    path = f"{scratch}/table"
    first = sorted(map(str, job(spark, tables_dir, out_path=path).collect()))
    assert 0 < len(first) <= spark.read.parquet(path).count()
    assert sorted(map(str, job(spark, tables_dir, out_path=path).collect())) == first


def test_invalid_rows_are_stored_apart(spark, tables_dir, scratch):
    valid = jobs.quarantine_invalid_ondemand(spark, tables_dir, f"{scratch}/bad")
    assert valid.count() + spark.read.parquet(f"{scratch}/bad").count() == jobs.read_ondemand(spark, tables_dir).count()


def test_a_partial_day_never_replaces_a_full_one(spark, scratch):
    def days(*rows):
        return spark.createDataFrame([(dt.date(2024, 5, d), "r", n) for d, n in rows], "date date, region string, num_samples long")

    write_spot_days(days((1, 24), (2, 24), (3, 10)), f"{scratch}/t")
    write_spot_days(days((2, 14), (3, 24), (4, 5)), f"{scratch}/t")
    stored = spark.read.parquet(f"{scratch}/t")
    assert {r["date"].day: r["num_samples"] for r in stored.collect()} == {1: 24, 2: 24, 3: 24, 4: 5}


def test_lookback_returns_its_own_days_only(spark, tables_dir, scratch):
    end = dt.datetime(2024, 6, 10, 12)
    ticks = load_table(spark, tables_dir, "spot_ticks").limit(1).select(
        F.lit("us-east-1").alias("region"), "availability_zone", F.lit("g5.xlarge").alias("instance_type"),
        F.lit("Linux/UNIX").alias("product_description"), F.lit("1.5").alias("spot_price"),
        F.explode(F.sequence(F.lit(dt.datetime(2024, 6, 1)), F.lit(end), F.expr("interval 6 hours"))).alias("tick_time"))
    ticks.withColumn("fetched_at", F.col("tick_time")).write.parquet(f"{scratch}/spot_ticks.parquet")
    for run_end, days in ((end + dt.timedelta(days=1), range(5, 11)), (end, range(4, 11)), (dt.datetime(2024, 6, 10), range(3, 10))):
        found = jobs.spot_lookback_run(spark, scratch, end=run_end, out_path=f"{scratch}/daily").collect()
        assert sorted(r["date"].day for r in found) == list(days)


def test_mislabelled_files_stay_out_of_the_summary(spark, tables_dir, scratch):
    status = {r["step"]: r for r in daily_collection(spark, tables_dir, scratch).collect()}
    files = jobs.check_cloud_labels(spark, tables_dir).select("source_file").distinct().count()
    assert (status["cloud_labels"]["status"], status["cloud_labels"]["rows"]) == ("failed", files)
    assert all(r["status"] == "ok" for step, r in status.items() if step != "cloud_labels")


def test_no_ticks_give_no_estimates(spark, tables_dir, scratch):
    load_table(spark, tables_dir, "spot_ticks").limit(0).write.parquet(f"{scratch}/spot_ticks.parquet")
    load_table(spark, tables_dir, "spot_rate_card").write.parquet(f"{scratch}/spot_rate_card.parquet")
    assert jobs.fill_spot_estimates(spark, scratch).count() == 0


def test_missing_price_columns_fail(spark, tables_dir):
    landed = load_table(spark, tables_dir, "ondemand_history")
    assert read_ondemand(landed.drop("price_per_gpu_hour")).count() == landed.count()
    with pytest.raises(ValueError, match="price_per_accel_hour"):
        read_ondemand(landed.drop("price_per_gpu_hour", "price_per_accel_hour"))


def test_offer_prices_and_latest_spot_day(spark, tables_dir):
    term = "struct<termCode:string,priceDimensions:array<struct<rateCode:string,unit:string,usd:string>>>"
    terms = [[("a", [(None, None, "0.00")]), ("b", [(None, None, "n/a"), (None, None, "\t1.50 ")])], [], None]
    archive = spark.createDataFrame([(i, t) for i, t in enumerate(terms)], f"sku int, terms array<{term}>")
    archive = archive.withColumns({c: F.lit(None).cast("string") for c in
                                   ("region_code", "published_at", "offer_file", "product_family", "instance_type")})
    from acceltide.operators.catalogs import offer_price_history
    assert {r["sku"]: r["price"] for r in offer_price_history(archive).collect()} == {0: 1.5, 1: None, 2: None}
    daily = jobs.collect_aws_spot_daily(spark, tables_dir).toPandas()
    last = daily[daily.date == daily.date.max()]
    got = {r["region"]: (r["rows"], r["min_price"]) for r in jobs.spot_region_breakdown(spark, tables_dir).collect()}
    assert got == {k: (len(g), g.price_per_accel_hour_spot.min()) for k, g in last.groupby("region")}
