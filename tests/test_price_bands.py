"""Price bands from stored day summaries against exact ranks in each window."""

import math

import pandas as pd

from acceltide.operators.bands import price_bands, store_days
from acceltide.plans import jobs


def check(found, rows):
    """Every band holds a price of about its rank, and SKU counts are close."""
    rows = rows.assign(date=pd.to_datetime(rows.date))
    series = {k: g for k, g in rows.groupby(["cloud", "accelerator_model"], dropna=False)}
    assert len(found) == len(rows.drop_duplicates(["date", "cloud", "accelerator_model"])) > 0
    for row in found:
        end, group = pd.Timestamp(row["date"]), series[row["cloud"], row["accelerator_model"]]
        window = group[(group.date <= end) & (group.date > end - pd.Timedelta(days=365))]
        prices, n = window.price_per_accel_hour.sort_values().to_numpy(), len(window)
        assert row["num_instances"] == n
        assert abs(row["approx_skus"] - window.sku.nunique()) <= 0.05 * window.sku.nunique()
        for column, q in (("approx_p10", .1), ("approx_median", .5), ("approx_p90", .9)):
            low, high = prices.searchsorted(row[column]) + 1, prices.searchsorted(row[column], "right")
            assert low <= high  # one of the window's prices
            assert low - n / 100 - 1 <= math.ceil(q * n) <= high + n / 100 + 1


def test_bands_of_the_landed_history(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    rows = jobs.clean_ondemand(spark, folder).select("date", "cloud", "accelerator_model", "sku", "price_per_accel_hour")
    check(jobs.price_bands(spark, folder, f"{scratch}/days").collect(), rows.toPandas())


def test_days_may_come_one_by_one(spark, scratch):
    rows = [(f"2024-0{1 + k // 4}-{10 + k % 4}", "aws", "T4", f"s{k % 5}", 1.0 + k % 7) for k in range(12)]
    rows = spark.createDataFrame(rows + rows[:3], "date string, cloud string, accelerator_model string, sku string, price_per_accel_hour double")
    rows = rows.withColumn("date", rows["date"].cast("date"))
    for day in [r[0] for r in rows.select("date").distinct().collect()]:
        store_days(spark, rows.where(rows["date"] == day), f"{scratch}/one")
    store_days(spark, rows.where("month(date) = 2"), f"{scratch}/one")  # again
    store_days(spark, rows, f"{scratch}/all")
    found = [sorted(map(tuple, price_bands(spark.read.parquet(f"{scratch}/{n}")).collect())) for n in ("one", "all")]
    assert found[0] == found[1]
    check(price_bands(spark.read.parquet(f"{scratch}/one")).collect(), rows.toPandas())
