"""Prices restated with published GPU counts."""

from statistics import median

from acceltide.operators.gpu_counts import published_counts, restated_summary
from acceltide.plans import jobs

PRODUCTS = "attributes struct<instanceType string, gpu string>"
LANDED = ("source_file string, timestamp_utc string, cloud string, region string, instance_type string, accelerator_type string, "
          "accelerator_model string, accelerator_count double, price_hour_ondemand double, price_per_accel_hour double")


def product(kind, gpu):
    return ((kind, gpu),)


def test_most_frequent_count_wins_and_ties_go_to_the_larger(spark):
    stated = [("a.1", " 8 "), ("A.1", "8"), ("a.1", "4"), ("b.1", "1"), ("b.1", "2"), ("c.1", "0"), ("c.1", "NA"), ("c.1", None),
              (None, "8"), ("d.1", "0"), ("d.1", "0.5")]
    found = published_counts(spark.createDataFrame([product(*s) for s in stated], PRODUCTS))
    assert {tuple(r) for r in found.collect()} == {("a.1", 8.0), ("b.1", 2.0), ("d.1", 0.5)}


def test_published_counts_replace_assumed_ones(spark):
    def row(kind, hour, landed, region="us-east-1", file="aws_gpu_prices_2024-01-01.csv"):
        return (file, "2024-01-01T00:00:00", "aws", region, kind, "GPU", "V100", 1.0, hour, landed)

    rows = [row("P3.16xlarge", 24.0, 24.0), row("p3.16xlarge", 24.0, 24.0, "eu-west-1"), row("p3.2xlarge", 3.5, 3.5),
            row("p3.16xlarge", None, 24.0), row("p3.16xlarge", float("nan"), 24.0),
            row("p3.16xlarge", 24.0, 24.0, file="azure_gpu_prices_2024-01-01.csv")]
    found = restated_summary(spark.createDataFrame(rows, LANDED), spark.createDataFrame([product("p3.16xlarge", "8")], PRODUCTS))
    result = {r["region"]: tuple(r)[5:8] + (r["landed_median"],) for r in found.collect()}
    assert result == {"us-east-1": (2, 1, 3.25, 24.0), "eu-west-1": (1, 1, 3.0, 24.0),
                      "ALL": (3, 2, median([3.0, 3.0, 3.5]), 24.0)}


def test_without_published_counts_the_summary_stays(spark, data_root):
    folder = f"{data_root}/sf0.001"
    landed = jobs.load_table(spark, folder, "ondemand_history")
    same = restated_summary(landed, spark.createDataFrame([], PRODUCTS))
    assert same.count() > 0
    assert same.where("restated_rows > 0 or not median_price_per_accel_hour_ondemand <=> landed_median").count() == 0
