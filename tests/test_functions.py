import numpy as np

from acceltide.functions.classify import classify_aws, classify_azure, classify_gcp
from acceltide.functions.numeric import parse_decimal, round_half_even
from acceltide.functions.timestamps import ZULU_OR_OFFSET, parse_collection_time, parse_mixed_date, parse_utc_stamp


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_round_half_even_matches_numpy(spark):
    rng = np.random.default_rng(7)
    # Values on a 1e-5 grid, so many sit exactly on rounding ties.
    vals = [float(v) / 100000 for v in rng.integers(0, 10_000_000, 2000)]
    got = [r[0] for r in one_col(spark, vals, "double").select(round_half_even("x", 4)).collect()]
    assert got == [float(np.round(v, 4)) for v in vals]


def test_parse_decimal(spark):
    rows = one_col(spark, ["1.5", " 2.25 ", "", "n/a", None, "0", "0.0", "pending", "1e3", ".5"])
    got = [r[0] for r in rows.select(parse_decimal("x")).collect()]
    assert got == [1.5, 2.25, None, None, None, 0.0, 0.0, None, None, 0.5]


def test_collection_time_layouts(spark):
    rows = one_col(spark, ["2024-01-02T03:04:05.123456", "2024-01-02 03:04:05", "2024-01-02T03:04:05",
                           "n/a", "2024-02-30 00:00:00", "2024/01/02 03:04:05"])
    got = [r[0] for r in rows.select(parse_collection_time("x").cast("string")).collect()]
    assert got == ["2024-01-02 03:04:05.123456", "2024-01-02 03:04:05", "2024-01-02 03:04:05",
                   None, None, None]


def test_utc_stamp_drops_z_after_offset(spark):
    rows = one_col(spark, ["2024-01-02T00:00:00Z", "2024-01-02T06:00:00.5+00:00Z",
                           "2024-01-02T06:00:00.5+00:00", "garbage"])
    got = [r[0] for r in rows.select(parse_utc_stamp("x", ZULU_OR_OFFSET).cast("string")).collect()]
    assert got == ["2024-01-02 00:00:00", "2024-01-02 06:00:00.5", "2024-01-02 06:00:00.5", None]


def test_mixed_dates(spark):
    rows = one_col(spark, ["2024-03-01", "2024/03/01", "2024-03-01 00:00:00", "01.03.2024", ""])
    got = [r[0] for r in rows.select(parse_mixed_date("x").cast("string")).collect()]
    assert got == ["2024-03-01", "2024-03-01", "2024-03-01", None, None]


def classify(spark, values, fn):
    df = one_col(spark, values).select(fn("x").alias("c"))
    return [(r.c.accelerator_model, r.c.accelerator_count) for r in df.collect()]


def test_aws_prefix_rules(spark):
    got = classify(spark, ["g6e.xlarge", None, "r5.large", "G5.XLARGE", "p5e.48xlarge", "p3dn.24xlarge", "p5.48xlarge",
                           "p3.16xlarge"], classify_aws)
    assert got == [("L40S", 1), (None, 0), (None, 0), ("A10G", 1), ("H200", 8), ("V100", 8), ("H100", 8), ("V100", 1)]


def test_azure_exact_then_substring(spark):
    got = classify(spark, ["Standard_NC6s_v3", "NC6s_v3 Low Priority", "NV6ads_A10_v5",
                           "NV6ads_A10_v5 Spot", "NC6s v3", "   ", "Standard_ND96isr_H100_v5"],
                   classify_azure)
    assert got == [("V100", 1), ("V100", 1), ("A10", 1), ("M60", 0.5), (None, 0), (None, 0),
                   ("H100", 8)]


def test_gcp_gated_rules(spark):
    df = spark.createDataFrame(
        [("Nvidia Tesla T4 GPU", "Compute"), ("Nvidia L40S GPU", "Compute"),
         ("Nvidia P4 GPU", "Compute"), ("Cloud TPU v5e", "TPU"), ("Cloud TPU v6e", "TPU"),
         ("TPU v3 pod", None), ("Storage PD", "Storage"), (None, "Compute")], "d string, f string")
    got = [(r.c.accelerator_type, r.c.accelerator_model, r.c.accelerator_count)
           for r in df.select(classify_gcp("d", "f").alias("c")).collect()]
    assert got == [("GPU", "T4", 1), ("GPU", "L4", 1), (None, None, 0), ("TPU", "TPUv5e", 1),
                   (None, None, 0), ("TPU", "TPUv3", 1), (None, None, 0), (None, None, 0)]


def test_spot_stamps_are_utc_or_null(spark):
    texts = ["2024-05-01T10:00:00", "2024-05-01T10:00:00.25Z", "2024-05-01T10:00:00+00:00", "2024-05-01T10:00:00+00:00Z",
             "2024-05-01T10:00:00+02:00", "2024-05-01 10:00:00", "soon", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_utc_stamp("t").cast("string"), parse_utc_stamp("t", ZULU_OR_OFFSET).cast("string")).collect()
    ten = "2024-05-01 10:00:00"
    assert [r[0] for r in rows] == [ten, f"{ten}.25", *[None] * 6]
    assert [r[1] for r in rows] == [ten, f"{ten}.25", ten, ten, *[None] * 4]
