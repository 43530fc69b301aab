import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from acceltide.operators import quality as q
from acceltide.operators.merge import merge_spot
from acceltide.operators.quantiles import LERP, MIDPOINT, group_quantiles
from acceltide.operators.summary import price_summary, spot_summary

D = dt.date(2024, 1, 1)


def obs(spark, rows):
    """rows: (region, price) or (region, price, model); made-up observations."""
    data = [(D, "aws", r[0], "GPU", r[2] if len(r) > 2 else "H100", 1.0, r[1]) for r in rows]
    return spark.createDataFrame(data, "date date, cloud string, region string, accelerator_type string, "
                                       "accelerator_model string, accelerator_count double, "
                                       "price_per_accel_hour double")


def kept(spark, prices):
    df = q.clean_prices(obs(spark, [("r", p) for p in prices]), "price_per_accel_hour")
    return sorted(r[0] for r in df.select("price_per_accel_hour").collect())


def test_invalid_prices_dropped(spark):
    assert kept(spark, [None, float("nan"), float("inf"), 0.0, -1.0, 2.0]) == [2.0]


@pytest.mark.parametrize("prices,expected", [
    ([1, 2, 3, 4, 100], [1, 2, 3, 4]),
    ([1, 2, 3, 4, 7], [1, 2, 3, 4, 7]),
    ([1, 2, 100], [1, 2, 100]),
    ([5, 5, 5, 5, 6], [5, 5, 5, 5]),
])
def test_iqr_rule(spark, prices, expected):
    assert kept(spark, [float(p) for p in prices]) == [float(p) for p in expected]


def test_iqr_bounds_and_null_keys(spark):
    df = obs(spark, [("r", 1.0), ("r", 2.0), ("r", 3.0), ("r", 4.0), ("r", 100.0), (None, 5.0)])
    out = q.iqr_outliers(df, "price_per_accel_hour").collect()
    assert [(r.price_per_accel_hour, r.lower_bound, r.upper_bound) for r in out] == [(100.0, -1.0, 7.0)]
    audit = q.cleaning_audit(df, "price_per_accel_hour").first().asDict()
    assert audit == {"initial_rows": 6, "invalid_rows": 0, "null_key_rows": 1, "outlier_rows": 1,
                     "final_rows": 4, "retained_pct": pytest.approx(400 / 6)}


def test_cleaning_keeps_repeated_rows_and_is_order_free(spark):
    rows = [("r", 1.0), ("r", 1.0), ("r", 2.0), ("r", 2.0), ("r", 2.5), ("r", 9.0)]
    a = kept(spark, [p for _, p in rows])
    random.Random(3).shuffle(rows)
    b = kept(spark, [p for _, p in rows])
    assert a == b == [1.0, 1.0, 2.0, 2.0, 2.5]


def test_summary_quantiles_and_all_rollup(spark):
    df = obs(spark, [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 10.0)])
    rows = {r.region: r for r in price_summary(df).collect()}
    assert (rows["a"].num_instances, rows["a"].median_price_per_accel_hour_ondemand) == (3, 2.0)
    assert rows["ALL"].num_instances == 4
    assert rows["ALL"].median_price_per_accel_hour_ondemand == 2.5
    four = {r.region: r for r in price_summary(obs(spark, [("a", float(i)) for i in (1, 2, 3, 4)])).collect()}
    assert (four["a"].p10_price_per_accel_hour_ondemand, four["a"].median_price_per_accel_hour_ondemand,
            four["a"].p90_price_per_accel_hour_ondemand) == (1.3, 2.5, 3.7)


def test_quantiles_match_numpy_and_pandas(spark):
    rng = np.random.default_rng(11)
    data = []
    for g in range(60):
        n = int(rng.integers(1, 40))
        # Prices on a coarse grid: many repeats and interpolation ties.
        data += [(g, float(rng.integers(1000, 1400)) / 800) for _ in range(n)]
    df = spark.createDataFrame(data, "g int, p double")
    got = {r.g: r for r in group_quantiles(df, ["g"], "p", [("q10", 0.1, LERP), ("q75", 0.75, LERP),
                                                           ("med", 0.5, MIDPOINT)]).collect()}
    pdf = pd.DataFrame(data, columns=["g", "p"])
    for g, grp in pdf.groupby("g"):
        assert got[g].n == len(grp)
        assert got[g].q10 == grp.p.quantile(0.1)
        assert got[g].q75 == grp.p.quantile(0.75)
        assert got[g].med == pdf[pdf.g == g].groupby("g").p.median().iloc[0]


def test_spot_discount_and_left_join(spark):
    od = price_summary(obs(spark, [("a", 3.0), ("b", 2.0), ("c", 4.0)]))
    spot_rows = spark.createDataFrame(
        [(D, "aws", "a", "GPU", "H100", 1.0), (D, "aws", "b", "GPU", "H100", 3.0),
         (D, "aws", "z", "GPU", "H100", 1.0)],
        "date date, cloud string, region string, accelerator_type string, accelerator_model string, "
        "price_per_accel_hour_spot double")
    merged = {r.region: r for r in merge_spot(od, spot_summary(spot_rows)).collect()}
    assert set(merged) == {"a", "b", "c", "ALL"}
    a, b, c = merged["a"], merged["b"], merged["c"]
    assert (a.spot_discount_median, a.spot_spread_abs, a.spot_spread_pct) == (0.6667, 2.0, 66.67)
    assert (b.spot_discount_median, b.spot_spread_abs, b.spot_spread_pct) == (-0.5, -1.0, -50.0)
    assert (c.median_price_per_accel_hour_spot, c.spot_discount_median, c.spot_spread_abs,
            c.spot_spread_pct) == (None, None, None, None)


def test_validation_rules_differ(spark):
    od = spark.createDataFrame(
        [("r", "m", None, 2.0), ("r", "m", 1.0, float("inf")), ("r", "m", 0.0, 2.0),
         (None, "m", 1.0, 2.0), ("r", None, 1.0, 2.0), ("r", "m", 1.0, -1.0)],
        "region string, accelerator_model string, accelerator_count double, price_per_accel_hour double")
    od = od.selectExpr("*", "'aws' as cloud", "'GPU' as accelerator_type", "date'2024-01-01' as date")
    valid, bad = q.validate_ondemand(od)
    assert valid.count() == 1
    assert sorted(r.reason for r in bad.collect()) == ["count", "model", "price", "price", "region"]
    spot = spark.createDataFrame(
        [(None, 1.0, 1.0, "m", "t", "r"), (1.0, float("inf"), float("inf"), "m", "t", None),
         (1.0, 0.0, 1.0, "m", "t", "r"), (1.0, 1.0, 1.0, None, "t", "r")],
        "accelerator_count double, price_hour_spot double, price_per_accel_hour_spot double, "
        "accelerator_model string, instance_type string, region string")
    spot = spot.selectExpr("*", "'x' as timestamp_utc", "'aws' as cloud", "'spot' as pricing_type",
                           "'GPU' as accelerator_type")
    assert q.validate_spot(spot).count() == 1


def test_high_price_alerts_threshold(spark):
    df = spark.createDataFrame([(200.0,), (200.01,), (float("nan"),), (float("inf"),), (None,)],
                               "price_per_accel_hour double")
    assert sorted(r[0] for r in q.high_price_alerts(df).collect()) == [200.01, float("inf")]


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1.0,)], "price_per_accel_hour double")
    with pytest.raises(ValueError, match="missing required columns"):
        q.clean_prices(df, "price_per_accel_hour")
