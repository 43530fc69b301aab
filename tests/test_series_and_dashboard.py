import datetime as dt

from acceltide.operators import dashboard as dash
from acceltide.operators.timeseries import stress_components, stress_index

START = dt.date(2024, 1, 1)
COLS = ("date date, cloud string, region string, accelerator_type string, accelerator_model string, "
        "median_price_per_accel_hour_ondemand double, median_price_per_accel_hour_spot double, "
        "spot_discount_median double, stress_core double")


def series(spark, prices, cloud="aws", model="H100", region="ALL"):
    rows = [(START + dt.timedelta(days=i), cloud, region, "GPU", model, p, None, None, None)
            for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, COLS)


def test_rate_of_change_and_acceleration(spark):
    comp = stress_components(series(spark, [float(i) for i in range(1, 62)])).orderBy("date").collect()
    assert all(r.roc_30 is None for r in comp[:30])
    assert comp[30].roc_30 == 30.0
    assert all(r.accel_30 is None for r in comp[:60])
    assert comp[60].accel_30 == 0.0
    assert all(r.dd_365 == 0.0 for r in comp)


def stress_values(spark, prices):
    return [r.stress_core for r in stress_index(series(spark, prices)).orderBy("date").collect()]


def test_flat_series_has_no_stress(spark):
    assert stress_values(spark, [3.0] * 40) == [0.0] * 40


def test_stress_small_series(spark):
    got = stress_values(spark, [10.0, 8.0, 9.0, 12.0])
    assert [round(v, 6) for v in got] == [0.0, 0.282843, 0.0, -0.31334]
    # Two more points raise the threshold to 3 values, so the second value drops to 0.
    longer = stress_values(spark, [10.0, 8.0, 9.0, 12.0, 12.0, 12.0])
    assert longer[1] == 0.0


def test_latest_and_series_change(spark):
    s = series(spark, [4.0, 5.0])
    a = dash.latest_price_change(s).first()
    assert (a.latest_price, a.previous_price, a.change_pct) == (5.0, 4.0, 25.0)
    b = dash.series_change(s).first()
    assert (b.current_price, b.change_pct) == (5.0, 25.0)
    one = series(spark, [4.0])
    assert dash.latest_price_change(one).first().change_pct is None
    assert dash.series_change(one).first().change_pct == 0.0
    gap = series(spark, [4.0, None, 5.0])
    assert dash.latest_price_change(gap).first().change_pct is None
    assert dash.series_change(gap).first().change_pct == 25.0


def test_overall_change_pools_clouds(spark):
    s = series(spark, [2.0, 3.0], cloud="aws").unionByName(series(spark, [4.0, 1.0], cloud="gcp"))
    r = dash.overall_change(s).first()
    # Last point: 2024-01-02, ties by cloud -> gcp (1.0); first: 2024-01-01 aws (2.0).
    assert (r.latest_cloud, r.latest_price, r.change_pct, r.direction) == ("gcp", 1.0, -50.0, "down")


def test_overall_change_from_a_price_of_zero(spark):
    row = dash.overall_change(series(spark, [0.0, 2.0])).first()
    assert (row["latest_price"], row["change_pct"], row["direction"]) == (2.0, None, "up")


def test_region_scope_is_a_substring_test(spark):
    rows = [series(spark, [1.0], region=r) for r in ["us-east-1", "australiaeast", "eu-west-1", "ALL", None]]
    df = rows[0]
    for r in rows[1:]:
        df = df.unionByName(r)
    assert sorted(r.region for r in dash.region_scope(df).collect()) == ["ALL", "australiaeast", "us-east-1"]


def test_available_models_default(spark):
    s = series(spark, [1.0], model="T4").unionByName(series(spark, [1.0], model="A100"))
    assert [(r.accelerator_model, r.is_default) for r in dash.available_models(s).collect()] == [
        ("A100", True), ("T4", False)]
    s2 = s.unionByName(series(spark, [1.0], model="H100"))
    assert [r.accelerator_model for r in dash.available_models(s2).collect() if r.is_default] == ["H100"]


def test_labels(spark):
    from acceltide.functions.labels import change_label, headline_label, hourly_label, range_label
    df = spark.createDataFrame([(12.29, 1500.0, 0.526, 12.5), (None, 12.4, None, -3.0)],
                               "p double, big double, lo double, c double")
    rows = df.select(hourly_label("p"), headline_label("big"), range_label("lo", "p"), change_label("c")).collect()
    assert [tuple(r) for r in rows] == [("$12.29/hr", "$1.5K", "$0.526-$12.290", "12.5% ↑"),
                                        ("N/A", "$12", "No pricing", "3.0% ↓")]


def test_price_cards_and_table(spark):
    s = series(spark, [4.0, 5.0])
    card = dash.price_cards(s).first()
    assert (card.price_label, card.change_label, card.direction) == ("$5.00/hr", "25.0% ↑", "up")
    table = [tuple(r) for r in dash.price_table(s).collect()]
    assert table == [("2024-01-01", "aws", "H100", "$4.00"), ("2024-01-02", "aws", "H100", "$5.00")]


def test_spot_discount_by_region_matches_pandas(spark):
    import pandas as pd

    from acceltide.operators.reports import spot_discount_by_region
    rows = [(START + dt.timedelta(days=i), "aws", r, "GPU", "H100", 3.0, 1.0, d, 0.0)
            for i, (r, d) in enumerate([("us-east-1", 0.5), ("us-east-1", 0.7), ("us-east-1", 0.6),
                                        ("us-east-1", 0.9), ("eu-west-1", -0.2), ("eu-west-1", None)])]
    df = spark.createDataFrame(rows, COLS)
    got = {r.region: r for r in spot_discount_by_region(df).collect()}
    pdf = pd.DataFrame(rows, columns=[c.split()[0] for c in COLS.split(", ")]).dropna(subset=["spot_discount_median"])
    for region, g in pdf.groupby("region"):
        r = got[region]
        assert (r.days_with_spot, r.median_discount, r.min_discount, r.max_discount) == (
            len(g), g.spot_discount_median.median(), g.spot_discount_median.min(), g.spot_discount_median.max())


def test_dashboard_page_reads_the_stored_summary(spark, scratch):
    rows = [("2024-05-01", "aws", "ALL", "GPU", "H100", 4.0, 2.0), ("2024-05-02", "aws", "ALL", "GPU", "H100", 5.0, None),
            ("2024-05-02", "gcp", "ALL", "GPU", "H100", 8.0, None), ("2024-05-02", "aws", "us-east-1", "GPU", "H100", 1.0, 1.0),
            ("2024-05-02", "gcp", "ALL", "TPU", "TPU-v4", 3.0, None)]
    names = ["date", "cloud", "region", "accelerator_type", "accelerator_model",
             "median_price_per_accel_hour_ondemand", "median_price_per_accel_hour_spot"]
    kinds = ["string"] * 5 + ["double"] * 2
    summary = spark.createDataFrame(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True)))
    summary.write.parquet(f"{scratch}/summary")
    from acceltide.plans.jobs import dashboard_page
    got = {tuple(r[:3]): tuple(r[3:]) for r in dashboard_page(spark, "no/tables", f"{scratch}/summary").collect()}
    assert got == {
        ("ondemand", "H100", "aws"): ("2024-05-02", 5.0, 25.0, 5.0, 25.0, 8.0, 100.0, 2),
        ("ondemand", "H100", "gcp"): ("2024-05-02", 8.0, None, 8.0, 0.0, 8.0, 100.0, 1),
        ("spot", "H100", "aws"): ("2024-05-02", None, None, 2.0, 0.0, 2.0, 0.0, 1),
        ("spot", "H100", "gcp"): ("2024-05-02", None, None, None, None, 2.0, 0.0, 0)}
