"""Queries without reference SQL, checked against brute-force pandas versions
on the sf0.01 tables."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from acceltide.plans import jobs
from acceltide.sources.ondemand import FAMILY_COLUMNS


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def rank_ok(values, estimate, q):
    """The estimate is a value of the group whose rank lies within n/100 + 1 of ceil(q*n)."""
    v = np.sort(np.asarray(values))
    n = len(v)
    target = math.ceil(q * n)
    ranks = np.nonzero(v == estimate)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - target)) <= n / 100 + 1


def test_approx_price_summary_rank_bounds(spark, tables_dir):
    approx = jobs.approx_price_summary(spark, tables_dir).toPandas()
    clean = jobs.clean_ondemand(spark, tables_dir).toPandas()
    key = ["date", "cloud", "region", "accelerator_type", "accelerator_model"]
    groups = {k: g.price_per_accel_hour.values for k, g in clean.groupby(key)}
    alls = {k: g.price_per_accel_hour.values
            for k, g in clean.groupby(["date", "cloud", "accelerator_type", "accelerator_model"])}
    for r in approx.itertuples():
        vals = alls[(r.date, r.cloud, r.accelerator_type, r.accelerator_model)] if r.region == "ALL" else \
            groups[(r.date, r.cloud, r.region, r.accelerator_type, r.accelerator_model)]
        assert r.num_instances == len(vals)
        assert r.approx_p10 <= r.approx_median <= r.approx_p90
        for q, est in [(0.1, r.approx_p10), (0.5, r.approx_median), (0.9, r.approx_p90)]:
            assert rank_ok(vals, est, q)


def test_approx_daily_spot_rank_bounds(spark, tables_dir):
    approx = jobs.approx_daily_spot(spark, tables_dir).toPandas()
    ticks = jobs.dedupe_spot_ticks(spark, tables_dir).toPandas().dropna(subset=["spot_price"])
    ticks["date"] = ticks.tick_time.dt.date
    groups = {k: g.spot_price.values for k, g in
              ticks.groupby(["region", "instance_type", "product_description", "date"])}
    assert len(approx) == len(groups)
    for r in approx.itertuples():
        vals = groups[(r.region, r.instance_type, r.product_description, r.date)]
        assert r.num_samples == len(vals) and rank_ok(vals, r.approx_median_price, 0.5)


def test_approx_distinct_skus_within_five_percent(spark, tables_dir):
    got = jobs.approx_distinct_skus(spark, tables_dir).toPandas()
    obs = jobs.read_ondemand(spark, tables_dir).toPandas()
    exact = {}
    for (cloud, region), g in obs.groupby(["cloud", "region"], dropna=False):
        key = (None if pd.isna(cloud) else cloud, None if pd.isna(region) else region)
        exact[key] = (g.sku.nunique(), len(g))
    assert len(got) == len(exact)
    for r in got.itertuples():
        n, rows = exact[(None if pd.isna(r.cloud) else r.cloud, None if pd.isna(r.region) else r.region)]
        assert r.rows == rows and abs(r.approx_skus - n) <= 0.05 * n


def test_price_histogram_laws(spark, tables_dir):
    hist = jobs.price_histogram(spark, tables_dir).toPandas()
    clean = jobs.clean_ondemand(spark, tables_dir).toPandas()
    rows = clean[(clean.price_per_accel_hour > 0) & clean.accelerator_model.isin(["H100", "A100", "V100", "T4"])]
    for cloud, g in rows.groupby("cloud"):
        h = hist[hist.cloud == cloud].sort_values("bin")
        assert list(h.bin) == list(range(20)) and h.rows.sum() == len(g)
        lo, hi = g.price_per_accel_hour.min(), g.price_per_accel_hour.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / 20
        expected = [0] * 20
        for p in g.price_per_accel_hour:
            b = next(b for b in range(20) if lo + b * w <= p < lo + (b + 1) * w or (b == 19 and p <= hi))
            expected[b] += 1
        assert list(h.rows) == expected


def test_schema_drift_and_cloud_labels(spark, tables_dir):
    raw = pd.read_parquet(os.path.join(tables_dir, "ondemand_history.parquet"))
    values = pq.read_table(f"{tables_dir}/ondemand_history.parquet")  # here a NaN is a value
    name = raw.source_file.str.split("/").str[-1]
    family = np.select([name.str.startswith("aws_gpu_prices_"), name.str.startswith("azure_gpu_prices_"),
                        name.str.startswith("gcp_accel_prices_")], ["aws", "azure", "gcp"], default=None)
    raw = raw.assign(_family=family)
    expected = set()
    for (f, fam), g in raw.groupby(["source_file", "_family"], dropna=False):
        for c in raw.columns:
            if c in ("source_file", "_family") or (fam in FAMILY_COLUMNS and c in FAMILY_COLUMNS[fam]):
                continue
            n = len(g) - values[c].take(g.index.to_numpy()).null_count
            if n > 0:
                expected.add((f, c, n))
    got = {tuple(r) for r in jobs.schema_drift_report(spark, tables_dir).collect()}
    assert got == expected
    current = raw[raw.gpu_model.isna() & raw.num_gpus.isna() & raw.price_per_gpu_hour.isna()]
    bad = current[current.cloud.isna() | (current.cloud != current._family)]
    exp_labels = {(f, fam, c, len(g)) for (f, fam, c), g in
                  bad.groupby(["source_file", "_family", "cloud"], dropna=False)}
    exp_labels = {(f, fam, None if isinstance(c, float) else c, n) for f, fam, c, n in exp_labels}
    got_labels = {tuple(r) for r in jobs.check_cloud_labels(spark, tables_dir).collect()}
    assert got_labels == exp_labels
