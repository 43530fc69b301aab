"""Spot discounts on all clouds and catalog download runs against plain loops."""

from datetime import date, datetime
from random import Random
from statistics import median

import pytest

from acceltide.operators.discounts import SERIES, spot_discounts
from acceltide.operators.page_runs import run_audit
from acceltide.plans import jobs


def test_discount_uses_the_price_in_force(spark):
    pick = Random(4)
    rows = {kind: [(date(2024, 1, pick.randrange(1, 29)), "aws", pick.choice("ab"), "GPU", pick.choice("xy"), pick.choice([1.0, 2.0, 4.5]))
                   for _ in range(40)] for kind in ("spot", "ondemand")}
    schema = "date date, cloud string, region string, accelerator_type string, accelerator_model string, price double"
    found = spot_discounts(*[spark.createDataFrame(rows[k], schema) for k in ("spot", "ondemand")]).collect()
    expected = {}
    for key in {r[:5] for r in rows["spot"]}:
        spot = [r[5] for r in rows["spot"] if r[:5] == key]
        days = [r[0] for r in rows["ondemand"] if r[1:5] == key[1:] and r[0] <= key[0]]
        price = median(r[5] for r in rows["ondemand"] if r[:5] == (max(days), *key[1:])) if days else None
        expected[key] = (len(spot), median(spot), max(days, default=None), price, price and round(1 - median(spot) / price, 4))
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == expected


def test_all_clouds_have_spot_rows(spark, data_root, scratch):
    found = jobs.multicloud_spot_discount(spark, f"{data_root}/sf0.01", f"{scratch}/spot")
    assert found.groupBy("date", *SERIES).count().where("count > 1").count() == 0
    stored = spark.read.parquet(f"{scratch}/spot").groupBy("cloud").count().collect()
    assert {r["cloud"] for r in stored} == {"aws", "azure", "gcp"}
    assert found.agg({"spot_rows": "sum"}).first()[0] == sum(r["count"] for r in stored)


def pages(links):
    return [("c", page, to, 2, datetime(2024, 1, 1 + k % 28)) for k, (page, to) in enumerate(links)]


def runs_of(links):
    """Runs by joining the sets of linked pages one link after another."""
    run = {page: {page} for page, _ in links}
    for page, to in links:
        if to in run and run[page] is not run[to]:
            run[page] |= run[to]
            for other in run[to]:
                run[other] = run[page]
    return {min(r): r for r in run.values()}


@pytest.mark.parametrize("seed", range(4))
def test_runs_of_any_shape(spark, seed):
    pick = Random(seed)
    names = [f"p{k:03}" for k in pick.sample(range(1000), 90)]
    chain = [*zip(names[:30], names[1:30] + [None], strict=True)]
    circle = [*zip(names[30:37], names[31:37] + [names[30]], strict=True)]
    others = [(n, pick.choice([None, "gone", "lost", *names])) for n in names[37:]]
    links = chain + circle + (others if seed else [])
    found = run_audit(spark.createDataFrame(pages(links), "cloud string, page string, next string, entries long, fetched_at timestamp"))
    result = {r["run_id"]: (r["pages"], r["entries"], r["missing_pages"], r["complete"]) for r in found.collect()}
    expected = {}
    for first, members in runs_of(links).items():
        nexts = [to for page, to in links if page in members]
        missing = {to for to in nexts if to is not None and to not in names}
        expected[first] = (len(members), 2 * len(members), len(missing), None in nexts and not missing)
    assert result == expected


def test_runs_cover_all_landed_pages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {r["cloud"]: r["sum(pages)"] for r in jobs.catalog_run_audit(spark, folder).groupBy("cloud").sum("pages").collect()}
    assert found == {"azure": spark.read.parquet(f"{folder}/azure_price_pages.parquet").count(),
                     "gcp": spark.read.parquet(f"{folder}/gcp_sku_pages.parquet").count()}
