"""Outages and monthly costs of spot pools against plain loops."""

from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from acceltide.operators.spot_pools import POOL, monthly_cost, outages_at_bid
from acceltide.plans import jobs

TICKS = "region string, availability_zone string, instance_type string, product_description string, spot_price double, tick_time timestamp, fetched_at timestamp"
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def polls():
    """Ticks of a few pools, some delivered twice, some without a price or at zero."""
    pick, rows = Random(2), []
    for pool in range(12):
        at = datetime(2024, 1, 30, 5)
        for _ in range(pick.choice([1, 2, 30])):
            at += pick.choice([HOUR / 3, 7 * HOUR, 900 * HOUR, timedelta(microseconds=1)])
            price = pick.choice([1.0, 1.0, 2.5, 0.125, 3.0, None, 0.0])
            row = ("r", f"z{pool % 5}", f"t{pool % 3}", f"p{pool}", price, at)
            rows += [(*row, at + k * HOUR) for k in range(pick.choice([1, 2]))]
    return rows


def steps(rows):
    """Start, end and price of each step, per pool."""
    pools = defaultdict(dict)
    for row in rows:
        if row[4]:
            pools[row[:4]][row[5]] = row[4]
    for pool, prices in pools.items():
        times = sorted(prices)
        yield pool, [(a, b, prices[a]) for a, b in zip(times, [*times[1:], times[-1]], strict=True)]


def test_outages_equal_a_loop(spark, polls):
    bids = {"t0": 1.0, "t1": 2.5, "t9": 1.0}
    expected = {}
    for pool, found in steps(polls):
        if pool[2] in bids:
            runs, lost = [], False
            for start, end, price in found:
                above = price > bids[pool[2]]
                if above and not lost:
                    runs.append(timedelta())
                if above:
                    runs[-1] += end - start
                lost = above
            expected[pool] = (bids[pool[2]], len(found), len(runs), (found[-1][1] - found[0][0]) / HOUR,
                              sum(runs, timedelta()) / HOUR, max(runs, default=timedelta()) / HOUR)
    card = spark.createDataFrame([(k, v, "2024-01-01", None) for k, v in bids.items()],
                                 "instance_type string, spot_price_hour double, effective_from string, note string")
    rows = outages_at_bid(spark.createDataFrame(polls, TICKS), card).collect()
    assert {tuple(r)[:4]: pytest.approx(tuple(r)[4:]) for r in rows} == expected


def test_monthly_cost_equals_a_loop(spark, polls):
    expected = {}
    for pool, found in steps(polls):
        months = defaultdict(list)
        for start, end, price in found:
            while start < end:
                border = datetime(start.year + start.month // 12, start.month % 12 + 1, 1)
                months[start.date().replace(day=1)].append(((min(border, end) - start) / HOUR, price))
                start = min(border, end)
        for month, parts in months.items():
            hours, cost = sum(h for h, _ in parts), sum(h * p for h, p in parts)
            spread = (sum(h * (p - cost / hours) ** 2 for h, p in parts) / hours) ** .5
            held = [p for _, p in parts]
            expected[*pool, month] = (hours, cost, cost / hours, round(spread, 4), min(held), max(held))
    rows = monthly_cost(spark.createDataFrame(polls, TICKS)).collect()
    assert {tuple(r)[:5]: pytest.approx(tuple(r)[5:], abs=1e-9) for r in rows} == expected


def test_laws_hold_on_landed_ticks(spark, data_root):
    folder = f"{data_root}/sf0.001"
    outages = jobs.spot_outages_at_bid(spark, folder)
    assert outages.where("longest_outage_hours > hours_lost or hours_lost > hours_observed").count() == 0
    hours = jobs.spot_monthly_cost(spark, folder).groupBy(*POOL).sum("hours").withColumnRenamed("sum(hours)", "hours")
    both = outages.join(hours, POOL)
    assert both.count() > 0 and both.where("abs(hours - hours_observed) > 1e-6").count() == 0
