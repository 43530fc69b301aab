"""What was known of daily spot prices, and zone moves, against plain loops."""

from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from acceltide.operators import spot_pools
from acceltide.operators.spot import collect_spot_daily
from acceltide.operators.spot_pools import zone_moves
from acceltide.operators.spot_revisions import DAY, price_revisions
from acceltide.plans import jobs

TICKS = "region string, availability_zone string, instance_type string, product_description string, spot_price double, tick_time timestamp, fetched_at timestamp"


def test_revisions_give_the_table_known_at_any_time(spark):
    """Deliveries repeat ticks, change their prices and take prices away."""
    pick, start = Random(3), datetime(2024, 3, 1)
    ticks = [("us-east-1", pick.choice("ab"), pick.choice(["p3.2xlarge", "g4dn.xlarge"]), "Linux/UNIX",
              start + timedelta(hours=7 * k)) for k in range(14)]
    polls = [start + timedelta(days=k) for k in range(1, 9)]
    rows = [(*t[:4], pick.choice([1.0, 1.0, 2.0, 3.5, None, 0.0]), t[4], poll)
            for t in ticks for poll in polls for _ in range(pick.choice([0, 1, 1, 2]))]
    polled = spark.createDataFrame(rows, TICKS)
    found = [tuple(r) for r in price_revisions(polled).collect()]
    for moment in polls:
        known = {tuple(r) for r in collect_spot_daily(polled.where(F.col("fetched_at") <= F.lit(moment)))
                 .select(*DAY, "price_hour_spot", "num_samples").collect()}
        assert {(*r[:3], *r[5:]) for r in found
                if r[5] is not None and r[3] <= moment and (r[4] is None or r[4] > moment)} == known
    values = defaultdict(list)
    for r in sorted(found, key=lambda r: r[:4]):
        values[r[:3]].append(r[3:])
    for one in values.values():
        assert one[0][2] is not None and one[-1][1] is None
        assert all(a[1] == b[0] and a[2:] != b[2:] for a, b in zip(one, one[1:], strict=False))
    assert any(r[5] is None and r[6] == 0 for r in found)


def test_present_revisions_are_the_daily_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    now = jobs.spot_price_revisions(spark, folder).where("known_until is null and price_hour_spot is not null")
    daily = collect_spot_daily(jobs.ticks(spark, folder)).select(*DAY, "price_hour_spot", "num_samples")
    assert {tuple(r) for r in now.select(*daily.columns).collect()} == {tuple(r) for r in daily.collect()}


def test_zone_moves_equal_a_loop(spark):
    pick, start, rows = Random(8), datetime(2024, 1, 1), []
    for group in range(15):
        for zone in "abcd"[:pick.choice([1, 2, 4])]:
            for _ in range(pick.choice([1, 3, 12])):
                at = start + timedelta(hours=pick.randrange(40))
                rows.append(("r", zone, f"t{group}", "p", pick.choice([0.1, 0.3, 0.7]), at, at))
    prices = defaultdict(lambda: defaultdict(dict))
    for _, zone, kind, _, price, at, _ in rows:
        old = prices[kind][zone].get(at, 0)
        prices[kind][zone][at] = max(price, old)
    expected = {}
    for kind, zones in prices.items():
        begin, end = max(min(t) for t in zones.values()), max(max(t) for t in zones.values())
        hours = int((end - begin) / timedelta(hours=1))
        if len(zones) < 2 or not hours:
            continue
        cost, moving, leaders = dict.fromkeys(sorted(zones), 0), 0, []
        for hour in range(hours):
            now = {z: t[max(a for a in t if a <= begin + timedelta(hours=hour))] for z, t in zones.items()}
            for z, price in now.items():
                cost[z] += round(10 * price)
            moving += min(now.values())
            leaders.append(min((p, z) for z, p in now.items())[1])
        best = min(cost, key=cost.get)
        moves = sum(a != b for a, b in zip(leaders, leaders[1:], strict=False))
        expected[kind] = ("p", len(zones), hours, best, cost[best] / 10, moving, moves)
    found = {r[1]: tuple(r)[2:] for r in zone_moves(spark.createDataFrame(rows, TICKS)).collect()}
    assert found.keys() == expected.keys() and len(found) > 3
    for kind, row in found.items():
        assert row[:4] == expected[kind][:4] and row[6] == expected[kind][6]
        assert row[4:6] == pytest.approx(expected[kind][4:6])


def test_zone_moves_store_groups_not_ticks(spark, monkeypatch):
    """What is kept for a second look grows with the pools on offer, not with their history."""
    stored, keep = [], spot_pools.materialize
    monkeypatch.setattr(spot_pools, "materialize", lambda df: stored.append(keep(df)) or stored[-1])
    start = datetime(2024, 1, 1)
    rows = [("r", zone, kind, "p", 1.0 + k % 3, start + timedelta(hours=k), start) for zone in "ab" for kind in "xyz" for k in range(50)]
    assert zone_moves(spark.createDataFrame(rows, TICKS)).count() == 3
    assert max(df.count() for df in stored) == 3


def test_zone_moves_of_a_single_zone_or_none(spark):
    at = datetime(2024, 1, 1)
    assert zone_moves(spark.createDataFrame([("r", "a", "x", "p", 1.0, at, at)], TICKS)).count() == 0
    assert zone_moves(spark.createDataFrame([], TICKS)).count() == 0
