"""Jump alerts against a plain loop over all ticks, however they are delivered."""

import datetime as dt
from random import Random

from acceltide.sources.spot import TICK_SCHEMA
from acceltide.streaming.jump_alerts import stream_spot_jumps

START = dt.datetime(2024, 3, 1)


def polls():
    """Made-up ticks in the order of their polls, with repeats, late ones and unreadable prices."""
    pick, rows = Random(6), []
    for poll in range(60):
        for _ in range(4):
            zone, hour = pick.choice("abc"), max(0, poll + pick.randrange(-6, 3))
            price = pick.choice(["1.0", "2.0", "1.5", " 0.5 ", "4", "n/a", "0", None])
            rows.append(("r", zone, "g5.xlarge", "Linux/UNIX", price, START + hour * dt.timedelta(hours=1), START + poll * dt.timedelta(hours=2)))
    return rows


def expected(rows):
    current, alerts = {}, []
    priced = [(*r[:4], float(r[4]), *r[5:]) for r in rows if r[4] and r[4] != "n/a" and float(r[4])]
    for *pool, price, tick, fetched in sorted(priced, key=lambda r: (r[6], r[5], -r[4])):
        before = current.get(tuple(pool))
        if before and tick <= before[0]:
            continue
        if before and not before[1] / 2 < price < before[1] * 2:
            alerts.append((*pool, tick, fetched, price, *before))
        current[tuple(pool)] = tick, price
    return sorted(alerts)


def test_restarts_and_repeats_change_nothing(spark, scratch):
    rows, folders = polls(), [f"{scratch}/{n}" for n in ("landing", "alerts", "checkpoint")]
    for k, (a, b) in enumerate([(0, 80), (80, 84), (84, 240), (0, 240)]):
        spark.createDataFrame(rows[a:b], TICK_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/d{k}")
        found = sorted(map(tuple, stream_spot_jumps(spark, *folders, max_files_per_trigger=1).collect()))
        assert found == expected(rows[:max(b, 80)])
    assert found
