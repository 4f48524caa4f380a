"""Streams that stop, also between writing a batch and recording it, neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from verdant.streaming import landings

NOW = {"availableNow": True}
START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def forget_last_commit(checkpoint: str) -> None:
    """Leave the checkpoint as a stop between the write of a batch and its commit does."""
    last = max(int(x) for x in os.listdir(f"{checkpoint}/commits") if x.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


@pytest.fixture(scope="module")
def landed():
    """Made-up deliveries of two collectors; h:1 falls silent from 100 to 400 s, and for exactly the gap after 500 s."""
    r, rows = random.Random(2), []
    for source in ("h:1", "H:1"):
        for s in range(0, 900, 5):
            silent = source == "h:1" and (100 < s < 400 or 500 < s < 560)
            received = s + r.random() * (source != "h:1")
            rows.append((at(400 + s % 3 if silent and s < 400 else 560 if silent else s + r.choice([0, 0, 1]) * (s not in (100, 400, 500, 560))), at(received), source, "x"))
    rows += [rows[40], (at(700), at(250), "h:1", "late"), (at(20), at(39), "h:1", "ahead")]
    return [(i, *x) for i, x in enumerate(rows)]


def expected_outages(rows, gap):
    out = []
    for source in {r[3] for r in rows}:
        times = sorted({r[1] for r in rows if r[3] == source})
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > gap:
                out.append((source, a, b, sum(r[3] == source and r[1] >= b and a < r[2] < b for r in rows)))
    return sorted(out)


def expected_late(rows, delay):
    interval = {r[0]: int(r[1].timestamp() // 6) for r in rows}
    windows: dict[int, list] = {}
    for r in rows:
        seen = [x[2].timestamp() for x in rows if interval[x[0]] < interval[r[0]]]
        t = r[2].timestamp()
        for k in range(int(t // 12) - 1, int(t // 12) + 2):
            if 12 * k - 6 <= t < 12 * k + 12:
                windows.setdefault(k, []).append(max(seen) - (12 * k + 12) if seen else 0.0)
    return sorted((12 * k - 6, len(x), sum(b >= delay for b in x), round(max(0.0, *x), 3)) for k, x in windows.items())


@pytest.mark.parametrize("order", ["landed", "shuffled"])
def test_reports_on_landings_survive_a_stop_in_any_order(spark, scratch, landed, order):
    rows = sorted(landed, key=lambda r: r[1]) if order == "landed" else random.Random(1).sample(landed, len(landed))
    third = len(rows) // 3

    def run(first, last):
        for i in range(first, last):
            spark.createDataFrame(rows[i * third : None if i == 2 else (i + 1) * third], landings.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        lines = landings.landing_lines(spark, f"{scratch}/in")
        landings.run_late_rows(lines, f"{scratch}/late", f"{scratch}/ck1", NOW).awaitTermination()
        landings.run_source_outages(lines, f"{scratch}/out", f"{scratch}/ck2", NOW).awaitTermination()

    run(0, 2)
    forget_last_commit(f"{scratch}/ck1")
    forget_last_commit(f"{scratch}/ck2")
    run(2, 3)
    utc = dt.timezone.utc
    outages = [(r.source, r.silent_from.replace(tzinfo=utc), r.silent_until.replace(tzinfo=utc), r.n_held) for r in landings.source_outages(spark, f"{scratch}/out").collect()]
    assert sorted(outages) == expected_outages(landed, 60) and outages
    late = [(int(r.window_start.replace(tzinfo=utc).timestamp()), r.n_received, r.n_dropped, round(r.needed_delay_s, 3)) for r in landings.late_rows(spark, f"{scratch}/late").collect()]
    assert sorted(late) == expected_late(landed, 60) and any(x[2] for x in late)


def test_lines_delivered_again_are_stored_once(spark, scratch):
    rows = [(i, at(40 * i), at(i % 7), "h:1" if i % 2 else "H:1", ["x", "X", "", " ", None][i % 5]) for i in range(200)]  # made-up deliveries
    spark.createDataFrame(rows, landings.LANDING_SCHEMA).repartition(4, "landing_id").write.parquet(f"{scratch}/in")

    def run():
        landings.run_unique_lines(landings.landing_lines(spark, f"{scratch}/in"), f"{scratch}/sink", f"{scratch}/ck", NOW).awaitTermination()
        found = landings.unique_lines(spark, f"{scratch}/sink").selectExpr("source", "unix_seconds(received_at)", "line", "unix_seconds(first_landed_at)", "n_deliveries")
        return {tuple(r[:3]): tuple(r[3:]) for r in found.collect()}

    want = {}
    for _, landed, received, source, line in rows:
        key = (source, int(received.timestamp()), line)
        first, n = want.get(key, (int(landed.timestamp()), 0))
        want[key] = (min(first, int(landed.timestamp())), n + 1)
    assert run() == want
    forget_last_commit(f"{scratch}/ck")
    assert run() == want
