"""Operators on small hand-built rows, against brute force where the answer is not obvious."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitchenload.functions.timefuncs import business_clock, hour_from_label, round_to_minute
from kitchenload.operators.intervals import concurrency_on_grid, point_concurrency, slot_overlap
from kitchenload.operators.sampling import uniform_sample
from kitchenload.operators.trim import trim_pass

D = dt.date(2019, 6, 1)


def ts(h, m, s=0.0):
    return dt.datetime(2019, 6, 1, h, m) + dt.timedelta(seconds=s)


def test_business_clock(spark):
    rows = [(9, 15), (23, 45), (0, 15), (4, 0), (4, 15)]
    df = spark.createDataFrame(rows, "h int, m int")
    got = [r[0] for r in df.select(business_clock(F.col("h"), F.col("m"))).collect()]
    assert got == [9.25, 23.75, 24.25, 28.0, 4.25]


def test_order_minute_rounds_half_to_even(spark):
    df = spark.createDataFrame([(ts(12, 0, 30),), (ts(12, 1, 30),), (ts(12, 1, 29.999),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(round_to_minute("t")).collect()]
    assert got == [ts(12, 0), ts(12, 2), ts(12, 1)]


def test_hour_from_label(spark):
    df = spark.createDataFrame([("12 AM",), ("1 AM",), ("12 PM",), ("11 PM",), ("13 PM",), (None,)], "l string")
    assert [r[0] for r in df.select(hour_from_label("l")).collect()] == [0, 1, 12, 23, None, None]


def _orders(spark):
    # Hand case: four orders of three checks in one store and day.
    rows = [
        ("A", 1, "on", ts(12, 0), ts(12, 10)),
        ("B", 2, "off", ts(12, 5), ts(12, 20)),
        ("C", 1, "on", ts(12, 8), ts(12, 15)),
        ("D", 3, "on", ts(12, 10), ts(12, 16)),
    ]
    df = spark.createDataFrame(rows, "id string, check_num long, service string, s timestamp_ntz, e timestamp_ntz")
    return df.withColumn("store_key", F.lit(1)).withColumn("business_date", F.lit(D)).withColumn(
        "on_w", F.when(F.col("service") == "on", 1).otherwise(0)
    ).withColumn("off_w", F.when(F.col("service") == "off", 1).otherwise(0))


def test_concurrent_orders_hand_case(spark):
    o = _orders(spark)
    got = point_concurrency(
        o, o, ["store_key", "business_date"], "s", "e", "s", {"on": "on_w", "off": "off_w"}, ["id"],
        exclude_same=["check_num"], chunk_minutes=7,
    )
    res = {r.id: (r.on, r.off) for r in got.collect()}
    assert res == {"A": (0, 0), "B": (1, 0), "C": (0, 1), "D": (1, 1)}


def test_slot_overlap_hand_case(spark):
    o = _orders(spark)
    spine = spark.createDataFrame([(1, D, ts(12, 0)), (1, D, ts(12, 15))],
                                  "store_key int, business_date date, slot_start timestamp_ntz")
    got = slot_overlap(o, spine, ["store_key", "business_date"], "s", "e", weights={"on": "on_w", "off": "off_w"})
    res = {r.slot_start: (r.on, r.off) for r in got.collect()}
    assert res == {ts(12, 0): (3, 1), ts(12, 15): (1, 1)}


def test_strict_station_load_hand_case(spark):
    rows = [(1, ts(12, 0), ts(12, 10)), (2, ts(12, 0), ts(12, 5)), (3, ts(12, 3), ts(12, 8)),
            (4, ts(12, 5), ts(12, 9))]
    df = spark.createDataFrame(rows, "id long, s timestamp_ntz, e timestamp_ntz").withColumn("k", F.lit(1))
    got = point_concurrency(df, df, ["k"], "s", "e", "s", {"n": None}, ["id"], strict_start=True)
    assert {r.id: r.n for r in got.collect()} == {1: 0, 2: 0, 3: 2, 4: 2}


def test_sweep_equals_brute_force(spark):
    rng = random.Random(3)
    rows, probes = [], []
    for i in range(400):
        k = rng.randint(0, 2)
        s = rng.randint(0, 300)
        e = s + rng.randint(-5, 60)  # includes empty and reversed intervals (made-up data)
        rows.append((i, k, rng.randint(0, 20), ts(10, 0, s * 30), ts(10, 0, e * 30), rng.randint(1, 4)))
    for j in range(300):
        probes.append((j, rng.randint(0, 2), rng.randint(0, 20), ts(10, 0, rng.randint(0, 330) * 30)))
    ivl = spark.createDataFrame(rows, "i long, k long, c long, s timestamp_ntz, e timestamp_ntz, w long")
    pr = spark.createDataFrame(probes, "j long, k long, c long, t timestamp_ntz")
    for strict in (False, True):
        got = point_concurrency(ivl, pr, ["k"], "s", "e", "t", {"n": None, "wsum": "w"}, ["j"],
                                strict_start=strict, exclude_same=["c"], exclude_weights=["n"],
                                chunk_minutes=13)
        res = {r.j: (r.n, r.wsum) for r in got.collect()}
        for j, k, c, t in probes:
            cov = [r for r in rows if r[1] == k and (r[3] < t if strict else r[3] <= t) and r[4] > t]
            n = sum(1 for r in cov if r[2] != c)
            w = sum(r[5] for r in cov)
            assert res[j] == (n, w), (j, strict)


def test_sweep_on_whole_minutes_equals_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(400):
        s = rng.randint(0, 3000)  # made-up intervals, some empty, reversed or within one minute
        rows.append((rng.randint(0, 2), rng.randint(0, 20), ts(10, 0, s), ts(10, 0, s + rng.randint(-90, 900)), rng.randint(1, 4)))
    probes = {(rng.randint(0, 2), rng.randint(0, 20), ts(10, rng.randint(0, 55))) for _ in range(300)}
    ivl = spark.createDataFrame(rows, "k long, c long, s timestamp_ntz, e timestamp_ntz, w long").withColumn("n", F.lit(1))
    pr = spark.createDataFrame([*probes, (1, None, ts(10, 5))], "k long, c long, t timestamp_ntz")
    got = concurrency_on_grid(ivl, pr, ["k"], "s", "e", "t", ["n", "w"], ["c"], ["n"]).collect()
    assert len(got) == len(probes)
    for r in got:
        cover = [x for x in rows if x[0] == r.k and x[2] <= r.t < x[3]]
        assert (r.n, r.w) == (sum(x[1] != r.c for x in cover), sum(x[4] for x in cover)), r


def test_slot_overlap_equals_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        s = rng.randint(0, 200)
        # made-up intervals, some reversed or empty, ends on and off slot boundaries
        rows.append((i, rng.randint(0, 1), ts(10, 0, s * 60 + rng.choice([0, 7.5])),
                     ts(10, 0, (s + rng.randint(-12, 50)) * 60)))
    ivl = spark.createDataFrame(rows, "i long, k long, s timestamp_ntz, e timestamp_ntz")
    slots = sorted({(k, ts(10, 0, rng.randint(0, 16) * 900)) for k in (0, 1) for _ in range(10)})
    spine = spark.createDataFrame(slots, "k long, slot_start timestamp_ntz")
    got = {(r.k, r.slot_start): r.n for r in slot_overlap(ivl, spine, ["k"], "s", "e").collect()}
    for k, st in slots:
        end = st + dt.timedelta(minutes=15)
        n = sum(1 for r in rows if r[1] == k and r[2] < end and r[3] > st)
        assert got.get((k, st), 0) == n


def test_slot_overlap_by_group_with_a_far_off_end(spark):
    """A close time years away fills the slots that exist and makes no others (made-up rows)."""
    rows = [(1, "a", ts(12, 5), ts(12, 20), 2), (1, "a", ts(12, 10), dt.datetime(2031, 1, 1), 3),
            (1, None, ts(12, 31), ts(12, 32), 0), (2, "a", ts(12, 0), ts(13, 0), 1), (1, "b", None, ts(13, 0), 1)]
    ivl = spark.createDataFrame(rows, "k long, g string, s timestamp_ntz, e timestamp_ntz, w long")
    spine = spark.createDataFrame([(1, ts(12, m)) for m in (0, 15, 30)], "k long, slot_start timestamp_ntz")
    got = slot_overlap(ivl, spine, ["k"], "s", "e", weights={"w": "w"}, group_cols=["g"]).collect()
    assert {(r.slot_start.minute, r.g, r.w) for r in got} == {(0, "a", 5), (15, "a", 5), (30, "a", 3), (30, None, 0)}
    assert len(got) == 4


def test_trim_pass_removes_extremes(spark):
    df = spark.createDataFrame([(float(i), "g") for i in range(1, 101)], "x double, grp string")
    kept = sorted(r.x for r in trim_pass(df, "x", "grp", 0).collect())
    assert kept[0] == 2.0 and kept[-1] == 99.0 and len(kept) == 98


def test_uniform_sample_size_and_membership(spark):
    df = spark.range(5000).withColumn("v", F.col("id") * 2)
    s = uniform_sample(df, 700, seed=3, id_cols=["id"])
    ids = [r.id for r in s.collect()]
    assert len(ids) == 700 == len(set(ids))
    assert set(ids) == {r.id for r in uniform_sample(df, 700, seed=3, id_cols=["id"]).collect()}
    assert uniform_sample(df, 10_000, seed=3, id_cols=["id"]).count() == 5000


def test_percentile_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert abs(df.agg(F.percentile("x", 0.9)).first()[0] - 7.9) < 1e-12


def test_schema_types_are_ntz(spark):
    from kitchenload.sources.tables import SCHEMAS

    assert SCHEMAS["kitchen_lines"]["bumped_ts"].dataType == T.TimestampNTZType()
