"""Refreshing stored store days, the order-model table and the slot-class reports."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from kitchenload.plans import clusters, labor, preparation, refresh, slots
from kitchenload.plans.base import ORDER_KEY, STORE_DAY
from kitchenload.plans.load import order_point_load_frame
from kitchenload.plans.repair import clean_orders_frame
from kitchenload.session import output_root
from kitchenload.sources.store_days import StoreDayTable
from kitchenload.sources.tables import Tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def _rows(df):
    return sorted(df.collect())


def test_refresh_makes_an_old_table_equal_a_new_one(spark, data_dir):
    since, path = "2019-06-24 00:00:00", f"{output_root(spark)}/{uuid.uuid4().hex}"
    t = Tables(spark, data_dir)
    old = t.having(
        kitchen_lines=t.kitchen_lines.where(F.col("loaded_ts") < since), checks=t.checks.where(F.col("modified_ts") < since)
    )
    whole = _rows(slots.slot_load_frame(t))
    table = StoreDayTable(spark, path, refresh.SLOT_LOAD_SCHEMA)
    table.replace(slots.slot_load_frame(old), old.kitchen_lines)
    assert _rows(table.read()) != whole
    for _ in range(2):  # the second run changes nothing
        same, days = refresh.refresh_slot_load(t, path, since)
        assert _rows(same.read()) == whole
    touched = {tuple(r) for r in days.collect()}
    written = table.days().where("number > 0").select(*STORE_DAY).collect()
    assert {tuple(r) for r in written} == touched and 0 < len(touched) < t.kitchen_lines.select(*STORE_DAY).distinct().count()
    assert {(r.store_key, r.business_date) for r in table.read(only=days).collect()} <= touched


def test_staffing_gap_counts_split_shifts_once(spark, data_dir):
    # Made-up shifts: one employee with a split shift in the same hour, one past midnight, one that ends before it starts.
    day, t = dt.date(2019, 5, 1), Tables(spark, data_dir)
    at = lambda d, h, m: dt.datetime(2019, 5, d, h, m)
    shifts = [(1, 7, at(1, 11, 0), at(1, 11, 20)), (2, 7, at(1, 11, 40), at(1, 13, 0)), (3, 8, at(1, 23, 30), at(2, 0, 30)), (4, 9, at(1, 12, 0), at(1, 11, 0))]
    station = t.stations.where("station_name not like '%/%' and station_name <> 'KMEXPO'").first().station_name
    planned = [(i, day, 1, e, e, a, b, "AM", "Cook", "Cook", station) for i, e, a, b in shifts]
    clocked = [(1, day, 1, 7, at(1, 11, 0), at(1, 13, 0), at(1, 11, 59), None, station), (2, day, 1, 5, at(1, 11, 0), at(1, 13, 0), at(1, 11, 59), at(1, 12, 0), station)]
    frames = t.having(
        shifts=spark.createDataFrame(planned, t.shifts.schema), time_punches=spark.createDataFrame(clocked, t.time_punches.schema)
    )
    got = {(r.business_date, r.hour_start): (r.scheduled, r.worked, r.gap) for r in labor.staffing_gap_frame(frames).collect()}
    assert got == {
        (day, at(1, 11, 0)): (1, 1, 0), (day, at(1, 12, 0)): (1, 0, -1), (day, at(1, 23, 0)): (1, 0, -1), (day, at(2, 0, 0)): (1, 0, -1),
    }


def test_fixed_staffing_holds_given_levels(spark, data_dir):
    every = labor.fixed_staffing_curve(spark, data_dir).collect()
    levels = sorted({(r.cook, r.prep, r.server) for r in every})[:2]
    held = labor.fixed_staffing_curve(spark, data_dir, levels=levels).collect()
    assert sorted(held) == sorted(r for r in every if (r.cook, r.prep, r.server) in levels)


def test_order_model_table(spark, data_dir):
    t = Tables(spark, data_dir)
    classes, _ = clusters.cluster_slot_features(slots.slot_features_frame(t))
    classes = classes.checkpoint()
    frame = preparation.order_model_frame(t, classes, min_product_lines=5).checkpoint()
    rows = {tuple(r[c] for c in ORDER_KEY): r for r in frame.collect()}
    clean = {tuple(r[c] for c in ORDER_KEY): r for r in clean_orders_frame(t, 5).collect()}
    assert len(rows) == frame.count() > 50 and rows.keys() == clean.keys()
    load = {tuple(r[c] for c in ORDER_KEY): r for r in order_point_load_frame(t).collect()}
    hours = {(r.store_key, r.business_date, r.hour, r.station_name): r.station_hours for r in labor.order_station_hours(spark, data_dir).collect()}
    wide = {(r.store_key, r.business_date, r.hour): r.cook_hrs for r in labor.category_hours_wide(spark, data_dir).collect()}
    slot_class = {(r.store_key, r.weekday, r.slot_time): r["class"] for r in classes.collect()}
    names = [c for c in frame.columns if c.startswith("hrs_")]
    assert len(names) == t.stations.where("station_name <> 'KMEXPO'").count()
    for key, r in rows.items():
        start = clean[key].order_start_ts
        hour = (r.store_key, r.business_date, start.hour)
        assert (r.guests, r.order_seconds, r.station_name) == (clean[key].guests, clean[key].order_seconds, clean[key].station_name)
        assert (r.on_items, r.off_orders, r.seated_guests) == (load[key].on_items, load[key].off_orders, load[key].seated_guests)
        assert r.cook_hrs == pytest.approx(wide.get(hour, 0.0)) and r.station_hrs == pytest.approx(hours.get((*hour, r.station_name), 0.0))
        assert all(r[n] == pytest.approx(hours.get((*hour, n[4:]), 0.0)) for n in names)
        slot = f"{start.hour:02}:{start.minute // 15 * 15:02}"
        assert r["class"] == slot_class.get((r.store_key, r.business_date.weekday(), slot))
    assert any(r.station_hrs for r in rows.values())


def test_week_grid_and_centres(spark, data_dir):
    features = slots.slot_features_frame(Tables(spark, data_dir)).checkpoint()
    classes = {(r.store_key, r.weekday, r.slot_time): r["class"] for r in clusters.cluster_slot_features(features)[0].collect()}
    grid = clusters.time_cluster_report(spark, data_dir).collect()
    cells = {(r.store_key, i, r.slot_time): r[d] for r in grid for i, d in enumerate(clusters.WEEKDAYS) if r[d] is not None}
    assert cells == classes
    # Made-up classes and features, one of which a slot lacks.
    few = spark.createDataFrame([(1, 0, "10:00", 0), (1, 1, "10:00", 0), (1, 2, "10:00", 1)], "store_key long, weekday int, slot_time string, class int")
    values = [(1, 0, "10:00", "items", 4.0), (1, 1, "10:00", "items", 2.0), (1, 1, "10:00", "share:A", 0.5), (1, 2, "10:00", "items", 1.0)]
    centres = clusters.class_centres(few, spark.createDataFrame(values, "store_key long, weekday int, slot_time string, feature string, value double"))
    assert sorted(map(tuple, centres.collect())) == [(1, 0, 2, "items", 3.0), (1, 0, 2, "share:A", 0.25), (1, 1, 1, "items", 1.0)]
