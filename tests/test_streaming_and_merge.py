"""Streaming restarts and repeatable check merges on small hand-built files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile


from kitchenload.plans.checks import merge_checks
from kitchenload.plans.base import orders
from kitchenload.sources.tables import SCHEMAS
from kitchenload.streaming.kitchen_stream import ingest_lines, live_slot_counts, long_order_alerts, store_lines

T0 = dt.datetime(2019, 6, 1, 12, 0)


def _line(line_id, check, minutes_to_bump, loaded_days=0, start_offset=0):
    start = T0 + dt.timedelta(minutes=start_offset)
    bump = start + dt.timedelta(minutes=minutes_to_bump)
    return (line_id, 1, dt.date(2019, 6, 1), 20190601, 49, check, 7, "ENTREES", 1, 5, 600.0,
            start, start + dt.timedelta(seconds=5), start + dt.timedelta(seconds=35), bump,
            bump + dt.timedelta(days=loaded_days, minutes=1))


def _drop_file(spark, folder, name, rows):
    df = spark.createDataFrame(rows, SCHEMAS["kitchen_lines"])
    df.coalesce(1).write.parquet(f"{folder}/{name}.tmp")
    part = [f for f in os.listdir(f"{folder}/{name}.tmp") if f.endswith(".parquet")][0]
    os.replace(f"{folder}/{name}.tmp/{part}", f"{folder}/kitchen_lines_{name}.parquet")


def test_ingest_survives_restart_without_duplicates(spark):
    land, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    # made-up lines; line 2 repeats within a file and again in the next file
    _drop_file(spark, land, "a", [_line(1, 10, 5), _line(2, 10, 6), _line(2, 10, 6)])
    t1 = ingest_lines(spark, land, f"{out}/t", f"{out}/c", files_per_trigger=1)
    assert sorted(r.line_id for r in t1.collect()) == [1, 2]
    _drop_file(spark, land, "b", [_line(2, 10, 6), _line(3, 11, 7, loaded_days=5)])
    t2 = ingest_lines(spark, land, f"{out}/t", f"{out}/c", files_per_trigger=1)
    assert sorted(r.line_id for r in t2.collect()) == [1, 2, 3]
    t3 = ingest_lines(spark, land, f"{out}/t", f"{out}/c", files_per_trigger=1)
    assert t3.count() == 3


def test_live_slot_counts_and_alerts_after_restart(spark):
    land, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    stations = spark.createDataFrame([(1, "GRILL")], "station_key long, station_name string")
    _drop_file(spark, land, "a", [_line(1, 10, 45), _line(2, 10, 10)])
    live_slot_counts(spark, land, f"{out}/s", f"{out}/sc")
    long_order_alerts(spark, land, stations, f"{out}/a", f"{out}/ac")
    # a late, repeated line arrives after the restart
    _drop_file(spark, land, "b", [_line(2, 10, 10), _line(3, 10, 50, loaded_days=3)])
    counts = live_slot_counts(spark, land, f"{out}/s", f"{out}/sc").collect()
    assert [(r.lines, r.late_lines) for r in counts] == [(3, 1)]
    alerts = long_order_alerts(spark, land, stations, f"{out}/a", f"{out}/ac").collect()
    assert len(alerts) == 1 and alerts[0].order_seconds == 50 * 60


def test_check_merge_is_repeatable_and_order_free(spark):
    def chk(txn, check, ch, minute):
        return (txn, 20190601, 1, check, ch, 2, 45.0, 12, 0, 13, 0, T0 + dt.timedelta(minutes=minute))

    rows = [chk(1, 10, "Bar", 0), chk(2, 10, "Patio", 5), chk(3, 11, "Delivery", 1), chk(4, 10, "Dining Room", 5)]
    schema = SCHEMAS["checks"]
    d1, d2 = tempfile.mkdtemp(prefix="chk-"), tempfile.mkdtemp(prefix="chk-")
    merge_checks(spark, spark.createDataFrame(rows[2:], schema), d1)
    merge_checks(spark, spark.createDataFrame(rows[:2], schema), d1)
    again = merge_checks(spark, spark.createDataFrame(rows, schema), d1)
    once = merge_checks(spark, spark.createDataFrame(rows, schema), d2)
    a = sorted((r.check_num, r.txn_id, r.channel_name, r.versions) for r in again.collect())
    b = sorted((r.check_num, r.txn_id, r.channel_name, r.versions) for r in once.collect())
    assert a == b == [(10, 4, "Dining Room", 3), (11, 3, "Delivery", 1)]


def test_folder_of_part_files_gives_the_rows_of_a_single_file(spark):
    one, many, out = (tempfile.mkdtemp(prefix="land-") for _ in range(3))
    stations = spark.createDataFrame([(1, "GRILL")], "station_key long, station_name string")
    rows = [_line(i, 10 + i, 30 + 5 * i, loaded_days=i) for i in range(6)]
    _drop_file(spark, one, "a", rows)
    spark.createDataFrame(rows, SCHEMAS["kitchen_lines"]).repartition(3).write.parquet(f"{many}/kitchen_lines.parquet")
    for job in (ingest_lines, live_slot_counts):
        got = [sorted(job(spark, d, f"{out}/{job.__name__}{k}/t", f"{out}/{job.__name__}{k}/c").collect()) for k, d in enumerate((one, many))]
        assert got[0] == got[1] and got[0]
    got = [sorted(long_order_alerts(spark, d, stations, f"{out}/a{k}/t", f"{out}/a{k}/c").collect()) for k, d in enumerate((one, many))]
    assert got[0] == got[1] and len(got[0]) == 3


def test_lines_that_arrive_long_after_newer_ones_are_kept(spark):
    land, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    _drop_file(spark, land, "a", [_line(1, 10, 5, loaded_days=40)])
    ingest_lines(spark, land, f"{out}/t", f"{out}/c")
    _drop_file(spark, land, "b", [_line(2, 10, 5)])
    assert sorted(r.line_id for r in ingest_lines(spark, land, f"{out}/t", f"{out}/c").collect()) == [1, 2]


def test_replayed_batch_adds_nothing(spark):
    out = tempfile.mkdtemp(prefix="out-")
    batch = spark.createDataFrame([_line(1, 10, 5), _line(2, 10, 5)], SCHEMAS["kitchen_lines"])
    store_lines(batch, 0, out)
    store_lines(batch, 1, out)
    store_lines(batch, 0, out)
    assert sorted(r.line_id for r in spark.read.parquet(out).collect()) == [1, 2]


def test_merge_after_a_stop_equals_one_merge(spark):
    def chk(txn, check, minute):
        return (txn, 20190601, 1, check, "Bar", 2, 45.0, 12, 0, 13, 0, T0 + dt.timedelta(minutes=minute))

    rows = [chk(1, 10, 0), chk(2, 10, 5), chk(3, 11, 1), chk(4, 12, 2)]
    frame = lambda r: spark.createDataFrame(r, SCHEMAS["checks"])
    want = sorted((r.check_num, r.txn_id, r.versions) for r in merge_checks(spark, frame(rows), tempfile.mkdtemp()).collect())
    for written in (["history/merge=2"], ["history/merge=2", "current/v=2"]):
        table = tempfile.mkdtemp(prefix="chk-")
        merge_checks(spark, frame(rows[:1]), table)
        for part in written:  # what a merge that stopped here leaves
            frame(rows[1:2]).write.parquet(f"{table}/{part}")
        got = merge_checks(spark, frame(rows), table)
        assert sorted((r.check_num, r.txn_id, r.versions) for r in got.collect()) == want
