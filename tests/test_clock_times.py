"""Clock arithmetic without a time zone."""

from __future__ import annotations

import datetime as dt

from kitchenload.functions.timefuncs import add_minutes, epoch_micros, from_epoch_micros, round_to_minute


def test_clock_times_ignore_the_session_time_zone(spark):
    """02:30 does not exist in New York on the day that summer time begins; on a zone-less clock it does."""
    at = dt.datetime(2019, 3, 10, 2, 30, 30, 1)
    rows = spark.createDataFrame([(at,), (None,)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows.select(
            epoch_micros("t"), from_epoch_micros(epoch_micros("t")), round_to_minute("t"), add_minutes("t", -60)
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    micros = (at - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    assert tuple(got[0]) == (micros, at, dt.datetime(2019, 3, 10, 2, 31), at - dt.timedelta(hours=1))
    assert tuple(got[1]) == (None,) * 4
