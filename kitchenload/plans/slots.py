"""Fifteen-minute slot load and the typical week.

The spine holds only *observed* slots: (store, business date, slot start)
for every slot in which some line was rung.  Load per slot counts intervals
overlapping the slot (start < slot end and end > slot start), computed as
running sums of what begins and ends in each slot (see
:func:`kitchenload.operators.intervals.slot_overlap`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenload.functions.timefuncs import floor_to_slot, hhmm_label, holiday_flag, weekday
from kitchenload.operators.intervals import slot_overlap, slot_spine_from
from kitchenload.plans.base import (
    STORE_DAY,
    VISIT_BASE_SQL,
    bumped_lines,
    load_inputs,
    materialize,
    orders_from_lines,
)
from kitchenload.plans.load import load_intervals
from kitchenload.session import new_run_dir
from kitchenload.sources.sinks import write_table
from kitchenload.sources.tables import Tables

SLOT_KEY = ["store_key", "business_date", "slot_start"]
SLOT_MEASURES = ["on_orders", "off_orders", "on_items", "off_items", "guests"]


def slot_spine(lines: DataFrame) -> DataFrame:
    return slot_spine_from(lines, STORE_DAY, "order_start_ts")


def slot_load_frame(t: Tables) -> DataFrame:
    lines, ords, visits = load_inputs(t)
    spine = slot_spine(lines)
    ivl = load_intervals(lines, ords, visits).withColumnRenamed("seated_guests", "guests")
    counts = slot_overlap(
        ivl, spine, STORE_DAY, "s", "e", weights={m: m for m in SLOT_MEASURES}
    )
    cal = t.calendar_days.select("business_date", holiday_flag("nat_holiday_desc").alias("holiday"))
    out = (
        spine.join(counts, on=SLOT_KEY, how="left")
        .join(cal, on="business_date", how="left")
        .na.fill(0, subset=SLOT_MEASURES + ["holiday"])
    )
    return out.select(
        *SLOT_KEY,
        F.timestamp_add("MINUTE", F.lit(15), F.col("slot_start")).alias("slot_end"),
        F.col("holiday").cast("int").alias("holiday"), *SLOT_MEASURES,
    )


def slot_load_table(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Per store, business day and observed slot: orders, items and guests overlapping it.
    Written as the slot table; the written copy is returned."""
    df = slot_load_frame(Tables(spark, data_dir))
    if not write:
        return df
    return write_table(df, new_run_dir(spark, "slot_load_table"), partition_by=["business_date"])


def slot_station_items_frame(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    lines = lines if lines is not None else materialize(bumped_lines(t))
    spine = slot_spine(lines)
    counts = slot_overlap(
        lines, spine, STORE_DAY, "order_start_ts", "bumped_ts", weights={"items": None},
        group_cols=["station_name"],
    )
    return counts.where(F.col("items") > 0).select(*SLOT_KEY, "station_name", "items")


def slot_station_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observed slot and station, the lines in progress during the slot."""
    return slot_station_items_frame(Tables(spark, data_dir))


def slot_bottlenecks_frame(t: Tables) -> DataFrame:
    lines = materialize(bumped_lines(t))
    ords = orders_from_lines(lines)
    spine = slot_spine(lines)
    counts = slot_overlap(
        ords, spine, STORE_DAY, "order_start_ts", "bumped_ts", weights={"orders": None},
        group_cols=["station_name"],
    ).where(F.col("orders") > 0)
    tot = Window.partitionBy(*SLOT_KEY)
    return counts.select(
        *SLOT_KEY, "station_name", "orders",
        (F.col("orders") / F.sum("orders").over(tot)).alias("share"),
    )


def slot_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping orders per slot by the station of each order's last-finished line."""
    return slot_bottlenecks_frame(Tables(spark, data_dir))


def with_week_position(slots: DataFrame) -> DataFrame:
    return slots.withColumn("weekday", weekday("business_date")).withColumn(
        "slot_time", hhmm_label("slot_start")
    )


def weekly_profile_frame(t: Tables, slots: DataFrame | None = None) -> DataFrame:
    slots = slots if slots is not None else slot_load_frame(t)
    s = with_week_position(slots.where(F.col("holiday") == 0))
    return s.groupBy("store_key", "weekday", "slot_time").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg(F.col("on_items") + F.col("off_items")).alias("mean_items"),
        F.avg(F.col("on_orders") + F.col("off_orders")).alias("mean_orders"),
        F.avg("guests").alias("mean_guests"),
        F.avg("off_items").alias("mean_off_items"),
    )


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical week per store over non-holiday days: mean load per weekday and slot time."""
    return weekly_profile_frame(Tables(spark, data_dir))


def peak_off_premise_slots_frame(t: Tables, n: int = 6) -> DataFrame:
    s = with_week_position(slot_load_frame(t))
    week = s.groupBy("store_key", "weekday", "slot_time").agg(
        F.avg("off_orders").alias("mean_off_orders"), F.avg("off_items").alias("mean_off_items")
    )
    w = Window.partitionBy("store_key").orderBy(
        F.col("mean_off_orders").desc(), F.col("mean_off_items").desc(), "weekday", "slot_time"
    )
    return week.withColumn("rank", (F.row_number().over(w) - 1).cast("int")).where(
        F.col("rank") <= n - 1
    )


def peak_off_premise_slots(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Per store, the typical-week slots with the most off-premise orders (rank 0 first)."""
    return peak_off_premise_slots_frame(Tables(spark, data_dir), n)


def common_peak_slots(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The weekday-time slots that most often appear among stores' peak off-premise slots."""
    peaks = peak_off_premise_slots_frame(Tables(spark, data_dir))
    counts = peaks.groupBy("weekday", "slot_time").agg(F.count(F.lit(1)).alias("n_stores"))
    return counts.orderBy(F.col("n_stores").desc(), "weekday", "slot_time").limit(k)


def slot_features_frame(t: Tables, slots: DataFrame | None = None) -> DataFrame:
    """Long table of per-store typical-week features: load means and station item shares."""
    slots = slots if slots is not None else materialize(slot_load_frame(t))
    prof = weekly_profile_frame(t, slots)
    normal = with_week_position(slots.where(F.col("holiday") == 0)).select(
        *SLOT_KEY, "weekday", "slot_time"
    )
    st_items = materialize(slot_station_items_frame(t, load_inputs(t)[0]))
    # Station items summed over the non-holiday spine, divided by the number of
    # spine days gives the mean with absent slot-station pairs counted as 0.
    st_sum = (
        normal.join(st_items, on=SLOT_KEY, how="inner")
        .groupBy("store_key", "weekday", "slot_time", "station_name")
        .agg(F.sum("items").alias("_sum"))
    )
    stations = st_items.select("store_key", "station_name").distinct()
    grid = prof.select("store_key", "weekday", "slot_time", "n_days", "mean_items").join(
        stations, on="store_key", how="inner"
    )
    shares = grid.join(st_sum, on=["store_key", "weekday", "slot_time", "station_name"], how="left")
    mean_st = F.coalesce(F.col("_sum"), F.lit(0)) / F.col("n_days")
    shares = shares.select(
        "store_key", "weekday", "slot_time",
        F.concat(F.lit("share:"), F.col("station_name")).alias("feature"),
        F.when(F.col("mean_items") == 0, F.lit(0.0)).otherwise(mean_st / F.col("mean_items")).alias("value"),
    )
    base = prof.select(
        "store_key", "weekday", "slot_time",
        F.explode(F.array(
            F.struct(F.lit("items").alias("feature"), F.col("mean_items").alias("value")),
            F.struct(F.lit("orders").alias("feature"), F.col("mean_orders").alias("value")),
            F.struct(F.lit("guests").alias("feature"), F.col("mean_guests").alias("value")),
        )).alias("_f"),
    ).select("store_key", "weekday", "slot_time", "_f.feature", "_f.value")
    return base.unionByName(shares)


def slot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store typical-week slot features for clustering (long format)."""
    return slot_features_frame(Tables(spark, data_dir))


def order_time_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order time by weekday and half hour of the business clock, per store."""
    from kitchenload.functions.timefuncs import floor_half, ts_business_clock

    ords = orders_from_lines(bumped_lines(Tables(spark, data_dir)))
    o = ords.select(
        "store_key", weekday("business_date").alias("weekday"),
        floor_half(ts_business_clock("order_start_ts")).alias("half"), "order_seconds",
    )
    return o.groupBy("store_key", "weekday", "half").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg(F.col("order_seconds") / 60.0).alias("mean_minutes")
    )


# Reference SQL (DuckDB): slot load as naive overlap joins against the spine.
SLOT_BASE_SQL = VISIT_BASE_SQL + """,
spine AS (
  SELECT DISTINCT store_key, business_date,
         make_timestamp((epoch_us(order_start_ts) // 900000000) * 900000000) AS slot_start
  FROM blines
),
slots AS (
  SELECT s.store_key, s.business_date, s.slot_start, s.slot_start + INTERVAL 15 MINUTE AS slot_end,
    CAST(CASE WHEN c.nat_holiday_desc IS NULL THEN 0
              WHEN regexp_matches(c.nat_holiday_desc, '^[0-9]{2}/[0-9]{2}/[0-9]') THEN 0 ELSE 1 END
         AS INTEGER) AS holiday,
    (SELECT count(*) FROM ords o WHERE o.store_key = s.store_key AND o.business_date = s.business_date
       AND o.service = 'on' AND o.order_start_ts < s.slot_start + INTERVAL 15 MINUTE
       AND o.bumped_ts > s.slot_start) AS on_orders,
    (SELECT count(*) FROM ords o WHERE o.store_key = s.store_key AND o.business_date = s.business_date
       AND o.service = 'off' AND o.order_start_ts < s.slot_start + INTERVAL 15 MINUTE
       AND o.bumped_ts > s.slot_start) AS off_orders,
    (SELECT count(*) FROM blines o WHERE o.store_key = s.store_key AND o.business_date = s.business_date
       AND o.service = 'on' AND o.order_start_ts < s.slot_start + INTERVAL 15 MINUTE
       AND o.bumped_ts > s.slot_start) AS on_items,
    (SELECT count(*) FROM blines o WHERE o.store_key = s.store_key AND o.business_date = s.business_date
       AND o.service = 'off' AND o.order_start_ts < s.slot_start + INTERVAL 15 MINUTE
       AND o.bumped_ts > s.slot_start) AS off_items,
    (SELECT coalesce(sum(v.guests), 0) FROM visits v WHERE v.store_key = s.store_key
       AND v.business_date = s.business_date AND v.open_ts < s.slot_start + INTERVAL 15 MINUTE
       AND v.close_ts > s.slot_start) AS guests
  FROM spine s LEFT JOIN calendar_days c ON c.business_date = s.business_date
)"""

SLOT_LOAD_TABLE_SQL = SLOT_BASE_SQL + """
SELECT store_key, business_date, slot_start, slot_end, holiday, CAST(on_orders AS BIGINT) AS on_orders,
       CAST(off_orders AS BIGINT) AS off_orders, CAST(on_items AS BIGINT) AS on_items,
       CAST(off_items AS BIGINT) AS off_items, CAST(guests AS BIGINT) AS guests
FROM slots"""

WEEKLY_PROFILE_SQL = SLOT_BASE_SQL + """
SELECT store_key, CAST(isodow(business_date) - 1 AS INTEGER) AS weekday, strftime(slot_start, '%H:%M') AS slot_time,
       CAST(count(*) AS BIGINT) AS n_days, avg(on_items + off_items) AS mean_items,
       avg(on_orders + off_orders) AS mean_orders, avg(guests) AS mean_guests, avg(off_items) AS mean_off_items
FROM slots WHERE holiday = 0 GROUP BY ALL"""

SLOT_STATION_ITEMS_SQL = VISIT_BASE_SQL + """,
spine AS (
  SELECT DISTINCT store_key, business_date,
         make_timestamp((epoch_us(order_start_ts) // 900000000) * 900000000) AS slot_start
  FROM blines
)
SELECT s.store_key, s.business_date, s.slot_start, l.station_name, CAST(count(*) AS BIGINT) AS items
FROM spine s JOIN blines l
  ON l.store_key = s.store_key AND l.business_date = s.business_date
 AND l.order_start_ts < s.slot_start + INTERVAL 15 MINUTE AND l.bumped_ts > s.slot_start
GROUP BY ALL"""

ORDER_TIME_BY_SLOT_SQL = VISIT_BASE_SQL + """
SELECT store_key, CAST(isodow(business_date) - 1 AS INTEGER) AS weekday,
       floor((hour(order_start_ts) + minute(order_start_ts) / 60.0
              + CASE WHEN hour(order_start_ts) < 4 OR (hour(order_start_ts) = 4 AND minute(order_start_ts) = 0)
                     THEN 24 ELSE 0 END) * 2) / 2 AS half,
       CAST(count(*) AS BIGINT) AS n_orders, avg(order_seconds / 60.0) AS mean_minutes
FROM ords GROUP BY ALL"""

SPINE_SQL = """,
spine AS (
  SELECT DISTINCT store_key, business_date,
         make_timestamp((epoch_us(order_start_ts) // 900000000) * 900000000) AS slot_start
  FROM blines
)"""

SLOT_BOTTLENECKS_SQL = VISIT_BASE_SQL + SPINE_SQL + """
SELECT s.store_key, s.business_date, s.slot_start, o.station_name, CAST(count(*) AS BIGINT) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY s.store_key, s.business_date, s.slot_start) AS share
FROM spine s JOIN ords o
  ON o.store_key = s.store_key AND o.business_date = s.business_date
 AND o.order_start_ts < s.slot_start + INTERVAL 15 MINUTE AND o.bumped_ts > s.slot_start
GROUP BY s.store_key, s.business_date, s.slot_start, o.station_name"""

PEAK_OFF_PREMISE_SLOTS_SQL = SLOT_BASE_SQL + """
SELECT * FROM (
  SELECT store_key, weekday, slot_time, mean_off_orders, mean_off_items,
         CAST(row_number() OVER (PARTITION BY store_key ORDER BY mean_off_orders DESC, mean_off_items DESC,
                                 weekday, slot_time) - 1 AS INTEGER) AS rank
  FROM (SELECT store_key, CAST(isodow(business_date) - 1 AS INTEGER) AS weekday,
               strftime(slot_start, '%H:%M') AS slot_time, avg(off_orders) AS mean_off_orders,
               avg(off_items) AS mean_off_items
        FROM slots GROUP BY ALL))
WHERE rank <= 5"""

COMMON_PEAK_SLOTS_SQL = "SELECT weekday, slot_time, CAST(count(*) AS BIGINT) AS n_stores FROM (" + \
    PEAK_OFF_PREMISE_SLOTS_SQL + ") GROUP BY weekday, slot_time ORDER BY n_stores DESC, weekday, slot_time LIMIT 8"
