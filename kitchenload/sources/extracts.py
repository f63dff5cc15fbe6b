"""Warehouse extracts: the staged item table and the labor extracts.

Each ``*_frame`` builder returns a lazy DataFrame that later jobs compose;
the matching job in :mod:`kitchenload.plans` writes it as a stage table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenload.functions.categories import EXPO_STATION
from kitchenload.functions.timefuncs import (
    holiday_flag,
    hour_from_label,
    seconds_between_truncated,
    truncate_to_minute,
)
from kitchenload.plans.base import CHECK_KEY, current_checks
from kitchenload.sources.tables import Tables

ITEM_COLUMNS = [
    "line_id", "store_key", "business_date", "check_num", "product_key", "station_name",
    "channel_name", "guest_count", "table_open_minutes", "full_hour", "quarter_hour", "holiday",
    "order_minute", "ticket_time", "cook_time", "order_time", "rnk",
]


def _between(col: str, lo, hi) -> F.Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return cond


def kitchen_items_frame(
    t: Tables,
    stores: tuple[int | None, int | None] = (None, None),
    dates: tuple[str | None, str | None] = (None, None),
    course: str = "ENTREES",
) -> DataFrame:
    """Entree lines at cooking stations of known, non-staff-meal checks, one per line.

    Carries the contract columns plus the raw timestamps, sent_time and
    time_key for later jobs.  Store and date filters are applied to the
    line scan so they are pushed into the Parquet reader.
    """
    lines = t.kitchen_lines.where(
        _between("store_key", *stores) & _between("business_date", *dates)
    )
    # One shuffle by check serves the dedup (copies share their check), the joins
    # to the check version and staff meals, and the per-check rank window.
    lines = (
        lines.where(F.upper(F.trim(F.col("course_name"))) == course)
        .repartition(*CHECK_KEY)
        .dropDuplicates([*CHECK_KEY, "line_id"])
    )
    st = t.stations.where(F.col("station_name") != EXPO_STATION).select("station_key", "station_name")
    # The same store and date range bounds the check and staff-meal scans; Spark
    # cannot infer it through the latest-version aggregate.
    keys = [None if d is None else int(str(d).replace("-", "")) for d in dates]
    scope = _between("store_key", *stores) & _between("date_key", *keys)
    cur = current_checks(t.checks.where(scope)).select(
        *CHECK_KEY, "channel_name", "guest_count", "table_open_minutes", "open_hour", "open_minute",
    )
    meals = t.staff_meals.where(scope).select(*CHECK_KEY)
    cal = t.calendar_days.select("date_key", holiday_flag("nat_holiday_desc").alias("holiday"))
    df = (
        lines.join(st, on="station_key", how="inner")
        .join(cur, on=CHECK_KEY, how="inner")
        .join(meals, on=CHECK_KEY, how="left_anti")
        .join(cal, on="date_key", how="left")
    )
    k = F.col("time_key") - 1
    bump = F.col("bumped_ts")
    df = df.select(
        "*",
        (k / 4).cast("int").alias("full_hour"),
        (k.cast("double") / 4.0).alias("quarter_hour"),
        truncate_to_minute("order_start_ts").alias("order_minute"),
        seconds_between_truncated("normal_ts", bump).alias("ticket_time"),
        seconds_between_truncated("cooking_ts", bump).alias("cook_time"),
        seconds_between_truncated("order_start_ts", bump).alias("order_time"),
    ).withColumn("holiday", F.coalesce(F.col("holiday"), F.lit(0)))
    w = Window.partitionBy(
        "date_key", "store_key", "business_date", "check_num", "product_key", "station_name", "order_minute"
    ).orderBy(F.col("ticket_time").desc_nulls_last(), F.col("line_id").asc())
    return df.withColumn("rnk", F.row_number().over(w))


def labor_schedule_frame(t: Tables, dates: tuple[str | None, str | None] = (None, None)) -> DataFrame:
    """Distinct scheduled shifts in a business-date range, locations unchanged."""
    sh = t.shifts.where(_between("business_date", *dates))
    return distinct_lines_by(sh, "shift_id").select(
        "shift_id", "business_date", "store_key", "employee_key", "employee_num", "schedule_start",
        "schedule_end", "shift_name", "job_name", "labor_category", "location_name",
    )


def distinct_lines_by(df: DataFrame, key: str) -> DataFrame:
    return df.dropDuplicates([key])


def labor_category_frame(
    t: Tables, dates: tuple[str | None, str | None] = (None, None),
    placeholder_stores: tuple[int, ...] = (-1, -2),
) -> DataFrame:
    """Hourly labor hours per store and category for real stores, hour label parsed."""
    ch = t.category_hours.where(
        ~F.col("store_key").isin(*placeholder_stores)
        & F.col("business_date").isNotNull()
        & _between("business_date", *dates)
    )
    return ch.select(
        "store_key", "business_date", "labor_category", "hour_description",
        hour_from_label("hour_description").alias("hour"), "actual_labor_hrs",
    )


def employee_minutes_frame(
    t: Tables,
    stores: tuple[int | None, int | None] = (None, None),
    dates: tuple[str | None, str | None] = (None, None),
    labor_category: str = "Cook",
) -> DataFrame:
    """Minutes worked per employee and hour for one labor category."""
    lm = t.labor_minutes.where(
        _between("store_key", *stores) & _between("business_date", *dates)
        & (F.col("labor_category") == labor_category)
    )
    return lm.select(
        "business_date", "store_key", "hour", "employee_key", "job_name", "labor_category",
        "actual_labor_minutes",
    )


# Reference SQL (DuckDB) for the staged item table, as plain joins and windows.
ITEM_CTES_SQL = """
items0 AS (
  SELECT l.*, s.station_name, c.channel_name, c.guest_count, c.table_open_minutes,
         CAST((l.time_key - 1) // 4 AS INTEGER) AS full_hour,
         (l.time_key - 1) / 4.0 AS quarter_hour,
         CASE WHEN cal.nat_holiday_desc IS NULL THEN 0
              WHEN regexp_matches(cal.nat_holiday_desc, '^[0-9]{2}/[0-9]{2}/[0-9]') THEN 0
              ELSE 1 END AS holiday,
         date_trunc('minute', l.order_start_ts) AS order_minute,
         CAST(epoch(date_trunc('second', l.bumped_ts)) - epoch(date_trunc('second', l.normal_ts)) AS BIGINT)
           AS ticket_time,
         CAST(epoch(date_trunc('second', l.bumped_ts)) - epoch(date_trunc('second', l.cooking_ts)) AS BIGINT)
           AS cook_time,
         CAST(epoch(date_trunc('second', l.bumped_ts)) - epoch(date_trunc('second', l.order_start_ts))
              AS BIGINT) AS order_time
  FROM (SELECT * FROM kitchen_lines
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_ts) = 1) l
  JOIN stations s ON s.station_key = l.station_key AND s.station_name <> 'KMEXPO'
  JOIN cur_checks c
    ON c.date_key = l.date_key AND c.store_key = l.store_key AND c.check_num = l.check_num
  LEFT JOIN calendar_days cal ON cal.date_key = l.date_key
  WHERE upper(trim(l.course_name)) = 'ENTREES'
    AND NOT EXISTS (SELECT 1 FROM staff_meals m
                    WHERE m.date_key = l.date_key AND m.store_key = l.store_key
                      AND m.check_num = l.check_num)
),
items AS (
  SELECT *, CAST(row_number() OVER (
           PARTITION BY store_key, business_date, check_num, product_key, station_name, order_minute
           ORDER BY ticket_time DESC NULLS LAST, line_id ASC) AS INTEGER) AS rnk
  FROM items0
)"""

KITCHEN_ITEMS_SQL = """
cur_checks AS (
  SELECT * FROM checks
  QUALIFY row_number() OVER (PARTITION BY date_key, store_key, check_num
                             ORDER BY modified_ts DESC, txn_id DESC) = 1
),""" + ITEM_CTES_SQL

# Party size per check of the item table, for composing with the order CTEs.
GUESTS_CTE_SQL = """
g AS (
  SELECT store_key, business_date, check_num,
         CAST(CASE WHEN any_value(channel_name) NOT IN ('Dining Room', 'Bar', 'Bar Dining', 'Patio')
                     OR any_value(channel_name) IS NULL OR any_value(guest_count) IS NULL
                     OR any_value(guest_count) <= 0
                   THEN count(*) ELSE any_value(guest_count) END AS BIGINT) AS guests
  FROM items GROUP BY store_key, business_date, check_num
)"""

LABOR_CATEGORY_SQL = """
SELECT store_key, business_date, labor_category, hour_description,
       CAST(CASE WHEN regexp_matches(trim(hour_description), '^[0-9]{1,2} (AM|PM)$')
                  AND CAST(split_part(trim(hour_description), ' ', 1) AS INTEGER) BETWEEN 1 AND 12
            THEN CAST(split_part(trim(hour_description), ' ', 1) AS INTEGER) % 12
                 + CASE WHEN split_part(trim(hour_description), ' ', 2) = 'PM' THEN 12 ELSE 0 END
            END AS INTEGER) AS hour,
       actual_labor_hrs
FROM category_hours
WHERE store_key NOT IN (-1, -2) AND business_date IS NOT NULL"""

EMPLOYEE_MINUTES_SQL = """
SELECT business_date, store_key, hour, employee_key, job_name, labor_category, actual_labor_minutes
FROM labor_minutes WHERE labor_category = 'Cook'"""

LABOR_SCHEDULE_SQL = """
SELECT shift_id, business_date, store_key, employee_key, employee_num, schedule_start, schedule_end,
       shift_name, job_name, labor_category, location_name
FROM shifts QUALIFY row_number() OVER (PARTITION BY shift_id ORDER BY shift_id) = 1"""
