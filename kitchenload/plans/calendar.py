"""Calendar and business-clock features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.functions.categories import busy_holiday, holiday_group
from kitchenload.functions.timefuncs import holiday_flag
from kitchenload.plans.base import distinct_lines
from kitchenload.sources.tables import Tables


def calendar_features_frame(cal: DataFrame) -> DataFrame:
    d = F.col("business_date")
    return cal.select(
        "date_key", "business_date", F.weekday(d).alias("weekday"),
        F.date_format(d, "EEEE").alias("weekday_name"), F.weekofyear(d).alias("iso_week"),
        F.when(F.weekday(d) < 5, 1).otherwise(0).alias("mon_fri"), F.month(d).alias("month"),
        F.year(d).alias("year"), F.date_format(d, "MMMM, yyyy").alias("month_label"),
        holiday_flag("nat_holiday_desc").alias("holiday"),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, ISO week, weekday flag, month, year, month label and holiday flag per date."""
    return calendar_features_frame(Tables(spark, data_dir).calendar_days)


def holiday_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday dates grouped into named holidays, busy ones flagged."""
    cal = Tables(spark, data_dir).calendar_days.where(holiday_flag("nat_holiday_desc") == 1)
    g = holiday_group("nat_holiday_desc")
    return cal.select("date_key", "business_date", g.alias("holiday_group"), busy_holiday(g).alias("busy"))


def business_clock_frame(lines: DataFrame) -> DataFrame:
    k = F.col("time_key") - 1
    h, m = (k / 4).cast("int"), F.pmod(k, F.lit(4)) * 15
    start = h * 100 + m
    hm = F.format_string("%02d:%02d", h, m)
    half_m = F.when(m >= 30, 30).otherwise(0)
    quarter = h.cast("double") + m / 60.0
    quarter = F.when((h < 4) | (start == 400), quarter + 24.0).otherwise(quarter)
    half = F.floor(quarter * 2.0) / 2.0
    return lines.select(
        "line_id", "time_key", start.cast("int").alias("start"), hm.alias("start_label"),
        F.format_string("%02d:%02d", h, half_m).alias("half_label"), quarter.alias("quarter"),
        half.alias("half"), F.floor(half).cast("int").alias("hour"),
    )


def business_clock_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock labels and quarter, half and full hour per line; past midnight counts as 24+."""
    return business_clock_frame(distinct_lines(Tables(spark, data_dir).kitchen_lines))


# Reference SQL (DuckDB) for the calendar and clock features.
CALENDAR_FEATURES_SQL = """
SELECT date_key, business_date, CAST(isodow(business_date) - 1 AS INTEGER) AS weekday,
       dayname(business_date) AS weekday_name, CAST(week(business_date) AS INTEGER) AS iso_week,
       CASE WHEN isodow(business_date) <= 5 THEN 1 ELSE 0 END AS mon_fri,
       CAST(month(business_date) AS INTEGER) AS month, CAST(year(business_date) AS INTEGER) AS year,
       strftime(business_date, '%B, %Y') AS month_label,
       CASE WHEN nat_holiday_desc IS NULL THEN 0
            WHEN regexp_matches(nat_holiday_desc, '^[0-9]{2}/[0-9]{2}/[0-9]') THEN 0 ELSE 1 END AS holiday
FROM calendar_days"""

HOLIDAY_GROUPS_SQL = """
SELECT date_key, business_date, grp AS holiday_group,
       CASE WHEN grp IN ('Mothers Day', 'Christmas', 'Valentines Day', 'Fathers Day') THEN 1 ELSE 0 END AS busy
FROM (
  SELECT date_key, business_date,
         CASE WHEN contains(base, 'New Year') THEN 'New Year'
              WHEN contains(base, 'Thanksgiving') THEN 'Thanksgiving'
              WHEN contains(base, 'Christmas') THEN 'Christmas' ELSE base END AS grp
  FROM (SELECT *, left(nat_holiday_desc, greatest(length(nat_holiday_desc) - 7, 0)) AS base
        FROM calendar_days
        WHERE nat_holiday_desc IS NOT NULL
          AND NOT regexp_matches(nat_holiday_desc, '^[0-9]{2}/[0-9]{2}/[0-9]')))"""

BUSINESS_CLOCK_SQL = """
SELECT line_id, time_key, start, printf('%02d:%02d', h, m) AS start_label,
       printf('%02d:%02d', h, CASE WHEN m >= 30 THEN 30 ELSE 0 END) AS half_label, quarter,
       floor(quarter * 2) / 2 AS half, CAST(floor(floor(quarter * 2) / 2) AS INTEGER) AS hour
FROM (
  SELECT *, h + m / 60.0 + CASE WHEN h < 4 OR start = 400 THEN 24 ELSE 0 END AS quarter
  FROM (
    SELECT line_id, time_key, CAST((time_key - 1) // 4 AS INTEGER) AS h, CAST(((time_key - 1) % 4) * 15 AS INTEGER) AS m,
           CAST(((time_key - 1) // 4) * 100 + ((time_key - 1) % 4) * 15 AS INTEGER) AS start
    FROM kitchen_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_ts) = 1))"""
