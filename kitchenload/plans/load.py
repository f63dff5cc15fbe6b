"""Point-in-time load of each order: what else was in the kitchen when it was rung.

All counts come from one sweep (see :mod:`kitchenload.operators.intervals`)
over the union of order, line and visit intervals, so the order table is
scanned once and no pairs of orders are ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.operators.intervals import concurrency_on_grid, point_concurrency
from kitchenload.plans.base import (
    ORDER_BASE_SQL,
    ORDER_KEY,
    STORE_DAY,
    VISIT_BASE_SQL,
    load_inputs,
)
from kitchenload.session import new_run_dir
from kitchenload.sources.sinks import write_table
from kitchenload.sources.tables import Tables

LOAD_WEIGHTS = ["on_orders", "off_orders", "on_items", "off_items", "seated_guests"]


def _is(col: str, value: str) -> F.Column:
    return F.when(F.col(col) == value, 1).otherwise(0)


def load_intervals(lines: DataFrame, ords: DataFrame, visits: DataFrame,
                   measures: Sequence[str] = LOAD_WEIGHTS) -> DataFrame:
    """Orders, lines and visits as one interval table with a weight column per measure.

    Tables that add to none of the ``measures`` are left out.
    """
    on, off = _is("service", "on"), _is("service", "off")
    sources = [
        (ords, "order_start_ts", "bumped_ts", {"on_orders": on, "off_orders": off}),
        (lines, "order_start_ts", "bumped_ts", {"on_items": on, "off_items": off}),
        (visits, "open_ts", "close_ts", {"seated_guests": F.col("guests")}),
    ]
    parts = [
        df.select(
            *STORE_DAY, "check_num", F.col(start).alias("s"), F.col(end).alias("e"),
            *[own.get(m, F.lit(0)).cast("long").alias(m) for m in measures],
        )
        for df, start, end, own in sources if own.keys() & set(measures)
    ]
    return reduce(DataFrame.unionByName, parts)


def point_load(lines: DataFrame, ords: DataFrame, visits: DataFrame,
               weights: list[str] | None = None, probes: DataFrame | None = None) -> DataFrame:
    """Per order at t = order_minute: other checks' orders and lines in progress
    (start <= t < end) and all seated guests (own party included).

    ``probes`` names the order keys to answer for, by default those of ``ords``.
    """
    weights = weights or LOAD_WEIGHTS
    ivl = load_intervals(lines, ords, visits, weights)
    asked = (ords if probes is None else probes).select(*ORDER_KEY)
    others = [w for w in weights if w != "seated_guests"]
    if not others:
        return point_concurrency(ivl, asked, STORE_DAY, "s", "e", "order_minute", {w: w for w in weights}, ORDER_KEY)
    return concurrency_on_grid(ivl, asked, STORE_DAY, "s", "e", "order_minute", weights, ["check_num"], others)


def _inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return load_inputs(t)


def concurrent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of other checks in progress at each order's minute, on- and off-premise."""
    lines, ords, visits = _inputs(Tables(spark, data_dir))
    return point_load(lines, ords, visits, ["on_orders", "off_orders"]).select(
        *ORDER_KEY, "on_orders", "off_orders"
    )


def concurrent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kitchen lines of other checks in progress at each order's minute."""
    lines, ords, visits = _inputs(Tables(spark, data_dir))
    return point_load(lines, ords, visits, ["on_items", "off_items"]).select(
        *ORDER_KEY, "on_items", "off_items"
    )


def seated_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests seated in the store at each order's minute, the order's own party included."""
    lines, ords, visits = _inputs(Tables(spark, data_dir))
    return point_load(lines, ords, visits, ["seated_guests"]).select(*ORDER_KEY, "seated_guests")


def table_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per on-premise check with open and close timestamps and party size."""
    _, _, visits = _inputs(Tables(spark, data_dir))
    return visits


def order_point_load_frame(t: Tables) -> DataFrame:
    lines, ords, visits = _inputs(t)
    counts = point_load(lines, ords, visits)
    out = ords.select(*ORDER_KEY, "service", "order_seconds", "order_start_ts", "n_items").join(
        counts, on=ORDER_KEY, how="left"
    )
    out = out.na.fill(0, subset=LOAD_WEIGHTS)
    return out.select(
        *ORDER_KEY, "service", "order_seconds", *LOAD_WEIGHTS,
        (F.col("on_orders") + F.col("off_orders")).alias("total_orders"),
        (F.col("on_items") + F.col("off_items")).alias("total_items"),
        "order_start_ts", "n_items",
    )


POINT_LOAD_COLUMNS = [
    *ORDER_KEY, "service", "order_seconds", *LOAD_WEIGHTS, "total_orders", "total_items",
]


def order_point_load(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Each order with concurrent orders, items and seated guests at its start.

    The table is written partitioned by business_date (for downstream model
    jobs) and the written copy is returned.
    """
    df = order_point_load_frame(Tables(spark, data_dir)).select(*POINT_LOAD_COLUMNS)
    if not write:
        return df
    return write_table(df, new_run_dir(spark, "order_point_load"), partition_by=["business_date"])


def load_curve(df: DataFrame, keys: list[str], level: str, min_count: int,
               y: F.Column | None = None, median: bool = True) -> DataFrame:
    """Mean (and median) order minutes per level of a load measure, levels with
    more than ``min_count`` orders only."""
    y = y if y is not None else F.col("order_seconds") / 60.0
    aggs = [F.count(F.lit(1)).alias("n_orders"), F.avg(y).alias("mean_minutes")]
    if median:
        aggs.append(F.median(y).alias("median_minutes"))
    return df.groupBy(*keys, level).agg(*aggs).where(F.col("n_orders") > min_count)


def stacked_load_curves(df: DataFrame, split: Sequence[str], measures: Sequence[str], min_count: int) -> DataFrame:
    """Mean order minutes per store, ``split`` columns and level of each load measure."""
    keys = ["store_key", *split]
    stacked = df.select(
        *keys, "order_seconds",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("level"))
                            for m in measures])).alias("_m"),
    ).select(*keys, "order_seconds", "_m.measure", "_m.level")
    return load_curve(stacked, [*keys, "measure"], "level", min_count, median=False)


def order_load_curve(spark: SparkSession, data_dir: str, min_count: int = 20) -> DataFrame:
    """How mean order time grows with the number of concurrent orders, per store."""
    pl = order_point_load_frame(Tables(spark, data_dir))
    return load_curve(pl, ["store_key"], "total_orders", min_count).select(
        "store_key", "total_orders", "n_orders", "mean_minutes", "median_minutes"
    )


def load_curve_by_channel(spark: SparkSession, data_dir: str, min_count: int = 14,
                          measures: tuple[str, ...] = ("total_items", "seated_guests")) -> DataFrame:
    """Order-time response to concurrent items and seated guests by service and holiday."""
    t = Tables(spark, data_dir)
    pl = order_point_load_frame(t)
    from kitchenload.functions.timefuncs import holiday_flag

    cal = t.calendar_days.select("business_date", holiday_flag("nat_holiday_desc").alias("holiday"))
    pl = pl.join(cal, on="business_date", how="left").na.fill(0, subset=["holiday"])
    return stacked_load_curves(pl, ["service", "holiday"], measures, min_count)


def items_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kitchen lines reduced to orders: last-finished line, bottleneck station, order time."""
    from kitchenload.plans.base import orders

    return orders(Tables(spark, data_dir))


# Reference SQL (DuckDB): the same measures as naive inequality joins.

CONCURRENT_ORDERS_SQL = ORDER_BASE_SQL + """
SELECT o.store_key, o.business_date, o.check_num, o.order_minute,
       CAST(count(p.check_num) FILTER (WHERE p.service = 'on') AS BIGINT) AS on_orders,
       CAST(count(p.check_num) FILTER (WHERE p.service = 'off') AS BIGINT) AS off_orders
FROM ords o
LEFT JOIN ords p
  ON p.store_key = o.store_key AND p.business_date = o.business_date
 AND p.check_num <> o.check_num
 AND p.order_start_ts <= o.order_minute AND p.bumped_ts > o.order_minute
GROUP BY ALL"""

CONCURRENT_ITEMS_SQL = ORDER_BASE_SQL + """
SELECT o.store_key, o.business_date, o.check_num, o.order_minute,
       CAST(count(p.line_id) FILTER (WHERE p.service = 'on') AS BIGINT) AS on_items,
       CAST(count(p.line_id) FILTER (WHERE p.service = 'off') AS BIGINT) AS off_items
FROM ords o
LEFT JOIN blines p
  ON p.store_key = o.store_key AND p.business_date = o.business_date
 AND p.check_num <> o.check_num
 AND p.order_start_ts <= o.order_minute AND p.bumped_ts > o.order_minute
GROUP BY ALL"""

SEATED_GUESTS_SQL = VISIT_BASE_SQL + """
SELECT o.store_key, o.business_date, o.check_num, o.order_minute,
       CAST(coalesce(sum(v.guests), 0) AS BIGINT) AS seated_guests
FROM ords o
LEFT JOIN visits v
  ON v.store_key = o.store_key AND v.business_date = o.business_date
 AND v.open_ts <= o.order_minute AND v.close_ts > o.order_minute
GROUP BY ALL"""

TABLE_VISITS_SQL = VISIT_BASE_SQL + """
SELECT store_key, business_date, check_num, open_ts, close_ts, last_bump, guests FROM visits"""

ORDER_POINT_LOAD_SQL = VISIT_BASE_SQL + """,
co AS (
  SELECT o.store_key, o.business_date, o.check_num, o.order_minute,
         count(p.check_num) FILTER (WHERE p.service = 'on') AS on_orders,
         count(p.check_num) FILTER (WHERE p.service = 'off') AS off_orders
  FROM ords o LEFT JOIN ords p
    ON p.store_key = o.store_key AND p.business_date = o.business_date
   AND p.check_num <> o.check_num
   AND p.order_start_ts <= o.order_minute AND p.bumped_ts > o.order_minute
  GROUP BY ALL),
ci AS (
  SELECT o.store_key, o.business_date, o.check_num, o.order_minute,
         count(p.line_id) FILTER (WHERE p.service = 'on') AS on_items,
         count(p.line_id) FILTER (WHERE p.service = 'off') AS off_items
  FROM ords o LEFT JOIN blines p
    ON p.store_key = o.store_key AND p.business_date = o.business_date
   AND p.check_num <> o.check_num
   AND p.order_start_ts <= o.order_minute AND p.bumped_ts > o.order_minute
  GROUP BY ALL),
sg AS (
  SELECT o.store_key, o.business_date, o.check_num, o.order_minute,
         coalesce(sum(v.guests), 0) AS seated_guests
  FROM ords o LEFT JOIN visits v
    ON v.store_key = o.store_key AND v.business_date = o.business_date
   AND v.open_ts <= o.order_minute AND v.close_ts > o.order_minute
  GROUP BY ALL),
pl AS (
  SELECT o.store_key, o.business_date, o.check_num, o.order_minute, o.service, o.order_seconds,
         CAST(co.on_orders AS BIGINT) AS on_orders, CAST(co.off_orders AS BIGINT) AS off_orders,
         CAST(ci.on_items AS BIGINT) AS on_items, CAST(ci.off_items AS BIGINT) AS off_items,
         CAST(sg.seated_guests AS BIGINT) AS seated_guests,
         CAST(co.on_orders + co.off_orders AS BIGINT) AS total_orders,
         CAST(ci.on_items + ci.off_items AS BIGINT) AS total_items
  FROM ords o
  JOIN co USING (store_key, business_date, check_num, order_minute)
  JOIN ci USING (store_key, business_date, check_num, order_minute)
  JOIN sg USING (store_key, business_date, check_num, order_minute))"""

ORDER_POINT_LOAD_TABLE_SQL = ORDER_POINT_LOAD_SQL + "\nSELECT * FROM pl"

ORDER_LOAD_CURVE_SQL = ORDER_POINT_LOAD_SQL + """
SELECT store_key, total_orders, CAST(count(*) AS BIGINT) AS n_orders,
       avg(order_seconds / 60.0) AS mean_minutes,
       quantile_cont(order_seconds / 60.0, 0.5) AS median_minutes
FROM pl GROUP BY store_key, total_orders HAVING count(*) > 20"""


def holiday_load_curve(spark: SparkSession, data_dir: str, min_count: int = 14) -> DataFrame:
    """Mean order minutes per concurrency level on each named holiday (yearly variants
    merged), per store, with the busy-holiday flag; levels with more than
    ``min_count`` orders."""
    from kitchenload.functions.categories import busy_holiday, holiday_group
    from kitchenload.functions.timefuncs import holiday_flag

    t = Tables(spark, data_dir)
    pl = order_point_load_frame(t)
    cal = t.calendar_days.where(holiday_flag("nat_holiday_desc") == 1).select(
        "business_date", holiday_group("nat_holiday_desc").alias("holiday_group")
    )
    x = pl.join(cal, on="business_date", how="inner").withColumn("busy", busy_holiday("holiday_group"))
    return load_curve(x, ["store_key", "holiday_group", "busy"], "total_orders", min_count).select(
        "store_key", "holiday_group", "busy", "total_orders", "n_orders", "mean_minutes", "median_minutes"
    )

LOAD_CURVE_BY_CHANNEL_SQL = ORDER_POINT_LOAD_SQL + """,
x AS (
  SELECT pl.*, CASE WHEN c.nat_holiday_desc IS NULL THEN 0
                    WHEN regexp_matches(c.nat_holiday_desc, '^[0-9]{2}/[0-9]{2}/[0-9]') THEN 0 ELSE 1 END AS holiday
  FROM pl LEFT JOIN calendar_days c ON c.business_date = pl.business_date
)
SELECT store_key, service, holiday, measure, level, CAST(count(*) AS BIGINT) AS n_orders,
       avg(order_seconds / 60.0) AS mean_minutes
FROM (SELECT store_key, service, holiday, 'total_items' AS measure, total_items AS level, order_seconds FROM x
      UNION ALL
      SELECT store_key, service, holiday, 'seated_guests', seated_guests, order_seconds FROM x)
GROUP BY ALL HAVING count(*) > 14"""
