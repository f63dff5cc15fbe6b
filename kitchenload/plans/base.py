"""Shared derivations: distinct lines, current checks, orders and table visits.

Vocabulary
----------
line     one product sent to one kitchen station on a check (``kitchen_lines``)
order    the lines of one check rung in the same minute: (store, business
         date, check, order minute); its last-finished line names the
         bottleneck station
service  'on' for checks whose current channel is a table channel, else 'off'
visit    one on-premise check with open and close time and party size
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenload.functions.categories import service
from kitchenload.functions.timefuncs import (
    add_micros,
    add_minutes,
    order_minute,
    signed_seconds,
)
from kitchenload.operators.dedup import distinct_by, latest_version
from kitchenload.sources.sinks import keep as materialize
from kitchenload.sources.tables import Tables

CHECK_KEY = ["date_key", "store_key", "check_num"]
ORDER_KEY = ["store_key", "business_date", "check_num", "order_minute"]
STORE_DAY = ["store_key", "business_date"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Kitchen lines with repeated rows counted once."""
    return distinct_by(lines, "line_id")


def current_checks(checks: DataFrame, count_as: str | None = None) -> DataFrame:
    """The latest version of each check (greatest modified_ts, then txn_id)."""
    return latest_version(checks, CHECK_KEY, ["modified_ts", "txn_id"], count_as=count_as)


def check_service(checks: DataFrame) -> DataFrame:
    """(date_key, store_key, check_num, service) of each check's current version."""
    cur = current_checks(checks)
    return cur.select(*CHECK_KEY, service("channel_name").alias("service"))


def bumped_lines(t: Tables, minute_mode: str = "round") -> DataFrame:
    """Distinct lines with a bump time, with station name and check service.

    Lines are hash-partitioned once by check (date_key, store, check).  The
    dedup (copies share their check), the join to the current check version
    and the reduction to orders all cluster on a superset of that key, so they
    reuse this one shuffle; a check is small, so no partition key is hot.
    """
    lines = (
        t.kitchen_lines.where(F.col("bumped_ts").isNotNull())
        .repartition(*CHECK_KEY)
        .dropDuplicates([*CHECK_KEY, "line_id"])
    )
    st = t.stations.select("station_key", "station_name")
    svc = check_service(t.checks)
    return (
        lines.join(st, on="station_key", how="left")
        .join(svc, on=CHECK_KEY, how="left")
        .withColumn("service", F.coalesce(F.col("service"), F.lit("off")))
        .withColumn("order_minute", order_minute("order_start_ts", minute_mode))
    )


LINE_COLUMNS = [
    "line_id", "store_key", "business_date", "date_key", "check_num", "order_minute", "order_start_ts", "bumped_ts",
    "station_name", "service",
]


def load_inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialised bumped lines and orders, and the table visits built on them, made once for ``t``."""
    def build() -> tuple[DataFrame, DataFrame, DataFrame]:
        lines = materialize(bumped_lines(t).select(*LINE_COLUMNS))
        ords = materialize(orders_from_lines(lines, extra_keys=("service", "date_key")).drop("date_key"))
        return lines, ords, visits_from(ords, t.checks, t.kitchen_lines)

    return t.shared("load_inputs", build)


def orders_from_lines(lines: DataFrame, extra_keys: tuple[str, ...] = ("service",)) -> DataFrame:
    """Reduce lines to orders; ``lines`` needs order_minute and station_name.

    The last line is the one with the greatest bumped_ts, ties by the
    smallest line_id, found with a map-side-combined ``max`` of a struct.
    """
    last = F.max(
        F.struct(
            F.col("bumped_ts"), (-F.col("line_id")).alias("neg_id"),
            F.col("order_start_ts"), F.col("station_name"),
        )
    )
    agg = lines.groupBy(*ORDER_KEY, *extra_keys).agg(
        last.alias("_last"), F.count(F.lit(1)).alias("n_items")
    )
    return agg.select(
        *ORDER_KEY,
        F.col("_last.order_start_ts").alias("order_start_ts"),
        F.col("_last.bumped_ts").alias("bumped_ts"),
        F.col("_last.station_name").alias("station_name"),
        F.col("n_items"),
        *extra_keys,
        signed_seconds(F.col("_last.order_start_ts"), F.col("_last.bumped_ts")).alias("order_seconds"),
    )


def orders(t: Tables) -> DataFrame:
    """One row per order with its last line, size, service and order time."""
    out = orders_from_lines(bumped_lines(t), extra_keys=("service", "date_key"))
    return out.select(
        *ORDER_KEY, "order_start_ts", "bumped_ts", "station_name", "n_items", "service",
        "order_seconds",
    )


def table_opened() -> F.Column:
    """When a table was opened, from its check's clock time; early hours belong to the night after the business date."""
    h, m = F.col("open_hour"), F.col("open_minute")
    next_day = (h < 4) | ((h == 4) & (m == 0))
    open_us = (h.cast("long") * 60 + m.cast("long")) * 60_000_000 + F.when(next_day, F.lit(86_400_000_000)).otherwise(F.lit(0))
    return add_micros(F.col("business_date").cast("timestamp_ntz"), open_us)


def table_closed(minutes: str, grace_minutes: int = 10) -> F.Column:
    """``open_ts`` plus the table's ``minutes``, or shortly after ``last_bump`` when that is later or minutes are missing."""
    close = add_micros("open_ts", F.round(F.col(minutes) * 60_000_000).cast("long"))
    return F.when(close.isNull() | (close <= F.col("last_bump")), add_minutes("last_bump", grace_minutes)).otherwise(close)


def visits_from(ords: DataFrame, checks: DataFrame, lines: DataFrame, grace_minutes: int = 10) -> DataFrame:
    """Table visits of on-premise checks from their orders and current check version.

    A check without a party size counts one guest for each of its ``lines``; those
    without a bump time, which belong to no order, are few and are added here.
    """
    open_lines = lines.where(F.col("bumped_ts").isNull()).groupBy(*CHECK_KEY).agg(F.count_distinct("line_id").alias("n_open"))
    per_check = (
        ords.where(F.col("service") == "on")
        .groupBy("store_key", "business_date", "check_num")
        .agg(F.max("bumped_ts").alias("last_bump"), F.sum("n_items").alias("n_lines"))
    )
    cur = current_checks(checks).select(
        "store_key", "check_num", "date_key", "open_hour", "open_minute",
        "table_open_minutes", "guest_count",
    )
    dk = F.date_format("business_date", "yyyyMMdd").cast("int")
    j = per_check.withColumn("date_key", dk).join(cur, on=CHECK_KEY, how="inner").join(
        open_lines, on=CHECK_KEY, how="left"
    )
    j = j.withColumn("open_ts", table_opened())
    close = table_closed("table_open_minutes", grace_minutes)
    guests = F.when(F.col("guest_count") > 0, F.col("guest_count").cast("long")).otherwise(
        F.col("n_lines") + F.coalesce(F.col("n_open"), F.lit(0))
    )
    return j.select(
        "store_key", "business_date", "check_num", "open_ts", close.alias("close_ts"),
        "last_bump", guests.alias("guests"),
    )


# Reference SQL (DuckDB) for the shared derivations, written as plain window
# and join queries so that it is independent of the Spark algorithms.
CURRENT_CHECKS_SQL = """
cur_checks AS (
  SELECT * FROM checks
  QUALIFY row_number() OVER (PARTITION BY date_key, store_key, check_num
                             ORDER BY modified_ts DESC, txn_id DESC) = 1
)"""

BUMPED_LINES_SQL = """
blines AS (
  SELECT l.*, s.station_name,
         CASE WHEN c.channel_name IN ('Dining Room', 'Bar', 'Bar Dining', 'Patio')
              THEN 'on' ELSE 'off' END AS service,
         make_timestamp(CAST(round_even(epoch_us(l.order_start_ts) / 60000000.0, 0) AS BIGINT)
                        * 60000000) AS order_minute
  FROM (SELECT * FROM kitchen_lines
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_ts) = 1) l
  LEFT JOIN stations s ON s.station_key = l.station_key
  LEFT JOIN cur_checks c
    ON c.date_key = l.date_key AND c.store_key = l.store_key AND c.check_num = l.check_num
  WHERE l.bumped_ts IS NOT NULL
)"""

ORDERS_SQL = """
ords AS (
  SELECT store_key, business_date, check_num, order_minute, order_start_ts, bumped_ts,
         station_name, n_items, service,
         CAST(trunc((epoch_us(bumped_ts) - epoch_us(order_start_ts)) / 1000000.0) AS BIGINT)
           AS order_seconds
  FROM (SELECT *,
               count(*) OVER (PARTITION BY store_key, business_date, check_num, order_minute)
                 AS n_items,
               row_number() OVER (PARTITION BY store_key, business_date, check_num, order_minute
                                  ORDER BY bumped_ts DESC, line_id ASC) AS rn
        FROM blines)
  WHERE rn = 1
)"""

VISITS_SQL = """
visits AS (
  SELECT store_key, business_date, check_num, open_ts,
         CASE WHEN close0 IS NULL OR close0 <= last_bump
              THEN last_bump + INTERVAL 10 MINUTE ELSE close0 END AS close_ts,
         last_bump, guests
  FROM (
    SELECT *, open_ts + to_microseconds(CAST(table_open_minutes * 60000000 AS BIGINT)) AS close0
    FROM (
      SELECT o.store_key, o.business_date, o.check_num, o.last_bump, c.table_open_minutes,
             CAST(o.business_date AS TIMESTAMP)
               + to_microseconds(CAST((c.open_hour * 60 + c.open_minute) AS BIGINT) * 60000000)
               + CASE WHEN c.open_hour < 4 OR (c.open_hour = 4 AND c.open_minute = 0)
                      THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS open_ts,
             CAST(CASE WHEN c.guest_count > 0 THEN c.guest_count ELSE o.n_lines END AS BIGINT)
               AS guests
      FROM (SELECT store_key, business_date, check_num, max(bumped_ts) AS last_bump,
                   (SELECT count(DISTINCT line_id) FROM kitchen_lines k
                    WHERE k.store_key = ords.store_key AND k.business_date = ords.business_date
                      AND k.check_num = ords.check_num) AS n_lines
            FROM ords WHERE service = 'on' GROUP BY store_key, business_date, check_num) o
      JOIN cur_checks c
        ON c.store_key = o.store_key AND c.check_num = o.check_num
       AND c.date_key = CAST(strftime(o.business_date, '%Y%m%d') AS INTEGER)
    )
  )
)"""

ORDER_BASE_SQL = "WITH" + ",".join([CURRENT_CHECKS_SQL, BUMPED_LINES_SQL, ORDERS_SQL])
VISIT_BASE_SQL = "WITH" + ",".join([CURRENT_CHECKS_SQL, BUMPED_LINES_SQL, ORDERS_SQL, VISITS_SQL])

ITEMS_TO_ORDERS_SQL = ORDER_BASE_SQL + """
SELECT store_key, business_date, check_num, order_minute, order_start_ts, bumped_ts,
       station_name, CAST(n_items AS BIGINT) AS n_items, service, order_seconds
FROM ords"""
