"""Station load: how many lines were cooking at a line's own station when it started.

For line i at t = cooking_ts, count lines j at the same store, business
date and station with j.cooking_ts < t < j.bumped_ts (both strict), via the
chunked sweep; no pairs of lines are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.operators.intervals import point_concurrency
from kitchenload.operators.sampling import uniform_sample
from kitchenload.plans.base import materialize
from kitchenload.session import new_run_dir
from kitchenload.sources.extracts import ITEM_COLUMNS, KITCHEN_ITEMS_SQL, kitchen_items_frame
from kitchenload.sources.sinks import write_table
from kitchenload.sources.tables import Tables

STATION_LOAD_COLUMNS = [
    "line_id", "store_key", "business_date", "full_hour", "holiday", "station_name",
    "ticket_time", "cook_time", "order_time", "item_at_station",
]
LINE_INPUTS = [
    *[c for c in STATION_LOAD_COLUMNS if c != "item_at_station"], "sent_time", "order_start_ts", "cooking_ts", "bumped_ts",
]
STATION_KEY = ["store_key", "business_date", "station_name"]


def station_load_frame(items: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Per item line: lines cooking at its station at its cooking start."""
    live = materialize(items.where(F.col("bumped_ts").isNotNull()).select(*LINE_INPUTS))
    counts = point_concurrency(
        live, live.select(*STATION_KEY, "line_id", "cooking_ts"), keys=STATION_KEY,
        start="cooking_ts", end="bumped_ts", probe_time="cooking_ts",
        weights={"item_at_station": None}, probe_id=["line_id"], strict_start=True,
    )
    out = live.join(counts, on="line_id", how="inner")
    if not keep_zero:
        out = out.where(F.col("item_at_station") > 0)
    return out


def item_table(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    return kitchen_items_frame(Tables(spark, data_dir), **params)


def kitchen_item_extract(spark: SparkSession, data_dir: str, write: bool = True, **params) -> DataFrame:
    """Staged entree item table: lines joined to checks, calendar and stations, with
    durations and slowest-line ranks; written partitioned by business_date."""
    df = item_table(spark, data_dir, **params).select(*ITEM_COLUMNS)
    if not write:
        return df
    return write_table(df, new_run_dir(spark, "kitchen_item_extract"), partition_by=["business_date"])


def station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entree line, the number of lines cooking at its own station when it started."""
    return station_load_frame(item_table(spark, data_dir)).select(*STATION_LOAD_COLUMNS)


def station_load_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ticket, cook and order seconds per station and load, for holiday, regular and all days."""
    sl = station_load_frame(item_table(spark, data_dir))
    scoped = sl.select(
        "station_name", "item_at_station", "ticket_time", "cook_time", "order_time",
        F.explode(F.array(
            F.lit("all"), F.when(F.col("holiday") == 1, "holiday").otherwise("regular")
        )).alias("scope"),
    )
    return scoped.groupBy("scope", "station_name", "item_at_station").agg(
        F.avg("ticket_time").alias("avg_ticket"), F.avg("cook_time").alias("avg_cook"),
        F.avg("order_time").alias("avg_order"), F.count(F.lit(1)).alias("n"),
    )


def station_efficiency(sl: DataFrame, min_count: int = 30) -> DataFrame:
    pct = F.when(F.col("sent_time") > 0, 100.0 * F.col("ticket_time") / F.col("sent_time"))
    return (
        sl.groupBy("store_key", "station_name", "holiday", "item_at_station")
        .agg(
            F.count(F.lit(1)).alias("n"), F.median("ticket_time").alias("median_ticket"),
            F.median("cook_time").alias("median_cook"), F.median("order_time").alias("median_order"),
            F.median(pct).alias("pct_standard"),
        )
        .where(F.col("n") > min_count)
    )


def station_efficiency_report(
    spark: SparkSession, data_dir: str, min_count: int = 30, sample_rows: int = 2_000_000,
    seed: int = 7,
) -> DataFrame:
    """Per store and station, item times at each station load level.

    Side outputs: the per-item station load table and a uniform sample of up
    to ``sample_rows`` of its rows, both written below the run folder.
    """
    run = new_run_dir(spark, "station_efficiency_report")
    sl = station_load_frame(item_table(spark, data_dir)).select(*STATION_LOAD_COLUMNS, "sent_time")
    sl = write_table(sl, f"{run}/station_load", partition_by=["business_date"])
    write_table(uniform_sample(sl, sample_rows, seed, ["line_id"]), f"{run}/station_load_sample",
                reread=False)
    return station_efficiency(sl, min_count)


def station_load_sample(spark: SparkSession, data_dir: str, n: int = 2_000_000, seed: int = 7) -> DataFrame:
    """A uniform random sample of up to ``n`` rows of the per-item station load table."""
    sl = station_load_frame(item_table(spark, data_dir)).select(
        "line_id", "store_key", "business_date", "station_name", "item_at_station", "order_time"
    )
    return uniform_sample(sl, n, seed, ["line_id"])


# Reference SQL (DuckDB): the staged items and station load as a naive self-join.
KITCHEN_ITEM_EXTRACT_SQL = "WITH" + KITCHEN_ITEMS_SQL + """
SELECT line_id, store_key, business_date, check_num, product_key, station_name, channel_name, guest_count,
       table_open_minutes, full_hour, quarter_hour, holiday, order_minute, ticket_time, cook_time, order_time, rnk
FROM items"""

STATION_LOAD_BASE_SQL = "WITH" + KITCHEN_ITEMS_SQL + """,
sl AS (
  SELECT i.line_id, i.store_key, i.business_date, i.full_hour, i.holiday, i.station_name, i.ticket_time,
         i.cook_time, i.order_time, i.sent_time, CAST(count(*) AS BIGINT) AS item_at_station
  FROM items i JOIN items j
    ON j.store_key = i.store_key AND j.business_date = i.business_date AND j.station_name = i.station_name
   AND j.cooking_ts < i.cooking_ts AND j.bumped_ts > i.cooking_ts
  WHERE i.bumped_ts IS NOT NULL
  GROUP BY ALL
)"""

STATION_LOAD_SQL = STATION_LOAD_BASE_SQL + """
SELECT line_id, store_key, business_date, full_hour, holiday, station_name, ticket_time, cook_time, order_time,
       item_at_station
FROM sl"""

STATION_EFFICIENCY_REPORT_SQL = STATION_LOAD_BASE_SQL + """
SELECT store_key, station_name, holiday, item_at_station, CAST(count(*) AS BIGINT) AS n,
       quantile_cont(ticket_time, 0.5) AS median_ticket, quantile_cont(cook_time, 0.5) AS median_cook,
       quantile_cont(order_time, 0.5) AS median_order,
       quantile_cont(100.0 * ticket_time / sent_time, 0.5) FILTER (WHERE sent_time > 0) AS pct_standard
FROM sl GROUP BY ALL HAVING count(*) > 30"""

STATION_LOAD_AVERAGES_SQL = STATION_LOAD_BASE_SQL + """
SELECT scope, station_name, item_at_station, avg(ticket_time) AS avg_ticket, avg(cook_time) AS avg_cook,
       avg(order_time) AS avg_order, CAST(count(*) AS BIGINT) AS n
FROM (SELECT 'all' AS scope, * FROM sl
      UNION ALL
      SELECT CASE WHEN holiday = 1 THEN 'holiday' ELSE 'regular' END AS scope, * FROM sl)
GROUP BY scope, station_name, item_at_station"""
