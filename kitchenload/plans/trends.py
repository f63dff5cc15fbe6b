"""Sales channel trends: daily channel sales, off-premise share, monthly trends and mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenload.functions.categories import merged_sales_channel, sales_channel_type
from kitchenload.session import new_run_dir
from kitchenload.sources.sinks import write_table
from kitchenload.sources.tables import SCHEMAS, Tables, table_path

DAILY_KEY = ["store_key", "business_date", "channel"]


def read_sales_extracts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read one or more daily-sales extracts with the declared schema and union them."""
    frames = [spark.read.schema(SCHEMAS["daily_sales"]).parquet(p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _daily_with_area(sales: DataFrame) -> DataFrame:
    """Kept rows summed per (store, date, channel, area)."""
    x = sales.select(
        "store_key", "business_date", "area_name", "num_orders", "sales_amt",
        merged_sales_channel("channel_name").alias("channel"),
        F.coalesce(F.col("dessert_only_checks"), F.lit(0)).alias("dessert"),
    ).where((F.col("channel") != "Banquet") & (F.col("dessert") == 0))
    return x.groupBy(*DAILY_KEY, "area_name").agg(
        F.sum("num_orders").alias("num_orders"), F.sum("sales_amt").alias("sales_amt")
    )


def daily_channel_sales_frame(sales: DataFrame) -> DataFrame:
    return _daily_with_area(sales).groupBy(*DAILY_KEY).agg(
        F.sum("num_orders").alias("num_orders"), F.sum("sales_amt").alias("sales_amt")
    )


def daily_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and sales per store, day and merged channel, without banquets and dessert-only days."""
    return daily_channel_sales_frame(Tables(spark, data_dir).daily_sales)


def off_premise_share_frame(daily: DataFrame) -> DataFrame:
    x = daily.withColumn("type", sales_channel_type("channel"))
    per = x.groupBy("store_key").agg(
        *[F.coalesce(F.avg(F.when(F.col("type") == ty, F.col(c))), F.lit(0.0)).alias(f"{ty}_mean_{m}")
          for ty in ("off", "on") for c, m in (("num_orders", "orders"), ("sales_amt", "sales"))]
    )
    share_o = F.try_divide(F.col("off_mean_orders"), F.col("off_mean_orders") + F.col("on_mean_orders"))
    share_s = F.try_divide(F.col("off_mean_sales"), F.col("off_mean_sales") + F.col("on_mean_sales"))
    out = per.select("store_key", "off_mean_orders", "on_mean_orders", share_o.alias("share_orders"),
                     share_s.alias("share_sales"))
    # One row per store: the ranking window sees one row per store, not the sales rows.
    rank = F.dense_rank().over(Window.orderBy(F.col("share_orders").desc_nulls_last()))
    return out.withColumn("rank", rank.cast("int"))


def off_premise_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-premise share of mean daily orders and sales per store, ranked; written."""
    df = off_premise_share_frame(daily_channel_sales_frame(Tables(spark, data_dir).daily_sales))
    return write_table(df, new_run_dir(spark, "off_premise_share"))


def channel_trend_frame(sales: DataFrame) -> DataFrame:
    d = _daily_with_area(sales).withColumn("month", F.date_format("business_date", "yyyy-MM"))
    sums = [F.sum("num_orders").alias("num_orders"), F.sum("sales_amt").alias("sales_amt")]
    store_day = d.groupBy("store_key", "business_date", "month", "channel").agg(*sums)
    chain_day = store_day.groupBy("business_date", "month", "channel").agg(*sums)
    area_day = d.where(F.col("area_name").isNotNull()).groupBy(
        "area_name", "business_date", "month", "channel"
    ).agg(*sums)
    means = [F.avg("num_orders").alias("mean_orders"), F.avg("sales_amt").alias("mean_sales")]
    chain = chain_day.groupBy("month", "channel").agg(*means).select(
        F.lit("chain").alias("scope"), F.lit(None).cast("string").alias("key"), "month", "channel",
        "mean_orders", "mean_sales",
    )
    store = store_day.groupBy("store_key", "month", "channel").agg(*means).select(
        F.lit("store").alias("scope"), F.col("store_key").cast("string").alias("key"), "month", "channel",
        "mean_orders", "mean_sales",
    )
    area = area_day.groupBy("area_name", "month", "channel").agg(*means).select(
        F.lit("area").alias("scope"), F.col("area_name").alias("key"), "month", "channel",
        "mean_orders", "mean_sales",
    )
    return chain.unionByName(store).unionByName(area)


def channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily orders and sales per channel and month for the chain, each store and each area."""
    return channel_trend_frame(Tables(spark, data_dir).daily_sales)


def channel_mix_frame(trend: DataFrame) -> DataFrame:
    c = trend.where(F.col("scope") == "chain")
    m = Window.partitionBy("month")
    return c.select(
        "month", "channel", (F.col("mean_orders") / F.sum("mean_orders").over(m)).alias("share_orders"),
        (F.col("mean_sales") / F.sum("mean_sales").over(m)).alias("share_sales"),
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's monthly share of the chain's channel means."""
    return channel_mix_frame(channel_trend_frame(Tables(spark, data_dir).daily_sales))


def channel_trend_report(spark: SparkSession, data_dir: str, paths: Sequence[str] | None = None,
                         top_stores: int = 100) -> DataFrame:
    """Whole trend job: read and union sales extracts, write the daily, share and mix
    tables, and return the monthly trend of the busiest stores plus the chain."""
    sales = read_sales_extracts(spark, paths or [table_path(data_dir, "daily_sales")])
    run = new_run_dir(spark, "channel_trend_report")
    daily = write_table(daily_channel_sales_frame(sales), f"{run}/daily_channel_sales")
    write_table(off_premise_share_frame(daily), f"{run}/off_premise_share", reread=False)
    trend = write_table(channel_trend_frame(sales), f"{run}/channel_trend")
    write_table(channel_mix_frame(trend), f"{run}/channel_mix", reread=False)
    top = (
        daily.groupBy("store_key").agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), "store_key").limit(top_stores)
        .select(F.col("store_key").cast("string").alias("key"))
    )
    stores = trend.where(F.col("scope") == "store").join(top, on="key", how="left_semi")
    return trend.where(F.col("scope") == "chain").unionByName(stores)


# Reference SQL (DuckDB) for the trend tables.
DAILY_SQL = """
daily AS (
  SELECT store_key, business_date, channel, CAST(sum(num_orders) AS BIGINT) AS num_orders,
         sum(sales_amt) AS sales_amt
  FROM (SELECT *, CASE WHEN channel_name IN ('Bar', 'Dining Room', 'Bar Dining', 'Patio') THEN 'On-Premise'
                       WHEN channel_name IN ('Banquet', 'Café') THEN 'Banquet' ELSE channel_name END AS channel
        FROM daily_sales)
  WHERE channel <> 'Banquet' AND coalesce(dessert_only_checks, 0) = 0
  GROUP BY store_key, business_date, channel
)"""

DAILY_CHANNEL_SALES_SQL = "WITH" + DAILY_SQL + "\nSELECT * FROM daily"

CHANNEL_MIX_SQL = "WITH" + DAILY_SQL + """,
chain AS (
  SELECT month, channel, avg(o) AS mo, avg(s) AS ms
  FROM (SELECT strftime(business_date, '%Y-%m') AS month, business_date, channel, sum(num_orders) AS o,
               sum(sales_amt) AS s FROM daily GROUP BY ALL)
  GROUP BY ALL
)
SELECT month, channel, mo / sum(mo) OVER (PARTITION BY month) AS share_orders,
       ms / sum(ms) OVER (PARTITION BY month) AS share_sales
FROM chain"""

OFF_PREMISE_SHARE_SQL = "WITH" + DAILY_SQL + """,
per AS (
  SELECT store_key,
         coalesce(avg(num_orders) FILTER (WHERE channel IN ('Delivery', 'Digital', 'To Go Sales')), 0) AS off_o,
         coalesce(avg(num_orders) FILTER (WHERE channel NOT IN ('Delivery', 'Digital', 'To Go Sales')), 0) AS on_o,
         coalesce(avg(sales_amt) FILTER (WHERE channel IN ('Delivery', 'Digital', 'To Go Sales')), 0) AS off_s,
         coalesce(avg(sales_amt) FILTER (WHERE channel NOT IN ('Delivery', 'Digital', 'To Go Sales')), 0) AS on_s
  FROM daily GROUP BY store_key
)
SELECT store_key, off_o AS off_mean_orders, on_o AS on_mean_orders,
       CASE WHEN off_o + on_o = 0 THEN NULL ELSE off_o / (off_o + on_o) END AS share_orders,
       CASE WHEN off_s + on_s = 0 THEN NULL ELSE off_s / (off_s + on_s) END AS share_sales,
       CAST(dense_rank() OVER (ORDER BY CASE WHEN off_o + on_o = 0 THEN NULL ELSE off_o / (off_o + on_o) END
                               DESC NULLS LAST) AS INTEGER) AS rank
FROM per"""

CHANNEL_TREND_SQL = """
WITH d AS (
  SELECT store_key, business_date, area_name, strftime(business_date, '%Y-%m') AS month, channel,
         sum(num_orders) AS o, sum(sales_amt) AS s
  FROM (SELECT *, CASE WHEN channel_name IN ('Bar', 'Dining Room', 'Bar Dining', 'Patio') THEN 'On-Premise'
                       WHEN channel_name IN ('Banquet', 'Café') THEN 'Banquet' ELSE channel_name END AS channel
        FROM daily_sales)
  WHERE channel <> 'Banquet' AND coalesce(dessert_only_checks, 0) = 0
  GROUP BY ALL
)
SELECT 'chain' AS scope, CAST(NULL AS VARCHAR) AS key, month, channel, avg(o) AS mean_orders, avg(s) AS mean_sales
FROM (SELECT business_date, month, channel, sum(o) AS o, sum(s) AS s FROM d GROUP BY ALL) GROUP BY ALL
UNION ALL
SELECT 'store', CAST(store_key AS VARCHAR), month, channel, avg(o), avg(s)
FROM (SELECT store_key, business_date, month, channel, sum(o) AS o, sum(s) AS s FROM d GROUP BY ALL) GROUP BY ALL
UNION ALL
SELECT 'area', area_name, month, channel, avg(o), avg(s)
FROM (SELECT area_name, business_date, month, channel, sum(o) AS o, sum(s) AS s FROM d
      WHERE area_name IS NOT NULL GROUP BY ALL) GROUP BY ALL"""
