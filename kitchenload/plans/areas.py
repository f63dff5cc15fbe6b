"""Reports on the stores of chosen market areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.functions.categories import merged_sales_channel
from kitchenload.functions.timefuncs import holiday_flag
from kitchenload.plans.base import CHECK_KEY, ORDER_BASE_SQL, bumped_lines, current_checks, orders_from_lines
from kitchenload.plans.trends import OFF_PREMISE_SHARE_SQL, daily_channel_sales_frame, off_premise_share_frame
from kitchenload.sources.tables import Tables


def most_off_premise_area(t: Tables) -> DataFrame:
    """The area whose stores have the highest mean off-premise share of orders; no row without any share."""
    shares = off_premise_share_frame(daily_channel_sales_frame(t.daily_sales)).where(F.col("share_orders").isNotNull())
    stores = t.store_profiles.where(F.col("area_name").isNotNull()).select("store_key", "area_name")
    # Rounding keeps areas with equal shares equal, whatever the order of summation.
    mean = F.round(F.avg("share_orders"), 12)
    return stores.join(shares, on="store_key").groupBy("area_name").agg(mean.alias("share")).orderBy(
        F.col("share").desc(), "area_name"
    ).limit(1).select("area_name")


def area_deep_dive(spark: SparkSession, data_dir: str, areas: Sequence[str] | None = None,
                   skip_dates: Sequence[str] | None = None) -> DataFrame:
    """Daily orders and mean order minutes per store and sales channel in the stores of ``areas``.

    By default the area with the highest off-premise share, without holidays.  Area names
    are compared exactly.  Lines of other stores and of skipped days are dropped at the
    scan, before the shuffle that builds orders.
    """
    t = Tables(spark, data_dir)
    stores = t.store_profiles.select("store_key", "area_name")
    if areas is None:
        stores = stores.join(most_off_premise_area(t), on="area_name", how="left_semi")
    else:
        stores = stores.where(F.col("area_name").isin(*areas))
    lines = t.kitchen_lines.join(stores, on="store_key", how="left_semi")
    if skip_dates is None:
        holidays = t.calendar_days.where(holiday_flag("nat_holiday_desc") == 1).select("business_date")
        lines = lines.join(holidays, on="business_date", how="left_anti")
    elif skip_dates:
        lines = lines.where(~F.col("business_date").isin(*[F.lit(d).cast("date") for d in skip_dates]))
    orders = orders_from_lines(bumped_lines(t.having(kitchen_lines=lines)), extra_keys=("date_key",))
    channels = current_checks(t.checks).select(*CHECK_KEY, merged_sales_channel("channel_name").alias("channel"))
    daily = orders.join(channels, on=CHECK_KEY, how="left").groupBy("store_key", "business_date", "channel").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg(F.col("order_seconds") / 60.0).alias("mean_minutes")
    )
    return daily.join(stores, on="store_key").select(
        "area_name", "store_key", "business_date", "channel", "n_orders", "mean_minutes"
    )


# Reference SQL (DuckDB) for the default area and dates.
AREA_DEEP_DIVE_SQL = ORDER_BASE_SQL + ",\nshares AS (" + OFF_PREMISE_SHARE_SQL + """),
top AS (
  SELECT p.area_name FROM shares s JOIN store_profiles p USING (store_key)
  WHERE p.area_name IS NOT NULL AND s.share_orders IS NOT NULL
  GROUP BY p.area_name ORDER BY round(avg(s.share_orders), 12) DESC, p.area_name LIMIT 1
)
SELECT p.area_name, o.store_key, o.business_date,
       CASE WHEN c.channel_name IN ('Dining Room', 'Bar', 'Bar Dining', 'Patio') THEN 'On-Premise'
            WHEN c.channel_name IN ('Banquet', 'Café') THEN 'Banquet' ELSE c.channel_name END AS channel,
       CAST(count(*) AS BIGINT) AS n_orders, avg(o.order_seconds / 60.0) AS mean_minutes
FROM ords o JOIN store_profiles p USING (store_key) JOIN top USING (area_name)
LEFT JOIN cur_checks c ON c.store_key = o.store_key AND c.check_num = o.check_num
 AND c.date_key = CAST(strftime(o.business_date, '%Y%m%d') AS INTEGER)
WHERE o.business_date NOT IN (SELECT business_date FROM calendar_days
                              WHERE nat_holiday_desc IS NOT NULL
                                AND NOT regexp_matches(nat_holiday_desc, '^[0-9]{2}/[0-9]{2}/[0-9]'))
GROUP BY ALL"""
