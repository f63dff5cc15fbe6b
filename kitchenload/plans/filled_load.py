"""Load recounted from repaired times: what was in progress once missing finish times are filled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.functions.categories import service
from kitchenload.functions.timefuncs import add_micros, round_to_minute
from kitchenload.plans.base import ORDER_KEY, materialize, orders_from_lines, table_closed, table_opened
from kitchenload.plans.load import LOAD_WEIGHTS, point_load
from kitchenload.plans.repair import (
    CHECK_DAY,
    frequent_products_frame,
    guest_estimate_frame,
    impute_table,
    impute_ticket,
    open_hours_filter_frame,
)
from kitchenload.session import new_run_dir
from kitchenload.sources.extracts import kitchen_items_frame
from kitchenload.sources.sinks import write_table
from kitchenload.sources.tables import Tables

FILLED_COLUMNS = ["line_id", "store_key", "business_date", "check_num", "order_minute", "guests", "ticket_filled", "table_filled", "done_ts"]


def filled_items_frame(t: Tables, min_product_lines: int = 100) -> DataFrame:
    """Entree lines of open hours and frequent products with filled times and the finish that follows from them.

    Party sizes count all lines of open hours, rare products included.
    """
    opened = materialize(open_hours_filter_frame(kitchen_items_frame(t), t.store_profiles))
    guests = guest_estimate_frame(opened).select(*CHECK_DAY, "guests")
    frequent = frequent_products_frame(opened, min_product_lines)
    items = materialize(opened.join(frequent, on=["store_key", "product_key"], how="left_semi"))
    tickets = impute_ticket(items).select("line_id", "ticket_filled")
    tables = impute_table(items, guests).select("line_id", "table_filled")
    filled = items.join(guests, on=CHECK_DAY).join(tickets, on="line_id", how="left").join(tables, on="line_id", how="left")
    done = add_micros("normal_ts", F.round(F.col("ticket_filled") * 1_000_000).cast("long"))
    return filled.withColumns({
        "done_ts": done, "order_minute": round_to_minute("order_start_ts"), "service": service("channel_name"),
    })


def filled_visits(lines: DataFrame) -> DataFrame:
    """Table visits of on-premise checks, as long as the filled table minutes of their last line."""
    last = F.max(F.struct("bumped_ts", (-F.col("line_id")).alias("neg_id"), "table_filled", "guests", "open_hour", "open_minute"))
    visits = lines.where(F.col("service") == "on").groupBy(*CHECK_DAY).agg(last.alias("last")).select(*CHECK_DAY, "last.*")
    visits = visits.withColumnRenamed("bumped_ts", "last_bump").withColumn("open_ts", table_opened())
    return visits.withColumn("close_ts", table_closed("table_filled"))


def filled_item_load(spark: SparkSession, data_dir: str, min_product_lines: int = 100) -> DataFrame:
    """Every kept entree line with its repaired times and the orders, items and guests in progress at its start.

    A line without a finish time gets its load but adds to none.  The table is written
    partitioned by business_date.
    """
    items = materialize(filled_items_frame(Tables(spark, data_dir), min_product_lines))
    lines = items.where(F.col("done_ts").isNotNull()).withColumn("bumped_ts", F.col("done_ts"))
    load = point_load(lines, orders_from_lines(lines), filled_visits(lines), probes=items.select(*ORDER_KEY).distinct())
    out = items.select(*FILLED_COLUMNS).join(load, on=ORDER_KEY, how="left").na.fill(0, subset=LOAD_WEIGHTS)
    return write_table(out.select(*FILLED_COLUMNS, *LOAD_WEIGHTS), new_run_dir(spark, "filled_item_load"), partition_by=["business_date"])


# Reference SQL (DuckDB) for the load alone: it takes the filled lines from a table ``filled``
# and counts, for each line, the other checks' orders and lines and the seated guests.
LOAD_OF_FILLED_LINES_SQL = """
WITH cur AS (
  SELECT * FROM checks QUALIFY row_number() OVER (PARTITION BY date_key, store_key, check_num ORDER BY modified_ts DESC, txn_id DESC) = 1
),
l AS (
  SELECT f.*, k.order_start_ts, c.open_hour * 60 + c.open_minute AS opened,
         CASE WHEN c.channel_name IN ('Dining Room', 'Bar', 'Bar Dining', 'Patio') THEN 'on' ELSE 'off' END AS service
  FROM filled f
  JOIN (SELECT DISTINCT line_id, date_key, order_start_ts FROM kitchen_lines) k USING (line_id)
  JOIN cur c ON c.date_key = k.date_key AND c.store_key = f.store_key AND c.check_num = f.check_num
),
o AS (
  SELECT * FROM l WHERE done_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_key, business_date, check_num, order_minute ORDER BY done_ts DESC, line_id) = 1
),
v0 AS (
  SELECT *, CAST(business_date AS TIMESTAMP) + to_minutes(CAST(opened + CASE WHEN opened <= 240 THEN 1440 ELSE 0 END AS BIGINT)) AS open_ts
  FROM l WHERE done_ts IS NOT NULL AND service = 'on'
  QUALIFY row_number() OVER (PARTITION BY store_key, business_date, check_num ORDER BY done_ts DESC, line_id) = 1
),
v AS (
  SELECT *, CASE WHEN open_ts + to_microseconds(CAST(table_filled * 60000000 AS BIGINT)) > done_ts
                 THEN open_ts + to_microseconds(CAST(table_filled * 60000000 AS BIGINT)) ELSE done_ts + INTERVAL 10 MINUTE END AS close_ts
  FROM v0
),
n AS (
  SELECT l.line_id, count(*) FILTER (WHERE o.service = 'on') AS on_orders, count(*) FILTER (WHERE o.service = 'off') AS off_orders
  FROM l JOIN o ON o.store_key = l.store_key AND o.business_date = l.business_date AND o.check_num <> l.check_num
   AND o.order_start_ts <= l.order_minute AND o.done_ts > l.order_minute GROUP BY l.line_id
),
i AS (
  SELECT l.line_id, count(*) FILTER (WHERE o.service = 'on') AS on_items, count(*) FILTER (WHERE o.service = 'off') AS off_items
  FROM l JOIN l o ON o.store_key = l.store_key AND o.business_date = l.business_date AND o.check_num <> l.check_num
   AND o.order_start_ts <= l.order_minute AND o.done_ts > l.order_minute GROUP BY l.line_id
),
g AS (
  SELECT l.line_id, sum(v.guests) AS seated_guests
  FROM l JOIN v ON v.store_key = l.store_key AND v.business_date = l.business_date
   AND v.open_ts <= l.order_minute AND v.close_ts > l.order_minute GROUP BY l.line_id
)
SELECT line_id, coalesce(on_orders, 0) AS on_orders, coalesce(off_orders, 0) AS off_orders, coalesce(on_items, 0) AS on_items,
       coalesce(off_items, 0) AS off_items, CAST(coalesce(seated_guests, 0) AS BIGINT) AS seated_guests
FROM l LEFT JOIN n USING (line_id) LEFT JOIN i USING (line_id) LEFT JOIN g USING (line_id) ORDER BY line_id"""
