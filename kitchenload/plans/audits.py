"""Audits that compare two views of the same facts: two labor sources, or orders then and now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.plans.base import BUMPED_LINES_SQL, CHECK_KEY, CURRENT_CHECKS_SQL, ORDER_KEY, ORDERS_SQL, bumped_lines, check_service, orders_from_lines
from kitchenload.sources.extracts import LABOR_CATEGORY_SQL, labor_category_frame
from kitchenload.sources.tables import Tables

LABOR_HOUR = ["store_key", "business_date", "hour", "labor_category"]


def labor_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from employee minutes against the category-hours aggregate, per store, date, hour and category.

    ``found_in`` tells which source knows the combination; the columns of the other are
    null.  Both sources are summed first and then stacked, so that a null category is a
    group like any other and no join has to match it.
    """
    t = Tables(spark, data_dir)
    people = t.labor_minutes.distinct().groupBy(*LABOR_HOUR, "employee_key").agg(F.sum("actual_labor_minutes").alias("minutes"))
    worked = people.groupBy(*LABOR_HOUR).agg(
        F.count_if(F.col("minutes") > 0).alias("employees"), (F.sum("minutes") / 60.0).alias("employee_hours"), F.lit(1).alias("by_employee"),
    )
    booked = labor_category_frame(t).where(F.col("hour").isNotNull()).groupBy(*LABOR_HOUR).agg(
        F.sum("actual_labor_hrs").alias("aggregate_hours"), F.lit(1).alias("by_category"),
    )
    both = worked.unionByName(booked, allowMissingColumns=True).groupBy(*LABOR_HOUR).agg(
        *[F.max(c).alias(c) for c in ("by_employee", "by_category", "employees", "employee_hours", "aggregate_hours")]
    )
    found_in = F.when(F.col("by_category").isNull(), "employees").when(F.col("by_employee").isNull(), "aggregate").otherwise("both")
    return both.select(*LABOR_HOUR, found_in.alias("found_in"), "employees", "employee_hours", "aggregate_hours")


REPORTED = ["service", "station_name", "n_items", "order_seconds"]


def order_revision_audit(spark: SparkSession, data_dir: str, as_of: str = "2019-06-24 00:00:00") -> DataFrame:
    """Orders of earlier days that late lines or corrected checks have changed since ``as_of``.

    Each line counts for the orders of today and, if it had arrived by then, for those of
    ``as_of``.  Both are reduced together, so lines are read and shuffled once.
    """
    t = Tables(spark, data_dir)
    moment = F.lit(as_of).cast("timestamp_ntz")
    past = t.having(kitchen_lines=t.kitchen_lines.where(F.col("business_date") < moment.cast("date")))
    known_service = check_service(t.checks.where(F.col("modified_ts") < moment)).withColumnRenamed("service", "service_before")
    views = F.array_compact(F.array(
        F.struct(F.lit("now").alias("known"), F.col("service").alias("service")),
        F.when(F.col("loaded_ts") < moment, F.struct(F.lit("before").alias("known"), F.coalesce("service_before", F.lit("off")).alias("service"))),
    ))
    lines = bumped_lines(past).join(known_service, on=CHECK_KEY, how="left").withColumn("view", F.explode(views))
    lines = lines.drop("service").select("*", "view.*")
    orders = orders_from_lines(lines, extra_keys=("service", "date_key", "known"))
    state = F.struct(*REPORTED)
    pairs = orders.groupBy(*ORDER_KEY, "date_key").agg(
        *[F.max(F.when(F.col("known") == known, state)).alias(known) for known in ("before", "now")]
    )
    change = F.when(F.col("before").isNull(), "added").otherwise("changed")
    sides = [F.col(f"{known}.{c}").alias(f"{c}_{known}") for c in REPORTED for known in ("before", "now")]
    return pairs.where(~F.col("before").eqNullSafe(F.col("now"))).select(*ORDER_KEY, change.alias("change"), *sides)


# Reference SQL (DuckDB): a full join of both labor sources.
LABOR_SOURCE_RECONCILIATION_SQL = "WITH ch AS (" + LABOR_CATEGORY_SQL + """),
e AS (
  SELECT store_key, business_date, hour, labor_category, sum(actual_labor_minutes) / 60.0 AS employee_hours,
         count(DISTINCT employee_key) FILTER (WHERE actual_labor_minutes > 0) AS employees
  FROM (SELECT DISTINCT * FROM labor_minutes) GROUP BY ALL
),
a AS (
  SELECT store_key, business_date, hour, labor_category, sum(actual_labor_hrs) AS aggregate_hours
  FROM ch WHERE hour IS NOT NULL GROUP BY ALL
)
SELECT coalesce(e.store_key, a.store_key) AS store_key, coalesce(e.business_date, a.business_date) AS business_date,
       coalesce(e.hour, a.hour) AS hour, coalesce(e.labor_category, a.labor_category) AS labor_category,
       CASE WHEN a.store_key IS NULL THEN 'employees' WHEN e.store_key IS NULL THEN 'aggregate' ELSE 'both' END AS found_in,
       employees, employee_hours, aggregate_hours
FROM e FULL JOIN a ON e.store_key = a.store_key AND e.business_date = a.business_date AND e.hour = a.hour
 AND e.labor_category IS NOT DISTINCT FROM a.labor_category"""

# Reference SQL (DuckDB): orders built twice, from the rows known then and from all rows.
_KNOWN_THEN = "TIMESTAMP '2019-06-24 00:00:00'"
_ORDERS_NOW_SQL = ",".join([CURRENT_CHECKS_SQL, BUMPED_LINES_SQL, ORDERS_SQL])
_ORDERS_THEN_SQL = (
    _ORDERS_NOW_SQL.replace("FROM checks", f"FROM (SELECT * FROM checks WHERE modified_ts < {_KNOWN_THEN})")
    .replace("FROM kitchen_lines", f"FROM (SELECT * FROM kitchen_lines WHERE loaded_ts < {_KNOWN_THEN})")
    .replace("cur_checks", "checks_then").replace("blines", "lines_then").replace("ords", "orders_then")
)
ORDER_REVISION_AUDIT_SQL = "WITH" + _ORDERS_NOW_SQL + "," + _ORDERS_THEN_SQL + """
SELECT n.store_key, n.business_date, n.check_num, n.order_minute,
       CASE WHEN b.store_key IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.service AS service_before, n.service AS service_now, b.station_name AS station_name_before, n.station_name AS station_name_now,
       b.n_items AS n_items_before, n.n_items AS n_items_now,
       b.order_seconds AS order_seconds_before, n.order_seconds AS order_seconds_now
FROM ords n LEFT JOIN orders_then b USING (store_key, business_date, check_num, order_minute)
WHERE n.business_date < DATE '2019-06-24'
  AND (b.store_key IS NULL OR n.service <> b.service OR n.station_name IS DISTINCT FROM b.station_name
       OR n.n_items <> b.n_items OR n.order_seconds <> b.order_seconds)"""
