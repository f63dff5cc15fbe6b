"""The table that all order-time models start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.functions.timefuncs import holiday_flag
from kitchenload.plans.base import ORDER_KEY, materialize
from kitchenload.plans.clusters import cluster_slot_features, with_slot_class
from kitchenload.plans.labor import category_hours_wide_frame, kitchen_stations, station_hours_wide, with_labor_hours
from kitchenload.plans.load import LOAD_WEIGHTS, order_point_load_frame
from kitchenload.plans.repair import clean_orders_frame
from kitchenload.plans.slots import slot_features_frame
from kitchenload.session import new_run_dir
from kitchenload.sources.sinks import write_table
from kitchenload.sources.tables import Tables

COLUMNS = [
    *ORDER_KEY, "service", "station_name", "guests", "order_seconds", *LOAD_WEIGHTS, "holiday", "cook_hrs", "prep_hrs",
    "server_hrs", "station_hrs", "class",
]


def order_model_frame(t: Tables, classes: DataFrame, min_product_lines: int = 100) -> DataFrame:
    """Cleaned orders with load, labor hours and slot class, and one ``hrs_<station>`` column per station."""
    stations = kitchen_stations(t.stations)
    orders = materialize(clean_orders_frame(t, min_product_lines))
    load = order_point_load_frame(t).select(*ORDER_KEY, *LOAD_WEIGHTS)
    calendar = t.calendar_days.select("business_date", holiday_flag("nat_holiday_desc").alias("holiday"))
    rows = orders.join(load, on=ORDER_KEY, how="left").join(calendar, on="business_date", how="left").na.fill(0, subset=["holiday"])
    rows = with_labor_hours(rows, category_hours_wide_frame(t))
    rows = rows.join(station_hours_wide(t, stations), on=["store_key", "business_date", "hour"], how="left")
    hours = [f"hrs_{s.name}" for s in stations]
    own = F.coalesce(*[F.when(F.col("station_name") == s.name, F.col(f"`hrs_{s.name}`")) for s in stations], F.lit(0.0))
    rows = rows.na.fill(0.0, subset=hours).withColumn("station_hrs", own)
    return with_slot_class(rows, classes).select(*COLUMNS, *(f"`{c}`" for c in hours))


def order_model_table(spark: SparkSession, data_dir: str, min_product_lines: int = 100, k: int = 6, seed: int = 11) -> DataFrame:
    """Cleaned orders with concurrent load, party size, holiday, slot class and labor hours.

    Written partitioned by business_date with a zero-filled column of labor hours for
    every kitchen station; the columns common to all chains are returned.
    """
    t = Tables(spark, data_dir)
    classes, _ = cluster_slot_features(slot_features_frame(t), k, seed)
    rows = order_model_frame(t, materialize(classes), min_product_lines)
    return write_table(rows, new_run_dir(spark, "order_model_table"), partition_by=["business_date"]).select(*COLUMNS)
