"""Keeping stored results right when lines arrive late or checks are corrected."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.plans.base import CHECK_KEY, STORE_DAY, materialize
from kitchenload.plans.slots import SLOT_LOAD_TABLE_SQL, slot_load_frame
from kitchenload.session import output_root
from kitchenload.sources.store_days import StoreDayTable
from kitchenload.sources.tables import Tables

SLOT_LOAD_SCHEMA = (
    "store_key long, business_date date, slot_start timestamp_ntz, slot_end timestamp_ntz, holiday int,"
    " on_orders long, off_orders long, on_items long, off_items long, guests long"
)


def touched_store_days(t: Tables, since: str) -> DataFrame:
    """Store days with a line loaded, or a version of one of their checks written, at or after ``since``."""
    moment = F.lit(since).cast("timestamp_ntz")
    late = t.kitchen_lines.where(F.col("loaded_ts") >= moment).select(*STORE_DAY)
    corrected = t.checks.where(F.col("modified_ts") >= moment).select(*CHECK_KEY).distinct()
    changed = t.kitchen_lines.select(*CHECK_KEY, "business_date").join(corrected, CHECK_KEY, "left_semi").select(*STORE_DAY)
    return late.union(changed).distinct()


def of_store_days(t: Tables, days: DataFrame) -> Tables:
    """The same extracts with the lines and checks of some store days only."""
    keys = days.select("store_key", F.date_format("business_date", "yyyyMMdd").cast("int").alias("date_key"))
    return t.having(
        kitchen_lines=t.kitchen_lines.join(days, STORE_DAY, "left_semi"),
        checks=t.checks.join(keys, ["store_key", "date_key"], "left_semi"),
    )


def refresh_slot_load(t: Tables, path: str, since: str) -> tuple[StoreDayTable, DataFrame]:
    """Bring the slot-load table stored at ``path`` up to date; returns it and the touched store days.

    Only touched store days are computed again, from all their lines and checks.  Where
    no table is stored yet, one with all store days is written.
    """
    days = materialize(touched_store_days(t, since))
    table = StoreDayTable(t.spark, path, SLOT_LOAD_SCHEMA)
    if table.days() is None:
        table.replace(slot_load_frame(t), t.kitchen_lines)
    else:
        table.replace(slot_load_frame(of_store_days(t, days)), days)
    return table, days


def late_load_refresh(spark: SparkSession, data_dir: str, since: str = "2019-06-24 00:00:00", path: str | None = None) -> DataFrame:
    """Slot load of the store days that late lines or corrected checks touched since a moment.

    Replaces these store days in the stored table at ``path`` (by default one below
    the output folder for each ``data_dir``) and returns their current rows.
    """
    path = path or f"{output_root(spark)}/slot_load/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"
    table, days = refresh_slot_load(Tables(spark, data_dir), path, since)
    return table.read(only=days)


# Reference SQL (DuckDB): slot load over all data, for the store days touched since the default moment.
LATE_LOAD_REFRESH_SQL = "SELECT * FROM (" + SLOT_LOAD_TABLE_SQL + """)
WHERE (store_key, business_date) IN (
  SELECT (l.store_key, l.business_date) FROM kitchen_lines l
  WHERE l.loaded_ts >= TIMESTAMP '2019-06-24' OR EXISTS (
    SELECT 1 FROM checks c WHERE c.date_key = l.date_key AND c.store_key = l.store_key AND c.check_num = l.check_num
      AND c.modified_ts >= TIMESTAMP '2019-06-24'))"""
