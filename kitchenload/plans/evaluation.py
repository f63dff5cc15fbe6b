"""The per-store order-time model in use: where it errs, and what it expects a week ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.functions.timefuncs import floor_to_slot
from kitchenload.operators.linear import predict
from kitchenload.plans.base import STORE_DAY, orders
from kitchenload.plans.clusters import cluster_slot_features, with_slot_class
from kitchenload.plans.models import CUTOFF, FEATURES, HOLDOUT_DAYS, fit_ols, model_rows
from kitchenload.plans.slots import slot_features_frame
from kitchenload.sources.tables import Tables


def model_errors_by_class(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 11) -> DataFrame:
    """Error of the least-squares order-time model within each slot class, on fit and hold-out orders.

    Orders in slots without a class, such as those seen on holidays only, form a group
    with null class, so the groups add up to all orders.
    """
    t = Tables(spark, data_dir)
    rows = model_rows(t)
    scored = predict(rows.where(F.col("set").isin("fit", "holdout")), fit_ols(rows), ["store_key"], FEATURES)
    classes, _ = cluster_slot_features(slot_features_frame(t), k, seed)
    error = F.col("prediction") - F.col("order_seconds")
    return with_slot_class(scored, classes).groupBy("store_key", "set", "class").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("mean_error")
    )


def week_ahead_order_time(spark: SparkSession, data_dir: str, first_day: str = CUTOFF, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Expected load and order minutes of each store's 15-minute slots, beside what then happened.

    A slot is expected to look like the same slot one and two weeks earlier.  The model
    knows only orders before ``first_day``, and ``days`` may not exceed a week, so nothing
    but ``actual_minutes`` depends on the days that are forecast.
    """
    if not 1 <= days <= 7:
        raise ValueError("a forecast from the week before covers 1 to 7 days")
    t = Tables(spark, data_dir)
    start = dt.date.fromisoformat(first_day)
    ahead = F.col("business_date").between(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
    rows = model_rows(t, cutoff=first_day)
    earlier = rows.withColumn("weeks", F.explode(F.array(F.lit(1), F.lit(2)))).select(
        "store_key", F.date_add("business_date", F.col("weeks") * 7).alias("business_date"),
        F.timestamp_add("DAY", F.col("weeks") * 7, floor_to_slot("order_start_ts")).alias("slot_start"), *FEATURES,
    ).where(ahead)
    expected = earlier.groupBy(*STORE_DAY, "slot_start").agg(
        (F.count(F.lit(1)) / 2).alias("expected_orders"), *[F.avg(f).alias(f) for f in FEATURES]
    )
    # A store with too few different orders has no model; its slots keep their expected load.
    forecast = predict(expected, fit_ols(rows), ["store_key"], FEATURES, how="left").withColumn("predicted_minutes", F.col("prediction") / 60.0)
    then = orders(t.having(kitchen_lines=t.kitchen_lines.where(ahead))).groupBy(*STORE_DAY, floor_to_slot("order_start_ts").alias("slot_start")).agg(
        F.avg(F.col("order_seconds") / 60.0).alias("actual_minutes")
    )
    return forecast.join(then, on=[*STORE_DAY, "slot_start"], how="left").select(
        *STORE_DAY, "slot_start", "expected_orders", *FEATURES, "predicted_minutes", "actual_minutes"
    )
