"""Clustering of typical-week slots (per store) and of stores (chain-wide)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.functions.categories import daypart
from kitchenload.functions.timefuncs import floor_to_slot, hhmm_label, holiday_flag, weekday
from kitchenload.operators.kmeans import kmeans, kmeans_small_groups, rank_clusters, standardize, to_vectors
from kitchenload.plans.base import materialize
from kitchenload.plans.labor import store_labor_features_frame
from kitchenload.plans.load import order_point_load_frame, stacked_load_curves
from kitchenload.plans.slots import (
    slot_bottlenecks_frame,
    slot_features_frame,
    slot_load_frame,
    with_week_position,
)
from kitchenload.session import checkpoint_dir, new_run_dir
from kitchenload.sources.extracts import kitchen_items_frame
from kitchenload.sources.sinks import write_table
from kitchenload.sources.tables import Tables

SLOT_ID = ["weekday", "slot_time"]
DAYPARTS = ("wl", "wd", "ed", "el")


# ---------------------------------------------------------------- slots
def standardized_features_frame(features: DataFrame) -> DataFrame:
    return standardize(features, ["store_key"], "feature", "value").select(
        "store_key", "weekday", "slot_time", "feature", "z"
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot features z-scored within each store (population standard deviation)."""
    return standardized_features_frame(slot_features_frame(Tables(spark, data_dir)))


def cluster_slot_features(features: DataFrame, k: int = 6, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Cluster each store's slots; returns (slot classes, cluster summary).

    The feature table (at most 672 slots per store) is checkpointed once, so
    the clustering and the ranking read it instead of recomputing slot load.
    """
    checkpoint_dir(features.sparkSession)
    features = features.checkpoint()
    z = standardized_features_frame(features)
    pts = to_vectors(z, ["store_key"], SLOT_ID, "feature", "z")
    assign = materialize(kmeans_small_groups(pts, ["store_key"], SLOT_ID, "x", k, seed))
    raw = features.where(F.col("feature").isin("items", "orders")).groupBy("store_key", *SLOT_ID).pivot(
        "feature", ["items", "orders"]
    ).agg(F.first("value"))
    ranks = rank_clusters(assign, raw, ["store_key"], SLOT_ID, ["items", "orders"], out="class")
    classes = assign.join(ranks, on=["store_key", "cluster"]).select("store_key", *SLOT_ID, "class")
    summary = (
        classes.join(raw, on=["store_key", *SLOT_ID])
        .groupBy("store_key", "class")
        .agg(F.count(F.lit(1)).alias("size"), F.avg("items").alias("mean_items"),
             F.avg("orders").alias("mean_orders"))
    )
    return classes, summary


def cluster_slots(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 11) -> DataFrame:
    """Six load classes of each store's typical-week slots; class 0 is the busiest."""
    classes, _ = cluster_slot_features(slot_features_frame(Tables(spark, data_dir)), k, seed)
    return classes


def slot_cluster_labels(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 11) -> DataFrame:
    """Whole slot-clustering job: classes per typical-week slot, a written cluster
    summary, and every entree line labelled with its slot class (written and returned)."""
    t = Tables(spark, data_dir)
    classes, summary = cluster_slot_features(slot_features_frame(t), k, seed)
    run = new_run_dir(spark, "slot_cluster_labels")
    classes = write_table(classes, f"{run}/slot_classes")
    write_table(summary, f"{run}/cluster_summary", reread=False)
    items = kitchen_items_frame(t).select(
        "line_id", "store_key", "business_date", weekday("business_date").alias("weekday"),
        hhmm_label(floor_to_slot("order_start_ts")).alias("slot_time"),
    )
    labelled = items.join(classes, on=["store_key", *SLOT_ID], how="left")
    return write_table(labelled, f"{run}/labelled_items", partition_by=["business_date"])


def with_slot_class(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the class of the typical-week slot in which each row's ``order_start_ts`` lies, null where it has none."""
    slot = rows.withColumn("weekday", weekday("business_date")).withColumn("slot_time", hhmm_label(floor_to_slot("order_start_ts")))
    return slot.join(classes, on=["store_key", *SLOT_ID], how="left").drop(*SLOT_ID)


#: Levels with no more orders than this have no mean, as too few orders make it.
CURVE_MIN_COUNTS = {"total_orders": 18, "total_items": 14, "seated_guests": 0}


def load_curve_by_class(spark: SparkSession, data_dir: str, min_counts: dict[str, int] = CURVE_MIN_COUNTS,
                        k: int = 6, seed: int = 11) -> DataFrame:
    """Order-time response to each load measure within every slot class of a store.

    Orders in slots without a class (seen on holidays only) form a group with null
    class.  The slot classes used are written.
    """
    t = Tables(spark, data_dir)
    classes, _ = cluster_slot_features(slot_features_frame(t), k, seed)
    classes = write_table(classes, new_run_dir(spark, "load_curve_by_class") + "/slot_classes")
    orders = with_slot_class(order_point_load_frame(t), classes)
    curve = stacked_load_curves(orders, ["class"], list(min_counts), 0)
    enough = F.lit(False)
    for measure, least in min_counts.items():
        enough = enough | ((F.col("measure") == measure) & (F.col("n_orders") > least))
    return curve.withColumn("mean_minutes", F.when(enough, F.col("mean_minutes")))


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def class_centres(classes: DataFrame, features: DataFrame) -> DataFrame:
    """Per store, class and feature: the number of slots and their unscaled mean.

    Stores have different stations, so centres are rows, not columns.  A feature
    that a slot lacks counts 0 there.
    """
    sizes = classes.groupBy("store_key", "class").agg(F.count(F.lit(1)).alias("n_slots"))
    sums = classes.join(features, on=["store_key", *SLOT_ID]).groupBy("store_key", "class", "feature").agg(F.sum("value").alias("total"))
    return sums.join(sizes, on=["store_key", "class"]).select(
        "store_key", "class", "n_slots", "feature", (F.col("total") / F.col("n_slots")).alias("centre")
    )


def time_cluster_report(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 11) -> DataFrame:
    """Each store's week as a grid of slot classes, one row per time of day and one column
    per weekday; the centre and size of every class are written."""
    features = materialize(slot_features_frame(Tables(spark, data_dir)))
    classes, _ = cluster_slot_features(features, k, seed)
    run = new_run_dir(spark, "time_cluster_report")
    classes = write_table(classes, f"{run}/slot_classes")
    write_table(class_centres(classes, features), f"{run}/centres", reread=False)
    days = [F.max(F.when(F.col("weekday") == i, F.col("class"))).alias(day) for i, day in enumerate(WEEKDAYS)]
    return classes.groupBy("store_key", "slot_time").agg(*days)


def bottleneck_features(t: Tables) -> DataFrame:
    """Per typical-week slot and station: mean bottleneck orders over mean overlapping orders."""
    b = with_week_position(slot_bottlenecks_frame(t))
    holidays = t.calendar_days.where(holiday_flag("nat_holiday_desc") == 1).select("business_date")
    b = b.join(holidays, on="business_date", how="left_anti")
    tot = b.groupBy("store_key", *SLOT_ID).agg(F.sum("orders").alias("_tot"))
    st = b.groupBy("store_key", *SLOT_ID, "station_name").agg(F.sum("orders").alias("_n"))
    stations = b.select("store_key", "station_name").distinct()
    grid = tot.join(stations, on="store_key")
    j = grid.join(st, on=["store_key", *SLOT_ID, "station_name"], how="left")
    return j.select(
        "store_key", *SLOT_ID, F.concat(F.lit("share:"), "station_name").alias("feature"),
        (F.coalesce(F.col("_n"), F.lit(0)) / F.col("_tot")).alias("value"), F.col("_tot").alias("orders"),
    )


def bottleneck_clusters(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 11) -> DataFrame:
    """Five classes per store of typical-week slots by where orders bottleneck; class 0
    has the most overlapping orders.  Cluster centres are the station shares."""
    checkpoint_dir(spark)
    f = bottleneck_features(Tables(spark, data_dir)).checkpoint()
    z = standardize(f, ["store_key"], "feature", "value")
    pts = to_vectors(z, ["store_key"], SLOT_ID, "feature", "z")
    assign = materialize(kmeans_small_groups(pts, ["store_key"], SLOT_ID, "x", k, seed))
    vol = f.groupBy("store_key", *SLOT_ID).agg(F.first("orders").alias("orders"))
    ranks = rank_clusters(assign, vol, ["store_key"], SLOT_ID, ["orders"], out="class")
    return assign.join(ranks, on=["store_key", "cluster"]).select("store_key", *SLOT_ID, "class")


# ---------------------------------------------------------------- stores
def store_demand_features_frame(t: Tables) -> DataFrame:
    s = slot_load_frame(t)
    seats = t.store_profiles.select("store_key", "productive_seats")
    x = s.join(seats, on="store_key", how="inner").where(F.col("productive_seats") > 0)
    x = x.withColumn("dp", daypart(weekday("business_date"), F.hour("slot_start"))).where(F.col("dp").isNotNull())
    per = x.groupBy("store_key").pivot("dp", list(DAYPARTS)).agg(
        F.avg(F.col("on_items") / F.col("productive_seats")).alias("on"), F.avg("off_items").alias("off")
    )
    cols = [f"{d}_{m}" for d in DAYPARTS for m in ("on", "off")]
    return per.select("store_key", *cols).na.drop(subset=cols)


def store_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: on-premise items per seat and off-premise items in four dayparts."""
    return store_demand_features_frame(Tables(spark, data_dir))


def cluster_stores(features: DataFrame, cols: list[str], k: int, order: str, seed: int = 11
                   ) -> tuple[DataFrame, DataFrame]:
    """Chain-wide k-means of stores on z-scored columns; returns (store ranks, centres)."""
    checkpoint_dir(features.sparkSession)
    features = features.checkpoint()
    long = features.select(
        "store_key", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                         for c in cols])).alias("_f")
    ).select(F.lit(0).alias("_all"), "store_key", "_f.feature", "_f.value")
    z = standardize(long, ["_all"], "feature", "value")
    pts = to_vectors(z, ["_all"], ["store_key"], "feature", "z")
    assign, _ = kmeans(pts, ["_all"], ["store_key"], "x", k, seed)
    meas = features.select(F.lit(0).alias("_all"), "store_key", *cols)
    ranks = rank_clusters(assign, meas, ["_all"], ["store_key"], [order])
    members = assign.join(ranks, on=["_all", "cluster"])
    sizes = members.groupBy("rank").agg(F.count(F.lit(1)).alias("size"))
    out = members.join(sizes, on="rank").select("store_key", "rank", "size")
    centres = members.join(features, on="store_key").groupBy("rank").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in cols]
    )
    return out, centres


def store_demand_clusters(spark: SparkSession, data_dir: str, k: int = 15, seed: int = 11) -> DataFrame:
    """Fifteen store clusters by daypart demand, ranked by weekday-dinner off-premise items.
    Writes the store mapping and the unscaled centres."""
    f = store_demand_features_frame(Tables(spark, data_dir))
    cols = [f"{d}_{m}" for d in DAYPARTS for m in ("on", "off")]
    out, centres = cluster_stores(f, cols, k, "wd_off", seed)
    run = new_run_dir(spark, "store_demand_clusters")
    out = write_table(out, f"{run}/store_clusters")
    write_table(centres, f"{run}/centres", reread=False)
    return out


def store_labor_clusters(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 11) -> DataFrame:
    """Six store clusters by 90th-percentile cook, prep and server hours."""
    f = store_labor_features_frame(Tables(spark, data_dir))
    out, _ = cluster_stores(f, ["p90_cook", "p90_prep", "p90_server"], k, "p90_cook", seed)
    return out
