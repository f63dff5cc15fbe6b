"""Data repair: validity rules, party-size estimates, imputation and cleaning.

Load is measured *before* appetizers and modifiers are removed but after rare
products and closed hours are, so the jobs keep that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.functions.categories import ON_PREMISE_CHANNELS, service
from kitchenload.functions.timefuncs import (
    add_micros,
    business_clock,
    floor_half,
    micros_between,
    mon_fri,
    round_to_minute,
    weekday,
)
from kitchenload.operators.impute import Level, impute_cascade
from kitchenload.plans.base import CHECK_KEY, current_checks, distinct_lines, materialize, orders_from_lines, table_opened
from kitchenload.session import new_run_dir
from kitchenload.sources.extracts import KITCHEN_ITEMS_SQL, kitchen_items_frame
from kitchenload.sources.sinks import write_table
from kitchenload.sources.tables import Tables

CHECK_DAY = ["store_key", "business_date", "check_num"]
# English weekday names, Monday first; their position is the weekday number.
WEEKDAY_NAMES = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def on_premise(channel: str) -> F.Column:
    return F.col(channel).isin(*ON_PREMISE_CHANNELS)


# ---------------------------------------------------------------- party size
def guest_estimate_frame(items: DataFrame) -> DataFrame:
    """Per check: item count and repaired party size."""
    per = items.groupBy(*CHECK_DAY).agg(
        F.count(F.lit(1)).alias("n_items"), F.any_value("guest_count").alias("guest_count"),
        F.any_value("channel_name").alias("channel_name"),
    )
    bad = ~on_premise("channel_name") | F.col("guest_count").isNull() | (F.col("guest_count") <= 0)
    return per.select(
        *CHECK_DAY, "guest_count", "n_items",
        F.when(bad, F.col("n_items")).otherwise(F.col("guest_count").cast("long")).alias("guests"),
    )


def guest_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party size per check: off-premise and non-positive counts take the item count."""
    return guest_estimate_frame(kitchen_items_frame(Tables(spark, data_dir)))


def items_per_guest_filter(spark: SparkSession, data_dir: str, lo: float = 0.1, hi: float = 10.0) -> DataFrame:
    """Checks whose item count per guest lies in [lo, hi]."""
    g = guest_estimate_frame(kitchen_items_frame(Tables(spark, data_dir)))
    ratio = F.col("n_items") / F.col("guest_count")
    return g.where((F.col("guest_count") > 0) & ratio.between(lo, hi)).select(
        *CHECK_DAY, ratio.alias("ratio")
    )


# ---------------------------------------------------------------- validity
def ticket_valid(floor: float = 90, ratio: float = 0.3) -> F.Column:
    tk, sent = F.col("ticket_time"), F.col("sent_time")
    rel = F.try_divide(tk.cast("double"), sent)
    bad = tk.isNull() | (tk <= floor) | (F.coalesce(sent, F.lit(0.0)) != 0) & (rel < ratio)
    return F.when(bad, None).otherwise(tk)


def ticket_time_validity(spark: SparkSession, data_dir: str, floor: float = 90, ratio: float = 0.3) -> DataFrame:
    """Ticket times that are too short, absolutely or against standard time, become null."""
    items = kitchen_items_frame(Tables(spark, data_dir))
    return items.select("line_id", "ticket_time", "sent_time", ticket_valid(floor, ratio).alias("ticket_valid"))


def table_valid(lo: float = 30, hi: float = 300) -> F.Column:
    m = F.col("table_open_minutes")
    return F.when(on_premise("channel_name") & m.between(lo, hi), m)


def table_time_validity(spark: SparkSession, data_dir: str, lo: float = 30, hi: float = 300) -> DataFrame:
    """On-premise table minutes outside [lo, hi] become null; off-premise is always null."""
    cur = current_checks(Tables(spark, data_dir).checks)
    return cur.select(*CHECK_KEY, "table_open_minutes", table_valid(lo, hi).alias("table_valid"))


# ---------------------------------------------------------------- imputation
def with_week_keys(items: DataFrame) -> DataFrame:
    ts = F.col("order_start_ts")
    half = floor_half(business_clock(F.hour(ts), F.minute(ts)))
    return items.select(
        "*", half.alias("half"), F.floor(half).cast("int").alias("hour"),
        weekday("business_date").alias("wd"), mon_fri("business_date").alias("wk"),
    )


def cascade_levels(group: str, gates: list[tuple[int, float]], extra: list[tuple[int, float]]) -> list[Level]:
    """Holiday, non-holiday and all-row levels over (store, group) + time-of-week keys."""
    hol, non = F.col("holiday") == 1, F.col("holiday") == 0
    base = ("store_key", group)
    week = [("wd", "half"), ("wd", "hour"), ("wk", "half"), ("wk", "hour")]
    g_hol, g_non, g_all = gates
    levels = [Level(base + k, hol, *g_hol) for k in [("half",), ("hour",), ()]]
    levels += [Level(base + k, non, *g_non) for k in week]
    levels += [Level(base + k, None, *g_all) for k in week]
    levels += [Level(base, None, *g) for g in extra]
    return levels


def ticket_levels() -> list[Level]:
    """Eleven levels over (store, product): gates of 25 values and half the rows."""
    return cascade_levels("product_key", [(25, 0.5)] * 3, [])


def table_levels() -> list[Level]:
    """Thirteen levels over (store, party size), then party size alone twice."""
    return cascade_levels("guests", [(30, 0.7), (30, 0.7), (25, 0.5)], [(20, 0.5), (5, 0.5)])


def impute_ticket(items: DataFrame) -> DataFrame:
    df = with_week_keys(items.withColumn("ticket_valid", ticket_valid()))
    out = impute_cascade(df, "line_id", "ticket_valid", ticket_levels(), out="ticket_filled")
    fallback = F.col("ticket_filled").isNull() & F.col("sent_time").isNotNull()
    return out.withColumn("level", F.when(fallback, 12).otherwise(F.col("level"))).withColumn(
        "ticket_filled", F.coalesce(F.col("ticket_filled"), F.col("sent_time"))
    )


def ticket_time_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid ticket times filled by the cascade of group medians, then standard time."""
    items = kitchen_items_frame(Tables(spark, data_dir))
    return impute_ticket(items).select("line_id", "ticket_filled", "level")


def impute_table(items: DataFrame, guests: DataFrame | None = None) -> DataFrame:
    """Fill table minutes; party sizes come from ``guests`` or, by default, from the items themselves."""
    g = guest_estimate_frame(items) if guests is None else guests
    on = items.where(on_premise("channel_name")).join(g.select(*CHECK_DAY, "guests"), on=CHECK_DAY, how="inner")
    df = with_week_keys(on.withColumn("table_valid", table_valid()))
    return impute_cascade(df, "line_id", "table_valid", table_levels(), out="table_filled")


def table_time_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid on-premise table times filled by the cascade over party size and time of week."""
    items = kitchen_items_frame(Tables(spark, data_dir))
    return impute_table(items).select("line_id", "table_filled", "level")


# ---------------------------------------------------------------- filters
def store_opening_hours_frame(profiles: DataFrame) -> DataFrame:
    ex = profiles.select("store_key", F.posexplode("opening_hours").alias("pos", "h"))
    first = ex.groupBy("store_key", F.col("h.day_name").alias("day_name")).agg(
        F.min(F.struct("pos", F.col("h.open").alias("open"), F.col("h.close").alias("close"))).alias("_f")
    )
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    pos = F.array_position(names, F.lower(F.trim(F.col("day_name"))))
    return first.select(
        "store_key", "day_name", F.when(pos > 0, (pos - 1).cast("int")).alias("weekday"),
        F.col("_f.open").alias("open"), F.col("_f.close").alias("close"),
    )


def store_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store and weekday from the stores' opening-hours lists."""
    return store_opening_hours_frame(Tables(spark, data_dir).store_profiles)


def open_hours_filter_frame(items: DataFrame, profiles: DataFrame) -> DataFrame:
    hours = store_opening_hours_frame(profiles).where(F.col("weekday").isNotNull())
    ts = F.col("order_start_ts")
    x = items.withColumn("clock", floor_half(business_clock(F.hour(ts), F.minute(ts)))).withColumn(
        "weekday", weekday("business_date")
    )
    h = hours.select(
        F.col("store_key").alias("_hs"), F.col("weekday").alias("_hw"), "open", "close"
    )
    cond = (
        (x["store_key"] == h["_hs"]) & (x["weekday"] == h["_hw"])
        & (h["open"] <= x["clock"]) & (x["clock"] < h["close"])
    )
    return x.join(h, on=cond, how="left_semi").drop("weekday")


def open_hours_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines rung while their store was open on the business clock."""
    t = Tables(spark, data_dir)
    kept = open_hours_filter_frame(kitchen_items_frame(t), t.store_profiles)
    return kept.select("line_id", "store_key", "business_date", "clock")


def frequent_products_frame(items: DataFrame, min_count: int = 100) -> DataFrame:
    return (
        items.groupBy("store_key", "product_key")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_lines") >= min_count)
    )


def frequent_products(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """(store, product) pairs sold at least ``min_count`` times."""
    return frequent_products_frame(kitchen_items_frame(Tables(spark, data_dir)), min_count)


def drop_categories(items: DataFrame, products: DataFrame,
                    major: tuple[str, ...] = ("APPETIZERS", "Appetizers"),
                    minor: tuple[str, ...] = ("MODIFIERS",)) -> DataFrame:
    """Drop lines of excluded product categories; null categories stay."""
    p = products.select("product_key", "major_code_name", "minor_code_name")
    j = items.join(p, on="product_key", how="left")
    keep = ~F.coalesce(F.col("major_code_name").isin(*major), F.lit(False)) & ~F.coalesce(
        F.col("minor_code_name").isin(*minor), F.lit(False)
    )
    return j.where(keep).drop("major_code_name", "minor_code_name")


CLEAN_ORDER_COLUMNS = [
    "store_key", "business_date", "check_num", "order_minute", "order_start_ts", "bumped_ts",
    "station_name", "n_items", "service", "guests", "order_seconds",
]


def clean_orders_frame(t: Tables, min_product_lines: int = 100, max_minutes: float = 50,
                       max_guests: int = 25) -> DataFrame:
    items = materialize(kitchen_items_frame(t).where(F.col("bumped_ts").isNotNull()).select(
        *CHECK_DAY, "line_id", "product_key", "station_name", "channel_name", "guest_count", "order_start_ts", "bumped_ts"
    ))
    freq = frequent_products_frame(items, min_product_lines).select("store_key", "product_key")
    kept = drop_categories(items.join(freq, on=["store_key", "product_key"], how="left_semi"), t.products)
    kept = kept.withColumn("order_minute", round_to_minute("order_start_ts")).withColumn(
        "service", service("channel_name")
    )
    ords = orders_from_lines(kept)
    g = guest_estimate_frame(kept).select(*CHECK_DAY, "guests")
    out = ords.join(g, on=CHECK_DAY, how="inner")
    out = out.where((F.col("order_seconds") / 60.0 <= max_minutes) & (F.col("guests") <= max_guests))
    return out.select(*CLEAN_ORDER_COLUMNS)


def clean_order_table(spark: SparkSession, data_dir: str, min_product_lines: int = 100,
                      write: bool = True) -> DataFrame:
    """Entree lines of frequent non-appetizer products reduced to orders and capped;
    written partitioned by business_date."""
    df = clean_orders_frame(Tables(spark, data_dir), min_product_lines)
    if not write:
        return df
    return write_table(df, new_run_dir(spark, "clean_order_table"), partition_by=["business_date"])


# ---------------------------------------------------------------- audits
def repair_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, repeats, nulls, short and negative tickets and date range per store."""
    t = Tables(spark, data_dir)
    raw = t.kitchen_lines.groupBy("store_key").agg(F.count(F.lit(1)).alias("rows"))
    d = distinct_lines(t.kitchen_lines)
    tk = micros_between("normal_ts", "bumped_ts")
    per = d.groupBy("store_key").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("bumped_ts").isNull()).alias("null_bumped"),
        F.count_if(F.col("sent_time").isNull()).alias("null_sent"),
        F.count_if(tk <= 90_000_000).alias("short_tickets"),
        F.count_if(tk < 0).alias("negative_tickets"),
        F.min("business_date").alias("first_date"), F.max("business_date").alias("last_date"),
        F.count_if(F.to_date("order_start_ts") > F.col("business_date")).alias("after_midnight"),
    )
    return raw.join(per, on="store_key", how="inner").select(
        "store_key", "rows", "distinct_lines", "null_bumped", "null_sent", "short_tickets",
        "negative_tickets", "first_date", "last_date", "after_midnight",
    )


def validation_reasons(lines: DataFrame, stations: DataFrame, products: DataFrame,
                       max_ticket_hours: float = 4.0) -> DataFrame:
    d = distinct_lines(lines)
    st = stations.select("station_key", F.lit(True).alias("_st"))
    pr = products.select("product_key", F.lit(True).alias("_pr"))
    j = d.join(st, on="station_key", how="left").join(pr, on="product_key", how="left")
    b, n, c, o = (F.col(x) for x in ("bumped_ts", "normal_ts", "cooking_ts", "order_start_ts"))
    reason = (
        F.when(b.isNull(), "no_bump")
        .when((b < n) | (b < c), "bump_before_start")
        .when(c < n, "cook_before_normal")
        .when(o > n, "order_after_normal")
        .when(F.col("_st").isNull(), "unknown_station")
        .when(F.col("_pr").isNull(), "unknown_product")
        .when(micros_between(n, b) > F.lit(int(max_ticket_hours * 3_600_000_000)), "long_ticket")
    )
    return (
        j.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("_st", "_pr")
    )


def kitchen_lines_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw lines; valid lines go to the clean table, the rest to quarantine with a reason."""
    t = Tables(spark, data_dir)
    checked = validation_reasons(t.kitchen_lines, t.stations, t.products)
    run = new_run_dir(spark, "kitchen_lines_validate")
    checked = write_table(checked, f"{run}/checked", partition_by=["business_date"])
    cols = [c for c in t.kitchen_lines.columns]
    write_table(checked.where("valid").select(*cols), f"{run}/clean", ["business_date"], reread=False)
    write_table(checked.where("NOT valid").select(*cols, "reason"), f"{run}/quarantine",
                ["business_date"], reread=False)
    return checked.select("line_id", "store_key", "business_date", "valid", "reason")


def late_line_audit(spark: SparkSession, data_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Arrival delay of lines per store and business day."""
    t = Tables(spark, data_dir)
    raw = t.kitchen_lines.groupBy("store_key", "business_date").agg(F.count(F.lit(1)).alias("_rows"))
    d = distinct_lines(t.kitchen_lines)
    delay = micros_between(F.coalesce("bumped_ts", "normal_ts"), "loaded_ts") / 3_600_000_000.0
    per = d.withColumn("delay_hours", delay).groupBy("store_key", "business_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("delay_hours") > late_hours).alias("late_lines"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
    return per.join(raw, on=["store_key", "business_date"], how="inner").select(
        "store_key", "business_date", "lines", "late_lines", "max_delay_hours",
        (F.col("_rows") - F.col("lines")).alias("repeated"),
    )


def approx_distinct_checks(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct checks (HyperLogLog++) and exact distinct lines per store and month."""
    month = ["store_key", F.date_format("business_date", "yyyy-MM").alias("month")]
    lines = Tables(spark, data_dir).kitchen_lines
    # A sketch takes some 50 KB.  Aggregated beside the distinct lines there would be one for every
    # line; on its own, with neighbouring days in the same task, each task holds a few months' sketches.
    checks = lines.select("store_key", "business_date", "check_num").repartitionByRange("store_key", "business_date")
    approx = checks.groupBy(*month).agg(F.approx_count_distinct(F.struct("business_date", "check_num"), rsd).alias("approx_checks"))
    exact = lines.groupBy(*month).agg(F.count_distinct("line_id").alias("lines"))
    same = approx["store_key"].eqNullSafe(exact["store_key"]) & approx["month"].eqNullSafe(exact["month"])
    return approx.join(exact, same).select(approx["store_key"], approx["month"], "approx_checks", "lines")


def approx_order_time_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile order seconds per store and month."""
    from kitchenload.plans.base import orders

    o = orders(Tables(spark, data_dir))
    q = F.percentile_approx(F.col("order_seconds").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = o.groupBy("store_key", F.date_format("business_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"), q.alias("_q")
    )
    return agg.select(
        "store_key", "month", "n_orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# ---------------------------------------------------------------- whole repair job
REPAIR_COLUMNS = [
    "line_id", "store_key", "business_date", "check_num", "product_key", "station_name", "channel_name", "guest_count",
    "table_open_minutes", "open_hour", "open_minute", "holiday", "order_start_ts", "normal_ts", "cooking_ts", "bumped_ts",
    "ticket_time", "sent_time",
]


def repaired_items_frame(t: Tables, min_product_lines: int = 100) -> DataFrame:
    # Every step below reads the lines again, so they are made once.
    opened = materialize(open_hours_filter_frame(kitchen_items_frame(t), t.store_profiles).select(*REPAIR_COLUMNS))
    freq = frequent_products_frame(opened, min_product_lines).select("store_key", "product_key")
    items = materialize(opened.join(freq, on=["store_key", "product_key"], how="left_semi"))
    tick = impute_ticket(items).select("line_id", "ticket_filled", F.col("level").alias("ticket_level"))
    tab = impute_table(items).select(
        "line_id", "guests", "table_filled", F.col("level").alias("table_level")
    )
    g = guest_estimate_frame(items).select(*CHECK_DAY, F.col("guests").alias("party_size"))
    out = items.join(tick, on="line_id", how="left").join(tab.drop("guests"), on="line_id", how="left")
    out = out.join(g, on=CHECK_DAY, how="left")
    bumped = add_micros("normal_ts", F.round(F.col("ticket_filled") * 1_000_000).cast("long"))
    open_ts = table_opened()
    close_ts = add_micros(open_ts, F.round(F.col("table_filled") * 60_000_000).cast("long"))
    return out.select(
        "line_id", "store_key", "business_date", "check_num", "product_key", "station_name",
        "channel_name", service("channel_name").alias("service"), "party_size", "holiday",
        "order_start_ts", "normal_ts", "cooking_ts",
        F.coalesce(bumped, F.col("bumped_ts")).alias("bumped_ts"),
        "ticket_filled", "ticket_level", "table_filled", "table_level",
        open_ts.alias("open_ts"), close_ts.alias("close_ts"), "sent_time",
    )


def repaired_items(spark: SparkSession, data_dir: str, min_product_lines: int = 100) -> DataFrame:
    """Whole repair job: open-hours filter, rare products removed, guest estimates,
    ticket and table imputation and rebuilt timestamps; written as the filled item table."""
    df = repaired_items_frame(Tables(spark, data_dir), min_product_lines)
    return write_table(df, new_run_dir(spark, "repaired_items"), partition_by=["business_date"])


def outlier_trim_tiered(spark: SparkSession, data_dir: str, dense: int = 200, floor: int = 60,
                        keep: float = 0.7, max_passes: int = 11, min_rule_a: int = 150) -> DataFrame:
    """Iteratively trim ticket-time outliers per tier.

    Tickets under ``floor`` seconds are dropped first.  Non-holiday lines in
    (store, product, weekday flag, hour) groups of at least ``dense`` lines
    form the dense tier, trimmed within those groups; other non-holiday lines
    form the sparse tier, regrouped by product category in place of product;
    holiday lines are trimmed by (store, category, hour).  Rule (a) is skipped
    for sparse and holiday groups under ``min_rule_a`` lines.  Returns the kept
    lines with their tier, group and number of passes.
    """
    from kitchenload.operators.trim import trim_outliers

    t = Tables(spark, data_dir)
    items = kitchen_items_frame(t).where(F.col("ticket_time").isNotNull() & (F.col("ticket_time") >= floor))
    p = t.products.select("product_key", "major_code_name", "minor_code_name")
    x = items.join(p, on="product_key", how="left").withColumn("wk", mon_fri("business_date"))
    cat = F.concat_ws("|", F.coalesce("major_code_name", F.lit("")), F.coalesce("minor_code_name", F.lit("")))
    dense_key = F.concat_ws("|", "store_key", "product_key", "wk", "full_hour")
    size = x.where(F.col("holiday") == 0).groupBy(dense_key.alias("_dk")).agg(F.count(F.lit(1)).alias("_dn"))
    x = x.withColumn("_dk", dense_key).join(size, on="_dk", how="left")
    tier = (
        F.when(F.col("holiday") == 1, "holiday")
        .when(F.col("_dn") >= dense, "dense")
        .otherwise("sparse")
    )
    group = (
        F.when(F.col("tier") == "holiday", F.concat_ws("|", "store_key", cat, "full_hour"))
        .when(F.col("tier") == "dense", F.col("_dk"))
        .otherwise(F.concat_ws("|", "store_key", cat, "wk", "full_hour"))
    )
    x = x.withColumn("tier", tier).withColumn("trim_group", F.concat_ws("#", "tier", group))
    x = x.select("line_id", "store_key", "business_date", "product_key", "station_name", "holiday", "tier",
                 "trim_group", "ticket_time")
    dense_rows = trim_outliers(x.where(F.col("tier") == "dense"), "ticket_time", "trim_group",
                               ["store_key", "tier"], keep, max_passes, 0)
    other = trim_outliers(x.where(F.col("tier") != "dense"), "ticket_time", "trim_group",
                          ["store_key", "tier"], keep, max_passes, min_rule_a)
    return dense_rows.unionByName(other).withColumnRenamed("_passes", "passes")


# Reference SQL (DuckDB) for the audits and validity rules.
REPAIR_QUALITY_REPORT_SQL = """
WITH d AS (SELECT * FROM kitchen_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_ts) = 1),
raw AS (SELECT store_key, count(*) AS rows FROM kitchen_lines GROUP BY store_key)
SELECT d.store_key, CAST(any_value(raw.rows) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_lines,
       CAST(count(*) FILTER (WHERE bumped_ts IS NULL) AS BIGINT) AS null_bumped,
       CAST(count(*) FILTER (WHERE sent_time IS NULL) AS BIGINT) AS null_sent,
       CAST(count(*) FILTER (WHERE epoch_us(bumped_ts) - epoch_us(normal_ts) <= 90000000) AS BIGINT) AS short_tickets,
       CAST(count(*) FILTER (WHERE epoch_us(bumped_ts) - epoch_us(normal_ts) < 0) AS BIGINT) AS negative_tickets,
       min(business_date) AS first_date, max(business_date) AS last_date,
       CAST(count(*) FILTER (WHERE CAST(order_start_ts AS DATE) > business_date) AS BIGINT) AS after_midnight
FROM d JOIN raw ON raw.store_key = d.store_key GROUP BY d.store_key"""

LATE_LINE_AUDIT_SQL = """
WITH d AS (SELECT *, (epoch_us(loaded_ts) - epoch_us(coalesce(bumped_ts, normal_ts))) / 3600000000.0 AS delay
           FROM kitchen_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_ts) = 1),
raw AS (SELECT store_key, business_date, count(*) AS rows FROM kitchen_lines GROUP BY ALL)
SELECT d.store_key, d.business_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE delay > 24) AS BIGINT) AS late_lines, max(delay) AS max_delay_hours,
       CAST(any_value(raw.rows) - count(*) AS BIGINT) AS repeated
FROM d JOIN raw ON raw.store_key = d.store_key AND raw.business_date = d.business_date
GROUP BY d.store_key, d.business_date"""

TABLE_TIME_VALIDITY_SQL = """
SELECT date_key, store_key, check_num, table_open_minutes,
       CASE WHEN channel_name IN ('Dining Room', 'Bar', 'Bar Dining', 'Patio')
             AND table_open_minutes BETWEEN 30 AND 300 THEN table_open_minutes END AS table_valid
FROM checks
QUALIFY row_number() OVER (PARTITION BY date_key, store_key, check_num ORDER BY modified_ts DESC, txn_id DESC) = 1"""

GUEST_ESTIMATE_SQL = "WITH" + KITCHEN_ITEMS_SQL + """
SELECT store_key, business_date, check_num, any_value(guest_count) AS guest_count,
       CAST(count(*) AS BIGINT) AS n_items,
       CAST(CASE WHEN any_value(channel_name) NOT IN ('Dining Room', 'Bar', 'Bar Dining', 'Patio')
                   OR any_value(channel_name) IS NULL OR any_value(guest_count) IS NULL
                   OR any_value(guest_count) <= 0
                 THEN count(*) ELSE any_value(guest_count) END AS BIGINT) AS guests
FROM items GROUP BY store_key, business_date, check_num"""

TICKET_TIME_VALIDITY_SQL = "WITH" + KITCHEN_ITEMS_SQL + """
SELECT line_id, ticket_time, sent_time,
       CASE WHEN ticket_time IS NULL OR ticket_time <= 90 THEN NULL
            WHEN coalesce(sent_time, 0) <> 0 AND ticket_time / sent_time < 0.3 THEN NULL
            ELSE ticket_time END AS ticket_valid
FROM items"""

FREQUENT_PRODUCTS_SQL = "WITH" + KITCHEN_ITEMS_SQL + """
SELECT store_key, product_key, CAST(count(*) AS BIGINT) AS n_lines FROM items
GROUP BY ALL HAVING count(*) >= 100"""

ITEMS_PER_GUEST_FILTER_SQL = "WITH" + KITCHEN_ITEMS_SQL + """
SELECT store_key, business_date, check_num, n / guest_count AS ratio
FROM (SELECT store_key, business_date, check_num, count(*) AS n, any_value(guest_count) AS guest_count
      FROM items GROUP BY ALL)
WHERE guest_count > 0 AND n / guest_count BETWEEN 0.1 AND 10"""

STORE_OPENING_HOURS_SQL = """
SELECT store_key, day_name,
       CAST(CASE WHEN list_position(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'],
                                    lower(trim(day_name))) > 0
                 THEN list_position(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'],
                                    lower(trim(day_name))) - 1 END AS INTEGER) AS weekday,
       "open", "close"
FROM (SELECT store_key, h.day_name AS day_name, h.open AS "open", h.close AS "close", pos
      FROM (SELECT store_key, unnest(opening_hours) AS h, generate_subscripts(opening_hours, 1) AS pos
            FROM store_profiles))
QUALIFY row_number() OVER (PARTITION BY store_key, day_name ORDER BY pos) = 1"""

OPEN_HOURS_FILTER_SQL = "WITH" + KITCHEN_ITEMS_SQL + """,
oh AS (""" + STORE_OPENING_HOURS_SQL + """),
x AS (SELECT line_id, store_key, business_date,
             floor((hour(order_start_ts) + minute(order_start_ts) / 60.0
                    + CASE WHEN hour(order_start_ts) < 4 OR (hour(order_start_ts) = 4 AND minute(order_start_ts) = 0)
                           THEN 24 ELSE 0 END) * 2) / 2 AS clock,
             CAST(isodow(business_date) - 1 AS INTEGER) AS wd
      FROM items)
SELECT line_id, store_key, business_date, clock FROM x
WHERE EXISTS (SELECT 1 FROM oh WHERE oh.store_key = x.store_key AND oh.weekday = x.wd
                AND oh."open" <= x.clock AND x.clock < oh."close")"""

CLEAN_ORDER_TABLE_SQL = "WITH" + KITCHEN_ITEMS_SQL + """,
b AS (SELECT * FROM items WHERE bumped_ts IS NOT NULL),
f AS (SELECT store_key, product_key FROM b GROUP BY ALL HAVING count(*) >= 100),
k AS (
  SELECT b.*, CASE WHEN b.channel_name IN ('Dining Room', 'Bar', 'Bar Dining', 'Patio') THEN 'on' ELSE 'off' END
           AS service,
         make_timestamp(CAST(round_even(epoch_us(b.order_start_ts) / 60000000.0, 0) AS BIGINT) * 60000000)
           AS om
  FROM b JOIN f ON f.store_key = b.store_key AND f.product_key = b.product_key
  LEFT JOIN products p ON p.product_key = b.product_key
  WHERE coalesce(p.major_code_name NOT IN ('APPETIZERS', 'Appetizers'), TRUE)
    AND coalesce(p.minor_code_name <> 'MODIFIERS', TRUE)
),
o AS (
  SELECT store_key, business_date, check_num, om AS order_minute, order_start_ts, bumped_ts, station_name,
         n_items, service,
         CAST(trunc((epoch_us(bumped_ts) - epoch_us(order_start_ts)) / 1000000.0) AS BIGINT) AS order_seconds
  FROM (SELECT *, count(*) OVER (PARTITION BY store_key, business_date, check_num, om) AS n_items,
               row_number() OVER (PARTITION BY store_key, business_date, check_num, om
                                  ORDER BY bumped_ts DESC, line_id) AS r FROM k)
  WHERE r = 1
),
g AS (
  SELECT store_key, business_date, check_num,
         CASE WHEN any_value(channel_name) NOT IN ('Dining Room', 'Bar', 'Bar Dining', 'Patio')
                OR any_value(guest_count) IS NULL OR any_value(guest_count) <= 0
              THEN count(*) ELSE any_value(guest_count) END AS guests
  FROM k GROUP BY ALL
)
SELECT o.store_key, o.business_date, o.check_num, o.order_minute, o.order_start_ts, o.bumped_ts, o.station_name,
       CAST(o.n_items AS BIGINT) AS n_items, o.service, CAST(g.guests AS BIGINT) AS guests, o.order_seconds
FROM o JOIN g ON g.store_key = o.store_key AND g.business_date = o.business_date AND g.check_num = o.check_num
WHERE o.order_seconds / 60.0 <= 50 AND g.guests <= 25"""

KITCHEN_LINES_VALIDATE_SQL = """
SELECT line_id, store_key, business_date, reason IS NULL AS valid, reason
FROM (
  SELECT l.line_id, l.store_key, l.business_date,
         CASE WHEN l.bumped_ts IS NULL THEN 'no_bump'
              WHEN l.bumped_ts < l.normal_ts OR l.bumped_ts < l.cooking_ts THEN 'bump_before_start'
              WHEN l.cooking_ts < l.normal_ts THEN 'cook_before_normal'
              WHEN l.order_start_ts > l.normal_ts THEN 'order_after_normal'
              WHEN s.station_key IS NULL THEN 'unknown_station'
              WHEN p.product_key IS NULL THEN 'unknown_product'
              WHEN epoch_us(l.bumped_ts) - epoch_us(l.normal_ts) > 4 * 3600000000 THEN 'long_ticket'
         END AS reason
  FROM (SELECT * FROM kitchen_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_ts) = 1) l
  LEFT JOIN stations s ON s.station_key = l.station_key
  LEFT JOIN products p ON p.product_key = l.product_key)"""
