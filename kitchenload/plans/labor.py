"""Labor attribution: extracts, station matching, staff on the clock, labor curves.

Free-text shift locations are matched to kitchen stations by keyword.  The
stations table is a fixed dimension (a few dozen rows), so its keywords are
read once and turned into column expressions; no join of shifts against
stations (and no cross product) is needed, and the match runs inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenload.functions.categories import COMBO_SEPARATOR, EXPO_STATION, station_keyword_py
from kitchenload.functions.mathfuncs import round_even
from kitchenload.functions.timefuncs import epoch_micros, from_epoch_micros, weekday
from kitchenload.operators.intervals import point_concurrency
from kitchenload.plans.base import ORDER_BASE_SQL, ORDER_KEY, STORE_DAY, materialize, orders
from kitchenload.plans.load import ORDER_POINT_LOAD_SQL
from kitchenload.session import new_run_dir
from kitchenload.sources.extracts import (
    KITCHEN_ITEMS_SQL,
    LABOR_CATEGORY_SQL,
    employee_minutes_frame,
    kitchen_items_frame,
    labor_category_frame,
    labor_schedule_frame,
)
from kitchenload.sources.sinks import write_table
from kitchenload.sources.tables import Tables

MAX_STATIONS = 1000
LABOR_CATEGORIES = ("Cook", "Prep", "Server")


# ---------------------------------------------------------------- extracts
def labor_schedule_extract(spark: SparkSession, data_dir: str, first: str | None = None,
                           last: str | None = None) -> DataFrame:
    """Distinct scheduled shifts in a date range, sorted by date and employee; written."""
    df = labor_schedule_frame(Tables(spark, data_dir), (first, last))
    return write_table(df, new_run_dir(spark, "labor_schedule")).orderBy("business_date", "employee_key")


def labor_category_extract(spark: SparkSession, data_dir: str, first: str | None = None,
                           last: str | None = None) -> DataFrame:
    """Hourly labor hours per store and category for real stores; written."""
    df = labor_category_frame(Tables(spark, data_dir), (first, last))
    return write_table(df, new_run_dir(spark, "category_hours"))


def employee_minutes_extract(spark: SparkSession, data_dir: str, stores=(None, None),
                             dates=(None, None), labor_category: str = "Cook") -> DataFrame:
    """Minutes worked per employee and hour for one labor category; written."""
    df = employee_minutes_frame(Tables(spark, data_dir), stores, dates, labor_category)
    return write_table(df, new_run_dir(spark, "employee_minutes"))


# ---------------------------------------------------------------- station matching
@dataclass(frozen=True)
class Station:
    key: int
    name: str
    keywords: tuple[str, ...]

    @property
    def combo(self) -> bool:
        return len(self.keywords) > 1


def kitchen_stations(stations: DataFrame) -> list[Station]:
    """Cooking stations with their location keywords (the expo station excluded)."""
    rows = (
        stations.where(F.col("station_name") != EXPO_STATION)
        .select("station_key", "station_name").limit(MAX_STATIONS + 1).collect()
    )
    if len(rows) > MAX_STATIONS:
        raise ValueError(f"more than {MAX_STATIONS} stations; station matching expects a small dimension")
    out = []
    for r in rows:
        parts = r.station_name.split(COMBO_SEPARATOR) if COMBO_SEPARATOR in r.station_name else [r.station_name]
        out.append(Station(r.station_key, r.station_name, tuple(station_keyword_py(p) for p in parts)))
    return sorted(out, key=lambda s: s.key)


def _hit(loc: F.Column, st: Station) -> F.Column:
    cond = F.lit(False)
    for kw in st.keywords:
        cond = cond | loc.contains(kw)
    return F.coalesce(cond, F.lit(False))


def matched_stations(location: str, stations: list[Station]) -> F.Column:
    """Array of every simple station whose keyword is in the location; when none,
    every combo station with either keyword in it.  Null location matches nothing."""
    loc = F.lower(F.col(location))
    simple = [F.when(_hit(loc, s), F.lit(s.name)) for s in stations if not s.combo]
    combo = [F.when(_hit(loc, s), F.lit(s.name)) for s in stations if s.combo]

    def arr(cols):
        if not cols:
            return F.array().cast("array<string>")
        return F.filter(F.array(*cols), lambda x: x.isNotNull())

    s_arr, c_arr = arr(simple), arr(combo)
    return F.when(F.size(s_arr) > 0, s_arr).otherwise(c_arr)


def assigned_station(location: str, stations: list[Station]) -> F.Column:
    """One station: the simple match with the greatest key, else the combo match with
    the smallest key, else null."""
    loc = F.lower(F.col(location))
    simple = [F.when(_hit(loc, s), F.lit(s.name)) for s in sorted(stations, key=lambda s: -s.key) if not s.combo]
    combo = [F.when(_hit(loc, s), F.lit(s.name)) for s in stations if s.combo]
    cols = simple + combo
    return F.coalesce(*cols) if cols else F.lit(None).cast("string")


def shift_matches(t: Tables) -> DataFrame:
    st = kitchen_stations(t.stations)
    sh = t.shifts.dropDuplicates(["shift_id"])
    return sh.select(
        "shift_id", "store_key", "business_date", "employee_key", "location_name",
        F.explode(matched_stations("location_name", st)).alias("station_name"),
    )


def shift_station_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station whose keyword appears in each shift's location."""
    return shift_matches(Tables(spark, data_dir)).select(
        "shift_id", "store_key", "business_date", "employee_key", "station_name"
    )


def assigned_punches(t: Tables) -> DataFrame:
    st = kitchen_stations(t.stations)
    p = t.time_punches.dropDuplicates(["punch_id"])
    return p.withColumn("station_name", assigned_station("location_name", st)).where(
        F.col("station_name").isNotNull()
    )


def shift_station_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """One station per clock punch from its location; punches at no station are dropped."""
    return assigned_punches(Tables(spark, data_dir)).select(
        "punch_id", "store_key", "business_date", "employee_num", "actual_start", "actual_end",
        "station_name",
    )


def station_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations matched per station, and locations matched by no station."""
    t = Tables(spark, data_dir)
    st = kitchen_stations(t.stations)
    sh = t.shifts.dropDuplicates(["shift_id"]).select(
        "shift_id", F.lower("location_name").alias("location"),
        matched_stations("location_name", st).alias("_m"),
    )
    hits = sh.select("shift_id", "location", F.explode("_m").alias("station_name"))
    misses = sh.where((F.size("_m") == 0) & F.col("location").isNotNull()).select(
        "shift_id", "location", F.lit(None).cast("string").alias("station_name")
    )
    return hits.unionByName(misses).groupBy("station_name", "location").agg(
        F.count_distinct("shift_id").alias("n_shifts")
    )


# ---------------------------------------------------------------- staff on the clock
def staff_counts(ords: DataFrame, punches: DataFrame, stations: list[Station]) -> DataFrame:
    """Per order, one staff count column per station (``w{i}``), from one sweep."""
    weights = {}
    ivl = punches.select(*STORE_DAY, "actual_start", "actual_end", "station_name")
    for i, s in enumerate(stations):
        ivl = ivl.withColumn(f"w{i}", F.when(F.col("station_name") == s.name, 1).otherwise(0))
        weights[f"w{i}"] = f"w{i}"
    return point_concurrency(
        ivl, ords.select(*ORDER_KEY, "order_start_ts"), keys=STORE_DAY, start="actual_start",
        end="actual_end", probe_time="order_start_ts", weights=weights, probe_id=ORDER_KEY,
    )


def staff_long(counts: DataFrame, stations: list[Station]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(s.name).alias("station_name"), F.col(f"w{i}").alias("staff"))
        for i, s in enumerate(stations)
    ])
    return counts.select(*ORDER_KEY, F.explode(pairs).alias("_p")).select(
        *ORDER_KEY, "_p.station_name", "_p.staff"
    ).where(F.col("staff") > 0)


def staff_on_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order and station, station-assigned employees clocked in at the order's start."""
    t = Tables(spark, data_dir)
    st = kitchen_stations(t.stations)
    counts = staff_counts(materialize(orders(t)), assigned_punches(t), st)
    return staff_long(counts, st)


def orders_with_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with staff on the clock per station; the wide table (one zero-filled
    column per station) is written, the summary columns are returned."""
    t = Tables(spark, data_dir)
    st = kitchen_stations(t.stations)
    ords = materialize(orders(t))
    counts = staff_counts(ords, assigned_punches(t), st)
    wide = ords.join(counts, on=ORDER_KEY, how="left").na.fill(0, subset=[f"w{i}" for i in range(len(st))])
    total = sum((F.col(f"w{i}") for i in range(len(st))), F.lit(0).cast("long"))
    staffed = sum((F.when(F.col(f"w{i}") > 0, 1).otherwise(0) for i in range(len(st))), F.lit(0))
    wide = wide.select(
        *ORDER_KEY, "service", "order_seconds", total.cast("long").alias("staff_total"),
        staffed.cast("long").alias("stations_staffed"),
        *[F.col(f"w{i}").alias(f"staff_{s.name}") for i, s in enumerate(st)],
    )
    wide = write_table(wide, new_run_dir(spark, "orders_with_staff"), partition_by=["business_date"])
    return wide.select(*ORDER_KEY, "service", "order_seconds", "staff_total", "stations_staffed")


# ---------------------------------------------------------------- plan against clock
def covered_hours(start: str, end: str) -> F.Column:
    """The full clock hours that an interval overlaps, as timestamps; null when it covers nothing."""
    hour = F.lit(3_600_000_000)
    first, last = epoch_micros(start), epoch_micros(end) - 1
    hours = F.sequence(first - F.pmod(first, hour), last - F.pmod(last, hour), hour)
    return F.when(F.col(end) > F.col(start), F.transform(hours, from_epoch_micros))


def staffing_gap_frame(t: Tables) -> DataFrame:
    station = assigned_station("location_name", kitchen_stations(t.stations))
    key = [*STORE_DAY, "hour_start", "station_name"]

    def present(rows: DataFrame, start: str, end: str, scheduled: bool) -> DataFrame:
        rows = rows.withColumn("station_name", station).where(F.col("station_name").isNotNull())
        return rows.select(
            *STORE_DAY, F.explode(covered_hours(start, end)).alias("hour_start"), "station_name", "employee_num",
            F.lit(scheduled).alias("scheduled"),
        )

    planned = present(t.shifts.dropDuplicates(["shift_id"]), "schedule_start", "schedule_end", True)
    clocked = present(t.time_punches.dropDuplicates(["punch_id"]), "actual_start", "actual_end", False)
    # Copies of an employee within an hour and station go first, so split shifts count once.
    people = planned.unionByName(clocked).distinct().groupBy(*key).agg(
        F.count_if("scheduled").alias("scheduled"), F.count_if(~F.col("scheduled")).alias("worked")
    )
    return people.withColumn("gap", F.col("worked") - F.col("scheduled"))


def staffing_plan_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees scheduled against employees clocked in, per business day, hour and station."""
    return staffing_gap_frame(Tables(spark, data_dir))


# ---------------------------------------------------------------- labor hours
def category_hours_wide_frame(t: Tables) -> DataFrame:
    ch = labor_category_frame(t).where(F.col("hour").isNotNull())
    aggs = [
        F.coalesce(F.sum(F.when(F.col("labor_category") == c, F.col("actual_labor_hrs"))), F.lit(0.0))
        .alias(f"{c.lower()}_hrs") for c in LABOR_CATEGORIES
    ]
    return ch.groupBy("store_key", "business_date", "hour").agg(*aggs)


def category_hours_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook, prep and server hours per store, business date and clock hour."""
    return category_hours_wide_frame(Tables(spark, data_dir))


def with_labor_hours(df: DataFrame, wide: DataFrame, how: str = "left") -> DataFrame:
    """Attach cook/prep/server hours of the clock hour of order_start_ts (0 when absent)."""
    x = df.withColumn("hour", F.hour("order_start_ts"))
    out = x.join(wide, on=["store_key", "business_date", "hour"], how=how)
    return out.na.fill(0.0, subset=["cook_hrs", "prep_hrs", "server_hrs"])


def employee_station_days(t: Tables, assign: bool) -> DataFrame:
    """Distinct (store, date, employee, station) from shift locations."""
    if assign:
        st = kitchen_stations(t.stations)
        sh = t.shifts.dropDuplicates(["shift_id"]).withColumn(
            "station_name", assigned_station("location_name", st)
        ).where(F.col("station_name").isNotNull())
    else:
        sh = shift_matches(t)
    return sh.select("store_key", "business_date", "employee_key", "station_name").distinct()


def station_minutes_frame(t: Tables, assign: bool) -> DataFrame:
    lm = t.labor_minutes.distinct()
    es = employee_station_days(t, assign)
    j = lm.join(es, on=["store_key", "business_date", "employee_key"], how="inner")
    return j.groupBy("store_key", "business_date", "hour", "station_name").agg(
        F.sum("actual_labor_minutes").alias("station_minutes")
    )


def order_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labor hours per store, date, clock hour and station from minutes and shift locations."""
    m = station_minutes_frame(Tables(spark, data_dir), assign=False)
    return m.select(
        "store_key", "business_date", "hour", "station_name",
        (F.col("station_minutes") / 60.0).alias("station_hours"),
    )


def station_hours_wide(t: Tables, stations: list[Station]) -> DataFrame:
    """One row per store, date and clock hour with a column ``hrs_<station>`` for every kitchen station.

    The columns come from the stations table, so they are the same on every day's data.
    """
    names = [s.name for s in stations]
    minutes = station_minutes_frame(t, assign=False).groupBy("store_key", "business_date", "hour")
    wide = minutes.pivot("station_name", names).agg(F.sum("station_minutes") / 60.0)
    return wide.na.fill(0.0).withColumnsRenamed({name: f"hrs_{name}" for name in names})


def items_with_station_minutes(t: Tables, items: DataFrame) -> DataFrame:
    m = station_minutes_frame(t, assign=True)
    x = items.withColumn("hour", F.hour("order_start_ts"))
    out = x.join(m, on=["store_key", "business_date", "hour", "station_name"], how="left")
    return out.na.fill(0.0, subset=["station_minutes"])


def item_station_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entree line, labor minutes at its own station in its date and clock hour."""
    t = Tables(spark, data_dir)
    out = items_with_station_minutes(t, kitchen_items_frame(t))
    return out.select("line_id", "station_name", "hour", "station_minutes")


# ---------------------------------------------------------------- labor curves
def orders_with_mix(t: Tables, ords: DataFrame) -> DataFrame:
    x = with_labor_hours(ords, category_hours_wide_frame(t))
    return x.select(
        "*", round_even(F.col("cook_hrs")).alias("cook"), round_even(F.col("prep_hrs")).alias("prep"),
        round_even(F.col("server_hrs")).alias("server"),
    )


def staffing_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rounded (cook, prep, server) hours combination occurs among orders."""
    t = Tables(spark, data_dir)
    x = orders_with_mix(t, orders(t))
    c = x.groupBy("store_key", "cook", "prep", "server").agg(F.count(F.lit(1)).alias("n_orders"))
    return c.withColumn("share", F.col("n_orders") / F.sum("n_orders").over(Window.partitionBy("store_key")))


def fixed_staffing_curve(spark: SparkSession, data_dir: str,
                         levels: Sequence[tuple[float, float, float]] | None = None, min_count: int = 5) -> DataFrame:
    """Median order minutes against concurrent orders with staffing held fixed.

    ``levels`` lists the (cook, prep, server) whole hours to hold; by default every
    combination that occurs is held in turn.
    """
    from kitchenload.plans.load import order_point_load_frame

    t = Tables(spark, data_dir)
    x = orders_with_mix(t, order_point_load_frame(t))
    mix = ["cook", "prep", "server"]
    if levels is not None:
        held = spark.createDataFrame([tuple(map(float, level)) for level in levels], "cook double, prep double, server double")
        x = x.join(F.broadcast(held.distinct()), on=mix, how="left_semi")
    return (
        x.groupBy("store_key", *mix, "total_orders")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.median(F.col("order_seconds") / 60.0).alias("median_minutes"))
        .where(F.col("n_orders") > min_count)
    )


def cook_efficiency(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Median ticket seconds per station by rounded cook hours and by items per cook hour."""
    from kitchenload.plans.station import station_load_frame

    t = Tables(spark, data_dir)
    sl = station_load_frame(kitchen_items_frame(t))
    x = with_labor_hours(sl, category_hours_wide_frame(t), how="inner")
    cook = round_even(F.col("cook_hrs"), 1)
    ipc = round_even(F.try_divide(F.col("item_at_station").cast("double"), F.col("cook_hrs")), 1)
    ipc = F.when(F.col("cook_hrs") == 0, None).otherwise(ipc)
    both = x.select(
        "station_name", "ticket_time",
        F.explode(F.array(
            F.struct(F.lit("cook").alias("by"), cook.alias("level")),
            F.struct(F.lit("ipc").alias("by"), ipc.alias("level")),
        )).alias("_b"),
    ).select("_b.by", "station_name", "_b.level", "ticket_time").where(F.col("level").isNotNull())
    return (
        both.groupBy("by", "station_name", "level")
        .agg(F.count(F.lit(1)).alias("n"), F.median("ticket_time").alias("median_ticket"))
        .where(F.col("n") > min_count)
    )


def station_labor_curve(spark: SparkSession, data_dir: str, min_count: int = 200) -> DataFrame:
    """Median order seconds by station, labor minutes at the station that hour, and holiday."""
    t = Tables(spark, data_dir)
    x = items_with_station_minutes(t, kitchen_items_frame(t))
    return (
        x.groupBy("station_name", round_even(F.col("station_minutes")).alias("minutes"), "holiday")
        .agg(F.count(F.lit(1)).alias("n"), F.median("order_time").alias("median_order"))
        .where(F.col("n") > min_count)
    )


def items_per_labor_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median order seconds by station and items per station labor hour, chain-wide
    and per store and holiday."""
    from kitchenload.plans.station import station_load_frame

    t = Tables(spark, data_dir)
    sl = station_load_frame(kitchen_items_frame(t))
    x = items_with_station_minutes(t, sl)
    ratio = F.when(F.col("station_minutes") == 0, None).otherwise(
        round_even(F.col("item_at_station") / (F.col("station_minutes") / 60.0), 1)
    )
    x = x.withColumn("ratio", ratio)
    chain = (
        x.where((F.col("station_minutes") > 5) & (F.col("ratio") < 28))
        .groupBy("station_name", "ratio")
        .agg(F.count(F.lit(1)).alias("n"), F.median("order_time").alias("median_order"))
        .where(F.col("n") > 100)
        .select(F.lit("chain").alias("scope"), F.lit(None).cast("long").alias("store_key"),
                F.lit(None).cast("int").alias("holiday"), "station_name", "ratio", "n", "median_order")
    )
    store = (
        x.where(F.col("station_minutes") > 0)
        .groupBy("store_key", "holiday", "station_name", "ratio")
        .agg(F.count(F.lit(1)).alias("n"), F.median("order_time").alias("median_order"))
        .where(F.col("n") > 30)
        .select(F.lit("store").alias("scope"), "store_key", "holiday", "station_name", "ratio", "n",
                "median_order")
    )
    return chain.unionByName(store)


def demand_vs_labor(spark: SparkSession, data_dir: str, from_hour: int = 10) -> DataFrame:
    """Typical demand against labor per store, weekday and hour from ``from_hour``."""
    t = Tables(spark, data_dir)
    o = orders(t).withColumn("hour", F.hour("order_start_ts")).where(F.col("hour") >= from_hour)
    per = o.groupBy("store_key", "business_date", "hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n_items").alias("items"),
        F.avg(F.col("order_seconds") / 60.0).alias("minutes"),
    )
    per = per.join(category_hours_wide_frame(t), on=["store_key", "business_date", "hour"], how="left").na.fill(
        0.0, subset=["cook_hrs", "prep_hrs", "server_hrs"]
    )
    return per.groupBy("store_key", weekday("business_date").alias("weekday"), "hour").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("orders").alias("mean_orders"),
        F.avg("items").alias("mean_items"), F.avg("minutes").alias("mean_minutes"),
        F.avg("cook_hrs").alias("mean_cook_hrs"), F.avg("prep_hrs").alias("mean_prep_hrs"),
        F.avg("server_hrs").alias("mean_server_hrs"),
    )


def station_demand_vs_labor(spark: SparkSession, data_dir: str, from_hour: int = 10) -> DataFrame:
    """Typical demand, labor hours and item times at each station, per store, weekday and hour.

    Every line weighs the same, so busy days weigh more; hours after midnight are before
    ``from_hour`` and drop out.
    """
    from kitchenload.plans.station import station_load_frame

    t = Tables(spark, data_dir)
    lines = items_with_station_minutes(t, station_load_frame(kitchen_items_frame(t))).where(F.col("hour") >= from_hour)
    return lines.groupBy("store_key", "station_name", weekday("business_date").alias("weekday"), "hour").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("item_at_station").alias("mean_items"),
        F.avg(F.col("station_minutes") / 60.0).alias("mean_labor_hours"), F.avg("ticket_time").alias("mean_ticket"),
        F.avg("cook_time").alias("mean_cook"), F.avg("order_time").alias("mean_order"),
    )


def store_labor_features_frame(t: Tables) -> DataFrame:
    x = with_labor_hours(kitchen_items_frame(t), category_hours_wide_frame(t), how="inner")
    return x.groupBy("store_key").agg(
        F.percentile("cook_hrs", 0.9).alias("p90_cook"), F.percentile("prep_hrs", 0.9).alias("p90_prep"),
        F.percentile("server_hrs", 0.9).alias("p90_server"),
    )


def store_labor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, the 90th percentile of cook, prep and server hours over its item rows."""
    return store_labor_features_frame(Tables(spark, data_dir))


# Reference SQL (DuckDB) for the wide category hours.
CATEGORY_HOURS_WIDE_SQL = "WITH ch AS (" + LABOR_CATEGORY_SQL + """)
SELECT store_key, business_date, hour,
       coalesce(sum(actual_labor_hrs) FILTER (WHERE labor_category = 'Cook'), 0) AS cook_hrs,
       coalesce(sum(actual_labor_hrs) FILTER (WHERE labor_category = 'Prep'), 0) AS prep_hrs,
       coalesce(sum(actual_labor_hrs) FILTER (WHERE labor_category = 'Server'), 0) AS server_hrs
FROM ch WHERE hour IS NOT NULL GROUP BY ALL"""


# Reference SQL (DuckDB): keyword matching as joins on ``contains`` and staff on
# the clock as a naive inequality join.
STATION_KEYWORDS_SQL = """
kw0 AS (
  SELECT station_key, station_name, contains(station_name, ' / ') AS combo,
         unnest(CASE WHEN contains(station_name, ' / ') THEN string_split(station_name, ' / ')
                     ELSE [station_name] END) AS part
  FROM stations WHERE station_name <> 'KMEXPO'
),
kw AS (
  SELECT station_key, station_name, combo,
         replace(replace(replace(lower(part), 'broiler', 'broil'), 'sandwich', 'sand'), 'apps', 'app') AS keyword
  FROM kw0
),
asg AS (
  SELECT p.punch_id, p.store_key, p.business_date, p.employee_num, p.actual_start, p.actual_end, h.station_name
  FROM (SELECT * FROM time_punches QUALIFY row_number() OVER (PARTITION BY punch_id ORDER BY punch_id) = 1) p
  JOIN (
    SELECT DISTINCT p.punch_id, k.station_name, k.combo, k.station_key
    FROM time_punches p JOIN kw k ON contains(lower(p.location_name), k.keyword)
    QUALIFY row_number() OVER (PARTITION BY p.punch_id
                               ORDER BY k.combo, CASE WHEN k.combo THEN k.station_key ELSE -k.station_key END) = 1
  ) h ON h.punch_id = p.punch_id
)"""

SHIFT_MATCH_CTES_SQL = """,
sh AS (SELECT * FROM shifts QUALIFY row_number() OVER (PARTITION BY shift_id ORDER BY shift_id) = 1),
hits AS (
  SELECT DISTINCT sh.shift_id, sh.store_key, sh.business_date, sh.employee_key, k.station_name, k.combo,
         k.station_key
  FROM sh JOIN kw k ON contains(lower(sh.location_name), k.keyword)
),
m AS (
  SELECT shift_id, store_key, business_date, employee_key, station_name FROM hits WHERE NOT combo
  UNION ALL
  SELECT shift_id, store_key, business_date, employee_key, station_name FROM hits h
  WHERE combo AND NOT EXISTS (SELECT 1 FROM hits s WHERE s.shift_id = h.shift_id AND NOT s.combo)
),
sa AS (
  SELECT DISTINCT store_key, business_date, employee_key, station_name FROM (
    SELECT * FROM hits
    QUALIFY row_number() OVER (PARTITION BY shift_id
                               ORDER BY combo, CASE WHEN combo THEN station_key ELSE -station_key END) = 1)
),
lm AS (SELECT DISTINCT * FROM labor_minutes)"""

SHIFT_STATION_MATCH_SQL = "WITH" + STATION_KEYWORDS_SQL + SHIFT_MATCH_CTES_SQL + """
SELECT * FROM m"""

SHIFT_STATION_ASSIGN_SQL = "WITH" + STATION_KEYWORDS_SQL + "\nSELECT * FROM asg"

STAFF_ON_CLOCK_SQL = ORDER_BASE_SQL + "," + STATION_KEYWORDS_SQL + """
SELECT o.store_key, o.business_date, o.check_num, o.order_minute, a.station_name,
       CAST(count(*) AS BIGINT) AS staff
FROM ords o JOIN asg a
  ON a.store_key = o.store_key AND a.business_date = o.business_date
 AND a.actual_start <= o.order_start_ts AND a.actual_end > o.order_start_ts
GROUP BY ALL"""

DEMAND_VS_LABOR_SQL = ORDER_BASE_SQL + """,
ch AS (""" + CATEGORY_HOURS_WIDE_SQL.replace("WITH ch AS (", "WITH ch0 AS (").replace("FROM ch WHERE", "FROM ch0 WHERE") + """),
per AS (
  SELECT o.store_key, o.business_date, hour(o.order_start_ts) AS hour, count(*) AS orders, sum(o.n_items) AS items,
         avg(o.order_seconds / 60.0) AS minutes
  FROM ords o WHERE hour(o.order_start_ts) >= 10 GROUP BY ALL
)
SELECT p.store_key, CAST(isodow(p.business_date) - 1 AS INTEGER) AS weekday, CAST(p.hour AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_days, avg(orders) AS mean_orders, avg(items) AS mean_items,
       avg(minutes) AS mean_minutes, avg(coalesce(cook_hrs, 0)) AS mean_cook_hrs,
       avg(coalesce(prep_hrs, 0)) AS mean_prep_hrs, avg(coalesce(server_hrs, 0)) AS mean_server_hrs
FROM per p LEFT JOIN ch ON ch.store_key = p.store_key AND ch.business_date = p.business_date AND ch.hour = p.hour
GROUP BY ALL"""

STORE_LABOR_FEATURES_SQL = "WITH" + KITCHEN_ITEMS_SQL + """,
ch AS (""" + CATEGORY_HOURS_WIDE_SQL.replace("WITH ch AS (", "WITH ch0 AS (").replace("FROM ch WHERE", "FROM ch0 WHERE") + """)
SELECT i.store_key, quantile_cont(ch.cook_hrs, 0.9) AS p90_cook, quantile_cont(ch.prep_hrs, 0.9) AS p90_prep,
       quantile_cont(ch.server_hrs, 0.9) AS p90_server
FROM items i JOIN ch ON ch.store_key = i.store_key AND ch.business_date = i.business_date
 AND ch.hour = hour(i.order_start_ts)
GROUP BY i.store_key"""

ORDER_STATION_HOURS_SQL = "WITH" + STATION_KEYWORDS_SQL + SHIFT_MATCH_CTES_SQL + """
SELECT lm.store_key, lm.business_date, lm.hour, e.station_name, sum(lm.actual_labor_minutes) / 60.0 AS station_hours
FROM lm JOIN (SELECT DISTINCT store_key, business_date, employee_key, station_name FROM m) e
  ON e.store_key = lm.store_key AND e.business_date = lm.business_date AND e.employee_key = lm.employee_key
GROUP BY ALL"""

ITEM_STATION_MINUTES_SQL = "WITH" + KITCHEN_ITEMS_SQL + "," + STATION_KEYWORDS_SQL + SHIFT_MATCH_CTES_SQL + """,
sm AS (
  SELECT lm.store_key, lm.business_date, lm.hour, sa.station_name, sum(lm.actual_labor_minutes) AS minutes
  FROM lm JOIN sa ON sa.store_key = lm.store_key AND sa.business_date = lm.business_date
   AND sa.employee_key = lm.employee_key
  GROUP BY ALL
)
SELECT i.line_id, i.station_name, CAST(hour(i.order_start_ts) AS INTEGER) AS hour,
       coalesce(sm.minutes, 0.0) AS station_minutes
FROM items i LEFT JOIN sm ON sm.store_key = i.store_key AND sm.business_date = i.business_date
 AND sm.hour = hour(i.order_start_ts) AND sm.station_name = i.station_name"""

STAFFING_MIXES_SQL = ORDER_BASE_SQL + """,
ch AS (""" + CATEGORY_HOURS_WIDE_SQL.replace("WITH ch AS (", "WITH ch0 AS (").replace("FROM ch WHERE", "FROM ch0 WHERE") + """),
x AS (
  SELECT o.store_key, round_even(coalesce(ch.cook_hrs, 0), 0) AS cook, round_even(coalesce(ch.prep_hrs, 0), 0) AS prep,
         round_even(coalesce(ch.server_hrs, 0), 0) AS server
  FROM ords o LEFT JOIN ch ON ch.store_key = o.store_key AND ch.business_date = o.business_date
   AND ch.hour = hour(o.order_start_ts)
)
SELECT store_key, cook, prep, server, CAST(count(*) AS BIGINT) AS n_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY store_key) AS share
FROM x GROUP BY store_key, cook, prep, server"""

FIXED_STAFFING_CURVE_SQL = STAFFING_MIXES_SQL[: STAFFING_MIXES_SQL.index("x AS (")].replace(ORDER_BASE_SQL, ORDER_POINT_LOAD_SQL) + """
x AS (
  SELECT pl.store_key, pl.total_orders, pl.order_seconds, round_even(coalesce(ch.cook_hrs, 0), 0) AS cook,
         round_even(coalesce(ch.prep_hrs, 0), 0) AS prep, round_even(coalesce(ch.server_hrs, 0), 0) AS server
  FROM pl JOIN ords o USING (store_key, business_date, check_num, order_minute)
  LEFT JOIN ch ON ch.store_key = o.store_key AND ch.business_date = o.business_date AND ch.hour = hour(o.order_start_ts)
)
SELECT store_key, cook, prep, server, total_orders, CAST(count(*) AS BIGINT) AS n_orders,
       quantile_cont(order_seconds / 60.0, 0.5) AS median_minutes
FROM x GROUP BY ALL HAVING count(*) > 5"""

STAFFING_PLAN_GAP_SQL = "WITH" + STATION_KEYWORDS_SQL + """,
planned AS (
  SELECT s.store_key, s.business_date, s.employee_num, s.schedule_start AS a, s.schedule_end AS b, k.station_name
  FROM shifts s JOIN kw k ON contains(lower(s.location_name), k.keyword)
  QUALIFY row_number() OVER (PARTITION BY s.shift_id
                             ORDER BY k.combo, CASE WHEN k.combo THEN k.station_key ELSE -k.station_key END) = 1
),
people AS (
  SELECT *, true AS scheduled FROM planned
  UNION ALL
  SELECT store_key, business_date, employee_num, actual_start, actual_end, station_name, false FROM asg
),
hours AS (
  SELECT DISTINCT h.hour_start FROM people p,
         unnest(generate_series(date_trunc('hour', p.a), p.b, INTERVAL 1 HOUR)) AS h(hour_start)
),
here AS (
  SELECT p.store_key, p.business_date, h.hour_start, p.station_name,
         count(DISTINCT employee_num) FILTER (WHERE scheduled) AS scheduled,
         count(DISTINCT employee_num) FILTER (WHERE NOT scheduled) AS worked
  FROM people p JOIN hours h ON p.a < h.hour_start + INTERVAL 1 HOUR AND p.b > h.hour_start AND p.b > p.a
  GROUP BY ALL
)
SELECT *, worked - scheduled AS gap FROM here"""

STATION_DEMAND_VS_LABOR_SQL = "WITH m AS (" + ITEM_STATION_MINUTES_SQL + """),
live AS (
  SELECT i.*, m.hour, m.station_minutes
  FROM m JOIN (SELECT * FROM kitchen_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_ts) = 1) i USING (line_id)
  WHERE i.bumped_ts IS NOT NULL
),
sl AS (
  SELECT a.line_id, count(*) AS items
  FROM (SELECT live.*, station_name FROM live JOIN stations USING (station_key)) a
  JOIN (SELECT live.*, station_name FROM live JOIN stations USING (station_key)) b
    ON a.store_key = b.store_key AND a.business_date = b.business_date AND a.station_name = b.station_name
   AND b.cooking_ts < a.cooking_ts AND b.bumped_ts > a.cooking_ts
  GROUP BY a.line_id
)
SELECT l.store_key, s.station_name, CAST(isodow(l.business_date) - 1 AS INTEGER) AS weekday, l.hour,
       count(*) AS n_lines, avg(sl.items) AS mean_items, avg(l.station_minutes / 60.0) AS mean_labor_hours,
       avg(epoch(date_trunc('second', l.bumped_ts)) - epoch(date_trunc('second', l.normal_ts))) AS mean_ticket,
       avg(epoch(date_trunc('second', l.bumped_ts)) - epoch(date_trunc('second', l.cooking_ts))) AS mean_cook,
       avg(epoch(date_trunc('second', l.bumped_ts)) - epoch(date_trunc('second', l.order_start_ts))) AS mean_order
FROM live l JOIN sl USING (line_id) JOIN stations s USING (station_key)
WHERE l.hour >= 10 GROUP BY ALL"""
