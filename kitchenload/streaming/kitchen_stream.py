"""Streaming ingest and live kitchen metrics.

Kitchen lines arrive as Parquet files below a landing folder, as single files or
as folders of part files, in any order.  Every job reads them with the declared
schema, keeps its progress in a checkpoint folder and can be stopped and
restarted at any point.

The line table is the only state.  Each micro-batch appends the lines that
earlier batches have not stored, in a folder of its own; a batch replayed after a
restart writes that folder again.  Nothing is dropped for lateness.  Slot counts
and alerts are computed from the stored lines, and only for the slots or orders
that the batch touches; readers take the latest version of each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kitchenload.functions.timefuncs import floor_to_slot, micros_between, round_to_minute, signed_seconds
from kitchenload.session import new_run_dir
from kitchenload.sources.tables import SCHEMAS, read_table

ORDER_KEY = ["store_key", "business_date", "check_num", "order_minute"]
SLOT_KEY = ["store_key", "business_date", "slot_start"]
LINES = SCHEMAS["kitchen_lines"]


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """All kitchen-line files below ``source_dir``, single or in folders, as they arrive."""
    reader = spark.readStream.schema(LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source_dir}/kitchen_lines*.parquet")


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The batches written to ``path`` so far; empty before the first."""
    schema = StructType([*schema.fields]).add("batch_id", "long")
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def store_lines(batch: DataFrame, batch_id: int, table_path: str) -> DataFrame:
    """Store the lines of one batch that no earlier batch has; returns them.

    Copies of a line share its business date, so only those dates are searched.
    """
    spark = batch.sparkSession
    before = _stored(spark, table_path, LINES).where(F.col("batch_id") < batch_id)
    new = batch.dropDuplicates(["line_id"]).join(
        before.select("business_date", "line_id"), on=["business_date", "line_id"], how="left_anti"
    )
    path = f"{table_path}/batch_id={batch_id}"
    new.select(*LINES.fieldNames()).write.mode("overwrite").partitionBy("business_date").parquet(path)
    return _stored(spark, table_path, LINES).where(F.col("batch_id") == batch_id)


def _process(stream: DataFrame, checkpoint: str, step: Callable[[DataFrame, int], None]) -> None:
    """Run ``step`` on every batch of the files that have arrived."""
    query = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _paths(spark: SparkSession, job: str, table_path: str | None, checkpoint: str | None) -> tuple[str, str]:
    if table_path is None or checkpoint is None:
        run = new_run_dir(spark, job)
        table_path = table_path or f"{run}/table"
        checkpoint = checkpoint or f"{run}/checkpoint"
    return table_path, checkpoint


# ---------------------------------------------------------------- ingest
def ingest_lines(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Process all arrived files into the deduplicated line table; returns the table."""

    def step(batch: DataFrame, batch_id: int) -> None:
        store_lines(batch, batch_id, table_path)

    _process(line_stream(spark, source_dir, files_per_trigger), checkpoint, step)
    return _stored(spark, table_path, LINES).select(*LINES.fieldNames())


def kitchen_lines_stream_ingest(spark: SparkSession, data_dir: str, table_path: str | None = None,
                                checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the kitchen-line files below ``data_dir`` into a line table partitioned by
    business date, one row per line_id, restartable from its checkpoint."""
    table_path, checkpoint = _paths(spark, "kitchen_lines_stream_ingest", table_path, checkpoint)
    return ingest_lines(spark, data_dir, table_path, checkpoint, files_per_trigger)


# ---------------------------------------------------------------- live slot counts
def _latest(table: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    v = F.max(F.struct("batch_id", *cols)).alias("_v")
    return table.groupBy(*keys).agg(v).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def _touched(spark: SparkSession, new: DataFrame, batch_id: int, lines_path: str, keys: list[str],
             labelled: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All lines stored up to this batch whose ``keys`` the new lines share."""
    lines = labelled(_stored(spark, lines_path, LINES).where(F.col("batch_id") <= batch_id))
    return lines.join(labelled(new).select(*keys).distinct(), on=keys, how="left_semi")


def live_slot_counts(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                     files_per_trigger: int | None = None, late_hours: float = 24.0) -> DataFrame:
    late = micros_between("order_start_ts", "loaded_ts") > F.lit(int(late_hours * 3_600_000_000))

    def with_slot(lines: DataFrame) -> DataFrame:
        return lines.withColumn("slot_start", floor_to_slot("order_start_ts"))

    def step(batch: DataFrame, batch_id: int) -> None:
        new = store_lines(batch, batch_id, f"{table_path}/lines")
        lines = _touched(batch.sparkSession, new, batch_id, f"{table_path}/lines", SLOT_KEY, with_slot)
        counts = lines.groupBy(*SLOT_KEY).agg(F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"))
        counts.write.mode("overwrite").parquet(f"{table_path}/slots/batch_id={batch_id}")

    _process(line_stream(spark, source_dir, files_per_trigger), checkpoint, step)
    return read_slot_counts(spark, table_path)


def read_slot_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current slot counts: the latest update of each slot."""
    return _latest(spark.read.parquet(f"{table_path}/slots"), SLOT_KEY, ["lines", "late_lines"])


def live_slot_item_counts(spark: SparkSession, data_dir: str, table_path: str | None = None,
                          checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Lines started per store, business day and 15-minute slot, kept up to date as
    lines arrive; late arrivals update their slot."""
    table_path, checkpoint = _paths(spark, "live_slot_item_counts", table_path, checkpoint)
    return live_slot_counts(spark, data_dir, table_path, checkpoint, files_per_trigger)


# ---------------------------------------------------------------- long-order alerts
def long_order_alerts(spark: SparkSession, source_dir: str, stations: DataFrame, table_path: str,
                      checkpoint: str, limit_seconds: int = 2400, files_per_trigger: int | None = None) -> DataFrame:
    last = F.max(F.struct("bumped_ts", (-F.col("line_id")).alias("neg_id"), "order_start_ts", "station_name"))

    def with_minute(lines: DataFrame) -> DataFrame:
        return lines.where(F.col("bumped_ts").isNotNull()).withColumn("order_minute", round_to_minute("order_start_ts"))

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = store_lines(batch, batch_id, f"{table_path}/lines")
        lines = _touched(session, new, batch_id, f"{table_path}/lines", ORDER_KEY, with_minute)
        named = lines.join(stations.select("station_key", "station_name"), on="station_key", how="left")
        orders = named.groupBy(*ORDER_KEY).agg(last.alias("_l")).select(
            *ORDER_KEY, signed_seconds(F.col("_l.order_start_ts"), F.col("_l.bumped_ts")).alias("order_seconds"),
            F.col("_l.station_name").alias("station_name"),
        )
        orders = orders.withColumn("retracted", F.col("order_seconds") <= limit_seconds)
        earlier = _stored(session, f"{table_path}/alerts", orders.schema).where(F.col("batch_id") < batch_id)
        withdrawn = orders.where("retracted").join(earlier.select(*ORDER_KEY).distinct(), on=ORDER_KEY, how="left_semi")
        alerts = orders.where("not retracted").unionByName(withdrawn)
        alerts.write.mode("overwrite").parquet(f"{table_path}/alerts/batch_id={batch_id}")

    _process(line_stream(spark, source_dir, files_per_trigger), checkpoint, step)
    return read_alerts(spark, table_path)


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current alerts: the latest alert of each order, unless later lines withdrew it."""
    written = spark.read.parquet(f"{table_path}/alerts")
    cur = _latest(written, ORDER_KEY, ["order_seconds", "station_name", "retracted"])
    return cur.where(~F.col("retracted")).drop("retracted")


def long_order_alerts_stream(spark: SparkSession, data_dir: str, table_path: str | None = None,
                             checkpoint: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for orders whose kitchen time exceeds 40 minutes, maintained as lines stream in."""
    table_path, checkpoint = _paths(spark, "long_order_alerts_stream", table_path, checkpoint)
    return long_order_alerts(spark, data_dir, read_table(spark, data_dir, "stations"), table_path, checkpoint,
                             files_per_trigger=files_per_trigger)
