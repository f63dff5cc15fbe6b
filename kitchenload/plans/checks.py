"""The current check table, maintained by merging check versions.

Layout below ``table_dir``:

history/merge=<n>/   every check version seen, each txn_id once (append-only)
current/v=<n>/       snapshot n of the current table: one row per check with its
                     latest version and the number of versions seen
complete/v=<n>/      written last: merge n is finished

Only finished merges count.  What a stopped merge left is written again by the
next one.  A merge keeps only versions whose txn_id is not yet in the history, adds
them to the history and writes the next snapshot from the previous snapshot
and the new versions.  Versions may arrive in any order and in any number of
merges; rerunning a merge finds nothing new and writes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenload.plans.base import CHECK_KEY, current_checks
from kitchenload.session import new_run_dir
from kitchenload.sources.tables import Tables

CHECK_COLUMNS = [
    "date_key", "store_key", "check_num", "txn_id", "channel_name", "guest_count", "table_open_minutes",
    "open_hour", "open_minute", "close_hour", "close_minute", "modified_ts", "versions",
]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def current_snapshot(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, int]:
    """The table after the last finished merge, and that merge's number."""
    done = _read(spark, f"{table_dir}/complete")
    if done is None:
        return None, 0
    latest = int(done.agg(F.max("v")).first()[0])
    return spark.read.parquet(f"{table_dir}/current/v={latest}"), latest


def merge_checks(spark: SparkSession, versions: DataFrame, table_dir: str) -> DataFrame:
    """Merge check versions into the current table and return the current snapshot."""
    cur, n = current_snapshot(spark, table_dir)
    new = versions.dropDuplicates(["txn_id"])
    if cur is not None:
        hist = spark.read.parquet(f"{table_dir}/history").where(F.col("merge") <= n)
        new = new.join(hist.select("txn_id"), on="txn_id", how="left_anti")
        if new.isEmpty():
            return cur.select(*CHECK_COLUMNS)
    new_path = f"{table_dir}/history/merge={n + 1}"
    new.write.mode("overwrite").parquet(new_path)
    new = spark.read.parquet(new_path)
    fresh = current_checks(new, count_as="versions")
    if cur is None:
        merged = fresh
    else:
        both = cur.select(*CHECK_COLUMNS).unionByName(fresh.select(*CHECK_COLUMNS))
        tot = both.groupBy(*CHECK_KEY).agg(F.sum("versions").alias("_total"))
        merged = current_checks(both.drop("versions")).join(tot, on=CHECK_KEY).withColumnRenamed(
            "_total", "versions"
        )
    merged.select(*CHECK_COLUMNS).write.mode("overwrite").parquet(f"{table_dir}/current/v={n + 1}")
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/complete/v={n + 1}")
    return current_snapshot(spark, table_dir)[0].select(*CHECK_COLUMNS)


def checks_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every check version below ``data_dir`` into the current check table at
    ``table_dir`` (a new table when not given)."""
    table_dir = table_dir or new_run_dir(spark, "checks_current")
    return merge_checks(spark, Tables(spark, data_dir).checks, table_dir)


# Reference SQL (DuckDB): one merge of all versions.
CHECKS_UPSERT_SQL = """
SELECT date_key, store_key, check_num, txn_id, channel_name, guest_count, table_open_minutes, open_hour,
       open_minute, close_hour, close_minute, modified_ts,
       CAST(count(*) OVER (PARTITION BY date_key, store_key, check_num) AS BIGINT) AS versions
FROM checks
QUALIFY row_number() OVER (PARTITION BY date_key, store_key, check_num ORDER BY modified_ts DESC, txn_id DESC) = 1"""
