"""Store keys never mix: a copy of a store under a new key gets identical results."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from kitchenload.plans.load import POINT_LOAD_COLUMNS, order_point_load_frame
from kitchenload.sources.tables import SCHEMAS, Tables, read_table, table_path


def test_copied_store_has_identical_point_load(spark, data_root):
    src = f"{data_root}/sf0.001"
    dst = tempfile.mkdtemp(prefix="twin-")
    twin_of = read_table(spark, src, "kitchen_lines").agg(F.min("store_key")).first()[0]
    for name in SCHEMAS:
        df = read_table(spark, src, name)
        if name in ("kitchen_lines", "checks", "staff_meals"):
            copy = df.where(F.col("store_key") == twin_of).withColumn("store_key", F.lit(999999).cast("long"))
            if "line_id" in df.columns:
                copy = copy.withColumn("line_id", F.col("line_id") + 10_000_000_000)
            if "txn_id" in df.columns:
                copy = copy.withColumn("txn_id", F.col("txn_id") + 10_000_000_000)
            df = df.unionByName(copy)
        df.write.parquet(table_path(dst, name))
    base = order_point_load_frame(Tables(spark, src)).select(*POINT_LOAD_COLUMNS)
    both = order_point_load_frame(Tables(spark, dst)).select(*POINT_LOAD_COLUMNS)
    orig = base.where(F.col("store_key") == twin_of).drop("store_key")
    copy = both.where(F.col("store_key") == 999999).drop("store_key")
    same = both.where(F.col("store_key") == twin_of).drop("store_key")
    assert copy.count() == orig.count() > 0
    assert copy.exceptAll(orig).count() == 0 and orig.exceptAll(copy).count() == 0
    assert same.exceptAll(orig).count() == 0
