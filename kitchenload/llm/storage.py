"""Reading the corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kitchenload.session import checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    table, not the work that made it.  The checkpoint folder is scratch space;
    clear it when no job is running.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_fields(df: DataFrame, added: Iterable[tuple[str, str]]) -> StructType:
    """The schema of ``df`` followed by the fields ``added`` (name, type)."""
    new = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added))
    return StructType([*df.schema.fields, *new.fields])
