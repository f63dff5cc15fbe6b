"""Stored tables whose store days are replaced whole.

Late lines and corrected checks change a few business days of a few stores.  A
refresh writes new rows for just those days, and a list that says so:

rows/refresh=<id>/business_date=<date>/   the rows of one refresh
days/refresh=<id>/                        its store days and number, written last

A store day is read from the latest refresh that lists it.  Nothing stored is ever
overwritten, so readers are not disturbed, and a refresh that stopped half-way counts
for nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DAYS = "store_key long, business_date date, number long, refresh string"
STORE_DAY = ["store_key", "business_date"]


class StoreDayTable:
    """A table below ``path`` with rows of ``schema``, which has store_key and business_date."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), StructType.fromDDL(schema)

    def days(self) -> DataFrame | None:
        """The current refresh of every store day, or None before the first refresh."""
        try:
            listed = self.spark.read.schema(DAYS).parquet(f"{self.path}/days")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return listed.groupBy(*STORE_DAY).agg(F.max(F.struct("number", "refresh")).alias("last")).select(*STORE_DAY, "last.*")

    def replace(self, rows: DataFrame, days: DataFrame) -> None:
        """Let ``rows`` be all rows of the store days in ``days``; other days stay as they are."""
        known = self.days()
        number = 0 if known is None else (known.agg(F.max("number")).first()[0] or 0) + 1
        refresh = uuid.uuid4().hex
        rows = rows.select(*self.schema.names).repartitionByRange("business_date", "store_key")
        rows.write.partitionBy("business_date").parquet(f"{self.path}/rows/refresh={refresh}")
        days = days.select(*STORE_DAY).distinct().withColumn("number", F.lit(number).cast("long"))
        days.write.parquet(f"{self.path}/days/refresh={refresh}")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """The current rows, of all store days or of those in ``only``."""
        days = self.days()
        if days is None:
            return self.spark.createDataFrame([], self.schema)
        if only is not None:
            days = days.join(only.select(*STORE_DAY).distinct(), STORE_DAY, "left_semi")
        stored = StructType([*self.schema.fields]).add("refresh", "string")
        rows = self.spark.read.schema(stored).parquet(f"{self.path}/rows")
        return rows.join(days.drop("number"), [*STORE_DAY, "refresh"], "left_semi").select(*self.schema.names)
