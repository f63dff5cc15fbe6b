"""Declared schemas of the raw kitchen, sales and labor extracts.

Every table is read with its declared ``StructType`` rather than an inferred
one, so a file with a drifting schema fails loudly instead of silently
changing column types.  Timestamps are zone-less wall-clock values
(``TimestampNTZType``); all arithmetic on them is done with NTZ functions so
results never depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DT, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "kitchen_lines": _schema(
        ("line_id", _L), ("store_key", _L), ("business_date", _DT), ("date_key", _I),
        ("time_key", _I), ("check_num", _L), ("product_key", _L), ("course_name", _S),
        ("station_key", _L), ("employee_key", _L), ("sent_time", _D),
        ("order_start_ts", _TS), ("normal_ts", _TS), ("cooking_ts", _TS),
        ("bumped_ts", _TS), ("loaded_ts", _TS),
    ),
    "checks": _schema(
        ("txn_id", _L), ("date_key", _I), ("store_key", _L), ("check_num", _L),
        ("channel_name", _S), ("guest_count", _I), ("table_open_minutes", _D),
        ("open_hour", _I), ("open_minute", _I), ("close_hour", _I), ("close_minute", _I),
        ("modified_ts", _TS),
    ),
    "staff_meals": _schema(
        ("date_key", _I), ("store_key", _L), ("check_num", _L), ("employee_key", _L),
    ),
    "calendar_days": _schema(
        ("date_key", _I), ("business_date", _DT), ("day_name", _S), ("nat_holiday_desc", _S),
    ),
    "stations": _schema(("station_key", _L), ("station_name", _S)),
    "products": _schema(
        ("product_key", _L), ("product_name", _S), ("major_code_name", _S),
        ("minor_code_name", _S),
    ),
    "store_profiles": _schema(
        ("store_key", _L), ("store_name", _S), ("area_name", _S), ("productive_sqft", _D),
        ("productive_seats", _I),
        ("opening_hours", T.ArrayType(_schema(("day_name", _S), ("open", _D), ("close", _D)))),
    ),
    "shifts": _schema(
        ("shift_id", _L), ("business_date", _DT), ("store_key", _L), ("employee_key", _L),
        ("employee_num", _L), ("schedule_start", _TS), ("schedule_end", _TS),
        ("shift_name", _S), ("job_name", _S), ("labor_category", _S), ("location_name", _S),
    ),
    "time_punches": _schema(
        ("punch_id", _L), ("business_date", _DT), ("store_key", _L), ("employee_num", _L),
        ("schedule_start", _TS), ("schedule_end", _TS), ("actual_start", _TS),
        ("actual_end", _TS), ("location_name", _S),
    ),
    "labor_minutes": _schema(
        ("business_date", _DT), ("store_key", _L), ("hour", _I), ("employee_key", _L),
        ("job_name", _S), ("labor_category", _S), ("actual_labor_minutes", _D),
    ),
    "category_hours": _schema(
        ("store_key", _L), ("business_date", _DT), ("labor_category", _S),
        ("hour_description", _S), ("actual_labor_hrs", _D),
    ),
    "daily_sales": _schema(
        ("store_key", _L), ("business_date", _DT), ("channel_name", _S),
        ("dessert_only_checks", _I), ("num_orders", _L), ("sales_amt", _D), ("area_name", _S),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the extracts below one folder: ``Tables(spark, root).checks``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        self._shared: dict[str, object] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def shared(self, name: str, build: Callable[[], object]) -> object:
        """What ``build`` makes of these extracts, made once however many steps of a job ask for it."""
        if name not in self._shared:
            self._shared[name] = build()
        return self._shared[name]

    def having(self, **frames: DataFrame) -> Tables:
        """The same extracts with some of them replaced."""
        other = Tables(self.spark, self.root)
        other._cache = {**self._cache, **frames}
        return other


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, index_column: str | None = None
                   ) -> DataFrame:
    """Read a header CSV stage file with a declared schema.

    Zone-less timestamps may carry a fraction of a second; a saved row-index
    column (``index_column``) is dropped.
    """
    fields = list(schema.fields)
    if index_column:
        fields = [T.StructField(index_column, T.StringType(), True)] + fields
    df = (
        spark.read.schema(T.StructType(fields)).option("header", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    )
    return df.drop(index_column) if index_column else df
