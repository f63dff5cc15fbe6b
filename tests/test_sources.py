"""Readers and writers: declared schemas and an exact CSV round trip."""

from __future__ import annotations

import tempfile

from kitchenload.plans.base import load_inputs
from kitchenload.sources.sinks import write_table
from kitchenload.sources.tables import SCHEMAS, Tables, read_table


def test_tables_read_with_declared_schema(spark, data_root):
    for name, schema in SCHEMAS.items():
        df = read_table(spark, f"{data_root}/odd", name)
        assert df.schema == schema


def test_csv_stage_round_trip_is_exact(spark, data_root):
    lines = read_table(spark, f"{data_root}/odd", "kitchen_lines")
    out = tempfile.mkdtemp(prefix="csv-") + "/lines"
    back = write_table(lines, out, fmt="csv")
    assert back.schema == lines.schema
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_partitioned_parquet_round_trip(spark, data_root):
    lines = read_table(spark, f"{data_root}/odd", "kitchen_lines")
    back = write_table(lines, tempfile.mkdtemp(prefix="pq-") + "/lines", partition_by=["business_date"])
    assert back.columns == lines.columns
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_steps_of_a_job_share_their_load_inputs(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    lines = load_inputs(t)[0]
    assert load_inputs(t)[0] is lines
    fewer = t.having(kitchen_lines=t.kitchen_lines.where("store_key is null"))
    assert load_inputs(fewer)[0].count() == 0 < lines.count()
