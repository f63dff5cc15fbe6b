"""Jobs that go over their lines many times make them from the raw tables only once."""

from __future__ import annotations

from kitchenload.plans import repair
from kitchenload.sources.tables import Tables


def _reads_raw_lines(df) -> bool:
    return any("kitchen_lines" in f for f in df.inputFiles())


def test_repair_reads_the_raw_lines_once(spark, data_root):
    assert not _reads_raw_lines(repair.repaired_items_frame(Tables(spark, f"{data_root}/sf0.001"), min_product_lines=5))


def test_clean_orders_read_the_raw_lines_once(spark, data_root):
    assert not _reads_raw_lines(repair.clean_orders_frame(Tables(spark, f"{data_root}/sf0.001"), min_product_lines=5))
