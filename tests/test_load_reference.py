"""Point-in-time load jobs against naive inequality joins in DuckDB."""

from __future__ import annotations

import pytest

from kitchenload.plans import base, load
from tests.compare import assert_same

CASES = [
    ("items_to_orders", load.items_to_orders, base.ITEMS_TO_ORDERS_SQL),
    ("concurrent_orders", load.concurrent_orders, load.CONCURRENT_ORDERS_SQL),
    ("concurrent_items", load.concurrent_items, load.CONCURRENT_ITEMS_SQL),
    ("seated_guests", load.seated_guests, load.SEATED_GUESTS_SQL),
    ("table_visits", load.table_visits, load.TABLE_VISITS_SQL),
    ("order_load_curve", load.order_load_curve, load.ORDER_LOAD_CURVE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference(spark, data_root, name, job, sql, scale):
    d = f"{data_root}/{scale}"
    assert_same(job(spark, d), d, sql)


def test_point_load_table(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert_same(load.order_point_load(spark, d), d, load.ORDER_POINT_LOAD_TABLE_SQL)
