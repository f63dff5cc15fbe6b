"""Extract, station-load and labor-extract jobs against plain DuckDB queries."""

from __future__ import annotations

import pytest

from kitchenload.plans import labor, station
from kitchenload.sources import extracts
from tests.compare import assert_same

CASES = [
    ("kitchen_item_extract", station.kitchen_item_extract, station.KITCHEN_ITEM_EXTRACT_SQL),
    ("station_load", station.station_load, station.STATION_LOAD_SQL),
    ("station_load_averages", station.station_load_averages, station.STATION_LOAD_AVERAGES_SQL),
    ("labor_category_extract", labor.labor_category_extract, extracts.LABOR_CATEGORY_SQL),
    ("employee_minutes_extract", labor.employee_minutes_extract, extracts.EMPLOYEE_MINUTES_SQL),
    ("labor_schedule_extract", labor.labor_schedule_extract, extracts.LABOR_SCHEDULE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference(spark, data_root, name, job, sql, scale):
    d = f"{data_root}/{scale}"
    assert_same(job(spark, d), d, sql)
