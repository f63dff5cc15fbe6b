"""Distinct checks and lines per store and month."""

from __future__ import annotations

import datetime as dt

from kitchenload.plans.repair import approx_distinct_checks
from kitchenload.sources.tables import SCHEMAS, table_path


def test_sketches_are_kept_per_month_not_per_line(spark, tmp_path, capsys):
    """Lines may come twice and lack a store or a date; a sketch for each line would be far larger than the lines."""
    rows = [
        {"line_id": line, "store_key": store, "business_date": day, "check_num": line // 3}
        for store in (1, 2, None) for day in (dt.date(2019, 4, 30), dt.date(2019, 5, 1), None) for line in [*range(90), 0, 1]
    ]
    full = [tuple(row.get(name) for name in SCHEMAS["kitchen_lines"].names) for row in rows]
    spark.createDataFrame(full, SCHEMAS["kitchen_lines"]).write.parquet(table_path(str(tmp_path), "kitchen_lines"))
    found = approx_distinct_checks(spark, str(tmp_path))
    got = {(r.store_key, r.month): (r.approx_checks, r.lines) for r in found.collect()}
    assert got == {(store, month): (30, 90) for store in (1, 2, None) for month in ("2019-04", "2019-05", None)}
    found.explain()
    sketches = [line for line in capsys.readouterr().out.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("line_id" in line for line in sketches)
