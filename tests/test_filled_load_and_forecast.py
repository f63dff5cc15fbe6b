"""Load of repaired lines, model errors by slot class and the week-ahead forecast."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kitchenload.plans import evaluation, filled_load, load, models
from kitchenload.plans.load import LOAD_WEIGHTS
from kitchenload.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_counts_filled_lines(spark, data_root, scale):
    """Few lines are left when only frequent products count, so the test keeps rarer ones too."""
    d = f"{data_root}/{scale}"
    got = filled_load.filled_item_load(spark, d, min_product_lines=5).toPandas().sort_values("line_id")
    assert len(got) > 100 and got.line_id.is_unique
    con = duckdb.connect()
    for name in ("kitchen_lines", "checks"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{d}/{name}.parquet')")
    filled = got[filled_load.FILLED_COLUMNS]
    con.register("filled", filled)
    want = con.execute(filled_load.LOAD_OF_FILLED_LINES_SQL).df()
    assert (got[["line_id", *LOAD_WEIGHTS]].to_numpy() == want.to_numpy()).all()
    assert got[LOAD_WEIGHTS].max().min() >= 1


def test_filled_lines_follow_their_rules(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    rows = filled_load.filled_items_frame(t).select(
        "line_id", "store_key", "product_key", "ticket_filled", "table_filled", "service", "normal_ts", "done_ts"
    ).toPandas()
    assert rows.groupby(["store_key", "product_key"]).size().min() >= 100
    assert rows.table_filled[rows.service == "off"].isna().all() and rows.table_filled.notna().any()
    done = rows.dropna(subset=["ticket_filled"])
    assert np.allclose((done.done_ts - done.normal_ts).dt.total_seconds(), done.ticket_filled, atol=1e-5)
    assert rows.done_ts[rows.ticket_filled.isna()].isna().all()


def test_class_errors_add_up_to_the_model_error(spark, data_root):
    d = f"{data_root}/sf0.001"
    parts = evaluation.model_errors_by_class(spark, d).toPandas()
    whole = models.regression_metrics(spark, d).toPandas().set_index(["store_key", "set"])
    assert parts.groupby(["store_key", "set"])["class"].nunique().max() > 2
    parts["squares"], parts["errors"] = parts.n * parts.rmse**2, parts.n * parts.mean_error
    sums = parts.groupby(["store_key", "set"])[["n", "squares", "errors"]].sum()
    whole = whole.loc[sums.index]
    assert (sums.n == whole.n).all()
    assert np.allclose(sums.squares, whole.n * whole.rmse**2)
    assert np.allclose(sums.errors.xs("fit", level="set"), 0, atol=1e-3)


def test_week_ahead_forecast(spark, data_root):
    """Expected values against pandas means of the same slots one and two weeks earlier."""
    d = f"{data_root}/sf0.001"
    got = evaluation.week_ahead_order_time(spark, d).toPandas()
    key = ["store_key", "business_date", "slot_start"]
    rows = models.model_rows(Tables(spark, d)).toPandas()
    rows["slot_start"], rows["business_date"] = rows.order_start_ts.dt.floor("15min"), pd.to_datetime(rows.business_date)
    moved = pd.concat([
        rows.assign(slot_start=rows.slot_start + week, business_date=rows.business_date + week) for week in pd.to_timedelta([7, 14], unit="D")
    ])
    moved = moved[moved.business_date.between("2019-06-18", "2019-06-24")]
    want = moved.groupby(key)[models.FEATURES].mean()
    want["expected_orders"] = moved.groupby(key).size() / 2
    coefs = models.fit_ols(models.model_rows(Tables(spark, d))).toPandas().pivot(index="store_key", columns="term", values="coef")
    own = coefs.reindex(want.index.get_level_values("store_key"))  # one store has no model
    want["predicted_minutes"] = (own.intercept.to_numpy() + (own[models.FEATURES].to_numpy() * want[models.FEATURES].to_numpy()).sum(axis=1)) / 60
    assert want.predicted_minutes.isna().any()
    got["business_date"] = pd.to_datetime(got.business_date)
    got = got.set_index(key)
    assert len(got) == len(want) > 50
    assert np.allclose(got.loc[want.index, want.columns].astype(float), want, equal_nan=True)
    every = load.order_point_load_frame(Tables(spark, d)).toPandas()
    every["slot_start"], every["business_date"] = every.order_start_ts.dt.floor("15min"), pd.to_datetime(every.business_date)
    then = every.assign(minutes=every.order_seconds / 60).groupby(key).minutes.mean().reindex(got.index)
    assert np.allclose(got.actual_minutes, then, equal_nan=True) and then.notna().any() and then.isna().any()


def test_forecast_ignores_the_days_it_forecasts(spark, data_root, tmp_path):
    """Without any line from the first forecast day on, only the actual minutes differ."""
    d = f"{data_root}/sf0.001"
    for name in ("checks", "staff_meals", "calendar_days", "stations"):
        spark.read.parquet(f"{d}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    lines = spark.read.parquet(f"{d}/kitchen_lines.parquet").where(F.col("business_date") < F.lit("2019-06-18").cast("date"))
    lines.write.parquet(f"{tmp_path}/kitchen_lines.parquet")
    key = ["store_key", "business_date", "slot_start"]
    full, cut = (evaluation.week_ahead_order_time(spark, str(p)).toPandas().sort_values(key).reset_index(drop=True) for p in (d, tmp_path))
    assert cut.actual_minutes.isna().all()
    pd.testing.assert_frame_equal(full.drop(columns="actual_minutes"), cut.drop(columns="actual_minutes"))
