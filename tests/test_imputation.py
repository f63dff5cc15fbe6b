"""The imputation cascades against a plain pandas version."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kitchenload.plans import repair
from kitchenload.sources.extracts import kitchen_items_frame
from kitchenload.sources.tables import Tables

WEEK = [["wd", "half"], ["wd", "hour"], ["wk", "half"], ["wk", "hour"]]
HOLIDAY = [["half"], ["hour"], []]


@pytest.fixture(scope="module")
def items(spark, data_root):
    return kitchen_items_frame(Tables(spark, f"{data_root}/sf0.01")).checkpoint()


def _timed(items):
    rows = items.select(
        "line_id", "store_key", "product_key", "business_date", "check_num", "order_start_ts", "holiday", "ticket_time", "sent_time",
        "channel_name", "table_open_minutes",
    ).toPandas()
    clock = rows.order_start_ts.dt.hour + rows.order_start_ts.dt.minute / 60
    clock = clock + np.where(clock <= 4, 24, 0)
    day = pd.to_datetime(rows.business_date).dt.dayofweek
    return rows.assign(half=np.floor(clock * 2) / 2, hour=np.floor(clock), wd=day, wk=(day < 5).astype(int))


def _cascade(rows, value, levels):
    """``levels`` are (rows that may be filled, keys, least values, least share)."""
    filled = rows[value].astype(float).copy()
    level = pd.Series(np.where(filled.notna(), 0, np.nan), index=rows.index)
    for number, (among, keys, least, share) in enumerate(levels, 1):
        part = filled[among]
        groups = part.groupby([rows.loc[among, k] for k in keys])
        known, size, middle = groups.transform("count"), groups.transform("size"), groups.transform("median")
        new = part.isna() & (known >= least) & (known >= share * size)
        filled[new[new].index], level[new[new].index] = middle[new], number
    return filled, level


def _check(got, rows, filled, level):
    got = got.toPandas().set_index("line_id").reindex(rows.line_id)
    assert (got.level.fillna(-1).to_numpy() == level.fillna(-1).to_numpy()).all()
    assert np.allclose(got.iloc[:, 0].astype(float), filled, equal_nan=True)
    assert level.nunique() > 3


def test_ticket_times(items):
    rows = _timed(items)
    short = (rows.ticket_time <= 90) | (rows.sent_time.fillna(0) != 0) & (rows.ticket_time / rows.sent_time < 0.3)
    rows["valid"] = rows.ticket_time.where(~short)
    every, holiday = rows.index == rows.index, (rows.holiday == 1).to_numpy()
    own = ["store_key", "product_key"]
    levels = [(among, own + keys, 25, 0.5) for among, sets in ((holiday, HOLIDAY), (~holiday, WEEK), (every, WEEK)) for keys in sets]
    filled, level = _cascade(rows, "valid", levels)
    last = filled.isna() & rows.sent_time.notna()
    _check(repair.impute_ticket(items).select("line_id", "ticket_filled", "level"), rows, filled.where(~last, rows.sent_time), level.where(~last, 12))


def test_table_times(items):
    guests = repair.guest_estimate_frame(items).select("store_key", "business_date", "check_num", "guests").toPandas()
    rows = _timed(items.where(F.col("channel_name").isin("Dining Room", "Bar", "Bar Dining", "Patio")))
    rows = rows.merge(guests, on=["store_key", "business_date", "check_num"])
    rows["valid"] = rows.table_open_minutes.where(rows.table_open_minutes.between(30, 300))
    every, holiday = rows.index == rows.index, (rows.holiday == 1).to_numpy()
    own = ["store_key", "guests"]
    levels = [(holiday, own + k, 30, 0.7) for k in HOLIDAY] + [(~holiday, own + k, 30, 0.7) for k in WEEK]
    levels += [(every, own + k, 25, 0.5) for k in WEEK] + [(every, own, 20, 0.5), (every, own, 5, 0.5)]
    filled, level = _cascade(rows, "valid", levels)
    _check(repair.impute_table(items).select("line_id", "table_filled", "level"), rows, filled, level)
