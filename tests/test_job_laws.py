"""Laws of jobs whose exact output is open: splits, clustering, imputation, approximations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kitchenload.plans import base, clusters, models, repair
from kitchenload.sources.tables import Tables


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_split_is_exact_and_disjoint(spark, small):
    s = models.model_split_sets(spark, small, seed=3).toPandas()
    o = base.orders(Tables(spark, small)).count()
    assert len(s) == o and not s.duplicated(["store_key", "business_date", "check_num", "order_minute"]).any()
    early = s[s.set.isin(["train", "test"])]
    for _, g in early.groupby("store_key"):
        n = len(g)
        assert (g.set == "train").sum() == int(np.floor(0.8 * n + 0.5))
    again = models.model_split_sets(spark, small, seed=3).toPandas()
    key = ["store_key", "business_date", "check_num", "order_minute"]
    assert s.sort_values(key).set.tolist() == again.sort_values(key).set.tolist()
    assert set(s[s.business_date.astype(str).between("2019-06-18", "2019-06-24")].set) == {"holdout"}


def test_slot_classes_busiest_first(spark, small):
    t = Tables(spark, small)
    classes = clusters.cluster_slots(spark, small)
    feats = clusters.slot_features_frame(t).where(F.col("feature") == "items")
    j = classes.join(feats, on=["store_key", "weekday", "slot_time"]).groupBy("store_key", "class").agg(
        F.avg("value").alias("m")
    ).toPandas()
    for _, g in j.groupby("store_key"):
        g = g.sort_values("class")
        assert (np.diff(g.m.to_numpy()) <= 1e-9).all()
        assert g["class"].tolist() == list(range(len(g)))


def test_imputation_keeps_valid_values_and_reduces_nulls(spark, data_root):
    d = f"{data_root}/sf0.001"
    valid = repair.ticket_time_validity(spark, d).toPandas().set_index("line_id")
    filled = repair.ticket_time_imputation(spark, d).toPandas().set_index("line_id")
    both = valid.join(filled)
    v = both[both.ticket_valid.notna()]
    assert (v.ticket_filled == v.ticket_valid).all() and (v.level == 0).all()
    assert both.ticket_filled.isna().sum() <= both.ticket_valid.isna().sum()
    assert both.level.dropna().between(0, 12).all()


def test_approximations_within_stated_error(spark, small):
    t = Tables(spark, small)
    kl = t.kitchen_lines
    exact = kl.groupBy("store_key", F.date_format("business_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("business_date", "check_num").alias("exact")
    )
    a = repair.approx_distinct_checks(spark, small).join(exact, on=["store_key", "month"]).toPandas()
    assert (abs(a.approx_checks - a.exact) <= 0.02 * a.exact).mean() >= 0.95
    q = repair.approx_order_time_quantiles(spark, small).toPandas()
    o = base.orders(t).withColumn("month", F.date_format("business_date", "yyyy-MM")).toPandas()
    for _, r in q.iterrows():
        vals = np.sort(o[(o.store_key == r.store_key) & (o.month == r.month)].order_seconds.to_numpy())
        n = len(vals)
        assert n == r.n_orders
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = np.nonzero(vals == r[col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_store_demand_clusters_cover_every_store(spark, small):
    f = clusters.store_demand_features(spark, small)
    c = clusters.store_demand_clusters(spark, small).toPandas()
    assert len(c) == f.count()
    assert c.groupby("rank").size().to_dict() == c.groupby("rank")["size"].first().to_dict()
