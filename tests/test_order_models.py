"""Order-time model jobs on the small tables: saved models, metrics and scenarios."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from kitchenload.plans import clusters, load, models
from kitchenload.sources.tables import Tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def test_scenarios_are_scored_with_the_published_model(spark, data_dir):
    flat = spark.createDataFrame(
        [(100, t, 600.0 if t == "intercept" else 0.0) for t in ["intercept", *models.FEATURES]],
        "store_key long, term string, coef double",
    )
    models.publish_model(spark, flat, "order_time_regression", data_dir)
    scores = models.what_if_scores(spark, data_dir)
    assert {(r.store_key, r.predicted_minutes) for r in scores.collect()} == {(100, 10.0)}
    newest = models.order_time_regression(spark, data_dir)
    path = models.published_model(spark, "order_time_regression", data_dir)
    assert sorted(spark.read.parquet(path).collect()) == sorted(newest.collect())
    assert models.published_model(spark, "order_time_regression", "elsewhere") is None


def test_classifier_writes_metrics_of_both_sets(spark, data_dir):
    pred = models.long_order_classifier(spark, data_dir)
    assert "set" not in pred.columns
    root = spark.conf.get("kitchenload.output.dir")
    (path,) = glob.glob(f"{root}/long_order_classifier/run-*/metrics")
    metrics = spark.read.parquet(path)
    assert {r.set for r in metrics.select("set").distinct().collect()} == {"fit", "holdout"}
    assert metrics.where("set = 'holdout'").agg(F.sum("n")).first()[0] == pred.count()


def test_slot_class_curves_hold_every_order(spark, data_dir):
    curves = clusters.load_curve_by_class(spark, data_dir)
    counts = {r.measure: r.n for r in curves.groupBy("measure").agg(F.sum("n_orders").alias("n")).collect()}
    orders = load.order_point_load_frame(Tables(spark, data_dir)).count()
    assert counts == {"total_orders": orders, "total_items": orders, "seated_guests": orders}
    assert curves.where("(mean_minutes is null) != (measure = 'total_orders' and n_orders <= 18 or measure = 'total_items' and n_orders <= 14)").count() == 0


def test_scenarios_by_class_have_every_combination(spark, data_dir):
    scores = models.what_if_scores_by_class(spark, data_dir, trees=3)
    sizes = scores.groupBy("store_key", "class", "holiday", "guests").count().select("count").distinct().collect()
    assert [r[0] for r in sizes] == [15 * 3]
    assert scores.where("predicted_minutes is null or predicted_minutes <= 0").count() == 0
