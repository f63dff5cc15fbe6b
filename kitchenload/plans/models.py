"""Order-time models: splits, per-store linear models, classifiers, tree ensembles,
a data-parallel network, feature selection and what-if scoring.

Per-store linear models are fitted from aggregated Gram matrices (see
:mod:`kitchenload.operators.linear`); the pooled forest sums histograms (see
:mod:`kitchenload.operators.pooled_forest`), and boosted trees use MLlib.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitchenload.functions.timefuncs import (
    floor_half,
    floor_to_slot,
    hhmm_label,
    holiday_flag,
    ts_business_clock,
    weekday,
)
from kitchenload.operators.linear import (
    gram,
    lasso_from_gram,
    logistic_newton,
    ols_from_gram,
    predict,
    unpack,
)
from kitchenload.operators.pooled_forest import fit_forest, predicted
from kitchenload.plans.base import ORDER_KEY
from kitchenload.plans.load import order_point_load_frame
from kitchenload.plans.repair import guest_estimate_frame
from kitchenload.session import checkpoint_dir, new_run_dir, output_root
from kitchenload.sources.extracts import kitchen_items_frame
from kitchenload.sources.sinks import keep, write_table
from kitchenload.sources.tables import Tables

FEATURES = ["on_orders", "off_orders", "on_items", "off_items", "seated_guests", "guests"]
LOAD_TERMS = ["on_orders", "off_orders", "on_items", "off_items", "seated_guests", "guests"]
CUTOFF = "2019-06-18"
HOLDOUT_DAYS = 7
LONG_MINUTES = 40


def _window(cutoff: str, days: int) -> tuple[F.Column, F.Column]:
    start = dt.date.fromisoformat(cutoff)
    end = start + dt.timedelta(days=days)
    return F.lit(start), F.lit(end)


def model_rows(t: Tables, cutoff: str = CUTOFF, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Orders with point load, party size and a 'fit' / 'holdout' / 'unused' set."""
    pl = order_point_load_frame(t)
    g = guest_estimate_frame(kitchen_items_frame(t)).select(
        "store_key", "business_date", "check_num", "guests"
    )
    x = pl.join(g, on=["store_key", "business_date", "check_num"], how="inner")
    lo, hi = _window(cutoff, days)
    s = (
        F.when(F.col("business_date") < lo, "fit")
        .when(F.col("business_date") < hi, "holdout").otherwise("unused")
    )
    x = x.withColumn("set", s).withColumn(
        "long_order", F.when(F.col("order_seconds") / 60.0 > LONG_MINUTES, 1).otherwise(0)
    )
    # Fitting, scoring and evaluation each read these rows; keeping the
    # order-level table once avoids recomputing the point-load sweep.
    return keep(x.na.drop(subset=FEATURES + ["order_seconds"]))


def with_context(df: DataFrame, t: Tables, with_class: bool = True, seed: int = 11) -> DataFrame:
    """Add holiday, slot class (-1 when unclassed) and cook/prep/server hours."""
    from kitchenload.plans.clusters import cluster_slot_features
    from kitchenload.plans.labor import category_hours_wide_frame, with_labor_hours
    from kitchenload.plans.slots import slot_features_frame

    cal = t.calendar_days.select("business_date", holiday_flag("nat_holiday_desc").alias("holiday"))
    x = df.join(cal, on="business_date", how="left").na.fill(0, subset=["holiday"])
    x = with_labor_hours(x, category_hours_wide_frame(t))
    x = x.withColumn("weekday", weekday("business_date")).withColumn(
        "slot_time", hhmm_label(floor_to_slot("order_start_ts"))
    )
    if with_class:
        classes, _ = cluster_slot_features(slot_features_frame(t), seed=seed)
        x = x.join(classes, on=["store_key", "weekday", "slot_time"], how="left")
        x = x.withColumn("class", F.coalesce(F.col("class"), F.lit(-1)))
        # Holiday-shifted class: 0 on holidays, class + 1 otherwise (unclassed stays -1).
        x = x.withColumn(
            "holiday_class",
            F.when(F.col("holiday") == 1, 0).when(F.col("class") >= 0, F.col("class") + 1).otherwise(-1),
        )
    return x


# ---------------------------------------------------------------- splits
def split_sets(orders: DataFrame, cutoff: str = CUTOFF, days: int = HOLDOUT_DAYS, train: float = 0.8,
               seed: int = 7) -> DataFrame:
    """Hold-out week, later orders unused, and an exact per-store train/test split of
    earlier orders chosen by a seeded hash.

    Only a narrow band of hash values around the train fraction is ranked
    exactly, so no store's orders are ever sorted in one task.
    """
    lo, hi = _window(cutoff, days)
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ORDER_KEY]), F.lit(1 << 62)) / float(1 << 62)
    x = orders.withColumn("_u", u)
    early = x.where(F.col("business_date") < lo)
    n = early.groupBy("store_key").agg(F.count(F.lit(1)).alias("_n"))
    tenths = int(round(train * 10))
    n = n.withColumn("_m", ((F.col("_n") * (2 * tenths) + 10) / 20).cast("long")) if tenths * 10 == int(
        train * 100) else n.withColumn("_m", F.floor(F.col("_n") * train + 0.5).cast("long"))
    band = F.lit(6.0) * F.sqrt(F.lit(train * (1 - train)) / F.col("_n")) + F.lit(1e-9)
    n = n.withColumn("_lo", F.lit(train) - band).withColumn("_hi", F.lit(train) + band)
    e = early.join(n, on="store_key")
    counts = e.groupBy("store_key").agg(
        F.count_if(F.col("_u") < F.col("_lo")).alias("_below"),
        F.count_if(F.col("_u") < F.col("_hi")).alias("_under_hi"),
    )
    n = n.join(counts, on="store_key").withColumn(
        "_ok", (F.col("_below") <= F.col("_m")) & (F.col("_under_hi") >= F.col("_m"))
    )
    n = n.select(
        "store_key", "_m",
        F.when(F.col("_ok"), F.col("_lo")).otherwise(F.lit(-1.0)).alias("_lo"),
        F.when(F.col("_ok"), F.col("_hi")).otherwise(F.lit(2.0)).alias("_hi"),
        F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    e = early.join(n, on="store_key")
    in_band = (F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))
    ranked = e.where(in_band).withColumn(
        "_r", F.row_number().over(Window.partitionBy("store_key").orderBy("_u", *ORDER_KEY))
    )
    band_set = ranked.select(
        *ORDER_KEY, F.when(F.col("_below") + F.col("_r") <= F.col("_m"), "train").otherwise("test").alias("set")
    )
    sure = e.where(~in_band).select(
        *ORDER_KEY, F.when(F.col("_u") < F.col("_lo"), "train").otherwise("test").alias("set")
    )
    later = x.where(F.col("business_date") >= lo).select(
        *ORDER_KEY, F.when(F.col("business_date") < hi, "holdout").otherwise("unused").alias("set")
    )
    sets = sure.unionByName(band_set).unionByName(later)
    return orders.join(sets, on=ORDER_KEY, how="inner")


def model_split_sets(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Long-order label and hold-out / train / test / unused set per order."""
    from kitchenload.plans.base import orders

    o = orders(Tables(spark, data_dir)).withColumn(
        "long_order", F.when(F.col("order_seconds") / 60.0 > LONG_MINUTES, 1).otherwise(0)
    )
    return split_sets(o, seed=seed).select(*ORDER_KEY, "long_order", "set")


# ---------------------------------------------------------------- per-store least squares
def fit_ols(rows: DataFrame) -> DataFrame:
    g = gram(rows.where(F.col("set") == "fit"), ["store_key"], FEATURES, "order_seconds")
    return ols_from_gram(g, ["store_key"], FEATURES)


PUBLISHED = "job string, data_dir string, path string, published timestamp"


def publish_model(spark: SparkSession, coefs: DataFrame, job: str, data_dir: str) -> DataFrame:
    """Write a coefficient table and list it as the newest model of ``job`` on ``data_dir``."""
    path = new_run_dir(spark, job) + "/model"
    saved = write_table(coefs, path)
    entry = spark.createDataFrame([(job, data_dir, path)], "job string, data_dir string, path string")
    entry.withColumn("published", F.current_timestamp()).write.mode("append").parquet(f"{output_root(spark)}/published_models")
    return saved


def published_model(spark: SparkSession, job: str, data_dir: str) -> str | None:
    """Where the newest published model of ``job`` on ``data_dir`` lies, if there is one."""
    try:
        models = spark.read.schema(PUBLISHED).parquet(f"{output_root(spark)}/published_models")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    same = models.where((F.col("job") == job) & (F.col("data_dir") == data_dir))
    return same.agg(F.max_by("path", "published")).first()[0]


def order_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store least squares of order seconds on load and party size; the coefficient
    table is written and saved as the model for batch scoring."""
    coefs = fit_ols(model_rows(Tables(spark, data_dir)))
    return publish_model(spark, coefs.select("store_key", "term", "coef"), "order_time_regression", data_dir)


def linear_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classical standard errors, t statistics and p values of the per-store fit."""
    return fit_ols(model_rows(Tables(spark, data_dir))).select("store_key", "term", "coef", "se", "t", "p_value")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared and RMSE per store on fit, hold-out and busy hold-out rows."""
    rows = model_rows(Tables(spark, data_dir))
    coefs = fit_ols(rows).select("store_key", "term", "coef")
    p = predict(rows.where(F.col("set").isin("fit", "holdout")), coefs, ["store_key"], FEATURES)
    busy = p.where((F.col("set") == "holdout") & (F.col("on_items") > 65)).withColumn("set", F.lit("busy"))
    allp = p.unionByName(busy)
    res = F.col("order_seconds") - F.col("prediction")
    agg = allp.groupBy("store_key", "set").agg(
        F.count(F.lit(1)).alias("n"), F.sum(res * res).alias("_sse"),
        F.var_pop("order_seconds").alias("_var"),
    )
    sst = F.col("_var") * F.col("n")
    return agg.select(
        "store_key", "set", "n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        F.when(sst == 0, None).otherwise(F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )


def lasso_order_time(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Per-store lasso of order seconds on z-scored load features."""
    rows = model_rows(Tables(spark, data_dir))
    g = gram(rows.where(F.col("set") == "fit"), ["store_key"], FEATURES, "order_seconds")
    return lasso_from_gram(g, ["store_key"], FEATURES, alpha)


# ---------------------------------------------------------------- long-order classifier
def classifier_predictions(rows: DataFrame, threshold: float = 0.005) -> tuple[DataFrame, DataFrame]:
    coefs = logistic_newton(rows.where(F.col("set") == "fit"), ["store_key"], FEATURES, "long_order")
    p = predict(rows.where(F.col("set").isin("fit", "holdout")), coefs, ["store_key"], FEATURES, out="_eta")
    p = p.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_eta"))))
    p = p.withColumn("predicted", F.when(F.col("probability") >= threshold, 1).otherwise(0))
    return p.select(*ORDER_KEY, "set", "long_order", "probability", "predicted"), coefs


def class_metrics(pred: DataFrame, *split: str) -> DataFrame:
    """Accuracy and recall of each class per store and ``split`` column."""
    return pred.groupBy("store_key", *split).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("predicted") == F.col("long_order"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(F.when(F.col("long_order") == 1, F.col("predicted").cast("double"))).alias("recall_long"),
        F.avg(F.when(F.col("long_order") == 0, 1.0 - F.col("predicted"))).alias("recall_short"),
    )


def long_order_classifier(spark: SparkSession, data_dir: str, threshold: float = 0.005) -> DataFrame:
    """Per-store L2 logistic regression of orders over 40 minutes; hold-out predictions
    with a low threshold.  Writes the model, and accuracy and recall per store on the
    fit and the hold-out rows."""
    rows = model_rows(Tables(spark, data_dir))
    pred, coefs = classifier_predictions(rows, threshold)
    run = new_run_dir(spark, "long_order_classifier")
    write_table(coefs, f"{run}/model", reread=False)
    pred = write_table(pred, f"{run}/predictions")
    write_table(class_metrics(pred, "set"), f"{run}/metrics", reread=False)
    return pred.where(F.col("set") == "holdout").drop("set")


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.005) -> DataFrame:
    """Accuracy and per-class recall of hold-out long-order predictions per store."""
    pred, _ = classifier_predictions(model_rows(Tables(spark, data_dir)), threshold)
    return class_metrics(pred.where(F.col("set") == "holdout"))


# ---------------------------------------------------------------- what-if scenarios
HELD = ["on_orders", "on_items", "seated_guests"]


def scenario_grid_frame(rows: DataFrame, max_off_orders: int = 14, ipo: tuple[int, ...] = (1, 5, 10),
                        context: Sequence[str] = ("weekday", "half"), held: Sequence[str] = HELD) -> DataFrame:
    """Off-premise order counts and items per order for each store, ``context`` and party
    size, with the ``held`` columns at their medians there."""
    x = rows.withColumn("weekday", weekday("business_date")).withColumn(
        "half", floor_half(ts_business_clock("order_start_ts"))
    )
    ctx = ["store_key", *context, "guests"]
    typical = x.groupBy(*ctx).agg(*[F.median(c).alias(c) for c in held])
    observed = x.groupBy(*ctx, F.col("off_orders").cast("int").alias("off_orders")).agg(
        F.avg(F.col("order_seconds") / 60.0).alias("observed_minutes")
    )
    grid = typical.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(max_off_orders))).alias("off_orders")
    ).select("*", F.explode(F.array(*[F.lit(i) for i in ipo])).alias("ipo"))
    grid = grid.withColumn("off_items", (F.col("off_orders") * F.col("ipo")).cast("int"))
    out = grid.join(observed, on=[*ctx, "off_orders"], how="left")
    return out.select(*ctx, "off_orders", "ipo", *held, "off_items", "observed_minutes")


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if rows: each context's typical load crossed with off-premise order counts
    and items per order, beside the observed minutes."""
    return scenario_grid_frame(model_rows(Tables(spark, data_dir)))


def what_if_scores(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the scenario grid with the saved per-store least-squares model.

    Without ``model_path`` the newest model that :func:`order_time_regression`
    published for ``data_dir`` is loaded; if there is none, it is fitted and
    published first.
    """
    t = Tables(spark, data_dir)
    rows = model_rows(t)
    model_path = model_path or published_model(spark, "order_time_regression", data_dir)
    if model_path is None:
        coefs = publish_model(spark, fit_ols(rows).select("store_key", "term", "coef"), "order_time_regression", data_dir)
    else:
        coefs = spark.read.parquet(model_path)
    grid = scenario_grid_frame(rows)
    scored = predict(grid, coefs, ["store_key"], FEATURES, out="_sec")
    out = scored.select(
        "store_key", "weekday", "half", "guests", "off_orders", "ipo",
        (F.col("_sec") / 60.0).alias("predicted_minutes"), "observed_minutes",
    )
    return write_table(out, new_run_dir(spark, "what_if_scores"))


# ---------------------------------------------------------------- pooled non-linear models
TREE_FEATURES = FEATURES + ["class", "holiday", "cook_hrs", "prep_hrs", "server_hrs"]


def tree_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return keep(with_context(model_rows(t), t).select(*ORDER_KEY, "order_start_ts", "order_seconds", "set", *TREE_FEATURES))


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")


def _eval_rows(pred: DataFrame, label: str = "order_seconds") -> DataFrame:
    res = F.col(label) - F.col("prediction")
    return pred.groupBy("set").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(res * res)).alias("rmse"),
        (F.lit(1.0) - F.sum(res * res) / (F.var_pop(label) * F.count(F.lit(1)))).alias("r2"),
    )


def order_forest(rows: DataFrame, trees: int, depth: int, min_leaf: int, seed: int) -> dict[str, object]:
    """A random forest of order seconds, learned from the fit rows."""
    return fit_forest(rows.where(F.col("set") == "fit"), TREE_FEATURES, "order_seconds", ORDER_KEY, trees, depth, min_leaf, seed)


def forest_order_time(spark: SparkSession, data_dir: str, trees: int = 200, depth: int = 5,
                      min_leaf: int = 30, seed: int = 7) -> DataFrame:
    """Random forest of order seconds on load, party size, class, holiday and labor;
    returns R-squared and RMSE on fit and hold-out rows."""
    rows = tree_rows(spark, data_dir)
    model = order_forest(rows, trees, depth, min_leaf, seed)
    known = rows.where(F.col("set").isin("fit", "holdout"))
    return _eval_rows(known.select("set", "order_seconds", predicted(model, TREE_FEATURES).alias("prediction")))


def what_if_scores_by_class(spark: SparkSession, data_dir: str, trees: int = 200, depth: int = 5,
                            min_leaf: int = 30, seed: int = 7) -> DataFrame:
    """What-if minutes per slot class and holiday flag, by a random forest that also knows
    the labor hours; these stay at their median in each context."""
    rows = tree_rows(spark, data_dir)
    model = order_forest(rows, trees, depth, min_leaf, seed)
    context = ["class", "holiday"]
    grid = scenario_grid_frame(rows, context=context, held=[*HELD, "cook_hrs", "prep_hrs", "server_hrs"])
    return grid.select(
        "store_key", *context, "guests", "off_orders", "ipo",
        (predicted(model, TREE_FEATURES) / 60.0).alias("predicted_minutes"), "observed_minutes",
    )


def boosted_order_time(spark: SparkSession, data_dir: str, rounds: int = 100, depth: int = 6,
                       min_leaf: int = 60, step: float = 0.1, seed: int = 7) -> DataFrame:
    """Gradient-boosted trees of order seconds; returns R-squared and RMSE per set."""
    rows = tree_rows(spark, data_dir)
    gbt = GBTRegressor(labelCol="order_seconds", maxIter=rounds, maxDepth=depth, minInstancesPerNode=min_leaf,
                       stepSize=step, seed=seed, checkpointInterval=10)
    model = Pipeline(stages=[_assembler(TREE_FEATURES), gbt]).fit(rows.where(F.col("set") == "fit"))
    return _eval_rows(model.transform(rows.where(F.col("set").isin("fit", "holdout"))))


def feature_importance(spark: SparkSession, data_dir: str, trees: int = 200, depth: int = 5,
                       seed: int = 7) -> DataFrame:
    """Features ranked by random-forest importance."""
    imp = order_forest(tree_rows(spark, data_dir), trees, depth, 30, seed)["importance"].tolist()
    df = spark.createDataFrame(list(zip(TREE_FEATURES, imp)), "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pooled linear pipeline, save it, load it back and score the hold-out week
    with both copies; the two predictions agree."""
    rows = model_rows(Tables(spark, data_dir))
    pipe = Pipeline(stages=[_assembler(FEATURES), LinearRegression(labelCol="order_seconds", solver="normal")])
    model = pipe.fit(rows.where(F.col("set") == "fit"))
    path = new_run_dir(spark, "model_roundtrip") + "/pipeline"
    model.write().save(path)
    loaded = PipelineModel.load(path)
    hold = rows.where(F.col("set") == "holdout")
    a = model.transform(hold).select(*ORDER_KEY, F.col("prediction").alias("predicted_fitted"))
    b = loaded.transform(hold).select(*ORDER_KEY, F.col("prediction").alias("predicted_loaded"))
    return a.join(b, on=ORDER_KEY).withColumn(
        "same", F.abs(F.col("predicted_fitted") - F.col("predicted_loaded")) < 1e-9
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and per-store least-squares predicted order seconds by typical-week slot and
    by concurrent-order level, with 90th percentiles of both per slot."""
    rows = model_rows(Tables(spark, data_dir))
    coefs = fit_ols(rows).select("store_key", "term", "coef")
    p = predict(rows.where(F.col("set").isin("fit", "holdout")), coefs, ["store_key"], FEATURES)
    p = p.withColumn("weekday", weekday("business_date")).withColumn(
        "slot_time", hhmm_label(floor_to_slot("order_start_ts"))
    )
    slot = p.groupBy("store_key", "weekday", "slot_time").agg(
        F.count(F.lit(1)).alias("n"), F.avg("order_seconds").alias("mean_actual"),
        F.avg("prediction").alias("mean_predicted"), F.percentile("order_seconds", 0.9).alias("p90_actual"),
        F.percentile("prediction", 0.9).alias("p90_predicted"),
    ).select(F.lit("slot").alias("by"), "store_key", "weekday", "slot_time",
             F.lit(None).cast("long").alias("level"), "n", "mean_actual", "mean_predicted", "p90_actual",
             "p90_predicted")
    load = p.groupBy("store_key", F.col("total_orders").alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("order_seconds").alias("mean_actual"),
        F.avg("prediction").alias("mean_predicted"),
    ).select(F.lit("load").alias("by"), "store_key", F.lit(None).cast("int").alias("weekday"),
             F.lit(None).cast("string").alias("slot_time"), "level", "n", "mean_actual", "mean_predicted",
             F.lit(None).cast("double").alias("p90_actual"), F.lit(None).cast("double").alias("p90_predicted"))
    return slot.unionByName(load)


def class_interaction_features(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Per order: for each slot class a dummy, the six load terms and their squares
    within that class (zero outside it)."""
    t = Tables(spark, data_dir)
    x = with_context(model_rows(t), t)
    cols = []
    for c in range(k):
        d = F.when(F.col("class") == c, 1.0).otherwise(0.0)
        cols.append(d.alias(f"class{c}"))
        for term in LOAD_TERMS:
            v = F.col(term).cast("double")
            cols.append((v * d).alias(f"{term}_c{c}"))
            cols.append((v * v * d).alias(f"{term}_sq_c{c}"))
    return x.select(*ORDER_KEY, "class", "holiday_class", "set", "order_seconds", *cols)


def l1_feature_selection(spark: SparkSession, data_dir: str, reg: float = 0.01) -> DataFrame:
    """Long-order features kept by an L1-penalised logistic regression (pooled, z-scored)."""
    from pyspark.ml.feature import StandardScaler

    rows = model_rows(Tables(spark, data_dir)).where(F.col("set") == "fit")
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol="long_order", elasticNetParam=1.0, regParam=reg),
    ])
    m = pipe.fit(rows)
    w = m.stages[-1].coefficients.toArray().tolist()
    df = spark.createDataFrame(list(zip(FEATURES, w)), "feature string, coef double")
    return df.withColumn("kept", F.col("coef") != 0)


def rfe_feature_selection(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 7) -> DataFrame:
    """Backward elimination of the pooled least-squares features by smallest absolute
    (z-scaled) coefficient; each subset scored by cross-validated R-squared.

    One Gram matrix per fold is aggregated in Spark; every subset fit reuses them.
    """
    rows = model_rows(Tables(spark, data_dir)).where(F.col("set") == "fit")
    mats = fold_grams(rows, folds, seed)
    total_xtx = sum(m[0] for m in mats.values())
    total_xty = sum(m[1] for m in mats.values())

    def cv_r2(idx: list[int]) -> float:
        cols = [0] + [i + 1 for i in idx]
        scores = []
        for f, (xtx, xty, yty, sy, n) in mats.items():
            a = (total_xtx - xtx)[np.ix_(cols, cols)]
            b = np.linalg.lstsq(a, (total_xty - xty)[cols], rcond=None)[0]
            sse = yty - 2 * b @ xty[cols] + b @ xtx[np.ix_(cols, cols)] @ b
            sst = yty - sy * sy / n
            scores.append(1 - sse / sst if sst > 0 else float("nan"))
        return float(np.nanmean(scores))

    n = total_xtx[0, 0]
    mean = total_xtx[0, 1:] / n
    sd = np.sqrt(np.maximum(np.diag(total_xtx)[1:] / n - mean * mean, 0.0))
    remaining = list(range(len(FEATURES)))
    out = []
    while remaining:
        cols = [0] + [i + 1 for i in remaining]
        b = np.linalg.lstsq(total_xtx[np.ix_(cols, cols)], total_xty[cols], rcond=None)[0][1:]
        out.append((len(remaining), ",".join(FEATURES[i] for i in remaining), cv_r2(remaining)))
        scaled = np.abs(b) * sd[remaining]
        remaining.pop(int(np.argmin(scaled)))
    best = max(out, key=lambda r: (np.nan_to_num(r[2], nan=-np.inf), -r[0]))
    pdf = pd.DataFrame(out, columns=["n_features", "features", "cv_r2"])
    pdf["chosen"] = pdf["n_features"] == best[0]
    return spark.createDataFrame(pdf, "n_features int, features string, cv_r2 double, chosen boolean")


def fold_grams(rows: DataFrame, folds: int, seed: int) -> dict[int, tuple]:
    """One Gram matrix per cross-validation fold, aggregated in Spark."""
    fold = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ORDER_KEY]), F.lit(folds))
    g = gram(rows.withColumn("fold", fold), ["fold"], FEATURES, "order_seconds").toPandas()
    k = len(FEATURES) + 1
    return {int(r.fold): (unpack(list(r.xtx), k), np.asarray(list(r.xty)), float(r.yty), float(r.sy), int(r.n))
            for r in g.itertuples()}


def _fold_r2(mats: dict[int, tuple], fit) -> float:
    """Mean held-out R-squared over folds; ``fit(xtx, xty)`` returns [intercept, b]."""
    tx = sum(m[0] for m in mats.values())
    ty = sum(m[1] for m in mats.values())
    scores = []
    for xtx, xty, yty, sy, n in mats.values():
        b = fit(tx - xtx, ty - xty)
        sse = yty - 2 * b @ xty + b @ xtx @ b
        sst = yty - sy * sy / n
        scores.append(1 - sse / sst if sst > 0 else float("nan"))
    return float(np.nanmean(scores))


NETWORK_PENALTIES = (0.5, 0.6, 0.7, 0.8, 0.9)
NETWORK_WIDTHS = tuple(range(10, 140, 20))


def grid_search_scores(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 7,
                       boost_rounds: int = 10) -> DataFrame:
    """Cross-validated mean R-squared per setting: a lasso grid (alpha 0 to 0.95),
    fitted exactly from per-fold Gram matrices, a network grid (penalty 0.5 to 0.9,
    10 to 130 units), trained in common passes over the orders, and a boosting grid
    over the minimum leaf size, fitted with MLlib's cross-validator on the same folds."""
    from kitchenload.operators.linear import lasso_cd, lasso_raw_coefficients
    from kitchenload.operators.network_grid import network_cv_scores

    rows = model_rows(Tables(spark, data_dir)).where(F.col("set") == "fit")
    mats = fold_grams(rows, folds, seed)
    out = []
    for i in range(20):
        alpha = 0.05 * i
        r2 = _fold_r2(mats, lambda a, b, al=alpha: lasso_raw_coefficients(a, lasso_cd(a, b, al, tol=1e-10)))
        out.append(("lasso", f"alpha={alpha:.2f}", r2))
    rows = rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ORDER_KEY]),
                                          F.lit(folds)).cast("int"))
    mixed = rows.select(*FEATURES, "order_seconds", "fold", *ORDER_KEY).repartition(*ORDER_KEY).drop(*ORDER_KEY).checkpoint()
    nets = network_cv_scores(mixed, FEATURES, "order_seconds", "fold", folds, NETWORK_PENALTIES, NETWORK_WIDTHS, seed)
    out += [("network", f"alpha={a:.1f},width={w}", r2) for a, w, r2 in nets]
    ev = RegressionEvaluator(labelCol="order_seconds", metricName="r2")
    gbt = GBTRegressor(labelCol="order_seconds", maxIter=boost_rounds, maxDepth=6, seed=seed)
    ggrid = ParamGridBuilder().addGrid(gbt.minInstancesPerNode, [10, 40, 70, 100, 140]).build()
    cv = CrossValidator(estimator=Pipeline(stages=[_assembler(FEATURES), gbt]), estimatorParamMaps=ggrid,
                        evaluator=ev, foldCol="fold", numFolds=folds, parallelism=4)
    m = cv.fit(rows)
    out += [("boosting", f"min_leaf={p[gbt.minInstancesPerNode]}", float(s)) for p, s in zip(ggrid, m.avgMetrics)]
    return spark.createDataFrame(out, "model string, setting string, mean_r2 double")


# ---------------------------------------------------------------- data-parallel network
NET_SCHEMA = T.StructType([T.StructField("g", T.ArrayType(T.DoubleType())), T.StructField("loss", T.DoubleType()),
                           T.StructField("n", T.LongType())])
#: Orders that go through the network together; their hidden values fit in a core's cache.
NET_BLOCK = 256


def neural_order_time(spark: SparkSession, data_dir: str, hidden: int = 130, l2: float = 0.9,
                      steps: int = 150, lr: float = 0.01, seed: int = 7) -> DataFrame:
    """One-hidden-layer (ReLU) network of order seconds trained by full-batch Adam.

    Each step, every partition computes the gradient of its rows with NumPy
    inside ``mapInPandas``; Spark sums the partial gradients, and only the
    weight vector (a few thousand numbers) is updated on the driver.
    Returns R-squared and RMSE per set.
    """
    rows = model_rows(Tables(spark, data_dir)).where(F.col("set").isin("fit", "holdout"))
    stats = rows.where(F.col("set") == "fit").agg(
        *[F.avg(f).alias(f"m_{f}") for f in FEATURES], *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES],
        F.avg("order_seconds").alias("my"), F.stddev_pop("order_seconds").alias("sy"), F.count(F.lit(1)).alias("n"),
    ).first()
    mu = np.array([stats[f"m_{f}"] for f in FEATURES])
    sd = np.array([stats[f"s_{f}"] or 1.0 for f in FEATURES])
    sd[sd == 0] = 1.0
    my, sy, n_fit = stats["my"], stats["sy"] or 1.0, stats["n"]
    data = keep(rows.select("set", *FEATURES, "order_seconds"))
    fit = data.where(F.col("set") == "fit").select(*FEATURES, "order_seconds")
    d = len(FEATURES)
    rng = np.random.default_rng(seed)
    shapes = [(d, hidden), (hidden,), (hidden,), (1,)]
    w = np.concatenate([rng.normal(0, np.sqrt(2.0 / d), d * hidden), np.zeros(hidden),
                        rng.normal(0, np.sqrt(1.0 / hidden), hidden), np.zeros(1)])

    def split(v):
        out, i = [], 0
        for s in shapes:
            size = int(np.prod(s))
            out.append(v[i:i + size].reshape(s))
            i += size
        return out

    def forward(v, x):
        w1, b1, w2, b2 = split(v)
        h = x @ w1
        h += b1
        np.maximum(h, 0.0, out=h)
        return h, h @ w2 + b2[0]

    m1, m2 = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        wb = w.copy()

        def grads(batches, wb=wb):
            g, loss, n = np.zeros_like(wb), 0.0, 0
            w2 = split(wb)[2]
            for pdf in batches:
                xs = (pdf[FEATURES].to_numpy(dtype=float) - mu) / sd
                ys = (pdf["order_seconds"].to_numpy(dtype=float) - my) / sy
                for at in range(0, len(ys), NET_BLOCK):
                    x = xs[at:at + NET_BLOCK]
                    h, yhat = forward(wb, x)
                    r = yhat - ys[at:at + NET_BLOCK]
                    # A unit's outer weight is the same for all rows, so it is multiplied in after they are summed.
                    dh = (h > 0) * r[:, None]
                    g += np.concatenate([((x.T @ dh) * w2).ravel(), dh.sum(0) * w2, r @ h, [r.sum()]])
                    loss += float(0.5 * r @ r)
                n += len(ys)
            yield pd.DataFrame({"g": [g.tolist()], "loss": [loss], "n": [n]})

        parts = fit.mapInPandas(grads, NET_SCHEMA)
        summed = parts.select(F.posexplode("g").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
        gv = np.zeros_like(w)
        for r in summed.collect():
            gv[r.i] = r.v
        w1_size = d * hidden
        reg = np.zeros_like(w)
        reg[:w1_size] = w[:w1_size]
        reg[w1_size + hidden:w1_size + 2 * hidden] = w[w1_size + hidden:w1_size + 2 * hidden]
        gv = gv / n_fit + l2 * reg / n_fit
        m1 = 0.9 * m1 + 0.1 * gv
        m2 = 0.999 * m2 + 0.001 * gv * gv
        w = w - lr * (m1 / (1 - 0.9 ** step)) / (np.sqrt(m2 / (1 - 0.999 ** step)) + 1e-8)

    wf = w.copy()

    def score(batches, wf=wf):
        for pdf in batches:
            x = (pdf[FEATURES].to_numpy(dtype=float) - mu) / sd
            _, yhat = forward(wf, x)
            yield pd.DataFrame({"set": pdf["set"], "order_seconds": pdf["order_seconds"],
                                "prediction": yhat * sy + my})

    pred = data.mapInPandas(score, "set string, order_seconds long, prediction double")
    return _eval_rows(pred)


P90_FEATURES = ["on_orders", "off_orders", "on_items", "off_items", "guests_seated", "guests"]


def order_time_percentile_regression(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF,
                                     days: int = HOLDOUT_DAYS) -> DataFrame:
    """Per-store least squares of the slot's 90th-percentile order seconds (per party
    size) on that slot's load; coefficients with inference, plus R-squared and RMSE
    on fit and hold-out rows as extra rows with term 'r2:<set>' / 'rmse:<set>'."""
    from kitchenload.plans.reports import slot_order_p90

    checkpoint_dir(spark)
    rows = slot_order_p90(spark, data_dir).na.drop(subset=P90_FEATURES + ["p90_seconds"])
    lo, hi = _window(cutoff, days)
    rows = rows.withColumn(
        "set", F.when(F.col("business_date") < lo, "fit").when(F.col("business_date") < hi, "holdout")
        .otherwise("unused")
    ).checkpoint()
    g = gram(rows.where(F.col("set") == "fit"), ["store_key"], P90_FEATURES, "p90_seconds")
    coefs = ols_from_gram(g, ["store_key"], P90_FEATURES).checkpoint()
    p = predict(rows.where(F.col("set").isin("fit", "holdout")), coefs.select("store_key", "term", "coef"),
                ["store_key"], P90_FEATURES)
    res = F.col("p90_seconds") - F.col("prediction")
    m = p.groupBy("store_key", "set").agg(
        F.sqrt(F.avg(res * res)).alias("rmse"),
        (F.lit(1.0) - F.sum(res * res) / (F.var_pop("p90_seconds") * F.count(F.lit(1)))).alias("r2"),
    )
    metrics = m.select("store_key", F.explode(F.array(
        F.struct(F.concat(F.lit("r2:"), "set").alias("term"), F.col("r2").alias("coef")),
        F.struct(F.concat(F.lit("rmse:"), "set").alias("term"), F.col("rmse").alias("coef")),
    )).alias("_m")).select("store_key", "_m.term", "_m.coef")
    nulls = [F.lit(None).cast("double").alias(c) for c in ("se", "t", "p_value")]
    return coefs.select("store_key", "term", "coef", "se", "t", "p_value").unionByName(
        metrics.select("store_key", "term", "coef", *nulls)
    )
