"""Station matching, k-means and per-group models on small hand-built rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from kitchenload.operators.kmeans import kmeans, kmeans_small_groups, rank_clusters, standardize, to_vectors
from kitchenload.plans.clusters import cluster_slot_features
from kitchenload.plans.labor import Station, assigned_station, matched_stations

STATIONS = [Station(1, "BROILER", ("broil",)), Station(2, "FRY", ("fry",)),
            Station(3, "SALAD / APPS", ("salad", "app"))]


def test_station_matching_hand_case(spark):
    df = spark.createDataFrame([("Broil/Fry",), ("Salad",), ("Fry App",), ("Dish",), (None,)], "loc string")
    got = df.select(F.array_sort(matched_stations("loc", STATIONS)).alias("m"),
                    assigned_station("loc", STATIONS).alias("a")).collect()
    assert [r.m for r in got] == [["BROILER", "FRY"], ["SALAD / APPS"], ["FRY"], [], []]
    assert [r.a for r in got] == ["FRY", "SALAD / APPS", "FRY", None, None]


def test_standardize_population_sd(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "a", 3.0), (1, "b", 5.0), (1, "b", 5.0)],
                               "g int, feature string, value double")
    got = sorted((r.feature, r.z) for r in standardize(df, ["g"], "feature", "value").collect())
    assert got == [("a", -1.0), ("a", 1.0), ("b", 0.0), ("b", 0.0)]


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(0)
    rows = []
    for g in (1, 2):
        for c, centre in enumerate([(0, 0), (10, 0), (0, 10)]):
            for i in range(30):
                x = np.array(centre) + rng.normal(0, 0.5, 2) + g
                rows += [(g, c * 100 + i, "f0", float(x[0])), (g, c * 100 + i, "f1", float(x[1]))]
    df = spark.createDataFrame(rows, "g int, pid int, feature string, value double")
    pts = to_vectors(df, ["g"], ["pid"], "feature", "value")
    assign, centres = kmeans(pts, ["g"], ["pid"], "x", 3, seed=1)
    a = assign.toPandas()
    for _, grp in a.groupby("g"):
        truth = grp["pid"] // 100
        assert grp.groupby(truth)["cluster"].nunique().max() == 1
        assert grp["cluster"].nunique() == 3
    assert centres.count() == 6


def test_kmeans_fewer_distinct_points_than_k(spark):
    rows = [(1, i, "f", float(i % 2)) for i in range(10)]
    df = spark.createDataFrame(rows, "g int, pid int, feature string, value double")
    assign, _ = kmeans(to_vectors(df, ["g"], ["pid"], "feature", "value"), ["g"], ["pid"], "x", 6)
    assert assign.select("cluster").distinct().count() == 2


def test_rank_clusters_busiest_first(spark):
    assign = spark.createDataFrame([(1, 1, 0), (1, 2, 1)], "g int, pid int, cluster int")
    meas = spark.createDataFrame([(1, 1, 5.0), (1, 2, 9.0)], "g int, pid int, items double")
    r = {row.cluster: row.rank for row in rank_clusters(assign, meas, ["g"], ["pid"], ["items"]).collect()}
    assert r == {1: 0, 0: 1}


def _planted(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.normal(size=n) * 3
    y = 5 + 2 * x1 - 0.5 * x2 + rng.normal(0, 0.1, n)
    pdf = pd.DataFrame({"g": [1] * n, "x1": x1, "x2": x2, "y": y})
    return spark.createDataFrame(pdf), pdf


def test_small_groups_get_the_same_clusters(spark):
    rng = np.random.default_rng(6)
    rows = [(g, i, [float(v) for v in rng.integers(0, 9, 3)]) for g, n in ((1, 200), (2, 3), (3, 60)) for i in range(n)]
    points = spark.createDataFrame([*rows, (None, 1, [1.0, 2.0, 3.0])], "g long, pid long, x array<double>").repartition(3)
    want, _ = kmeans(points, ["g"], ["pid"], "x", 6)
    got = kmeans_small_groups(points, ["g"], ["pid"], "x", 6)
    assert sorted(got.collect()) == sorted(want.collect())


def test_slots_of_all_stores_are_clustered_in_few_jobs(spark):
    """The number of Spark jobs must not depend on how long the slowest store takes to settle."""
    rng = np.random.default_rng(7)
    values = [(s, d, f"{h}:00", f, float(v)) for s in range(3) for d in range(7) for h in range(10, 22)
              for f, v in zip(("guests", "items", "orders"), rng.normal(size=3))]
    features = spark.createDataFrame(values, "store_key long, weekday int, slot_time string, feature string, value double")
    spark.sparkContext.setJobGroup("slot clusters", "")
    classes, _ = cluster_slot_features(features)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("slot clusters")
    spark.sparkContext.setJobGroup("other", "")
    assert len(jobs) < 15 and classes.count() == 3 * 7 * 12
