"""Standardisation and k-means for many independent groups at once.

``kmeans`` runs Lloyd iterations for every group (for example every store)
in the same Spark jobs: points join the k centres of their own group (a
fan-out of k per point), each point takes its nearest centre, and centres
are re-averaged with a grouped aggregation.  No group is ever collected to
the driver or handled by a Python loop.  The centres table, which is small,
is checkpointed every iteration to keep plans short; assignments stay in
memory and are recomputed from points and centres if a block is lost.

Initial centres are up to k *distinct* points per group chosen by a seeded
hash, so a group with fewer distinct points than k gets fewer clusters.  A
cluster that loses all its points keeps its centre.  Iteration stops when no
assignment changes, which is a k-means fixed point: each point is with its
nearest centre and each centre is the mean of its points.

``kmeans_small_groups`` gives the same classes for groups whose size is bounded,
such as the slots of a store's week.  Each group then iterates in a task of its
own until it is done, instead of all groups in as many Spark jobs as the slowest needs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kitchenload.operators.group_models import matrix
from kitchenload.session import checkpoint_dir


def standardize(df: DataFrame, group_cols: Sequence[str], feature_col: str, value_col: str,
                out: str = "z") -> DataFrame:
    """Z-score ``value_col`` within (group, feature) with the population standard
    deviation; constant features become 0."""
    stats = df.groupBy(*group_cols, feature_col).agg(
        F.avg(value_col).alias("_m"), F.stddev_pop(value_col).alias("_s")
    )
    j = df.join(stats, on=[*group_cols, feature_col], how="inner")
    z = F.when((F.col("_s") == 0) | F.col("_s").isNull(), F.lit(0.0)).otherwise(
        (F.col(value_col) - F.col("_m")) / F.col("_s")
    )
    return j.withColumn(out, z).drop("_m", "_s")


def to_vectors(df: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str], feature_col: str,
               value_col: str, out: str = "x") -> DataFrame:
    """Long (feature, value) rows to one array per point, features in name order."""
    packed = F.array_sort(F.collect_list(
        F.struct(F.col(feature_col).alias("f"), F.col(value_col).cast("double").alias("v"))
    ))
    return df.groupBy(*group_cols, *id_cols).agg(packed.alias("_p")).select(
        *group_cols, *id_cols, F.transform("_p", lambda s: s["v"]).alias(out)
    )


def _sqdist(a: str, b: str) -> F.Column:
    d = F.zip_with(F.col(a), F.col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(d, F.lit(0.0), lambda acc, v: acc + v)


def _mean_vectors(df: DataFrame, keys: list[str], vec: str) -> DataFrame:
    ex = df.select(*keys, F.posexplode(vec).alias("_i", "_v"))
    avg = ex.groupBy(*keys, "_i").agg(F.avg("_v").alias("_v"))
    return avg.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_i", "_v"))).alias("_p")).select(
        *keys, F.transform("_p", lambda s: s["_v"]).alias("centre")
    )


def kmeans(points: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str], vec: str, k: int,
           seed: int = 11, max_iter: int = 100) -> tuple[DataFrame, DataFrame]:
    """Cluster the points of every group; returns (assignments, centres).

    ``assignments`` has group, id columns and ``cluster``; ``centres`` has
    group, ``cluster``, ``centre`` (array) and ``size``, non-empty clusters only.
    """
    spark = points.sparkSession
    checkpoint_dir(spark)
    g, ids = list(group_cols), list(id_cols)
    pts = points.select(*g, *ids, vec).checkpoint()
    distinct = pts.groupBy(*g, vec).agg(F.min(F.xxhash64(F.lit(seed), *[F.col(c) for c in ids])).alias("_h"))
    w = Window.partitionBy(*g).orderBy("_h", vec)
    centres = (
        distinct.withColumn("cluster", (F.row_number().over(w) - 1).cast("int"))
        .where(F.col("cluster") < k)
        .select(*g, "cluster", F.col(vec).alias("centre"))
        .checkpoint()
    )
    prev = None
    for _ in range(max_iter):
        j = pts.join(centres, on=g, how="inner").withColumn("_d", _sqdist(vec, "centre"))
        # Assignments are only kept in memory: if a block is lost it is recomputed
        # from the checkpointed points and centres, a two-table lineage.
        assign = j.groupBy(*g, *ids).agg(
            F.min(F.struct("_d", "cluster")).alias("_b")
        ).select(*g, *ids, F.col("_b.cluster").alias("cluster")).persist()
        if prev is not None:
            changed = assign.join(prev.withColumnRenamed("cluster", "_old"), on=[*g, *ids]).where(
                F.col("cluster") != F.col("_old")
            ).limit(1).count()
            prev.unpersist()
            if changed == 0:
                break
        means = _mean_vectors(pts.join(assign, on=[*g, *ids]), [*g, "cluster"], vec)
        centres = (
            centres.join(means.withColumnRenamed("centre", "_new"), on=[*g, "cluster"], how="left")
            .select(*g, "cluster", F.coalesce("_new", "centre").alias("centre"))
            .checkpoint()
        )
        prev = assign
    sizes = assign.groupBy(*g, "cluster").agg(F.count(F.lit(1)).alias("size"))
    final_centres = centres.join(sizes, on=[*g, "cluster"], how="inner")
    return assign, final_centres


def _lloyd(x: np.ndarray, hashes: np.ndarray, k: int, max_iter: int) -> np.ndarray:
    """The cluster of each point; features are added up in order, as a Spark aggregation over them would."""
    order = np.lexsort([*x.T[::-1], hashes])
    _, first = np.unique(x[order], axis=0, return_index=True)
    centres = x[order][np.sort(first)[:k]]
    cluster = None
    for _ in range(max_iter):
        distance = np.zeros((len(x), len(centres)))
        for values, centre in zip(x.T, centres.T):
            distance += (values[:, None] - centre) ** 2
        before, cluster = cluster, distance.argmin(axis=1)
        if before is not None and (before == cluster).all():
            break
        size = np.bincount(cluster, minlength=len(centres))
        sums = np.column_stack([np.bincount(cluster, values, len(centres)) for values in x.T])
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return cluster


def kmeans_small_groups(points: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str], vec: str, k: int,
                        seed: int = 11, max_iter: int = 100) -> DataFrame:
    """The assignments of :func:`kmeans` for groups of a bounded number of points, each in one task."""
    g, ids = list(group_cols), list(id_cols)

    def run(table: pa.Table) -> pa.Table:
        found = _lloyd(matrix(table[vec]), table["_h"].to_numpy(), k, max_iter)
        return table.select([*g, *ids]).append_column("cluster", pa.array(found, pa.int32()))

    hashed = points.select(*g, *ids, vec, F.xxhash64(F.lit(seed), *[F.col(c) for c in ids]).alias("_h")).na.drop(subset=g)
    schema = StructType([hashed.schema[c] for c in [*g, *ids]]).add("cluster", "integer")
    return hashed.groupBy(*g).applyInArrow(run, schema)


def rank_clusters(assign: DataFrame, measures: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str],
                  order: Sequence[str], out: str = "rank") -> DataFrame:
    """Renumber clusters within each group by descending mean of ``order`` measures
    (0 first); returns group, cluster, ``out``."""
    g = list(group_cols)
    m = assign.join(measures, on=[*g, *id_cols], how="inner").groupBy(*g, "cluster").agg(
        *[F.avg(c).alias(c) for c in order]
    )
    w = Window.partitionBy(*g).orderBy(*[F.col(c).desc() for c in order], "cluster")
    return m.select(*g, "cluster", (F.row_number().over(w) - 1).cast("int").alias(out))
