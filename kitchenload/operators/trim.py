"""Iterative outlier trimming by sigma and percentile rules, per group and tier.

One pass computes, per group, the mean, population standard deviation and
interpolated percentiles P0.5, P2.5, P5 and P99.5, and keeps a value x when

(a) for each (p, z) in (0.5, 2.58), (2.5, 1.96), (5, 1.65) with
    Pp < mean - z * sd: x >= Pp  (skipped for groups under ``min_rule_a`` rows);
(b) mean - 2.58 sd <= x <= mean + 2.58 sd and P0.5 <= x <= P99.5.

Passes repeat while more than ``keep`` of the starting rows of a (store,
tier) remain; the stop test is a column per (store, tier), so tiers and
stores stop independently, and the last pass may overshoot.  Rows of
stopped (store, tier) pairs pass through unchanged.  The kept rows are
checkpointed after each pass to bound the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenload.session import checkpoint_dir

# Percentile and z pairs of rule (a), and the two-sided limits of rule (b).
RULE_A = ((0.005, 2.58), (0.025, 1.96), (0.05, 1.65))
RULE_B_Z = 2.58
RULE_B_PCT = (0.005, 0.995)


def trim_pass(df: DataFrame, value: str, group_col: str, min_rule_a: int) -> DataFrame:
    pcts = [p for p, _ in RULE_A] + [RULE_B_PCT[1]]
    stats = df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(value).alias("_mu"), F.stddev_pop(value).alias("_sd"),
        F.percentile(value, pcts).alias("_p"),
    )
    j = df.join(stats, on=group_col, how="inner")
    x, mu, sd = F.col(value), F.col("_mu"), F.col("_sd")
    keep = (x >= mu - RULE_B_Z * sd) & (x <= mu + RULE_B_Z * sd) & (x >= F.col("_p")[0]) & (x <= F.col("_p")[3])
    for i, (_, z) in enumerate(RULE_A):
        p = F.col("_p")[i]
        rule = (F.col("_n") < min_rule_a) | ~(p < mu - z * sd) | (x >= p)
        keep = keep & rule
    return j.where(keep).drop("_n", "_mu", "_sd", "_p")


def trim_outliers(df: DataFrame, value: str, group_col: str, unit_cols: Sequence[str], keep: float = 0.7,
                  max_passes: int = 11, min_rule_a: int = 0) -> DataFrame:
    """Repeat :func:`trim_pass` per unit (for example store and tier) while more than
    ``keep`` of the unit's starting rows remain."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    units = list(unit_cols)
    start = df.groupBy(*units).agg(F.count(F.lit(1)).alias("_start"))
    cur = df.join(start, on=units).withColumn("_passes", F.lit(0)).checkpoint()
    for _ in range(max_passes):
        size = cur.groupBy(*units).agg(F.count(F.lit(1)).alias("_now"))
        c = cur.join(size, on=units)
        active = c.where(F.col("_now") > F.lit(keep) * F.col("_start")).drop("_now")
        done = c.where(F.col("_now") <= F.lit(keep) * F.col("_start")).drop("_now")
        if active.limit(1).count() == 0:
            break
        trimmed = trim_pass(active, value, group_col, min_rule_a).withColumn("_passes", F.col("_passes") + 1)
        cur = trimmed.unionByName(done).checkpoint()
    return cur.drop("_start")
