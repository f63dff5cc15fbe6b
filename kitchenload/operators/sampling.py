"""Fixed-size uniform sampling.

Every row gets a pseudo-random key u in [0, 1) from a seeded hash of its id.
Rows with u below a cut chosen a little above n / N are candidates, and the
n candidates with the smallest u form the sample.  The sample is the n rows
with the smallest hash, so each subset of size n is equally likely (for an
ideal hash), the same seed gives the same rows, and only about n rows are
ever sorted together, never the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 62)


def uniform_sample(df: DataFrame, n: int, seed: int, id_cols: list[str], slack: float = 0.05) -> DataFrame:
    """``min(n, rows)`` distinct rows of ``df`` chosen uniformly at random."""
    u = (F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols]), F.lit(1 << 62)) / _SCALE)
    keyed = df.withColumn("_u", u)
    total = df.count()
    if total <= n:
        return df
    frac = min(1.0, n / total * (1.0 + slack) + 50.0 / total)
    cand = keyed.where(F.col("_u") < F.lit(frac))
    if frac < 1.0 and cand.count() < n:
        cand = keyed
    order = [F.col("_u")] + [F.col(c) for c in id_cols]
    return cand.orderBy(*order).limit(n).drop("_u")
