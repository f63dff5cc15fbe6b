"""Deduplication and latest-version selection.

Both are written as hash aggregations (``max`` of a struct, ``any_value``),
which Spark pre-aggregates map-side before the shuffle; a window with
``row_number`` would sort every key's rows in one task instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` tuple.

    ``order_by`` must make rows unique within a key (for example a timestamp
    followed by a row id) so the winner is deterministic.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_v")
    aggs = [F.max(packed).alias("_v")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_v.{c}").alias(c) for c in order_by + rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols).select(*(df.columns + ([count_as] if count_as else [])))


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables where rows equal in ``key`` are copies."""
    return df.dropDuplicates([key])
