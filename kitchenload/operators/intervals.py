"""Interval concurrency without pairwise joins.

Questions like "how many orders were in progress when this order started?"
are inequality joins.  Spark runs an inequality as a residual filter on an
equi-join, so the work is quadratic in the rows per store-day.  Here they are
answered with a sweep: every interval contributes +w at its start and -w at
its end, every probe a zero-weight event, and a running sum ordered by time
gives, at each probe, the weight of the intervals covering it.

Skew: a running sum partitioned only by (store, business date) would put a
whole store-day in one task.  The sweep is therefore split into time chunks:
per-chunk totals are aggregated (map-side combined), prefix-summed over the
few chunks of each key, and added as an offset to a running sum computed
within (key, chunk).  The largest window partition is then one chunk of one
store-day, whatever the skew across stores.

Probes that all lie on whole minutes need less: what begins and ends in a minute is
summed before it is sorted, so a busy store-day has no more rows to run over than it
has minutes (``concurrency_on_grid``).

Slot overlap ("orders overlapping each 15-minute slot") explodes each interval
over the slots it touches, clipped to the observed slots of its key, and
aggregates; the fan-out per interval is bounded by the slots of one day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenload.functions.timefuncs import MICROS_PER_MINUTE, epoch_micros, from_epoch_micros
from kitchenload.session import checkpoint_dir
from kitchenload.sources.sinks import keep

_KIND_END, _KIND_PROBE, _KIND_START_STRICT = 0, 1, 2


def point_concurrency(
    intervals: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    probe_time: str,
    weights: dict[str, str | None],
    probe_id: Sequence[str],
    strict_start: bool = False,
    exclude_same: Sequence[str] = (),
    exclude_weights: Sequence[str] | None = None,
    chunk_minutes: int = 60,
) -> DataFrame:
    """For each probe, sum the weights of intervals of the same ``keys`` covering ``probe_time``.

    An interval covers t when ``start <= t < end`` (``start < t < end`` with
    ``strict_start``).  Intervals with a null bound or ``end <= start`` cover
    nothing.  ``weights`` maps each output column to a weight column of
    ``intervals`` (``None`` counts 1); weights are treated as 0 when null.
    ``exclude_same`` names extra key columns (for example the check number):
    intervals sharing them with the probe are not counted for the weights in
    ``exclude_weights`` (default: all of them); each such key should have few
    intervals, as they are summed in one window.  Returns one row
    per probe with ``probe_id`` and the weight columns, 0 when nothing covers it.
    """
    keys, probe_id = list(keys), list(probe_id)
    wnames = list(weights)
    ex = list(exclude_same)
    ivl = intervals.where(
        F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) > F.col(start))
    )
    wcols = [
        (F.coalesce(F.col(src).cast("long"), F.lit(0)) if src else F.lit(1).cast("long")).alias(n)
        for n, src in weights.items()
    ]
    base = ivl.select(*keys, *ex, F.col(start).alias("_s"), F.col(end).alias("_e"), *wcols)
    start_kind = _KIND_START_STRICT if strict_start else _KIND_END
    starts = base.select(
        *keys, *ex, epoch_micros("_s").alias("_t"), F.lit(start_kind).alias("_k"),
        *[F.col(n) for n in wnames], *[F.lit(None).cast(probes.schema[c].dataType).alias(f"_p_{c}")
                                        for c in probe_id],
    )
    ends = base.select(
        *keys, *ex, epoch_micros("_e").alias("_t"), F.lit(_KIND_END).alias("_k"),
        *[(-F.col(n)).alias(n) for n in wnames],
        *[F.lit(None).cast(probes.schema[c].dataType).alias(f"_p_{c}") for c in probe_id],
    )
    pr = probes.select(
        *keys, *ex, epoch_micros(probe_time).alias("_t"), F.lit(_KIND_PROBE).alias("_k"),
        *[F.lit(0).cast("long").alias(n) for n in wnames],
        *[F.col(c).alias(f"_p_{c}") for c in probe_id],
    )
    events = starts.unionByName(ends).unionByName(pr)
    chunk_us = chunk_minutes * MICROS_PER_MINUTE
    events = events.withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_us)).cast("long"))
    # The event table feeds up to four branches (chunk totals and running sums,
    # for all intervals and per excluded key); materialise it once.
    checkpoint_dir(events.sparkSession)
    events = events.checkpoint()

    totals = _running_sums(events, keys, wnames, chunk_us, "_a_")
    exw = list(exclude_weights) if exclude_weights is not None else wnames
    exw = [w for w in exw if w in wnames]
    if ex and exw:
        # One excluded key has few events, so a single window covers all its hours.
        before = Window.partitionBy(*keys, *ex).orderBy("_t", "_k").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        own = events.select(
            "_k", *[f"_p_{c}" for c in probe_id], *[F.sum(n).over(before).alias(f"_b_{n}") for n in exw]
        ).where(F.col("_k") == _KIND_PROBE).drop("_k")
        joined = totals.join(own, on=[f"_p_{c}" for c in probe_id], how="inner")
        out_cols = [
            (F.col(f"_a_{n}") - F.col(f"_b_{n}")).alias(n) if n in exw else F.col(f"_a_{n}").alias(n)
            for n in wnames
        ]
        return joined.select(*[F.col(f"_p_{c}").alias(c) for c in probe_id], *out_cols)
    return totals.select(
        *[F.col(f"_p_{c}").alias(c) for c in probe_id],
        *[F.col(f"_a_{n}").alias(n) for n in wnames],
    )


def _running_sums(
    events: DataFrame, keys: list[str], wnames: list[str], chunk_us: int, tag: str
) -> DataFrame:
    """Running weight sums at the probe events, partitioned by ``keys`` and chunked in time."""
    chunk_tot = events.groupBy(*keys, "_chunk").agg(*[F.sum(n).alias(n) for n in wnames])
    prior = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunk_tot.select(
        *keys, "_chunk", *[F.coalesce(F.sum(n).over(prior), F.lit(0)).alias(f"_o_{n}") for n in wnames]
    )
    within = Window.partitionBy(*keys, "_chunk").orderBy("_t", "_k").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Probe rows sort after ends and (non-strict) starts at the same instant; rows
    # with equal (time, kind) are either all probes (weight 0) or all interval
    # events, so the frame never splits a tie in a way that changes a probe's sum.
    run = events.select(
        *keys, "_chunk", "_k", "_t", *[c for c in events.columns if c.startswith("_p_")],
        *[F.sum(n).over(within).alias(f"_r_{n}") for n in wnames],
    ).where(F.col("_k") == _KIND_PROBE)
    res = run.join(offsets, on=[*keys, "_chunk"], how="inner")
    return res.select(
        *[c for c in run.columns if c.startswith("_p_")],
        *[(F.col(f"_r_{n}") + F.col(f"_o_{n}")).alias(f"{tag}{n}") for n in wnames],
    )


def concurrency_on_grid(
    intervals: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    probe_time: str,
    weights: Sequence[str],
    exclude_same: Sequence[str],
    exclude_weights: Sequence[str],
    step_minutes: int = 1,
) -> DataFrame:
    """What :func:`point_concurrency` gives for probes at whole multiples of ``step_minutes``.

    Between two such times it makes no difference when an interval begins or ends, so
    bounds move up to the next one and equal ones are summed.  Returns one row for each
    different (``keys``, ``exclude_same``, ``probe_time``) of ``probes`` without nulls.
    """
    keys, weights, own_key = list(keys), list(weights), [*keys, *exclude_same]
    step = step_minutes * MICROS_PER_MINUTE
    first, after = ((F.ceil(epoch_micros(c) / F.lit(step)) * step).cast("long") for c in (start, end))
    bounds = (
        intervals.select(*own_key, first.alias("_first"), after.alias("_after"), *[F.coalesce(F.col(w).cast("long"), F.lit(0)).alias(w) for w in weights])
        .where(F.col("_first") < F.col("_after"))
        .select(*own_key, *weights, F.explode(F.array(
            F.struct(F.col("_first").alias("t"), F.lit(1).alias("sign")), F.struct(F.col("_after").alias("t"), F.lit(-1).alias("sign")),
        )).alias("_at"))
        .select(*own_key, F.col("_at.t").alias("_t"), F.lit(False).alias("_asked"), *[(F.col(w) * F.col("_at.sign")).alias(w) for w in weights])
    )
    asked = probes.select(*own_key, epoch_micros(probe_time).alias("_t"), F.lit(True).alias("_asked"), *[F.lit(0).cast("long").alias(w) for w in weights])
    # The sums and the running sums within an excluded key share this one shuffle.
    steps = bounds.unionByName(asked).repartition(*own_key).groupBy(*own_key, "_t").agg(
        F.max("_asked").alias("_asked"), *[F.sum(w).alias(w) for w in weights]
    )
    own = Window.partitionBy(*own_key).orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = keep(steps.select("*", *[F.sum(w).over(own).alias(f"_own_{w}") for w in exclude_weights]))
    so_far = Window.partitionBy(*keys).orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.groupBy(*keys, "_t").agg(*[F.sum(w).alias(w) for w in weights]).select(
        *keys, "_t", *[F.sum(w).over(so_far).alias(f"_all_{w}") for w in weights]
    )
    found = steps.where("_asked").na.drop(subset=own_key).join(totals, on=[*keys, "_t"], how="inner")
    return found.select(
        *own_key, from_epoch_micros("_t").alias(probe_time),
        *[(F.col(f"_all_{w}") - F.col(f"_own_{w}") if w in exclude_weights else F.col(f"_all_{w}")).alias(w) for w in weights],
    )


def slot_overlap(
    intervals: DataFrame,
    spine: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    slot_col: str = "slot_start",
    slot_minutes: int = 15,
    weights: dict[str, str | None] | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Per spine slot (and ``group_cols``), sum weights of intervals with
    ``start < slot_end`` and ``end > slot_start`` in the same ``keys``.

    Only slots present in ``spine`` (columns ``keys`` + ``slot_col``) are
    reported, as rows for (keys, slot, group_cols) with at least one
    overlapping interval.  An interval counts at its first slot and is taken
    off after its last one, so each gives two rows however long it is.  These
    are summed per slot before they are shuffled: a busy key sends no more
    rows than a quiet one, and only running sums remain to be computed for it.
    """
    keys, group_cols = list(keys), list(group_cols)
    weights = weights or {"n": None}
    width = slot_minutes * MICROS_PER_MINUTE
    # The condition is applied literally: an interval whose end precedes its
    # start still overlaps a slot that contains both instants.
    first = (F.floor(epoch_micros(start) / F.lit(width)) * width).cast("long")
    after = (F.ceil(epoch_micros(end) / F.lit(width)) * width).cast("long")
    touched = intervals.select(
        *keys, *group_cols, first.alias("_first"), after.alias("_after"), F.lit(1).cast("long").alias("_cover"),
        *[(F.coalesce(F.col(src).cast("long"), F.lit(0)) if src else F.lit(1).cast("long")).alias(n)
          for n, src in weights.items()],
    ).where(F.col("_first") < F.col("_after"))
    sums = ["_cover", *weights]
    steps = (
        touched.select(
            *keys, *group_cols, *sums,
            F.explode(F.array(
                F.struct(F.col("_first").alias("at"), F.lit(1).alias("sign")),
                F.struct(F.col("_after").alias("at"), F.lit(-1).alias("sign")),
            )).alias("_step"),
        )
        .groupBy(*keys, *group_cols, F.col("_step.at").alias("_at"))
        .agg(*[F.sum(F.col(n) * F.col("_step.sign")).alias(n) for n in sums])
    )
    in_time = Window.partitionBy(*keys, *group_cols).orderBy("_at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = steps.select(
        *keys, *group_cols, "_at", F.lead("_at").over(in_time).alias("_next"),
        *[F.sum(n).over(so_far).alias(n) for n in sums],
    ).where(F.col("_cover") > 0)
    # Spans are cut to the spine's extent, so that a far-off end makes no slots of its own.
    bounds = spine.groupBy(*keys).agg(
        F.min(epoch_micros(slot_col)).alias("_lo"), F.max(epoch_micros(slot_col)).alias("_hi")
    )
    lo = F.greatest("_at", "_lo")
    hi = F.least(F.col("_next") - width, F.col("_hi"))
    agg = (
        spans.join(bounds, on=keys, how="inner")
        .where(lo <= hi)
        .select(
            *keys, *group_cols, *weights,
            F.explode(F.sequence(lo, hi, F.lit(width).cast("long"))).alias("_slot_us"),
        )
    )
    sp = spine.select(*keys, F.col(slot_col), epoch_micros(slot_col).alias("_slot_us"))
    out = agg.join(sp, on=[*keys, "_slot_us"], how="inner")
    return out.select(*keys, slot_col, *group_cols, *weights)


def slot_spine_from(df: DataFrame, keys: Sequence[str], ts: str, slot_minutes: int = 15,
                    slot_col: str = "slot_start") -> DataFrame:
    """Distinct (keys, slot start) of ``ts`` floored to the slot width."""
    width = slot_minutes * MICROS_PER_MINUTE
    us = epoch_micros(ts)
    return df.select(*keys, from_epoch_micros(us - F.pmod(us, F.lit(width))).alias(slot_col)).distinct()
