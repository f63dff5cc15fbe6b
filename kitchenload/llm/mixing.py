"""Mixing document sources to target weights by Pfair scheduling.

The documents of each source are dealt into blocks of equal size; only the last
may be smaller.  Over one period the schedule has a slot for every block that a source is due: block j
of a source with a share of ``a`` slots in ``p`` is released at slot
``floor(j * p / a)`` and due by slot ``ceil((j + 1) * p / a)``.  Each slot goes to
the released block with the earliest deadline.  Then no source is ever a whole
block ahead of or behind its target, and the period simply repeats.

All of it is DataFrame expressions; the schedule of one period is a table with
one row for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenload.llm.storage import read_table

#: Documents of one block.
BLOCK_DOCS = 32
#: Documents are ranked within ranges of their random order: about so many in each, but no more than so many ranges a source.
RANGE_DOCS, RANGES = 64, 4096
#: Target weights are rounded to this many parts of the whole, or four parts a source if that is more.
PARTS = 1000
#: Without given weights, a source weighs its number of documents to this power, which favours small sources.
EXPONENT = 0.7
#: Sources whose schedule, and ranges whose counts, are few enough to be sent to every task.
BROADCAST_SOURCES, BROADCAST_RANGES = 10_000, 500_000


def _turns(shares: Column) -> Column:
    """Earliest-deadline-first schedule of one period: for each slot the source's number and its block's."""
    period = F.aggregate(shares, F.lit(0), lambda a, b: a + b)

    def step(state: Column, slot: Column) -> Column:
        due = F.transform(
            F.arrays_zip(state.done.alias("done"), shares.alias("share")),
            lambda s, i: F.when(
                (s.done < s.share) & (F.floor(s.done * period / s.share) <= slot),
                F.struct(F.ceil((s.done + 1) * period / s.share).alias("deadline"), i.alias("source"), s.done.alias("block")),
            ),
        )
        turn = F.array_min(F.filter(due, lambda d: d.isNotNull()))
        return F.struct(
            F.transform(state.done, lambda n, i: F.when(i == turn.source, n + 1).otherwise(n)).alias("done"),
            F.concat(state.turns, F.array(F.struct(turn.source.alias("source"), turn.block.alias("block")))).alias("turns"),
        )

    start = F.struct(
        F.transform(shares, lambda _: F.lit(0)).alias("done"),
        F.expr("cast(array() as array<struct<source: int, block: int>>)").alias("turns"),
    )
    return F.aggregate(F.sequence(F.lit(0), period - 1), start, step).turns


def schedule(sizes: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The share, period and slots of each source in ``sizes`` (source, documents).

    ``weights`` gives targets for sources; those it leaves out, or sets to zero,
    get the smallest share, as no document is dropped.
    """
    if weights is None:
        weight = F.pow("documents", F.lit(EXPONENT))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(value))).otherwise(weight)
    whole = Window.partitionBy()  # one row a source
    parts = F.greatest(F.lit(PARTS), 4 * F.count("*").over(whole))
    shared = sizes.withColumn("weight", weight).withColumn(
        "share", F.greatest(F.lit(1), F.round(F.col("weight") / F.greatest(F.sum("weight").over(whole), F.lit(1e-300)) * parts)).cast("int")
    )
    order = shared.agg(F.sort_array(F.collect_list(F.struct("source", "documents", "share"))).alias("s"))
    turns = order.withColumn("turns", _turns(F.col("s.share")))
    slots = F.transform(
        F.filter(F.transform(F.col("turns"), lambda t, i: F.struct(t.source.alias("source"), i.alias("slot"))), lambda t: t.source == F.col("number")),
        lambda t: t.slot,
    )
    return (
        turns.select("turns", F.posexplode("s").alias("number", "s"))
        .select("s.*", F.size("turns").alias("period"), slots.alias("slots"))
        .withColumn("target", F.col("share") / F.col("period"))
    )


def _ranked(docs: DataFrame, seed: int, broadcast: bool) -> DataFrame:
    """Add ``_rank``, the exact place from 0 of each document in the random order of its source.

    The order is cut into ranges.  Their counts tell how many documents come
    before each range, so only the documents of one range are sorted together.
    """
    ranges = F.least(F.lit(RANGES), F.ceil(F.col("documents") / RANGE_DOCS))
    order = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40))
    docs = docs.withColumn("_order", order).withColumn("_range", F.floor(F.col("_order") / F.lit(float(1 << 40)) * ranges))
    earlier = Window.partitionBy("_of").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    counts = docs.groupBy(F.col("source").alias("_of"), F.col("_range").alias("_in")).count()
    before = counts.select("_of", "_in", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("source", "_range").orderBy("_order", "doc_id"))
    ranked = docs.withColumn("_within", within).join(
        F.broadcast(before) if broadcast else before, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_in"))
    )
    return ranked.withColumn("_rank", F.col("_before") + F.col("_within") - 1).drop("_order", "_range", "_of", "_in", "_before", "_within")


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 0) -> DataFrame:
    """Give every document of ``docs`` (doc_id, source, ...) a slot, and order them by it.

    Adds ``target`` (the source's share of the mixture), ``block`` and ``slot``,
    replacing columns of these names; columns of any other name stay as they are.
    Within a source the order is random but fixed by ``seed`` and doc_id.  Until a
    source is used up, none is a whole block of documents ahead of or behind its
    target after any slot; then its slots stay empty, and the others keep their
    proportions.  Rows without a source form a source of their own, repeated rows
    are placed one by one, texts are not looked at, and an empty table stays empty.
    """
    row = F.struct(*(F.col(c) for c in docs.columns if c not in ("target", "block", "slot"))).alias("row")
    docs = docs.select("doc_id", "source", row)
    plan = schedule(docs.groupBy("source").agg(F.count("*").alias("documents")), weights)
    plan = plan.select(F.col("source").alias("_source"), "documents", "share", "period", "slots", "target")
    size = plan.agg(F.count("*").alias("sources"), F.sum(F.least(F.lit(RANGES), F.ceil(F.col("documents") / RANGE_DOCS))).alias("ranges")).first()
    if size.sources <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    same = F.col("source").eqNullSafe(F.col("_source"))
    ranked = _ranked(docs.join(plan.select("_source", "documents"), same).drop("_source"), seed, (size.ranges or 0) <= BROADCAST_RANGES).drop("documents")
    block = F.floor(F.col("_rank") / BLOCK_DOCS)
    slot = F.floor(F.col("block") / F.col("share")) * F.col("period") + F.get("slots", (F.col("block") % F.col("share")).cast("int"))
    mixed = ranked.join(plan, same).withColumn("block", block).withColumn("slot", slot)
    mixed = mixed.repartitionByRange("slot").sortWithinPartitions("slot", F.xxhash64(F.lit(seed + 1), "doc_id"))
    return mixed.select("row.*", "target", "block", "slot")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture that favours small sources."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source"))
