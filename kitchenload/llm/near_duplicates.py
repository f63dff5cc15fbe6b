"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

Two sets that are similar enough share a shingle among the first few of each in
any common order, and share ``m`` of them if the prefixes are ``m - 1`` longer.
The join uses this in three steps:

1. *Estimate.*  The sets are dealt into buckets.  Every bucket reports the distinct
   shingles of its prefixes once and learns how many sets have each.  A set whose
   short prefix is all its own has no candidates and is done.
2. *Longer prefixes where there are candidates.*  The other sets are judged by a
   prefix twice as long, of which they must share correspondingly more.  So their
   most frequent shingles need no look-up: common phrases, and passages that
   thousands of documents share, make no candidates.
3. *Verification.*  Candidates that hang together are compared exactly, within
   tasks, by products of set-membership matrices.  Large groups are dealt into
   blocks by set size and compared block by block; a task returns links that
   connect its documents, not all pairs.

Equal sets are compared once.  Sets and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenload.llm.components import connected_components
from kitchenload.llm.storage import read_table, shuffle_partitions, stage
from kitchenload.llm.words import Texts, as_texts, blocks, list_column, mix64, release_memory, sequence_hashes, whole_hashes

#: Documents of one comparison block, and about how many shingles they have together.
BLOCK_DOCS, BLOCK_SHINGLES = 500, 1_000_000
#: Shingles of one matrix product.
COLUMNS = 4096
SETS = "doc_id long, node long, n_shingles long, short int, need int, prefix array<long>"


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each document's shingles in rising order, and the offsets between documents."""
    words = texts.lower().words()
    hashes = words.hashes()
    values, starts = sequence_hashes(hashes, words.first, size)
    owner = np.searchsorted(words.first, starts, side="right") - 1
    counts = words.counts()
    few = np.flatnonzero((counts > 0) & (counts < size))
    values = np.concatenate([values, whole_hashes(hashes, words.first)[few]])
    owner = np.concatenate([owner, few])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.searchsorted(owner[keep], np.arange(len(texts) + 1))


def set_names(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit name for each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(values + np.uint64(1)), dtype=np.uint64)])
    return mix64(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _required(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of this size shares with any partner, at least."""
    return -(-sizes * percent // 100)


def _sets(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            values, offsets = shingle_sets(as_texts(block.column("text")), size)
            n = np.diff(offsets)
            short = np.minimum(n, n - _required(n, percent) + 1)
            # A longer prefix has twice the shingles; partners may be smaller, so their share of it counts.
            long = np.clip(2 * short - 1, 0, n)
            smaller = _required(n, percent)
            need = np.maximum(1, np.minimum(smaller, smaller - _required(smaller, percent) + 1))
            rows = np.arange(offsets[-1]) - np.repeat(offsets[:-1], n) < np.repeat(long, n)
            cuts = np.concatenate([[0], np.cumsum(long)])
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id").cast(pa.int64()),
                    pa.array(set_names(values, offsets), mask=n == 0),
                    pa.array(n),
                    pa.array(short.astype(np.int32)),
                    pa.array(need.astype(np.int32)),
                    list_column(values[rows].view(np.int64), cuts, pa.int64()),
                ],
                ["doc_id", "node", "n_shingles", "short", "need", "prefix"],
            )

    return run


def _distinct_sets(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """One row for each set of a bucket, with all prefixes and the offsets between them."""
    _, first = np.unique(rows.column("node").to_numpy(), return_index=True)
    rows = rows.take(first).combine_chunks()
    sizes = pc.list_value_length(rows.column("prefix")).to_numpy()
    return rows, pc.list_flatten(rows.column("prefix")).to_numpy(), np.concatenate([[0], np.cumsum(sizes)])


def _bucket_shingles(key: tuple, rows: pa.Table) -> pa.Table:
    _, shingles, _ = _distinct_sets(rows)
    shingles, sets = np.unique(shingles, return_counts=True)
    release_memory()
    return pa.table({"bucket": np.full(len(sets), key[0].as_py(), np.int32), "shingle": shingles, "sets": sets.astype(np.int64)})


def _candidates(rows: pa.Table, shared: pa.Table) -> pa.Table:
    """The sets of a bucket that can have partners, with the shingles that any partner shares one of."""
    nodes, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if rows.num_rows and shared.num_rows:
        shared = shared.sort_by("shingle")
        known, sets = shared.column("shingle").to_numpy(), shared.column("sets").to_numpy()
        rows, shingles, offsets = _distinct_sets(rows)
        place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        times = np.where(known[place] == shingles, sets[place], 1)
        own = (rows.column(c).to_pylist() for c in ("node", "short", "need"))
        for node, short, need, a, b in zip(*own, offsets[:-1].tolist(), offsets[1:].tolist()):
            often = times[a:b]
            if (often[:short] > 1).any() and (often > 1).sum() >= need:
                rare = np.lexsort((shingles[a:b], often))[: b - a - need + 1]
                rare = rare[often[rare] > 1]
                found.append(shingles[a:b][rare])
                nodes.append(np.full(len(rare), node))
    release_memory()
    return pa.table({"node": np.concatenate(nodes), "shingle": np.concatenate(found)})


def _candidate_edges(sets: DataFrame) -> DataFrame:
    """Edges that connect all sets which share a shingle that counts."""
    buckets = shuffle_partitions(sets.sparkSession) * 2
    dealt = sets.select(F.pmod(F.xxhash64("node"), F.lit(buckets)).cast("int").alias("bucket"), "node", "short", "need", "prefix")
    shared = (
        dealt.groupBy("bucket")
        .applyInArrow(_bucket_shingles, "bucket int, shingle long, sets long")
        .select("bucket", "shingle", F.sum("sets").over(Window.partitionBy("shingle")).alias("sets"))  # a row a bucket at most
        .where("sets > 1")
    )
    kept = dealt.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(_candidates, "node long, shingle long")
    kept = stage(kept, "candidates")
    least = kept.groupBy("shingle").agg(F.min("node").alias("b"))
    return kept.join(least, "shingle").where("node != b").select(F.col("node").alias("a"), "b")


def _cells(groups: DataFrame, percent: int) -> DataFrame:
    """The comparison cells in which each set of a candidate group takes part.

    A small group is one cell.  A large one is dealt into size classes, chosen so
    that partners are in the same or in neighbouring classes, and each class into
    blocks of few documents and few shingles; every pair of blocks that may hold
    partners is a cell.
    """
    band = F.floor(F.log("n_shingles") / F.log(F.lit(100.0 / percent)) + 1e-9).cast("int")
    sized = groups.withColumn("band", band)
    weight = F.lit(1 / BLOCK_DOCS) + F.col("n_shingles") / BLOCK_SHINGLES
    counts = sized.groupBy("group", "band").agg(F.sum(weight).alias("blocks"))
    parts = counts.select(
        "group",
        "band",
        F.ceil(F.col("blocks") - 1e-6).cast("int").alias("parts"),
        F.ceil(F.sum("blocks").over(Window.partitionBy("group")) - 1e-6).alias("all"),
    )
    above = parts.select("group", (F.col("band") - 1).alias("band"), F.col("parts").alias("above"))
    below = parts.select("group", (F.col("band") + 1).alias("band"), F.col("parts").alias("below"))
    placed = parts.join(above, ["group", "band"], "left").join(below, ["group", "band"], "left")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")

    def cells(count: str, build) -> Column:
        """One cell for each block of a class; none if the class has no blocks."""
        return F.when(F.col(count) > 0, F.transform(F.sequence(F.lit(0), F.col(count) - 1), build)).otherwise(F.array())

    def cell(band: Column, kind: int, one: Column, two: Column) -> Column:
        return F.xxhash64("group", band, F.lit(kind), one, two)

    own = cells("parts", lambda i: cell(F.col("band"), 0, F.least(i, F.col("part")), F.greatest(i, F.col("part"))))
    up = cells("above", lambda i: cell(F.col("band"), 1, F.col("part"), i))
    down = cells("below", lambda i: cell(F.col("band") - 1, 1, i, F.col("part")))
    every = F.when(F.col("all") <= 1, F.array(F.xxhash64("group"))).otherwise(F.concat(own, up, down))
    return sized.join(placed, ["group", "band"]).withColumn("part", part).select("doc_id", "node", F.explode(every).alias("cell"))


def linked(values: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest number of a set it is linked with, directly or through others."""
    sizes = np.diff(offsets)
    count = len(sizes)
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.where(shared[column], (np.cumsum(shared) - 1)[column], -1)
    owner = np.repeat(np.arange(count), sizes)
    common = np.zeros((count, count), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for low in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (low, low + COLUMNS))
        member = np.zeros((count, COLUMNS), np.float32)
        member[owner[a:b], column[a:b] - low] = 1
        common += member @ member.T
    near = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(near, True)
    label = np.arange(count)
    while True:
        least = np.where(near, label, count).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _sets_in_blocks(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The result of :func:`shingle_sets`, made from a few texts at a time."""
    parts = [shingle_sets(as_texts(b.column("text")), size) for b in blocks([pa.record_batch({"text": texts})])]
    return np.concatenate([v for v, _ in parts]), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(o) for _, o in parts]))])


def _compare(size: int, percent: int):
    def links(nodes: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
        values, offsets = _sets_in_blocks(texts, size)
        right = set_names(values, offsets) == nodes  # several rows may carry one id
        label = linked(values, offsets, percent)
        label = np.where(right, label, np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by cell; the last cell of a batch may go on in the next."""
        open_rows = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if open_rows is None else [open_rows, batch]).combine_chunks()
            if not table.num_rows:
                continue
            batch = table.to_batches()[0]
            cell = batch.column("cell").to_numpy()
            cuts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if b - a > 1:
                    yield links(batch.column("node").to_numpy()[a:b], batch.column("text")[a:b])
            open_rows = batch.slice(int(cuts[-1]))
        if open_rows is not None and open_rows.num_rows > 1:
            yield links(open_rows.column("node").to_numpy(), open_rows.column("text"))

    return run


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has doc_id and text; other columns are ignored.  A shingle is
    ``size`` words with A-Z in lower case; a document with fewer words has them
    all as one.  Returns doc_id, n_shingles and component_id, the smallest id
    reachable by links.  Documents without words are linked with nothing.  Rows
    that share an id are one document each; rows without an id can only be
    linked by an equal set.
    """
    sets = stage(docs.select("doc_id", "text").mapInArrow(_sets(size, percent), SETS), "sets")
    named = sets.where("node is not null")
    groups = connected_components(_candidate_edges(named))
    groups = groups.union(groups.select("component", "component").distinct()).toDF("node", "group")
    sizes = named.groupBy("node").agg(F.min("n_shingles").alias("n_shingles"), F.min("doc_id").alias("doc_id"))
    cells = _cells(groups.join(sizes, "node"), percent)
    compared = (
        cells.join(docs.select("doc_id", "text"), "doc_id")
        .select("cell", "node", "text")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_compare(size, percent), "a long, b long")
    )
    roots = connected_components(compared)
    whole = sets.join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    firsts = whole.groupBy("component").agg(F.min("doc_id").alias("component_id")).where("component is not null")
    return whole.join(firsts, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), size=3, percent=90)
