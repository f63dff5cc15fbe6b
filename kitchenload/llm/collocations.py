"""Phrases whose words occur together far more often than chance allows.

Every phrase that occurs ``min_count`` times anywhere must be found, but the
phrases of a large corpus are too many to count one by one.  Two passes do it:

1. *Find the frequent ones.*  Phrases are dealt into partitions by hash.  Each
   partition keeps a Misra-Gries summary with one counter more than its number of
   phrases divided by ``min_count``, and merges into it what the tasks report.  A
   summary of that size can lose rare phrases only, never a frequent one.
2. *Count them.*  The survivors mark their places in a bit table of fixed size.
   The texts are read again, phrases whose place is not marked are passed over, and
   the others are counted exactly, by their words.

Scores, cuts and the removal of parts of longer phrases are joins on these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitchenload.llm.storage import read_table, shuffle_partitions, stage
from kitchenload.llm.words import _LOWER, Texts, _byte_powers, _BYTE_VALUES, as_texts, blocks, list_column, mix64, range_hashes, sequence_hashes

MIN_COUNT = 100
LONGEST = 5
#: Phrases that a task gathers before it reports them.
GATHERED = 2_000_000
#: Places of the bit table (16 MB), however large the corpus; more survivors only let more rare phrases through.
PLACES = 1 << 27
UNKNOWN = "und"
#: Lower-cases A-Z and turns all characters that end a piece of text into line feeds.
_FOLD = _LOWER.copy()
_FOLD[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 0x0A


@dataclass
class Phrases:
    """All phrases of a block of texts: their hashes, where they stand in ``raw``, and the language of each."""

    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    langs: np.ndarray
    raw: np.ndarray
    names: list[str]
    n_words: np.ndarray


def phrases_of(block: pa.RecordBatch, longest: int) -> Phrases:
    """Every run of one to ``longest`` words inside a piece of text, with equal hashes for equal words in one language."""
    texts = as_texts(block.column("text"))
    texts = Texts(_FOLD[texts.data], texts.offsets)
    named = pc.fill_null(block.column("lang"), UNKNOWN).dictionary_encode()
    langs = as_texts(named.dictionary)
    salt = range_hashes(_BYTE_VALUES[langs.data], langs.offsets[:-1], langs.offsets[1:], _byte_powers)
    words = texts.words()
    lang = np.repeat(named.indices.to_numpy(), words.counts())
    hashes = mix64(words.hashes() ^ salt[lang])
    feeds = np.cumsum(texts.data == 0x0A, dtype=np.int32)
    new = np.zeros(len(hashes) + 1, bool)
    new[words.first] = True
    new[1:-1] |= feeds[words.starts[1:]] > feeds[words.ends[:-1] - 1]
    pieces = np.flatnonzero(new)
    keys, starts, last = [], [], []
    for size in range(1, longest + 1):
        values, begins = sequence_hashes(hashes, pieces, size)
        keys.append(values)
        starts.append(begins)
        last.append(begins + size - 1)
    starts, last = np.concatenate(starts), np.concatenate(last)
    n_words = np.bincount(lang, minlength=len(langs))
    return Phrases(np.concatenate(keys), words.starts[starts], words.ends[last], lang[starts], texts.data, named.dictionary.to_pylist(), n_words)


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in rising order and how often each occurs."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    lead = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    if counts is None:
        return keys[lead], np.diff(np.append(lead, len(keys)))
    return keys[lead], np.add.reduceat(counts, lead) if len(lead) else counts


@dataclass
class Summary:
    """A Misra-Gries summary: a key that occurs more than ``lost`` times has a counter, at most ``lost`` too low."""

    capacity: int
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    lost: int = 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = counted(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        over = len(self.keys) - self.capacity
        if over > 0:
            # Taking the largest count that finds no counter from all others costs each unit of loss capacity + 1 occurrences.
            cut = int(np.partition(self.counts, over - 1)[over - 1])
            kept = self.counts > cut
            self.keys, self.counts, self.lost = self.keys[kept], self.counts[kept] - cut, self.lost + cut

    def frequent(self, min_count: int) -> np.ndarray:
        """The keys that may occur ``min_count`` times."""
        return self.keys[self.counts + self.lost >= min_count]


def _reported(longest: int, partitions: int, gathered: int):
    """Each task's phrases by partition: first how many there are, then how often each occurs."""

    def report(keys: np.ndarray) -> pa.RecordBatch:
        part = (keys >> np.uint64(32)) % np.uint64(partitions)
        keys, counts = counted(part << np.uint64(32) | keys & np.uint64(0xFFFFFFFF))
        cuts = np.searchsorted(keys, np.arange(partitions + 1, dtype=np.uint64) << np.uint64(32))
        spans = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]
        low, times = keys.astype(np.uint32), counts.astype(np.uint32)
        parts = [p for p, _, _ in spans]
        none = [None] * len(spans)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(parts * 2, pa.int32()),
                pa.array([int(counts[a:b].sum()) for _, a, b in spans] + none, pa.int64()),
                pa.array(none + [low[a:b].tobytes() for _, a, b in spans], pa.binary()),
                pa.array(none + [times[a:b].tobytes() for _, a, b in spans], pa.binary()),
            ],
            ["part", "mass", "keys", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for block in blocks(batches):
            waiting.append(phrases_of(block, longest).keys)
            size += len(waiting[-1])
            if size >= gathered:
                yield report(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield report(np.concatenate(waiting))

    return run


def _survivors(min_count: int, gathered: int):
    """Merge the reports of one partition after another; rows arrive by partition, the numbers of phrases first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary, waiting, size = None, 0, None, [], 0

        def places() -> pa.RecordBatch:
            if waiting:
                summary.merge(*map(np.concatenate, zip(*waiting)))
            slots = summary.frequent(min_count).astype(np.int64) % PLACES
            return pa.RecordBatch.from_arrays([pa.array(slots + 1)], ["place"])

        for batch in batches:
            for number, more, keys, counts in zip(*(batch.column(c) for c in ("part", "mass", "keys", "counts"))):
                if number.as_py() != part:
                    if summary:
                        yield places()
                    part, mass, summary, waiting, size = number.as_py(), 0, None, [], 0
                if more.is_valid:
                    mass += more.as_py()
                    continue
                summary = summary or Summary(mass // min_count)
                waiting.append((np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)))
                size += len(waiting[-1][0])
                if size >= max(gathered, summary.capacity):
                    summary.merge(*map(np.concatenate, zip(*waiting)))
                    waiting, size = [], 0
        if summary:
            yield places()

    return run


def _exact_counts(longest: int, marked: np.ndarray, partitions: int, gathered: int):
    """How often each task has the phrases whose places are marked, one row for each language and partition.

    A null phrase stands for all words of a language.
    """

    def count(found: list[Phrases]) -> pa.RecordBatch:
        known: dict[str, int] = {}
        totals, shift, columns = [], 0, ([], [], [], [])
        for one in found:
            code = np.array([known.setdefault(name, len(known)) for name in one.names], np.int64)
            totals.append((code, one.n_words))
            for column, values in zip(columns, (one.keys, one.starts + shift, one.ends + shift, code[one.langs])):
                column.append(values)
            shift += len(one.raw)
        keys, starts, ends, langs = map(np.concatenate, columns)
        keys, first, times = np.unique(keys, return_index=True, return_counts=True)
        part = ((keys >> np.uint64(32)) % np.uint64(partitions)).astype(np.int64)
        group = part * len(known) + langs[first]
        order = np.argsort(group, kind="stable")
        group, first, times = group[order], first[order], times[order]
        raw = np.concatenate([one.raw for one in found]).tobytes()
        texts = [b" ".join(raw[a:b].split()) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        lead = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
        words = np.zeros(len(known), np.int64)
        for code, n in totals:
            words[code] += n
        names, all_parts = list(known), np.concatenate([group[lead] // len(known), np.zeros(len(known), np.int64)])
        cuts = np.concatenate([lead, len(texts) + np.arange(len(known) + 1)])
        return pa.RecordBatch.from_arrays(
            [
                pa.array([names[i] for i in (group[lead] % len(known)).tolist()] + names, pa.string()),
                pa.array(all_parts, pa.int32()),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(texts + [None] * len(known), pa.binary()).cast(pa.string())),
                list_column(np.concatenate([times, words]), cuts, pa.int64()),
            ],
            ["lang", "part", "phrases", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for block in blocks(batches):
            one = phrases_of(block, longest)
            place = one.keys & np.uint64(PLACES - 1)
            kept = np.flatnonzero(marked[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
            one.keys, one.starts, one.ends, one.langs = (v[kept] for v in (one.keys, one.starts, one.ends, one.langs))
            waiting.append(one)
            size += len(kept) + len(one.raw) // 8
            if size >= gathered:
                yield count(waiting)
                waiting, size = [], 0
        if waiting:
            yield count(waiting)

    return run


def _totals(min_count: int, gathered: int):
    """Add up the counts of one language and partition after another; rows arrive in their order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting, size, limit = None, [], 0, gathered

        def added() -> pa.Table:
            return pa.concat_tables(waiting).group_by("phrase").aggregate([("a", "sum")]).rename_columns(["phrase", "a"])

        def frequent() -> list[pa.RecordBatch]:
            table = added()
            table = table.filter(pc.or_(pc.is_null(table["phrase"]), pc.greater_equal(table["a"], min_count)))
            return table.add_column(0, "lang", pa.array([group[0]] * len(table), pa.string())).to_batches()

        for batch in batches:
            for lang, part, phrases, counts in zip(*(batch.column(c) for c in ("lang", "part", "phrases", "counts"))):
                if (lang.as_py(), part.as_py()) != group:
                    if waiting:
                        yield from frequent()
                    group, waiting, size, limit = (lang.as_py(), part.as_py()), [], 0, gathered
                waiting.append(pa.table({"phrase": phrases.values, "a": counts.values}))
                size += len(counts.values)
                if size >= limit:
                    waiting = [added()]
                    size = len(waiting[0])
                    limit = max(gathered, 2 * size)
        if waiting:
            yield from frequent()

    return run


def marked_places(survivors: DataFrame) -> np.ndarray:
    """The bit table of all ``place`` values, which start at 1; its size does not depend on the data."""
    pages = survivors.groupBy(F.bitmap_bucket_number("place").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    table = np.zeros(PLACES // 8, np.uint8)
    for page, bits in pages.toLocalIterator():
        table[(page - 1) * len(bits) : page * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, gathered: int = GATHERED) -> DataFrame:
    """Exact counts ``a`` of all phrases of one to ``longest`` words with ``min_count`` occurrences in their language.

    A row with a null phrase holds the number of all words of a language.
    """
    docs = docs.select("text", "lang")
    partitions = 4 * shuffle_partitions(docs.sparkSession)
    reported = docs.mapInArrow(_reported(longest, partitions, gathered), "part int, mass long, keys binary, counts binary")
    survivors = (
        reported.repartition("part")
        .sortWithinPartitions("part", F.col("mass").asc_nulls_last())
        .mapInArrow(_survivors(min_count, gathered), "place long")
    )
    exact = (
        docs.mapInArrow(
            _exact_counts(longest, marked_places(survivors), partitions, gathered),
            "lang string, part int, phrases array<string>, counts array<long>",
        )
        .repartition("lang", "part")
        .sortWithinPartitions("lang", "part")
        .mapInArrow(_totals(min_count, gathered), "lang string, phrase string, a long")
    )
    return stage(exact, "phrases")


def _joined(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _wide(*factors: str) -> Column:
    """A product of longs that may exceed 64 bits."""
    out = F.lit(1).cast("decimal(1,0)")
    for name in factors:
        out = (out * F.col(name).cast("decimal(18,0)")).cast("decimal(38,0)")
    return out


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = 2000, absorbed: int = 100, gathered: int = GATHERED
) -> DataFrame:
    """The phrases of each language in ``docs`` (text, lang) that hang together best.

    Texts are lower-cased (A-Z) and split into pieces at line ends and the marks
    ``. , ; : ! ?``; a phrase is a run of two to ``longest`` words in one piece.  One
    with ``min_count`` occurrences or more is scored at its weakest cut: 1000 times
    how much more often both parts meet than if words were drawn at random.  Phrases
    that stand inside a longer candidate in ``absorbed`` percent of their occurrences
    or more are left out.  Returns the first ``top`` of each language: lang, rank,
    phrase, a (occurrences), l and r (those of the parts), n (words of the language)
    and score.  Ties go to the more frequent phrase, then in byte order.

    A null language is ``und``; null texts are empty; repeated rows count each time;
    other columns are ignored.  A text of any length is read whole, and an empty
    table gives no phrases.
    """
    counts = frequent_phrases(docs, min_count, longest, gathered)
    known = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    candidates = known.withColumn("words", words).withColumn("size", F.size("words")).where("size > 1")
    cut = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        _joined(F.col("words"), F.lit(1), F.col("k")).alias("left"),
        _joined(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"),
    )
    lefts = known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    rights = known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    totals = counts.where("phrase is null").select("lang", F.col("a").alias("n"))
    parts = cut.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang")
    over = F.expr("thousand_an div lr")
    scored = (
        parts.withColumn("thousand_an", (_wide("a", "n") * 1000).cast("decimal(38,0)"))
        .withColumn("lr", _wide("l", "r"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(over.alias("score"), "k", "l", "r")).alias("cut"))
    )
    sizes = F.sequence(F.lit(2), F.col("size") - 1)
    inner = F.flatten(
        F.transform(sizes, lambda size: F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: _joined(F.col("words"), at, size)))
    )
    whole = (
        candidates.where("size > 2")
        .select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    free = scored.join(whole, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
