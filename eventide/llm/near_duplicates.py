"""Near-duplicate documents: all pairs of a Jaccard similarity of 0.75 or more, and the groups they form.

Each text is a sorted array of hashed five-word shingles. Two sets this similar
share one of the first quarter of their shingles in any fixed order, so documents
meet in tiles, one for each such shingle. The order puts common shingles last,
which keeps tiles small; it does not change the result.

First every document is compared with one other of its tiles. That joins groups
of copies by as many links as they have members. Documents beside a group that they
are not in are then compared with the closest of the members that they meet, another
one in each tile, which joins copies that differ from the first partner only. Last,
the tiles that still hold documents of different groups are compared in full, within
bands of size in which the similarity is possible. Pairs that share one of their
first two shingles, as most similar ones do, are made in its tile alone and not in
each tile that they share. In all steps bit counts of hashed
bitmaps bound the overlap from above, and pairs that could be similar are settled by
intersecting their sorted arrays. Pairs inside a known group are never made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.arrays import UNSPACED, lower, prefix_hashes, ragged, slices, span_hashes, words
from eventide.llm.frames import brief_tables, cut_lineage, fresh

SHINGLE_WORDS = 5
#: Two documents link when 100 * shared >= SIMILAR_PERCENT * all shingles of both.
SIMILAR_PERCENT = 75
#: Sets this similar differ in no larger share of their shingles; the last term allows for rounding.
WIDEST_GAP = (100 - SIMILAR_PERCENT) / (100 + SIMILAR_PERCENT) + 1e-12
#: A bitmap has at least this many bits, and as many as its set has shingles, rounded up to a power of two.
LEAST_BITS = 512
#: How many common shingles come last, and in how many of the documents read together they must be.
COMMON_SHINGLES = 100_000
COMMON_SHARE = 0.005
TILES_PER_PARTITION = 8
#: Shingles that are sorted at a time when arrays are intersected, unless one pair has more.
VALUES_AT_ONCE = 1 << 20

SKETCH = "struct<n: bigint, set: bigint, first: bigint, second: bigint, bits: array<bigint>>"


def shingle_sets(data: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles in order, common ones last, one row after the other, and their numbers."""
    data = lower(data)
    starts, ends, rows = words(data, bounds, UNSPACED)
    spoken = span_hashes(prefix_hashes(data), starts, ends)
    sizes = np.diff(rows)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS, 0) + 1, 0)
    first, row = ragged(rows[:-1], counts), np.repeat(np.arange(len(sizes)), counts)
    found = span_hashes(prefix_hashes(spoken), first, first + np.minimum(sizes[row], SHINGLE_WORDS)) >> np.uint64(1)
    if len(common):
        at = np.minimum(np.searchsorted(common, found), len(common) - 1)
        found |= (common[at] == found).astype(np.uint64) << np.uint64(63)
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.bincount(row[new], minlength=len(sizes))


def _longs(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                    pa.array(values.view(np.int64)))


def _tiled(sizes: np.ndarray) -> np.ndarray:
    """How many of its first shingles put a set of each size into tiles."""
    return np.where(sizes > 0, sizes - -(-SIMILAR_PERCENT * sizes // 100) + 1, 0)


def _set_hashes(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return span_hashes(prefix_hashes(found), ends - sizes, ends)


def _each_slice(texts: pa.Array, common: Broadcast, kind: pa.DataType,
                make: Callable[[np.ndarray, np.ndarray], pa.Array]) -> pa.Array:
    parts = [make(*shingle_sets(data, bounds, common.value)) for data, bounds in slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def _common_shingles(texts: DataFrame) -> np.ndarray:
    """The most common shingles: a fixed number at most, which only decides the order of shingles."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_sets(data, bounds, np.empty(0, np.uint64))[0] for data, bounds in slices(batch.column(0))]
            values, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint64),) * 2
            often = counts >= max(8, COMMON_SHARE * batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["shingle", "n"])

    top = texts.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(
        F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)
    return np.sort(np.array([r.shingle for r in top.collect()], dtype=np.int64)).view(np.uint64)


def _sketch(common: Broadcast) -> Callable[[Column], Column]:
    kind = pa.struct([("n", pa.int64()), ("set", pa.int64()), ("first", pa.int64()), ("second", pa.int64()),
                      ("bits", pa.list_(pa.int64()))])

    def make(found: np.ndarray, sizes: np.ndarray) -> pa.Array:
        width = 1 << np.ceil(np.log2(np.maximum(sizes, LEAST_BITS))).astype(np.int64)
        bit = np.repeat(np.cumsum(width) - width, sizes) + (found & (np.repeat(width, sizes) - 1).astype(np.uint64)).astype(np.int64)
        odd = np.bincount(bit, minlength=width.sum()) % 2
        bits = np.packbits(odd.astype(np.uint8)).view(np.uint64)
        leading, start = np.append(found, np.uint64(0)).view(np.int64), np.cumsum(sizes) - sizes
        return pa.StructArray.from_arrays([
            pa.array(sizes.astype(np.int64)), pa.array(_set_hashes(found, sizes).view(np.int64)),
            pa.array(leading[start]), pa.array(leading[start + (_tiled(sizes) > 1)]),
            _longs(bits, width // 64)], fields=list(kind))

    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        return _each_slice(texts, common, kind, make)

    return sketch.asNondeterministic()


def _tiles(texts: DataFrame, common: Broadcast) -> DataFrame:
    """A row for each distinct set and shingle of its first quarter."""
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, bounds in slices(batch.column(0)):
                found, sizes = shingle_sets(data, bounds, common.value)
                sets, first = np.unique(_set_hashes(found, sizes), return_index=True)
                starts, n = (np.cumsum(sizes) - sizes)[first], sizes[first]
                quarter = _tiled(n)
                yield pa.RecordBatch.from_arrays([
                    pa.array(found[ragged(starts, quarter)].view(np.int64)),
                    pa.array(np.repeat(sets, quarter).view(np.int64))], ["shingle", "set"])

    return texts.select("text").mapInArrow(postings, "shingle bigint, set bigint")


def _arrays(common: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf("array<bigint>")
    def arrays(texts: pa.Array) -> pa.Array:
        return _each_slice(texts, common, pa.list_(pa.int64()), _longs)

    return arrays.asNondeterministic()


def shared_values(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many values two sorted arrays without repeats have in common; pairs are worked off in slices of bounded length."""
    lengths = [side.value_lengths().to_numpy() for side in (left, right)]
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths[0] + lengths[1]) // VALUES_AT_ONCE, prepend=0))
    bounds = np.unique(np.concatenate([[0], cuts, [len(left)]]))
    counts = [np.empty(0, np.int64)]
    for first, last in zip(bounds, bounds[1:]):
        sides = [side.slice(first, last - first) for side in (left, right)]
        value = np.concatenate([side.flatten().to_numpy() for side in sides])
        pair = np.concatenate([np.repeat(np.arange(last - first, dtype=np.int32), n[first:last]) for n in lengths])
        order = np.lexsort((value, pair))
        value, pair = value[order], pair[order]
        same = (value[1:] == value[:-1]) & (pair[1:] == pair[:-1])
        counts.append(np.bincount(pair[1:][same], minlength=last - first))
    return pa.array(np.concatenate(counts), pa.int64())


class Bitmaps:
    """Parities of hashed shingles. A bit can only differ where the sets do, so differing bits bound the overlap.

    A larger bitmap is folded onto a smaller one's size, which gives the one it would have had.
    """

    def __init__(self, bits: pa.Array, n: np.ndarray) -> None:
        self.words = bits.flatten().to_numpy().view(np.uint64)
        self.widths = bits.value_lengths().to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.widths) - self.widths
        self.n = n

    def gaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The share of shingles in which each pair of rows differs at least."""
        differ = np.zeros(len(a), dtype=np.int64)
        least = np.minimum(self.widths[a], self.widths[b])
        for width in np.unique(least):
            pairs = np.flatnonzero(least == width)
            folded = np.zeros((len(pairs), width), dtype=np.uint64)
            for side in (a[pairs], b[pairs]):
                for part in range(self.widths[side].max() // width):
                    rows = np.flatnonzero(self.widths[side] > part * width)
                    folded[rows] ^= self.words[self.starts[side[rows], None] + part * width + np.arange(width)]
            differ[pairs] = np.bitwise_count(folded).sum(axis=1, dtype=np.int64)
        return differ / (self.n[a] + self.n[b])

    def possible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of rows can be similar."""
        return self.gaps(a, b) <= WIDEST_GAP


def sketch_gaps(left: pa.Array, right: pa.Array) -> pa.Array:
    """The gaps between sketches, structs of ``n`` and ``bits``; null where the sets cannot be similar."""
    sides = pa.concat_arrays([left, right])
    bitmaps, rows = Bitmaps(sides.field("bits"), sides.field("n").to_numpy()), np.arange(len(left))
    gaps = bitmaps.gaps(rows, rows + len(left))
    return pa.array(gaps, mask=gaps > WIDEST_GAP)


def _partners(met: DataFrame, sketches: DataFrame, best: Column) -> DataFrame:
    """Each ``set`` as ``a`` with one ``other`` that it has met and may be similar to, the ``best``, as ``b``."""
    sketch = F.struct("n", "bits")
    return met.join(sketches.select("set", sketch.alias("left")), "set").join(
        sketches.select(F.col("set").alias("other"), sketch.alias("right")), "other").select(
        "set", "other", "tiles", F.arrow_udf(sketch_gaps, "double").asNondeterministic()(
            F.col("left"), F.col("right")).alias("gap")).where("gap IS NOT NULL").groupBy(F.col("set").alias("a")).agg(
        F.max_by("other", best).alias("b"))


def _similar(pairs: DataFrame, texts: DataFrame, sketches: DataFrame, common: Broadcast) -> DataFrame:
    """The pairs ``a``, ``b`` of sets that are similar, by their whole arrays."""
    with brief_tables(texts.sparkSession) as brief:
        pairs = brief(pairs)
        wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
        arrays = brief(texts.join(sketches.join(wanted, "set").select("set", "row"), "row").select(
            "set", _arrays(common)(F.col("text")).alias("shingles")))
        both = pairs.join(arrays.select(F.col("set").alias("a"), F.col("shingles").alias("left")), "a").join(
            arrays.select(F.col("set").alias("b"), F.col("shingles").alias("right")), "b")
        shared = F.arrow_udf(shared_values, "bigint").asNondeterministic()(F.col("left"), F.col("right"))
        return cut_lineage(both.select("a", "b", (F.size("left") + F.size("right")).alias("sizes"), shared.alias("shared")).where(
            (100 + SIMILAR_PERCENT) * F.col("shared") >= SIMILAR_PERCENT * F.col("sizes")).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """Every linked ``set`` with the smallest one it is connected to as ``group``."""
    both = cut_lineage(links.select(F.col("a").alias("set"), F.col("b").alias("other")).union(links.select("b", "a")).distinct())
    groups = cut_lineage(both.groupBy("set").agg(F.least("set", F.min("other")).alias("group")))
    while True:
        near = both.join(groups.select(F.col("set").alias("other"), "group"), "other").groupBy("set").agg(
            F.min("group").alias("near"))
        lowered = groups.join(near, "set").select("set", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        # A group is itself a set with a group, which may be smaller still.
        further = groups.select(F.col("set").alias("group"), F.col("group").alias("next"))
        moved = cut_lineage(lowered.join(further, "group", "left").select(
            "set", "old", F.least("group", F.coalesce("next", "group")).alias("group")))
        groups = moved.select("set", "group")
        if moved.where("old <> group").isEmpty():
            return groups


def _made_elsewhere(shingle: np.ndarray, leading: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows share a leading shingle whose tile is not this one.

    Both sets of a pair are in the tiles of all their leading shingles, so the pair
    is made in that of the first one that they share.
    """
    elsewhere, settled = np.zeros(len(a), dtype=bool), np.zeros(len(a), dtype=bool)
    for own in leading:
        shared = (own[a] == leading[0][b]) | (own[a] == leading[1][b])
        elsewhere |= shared & ~settled & (own[a] != shingle[a])
        settled |= shared
    return elsewhere


def _compare_tiles(tiles: pa.Table) -> pa.Table:
    """Possible pairs of different groups within each shingle's tile."""
    columns = np.stack([tiles[c].to_numpy() for c in ("shingle", "set", "group", "n", "first", "second")])
    order = np.lexsort((columns[3], columns[0]))
    shingle, sets, group, n, *leading = columns[:, order]
    bitmaps = Bitmaps(tiles["bits"].combine_chunks().take(pa.array(order)), n)
    left, found, step = np.arange(len(n)), [np.empty((0, 2), np.int64)], 0
    while len(left):
        step += 1
        left = left[left + step < len(n)]
        right = left + step
        # Sorted by size: once a partner is too large, all later ones are.
        banded = (shingle[left] == shingle[right]) & (100 * n[left] >= SIMILAR_PERCENT * n[right])
        left, right = left[banded], right[banded]
        apart = np.flatnonzero(group[left] != group[right])
        apart = apart[bitmaps.possible(left[apart], right[apart])]
        apart = apart[~_made_elsewhere(shingle, leading, left[apart], right[apart])]
        found.append(np.stack([sets[left[apart]], sets[right[apart]]], axis=1))
    pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_duplicate_groups(documents: DataFrame, text: str = "text", key: str = "doc_id",
                          shingles: str = "n_shingles", group: str = "component_id") -> DataFrame:
    """Every document with the size of its shingle set and the smallest ``key`` in its group.

    Words are runs without ASCII white space, A-Z lower-cased; a text of fewer than
    five has one shingle of all its words. Texts that are null or without words link
    with nothing and form groups of their own. Two documents are in one group if a
    chain of links connects them; repeated rows link like any equal texts. A null
    key counts only where its group has no other. Columns named like the results are
    replaced, others pass through.
    """
    spark = documents.sparkSession
    row, found = fresh(documents, "row"), fresh(documents, "sketch")
    keyed = documents.withColumn(row, F.xxhash64(key, text))
    texts = keyed.select(F.col(row).alias("row"), F.col(text).alias("text"))
    common = spark.sparkContext.broadcast(_common_shingles(texts))
    members = cut_lineage(keyed.select(F.col(key).alias("key"), F.col(row).alias("row"), _sketch(common)(
        F.col(text)).alias("sketch")).select("key", "row", "sketch.*"))
    sketches = cut_lineage(members.where("n > 0").groupBy("set").agg(
        F.min("row").alias("row"), *(F.first(c).alias(c) for c in ("n", "first", "second", "bits"))))

    # One shuffle of the tiles serves both sides of this join.
    tiles = _tiles(texts, common).repartition("shingle")
    pivots = tiles.groupBy("shingle").agg(F.min("set").alias("pivot"), F.max("set").alias("last")).where("pivot < last")
    shared = cut_lineage(tiles.join(pivots.drop("last"), "shingle").distinct())
    first = shared.where("set <> pivot").groupBy("set", F.col("pivot").alias("other")).agg(F.count("*").alias("tiles"))
    links = _similar(_partners(first, sketches, F.struct("tiles", "other")), texts, sketches, common)

    grouped = shared.select("shingle", "set").join(components(links), "set", "left")
    members_met = grouped.where("group IS NOT NULL").groupBy("shingle").agg(
        F.min_by(F.struct(F.col("set").alias("other"), F.col("group").alias("beside")),
                 F.xxhash64("shingle", "set")).alias("met")).select("shingle", "met.*")
    second = grouped.join(members_met, "shingle").where("NOT group <=> beside").groupBy("set", "other").agg(
        F.count("*").alias("tiles"))
    links = cut_lineage(links.union(_similar(
        _partners(second, sketches, F.struct(-F.col("gap"), "other")), texts, sketches, common)))

    grouped = shared.select("shingle", "set").join(components(links), "set", "left").withColumn(
        "group", F.coalesce("group", "set"))
    mixed = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    buckets = TILES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = grouped.join(mixed, "shingle", "left_semi").join(sketches.drop("row"), "set").groupBy(
        F.pmod("shingle", F.lit(buckets)).alias("bucket")).applyInArrow(_compare_tiles, "a bigint, b bigint").distinct()
    groups = components(links.union(_similar(pairs, texts, sketches, common)))

    placed = members.join(groups, "set", "left").withColumn("group", F.when(F.col("n") > 0, F.coalesce("group", "set")))
    smallest = placed.where("n > 0").groupBy("group").agg(F.min("key").alias("smallest"))
    result = placed.join(smallest, "group", "left").select(F.col("row").alias(row), F.struct(
        "n", F.coalesce("smallest", "key").alias("smallest")).alias(found)).dropDuplicates([row])
    return keyed.join(result, row).withColumns(
        {shingles: F.col(found).n, group: F.col(found).smallest}).drop(row, found)


def keep_one_of_each(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without near duplicates: the one with the smallest key of each group stays.

    Rows that repeat both key and text stay or go together.
    """
    shingles, group = fresh(documents, "n_shingles"), fresh(documents, "component_id")
    found = near_duplicate_groups(documents, text, key, shingles, group)
    return found.where(F.col(group).eqNullSafe(F.col(key))).drop(shingles, group)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of distinct shingles and its group of near duplicates."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id")
