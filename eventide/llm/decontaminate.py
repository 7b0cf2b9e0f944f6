"""Benchmark decontamination by suffix arrays over the training text.

Each slice of documents gets a suffix array over its words. Every suffix of a
benchmark item that begins a window of ``window`` words is looked up in it by
binary search, which gives all places of that window at once; a found place is
then extended to the longest verbatim match. Documents are never shuffled: the
benchmark travels to them, in blocks of bounded size.

Only runs of benchmark vocabulary long enough to hold a window enter the suffix
array, as no other suffix can match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.arrays import ALPHANUMERIC, lower, prefix_hashes, ragged, slices, span_hashes, words
from eventide.llm.frames import cut_lineage, fresh

WINDOW = 13
BLOCK_BYTES = 32 << 20
FOUND = "struct<n_words: bigint, matches: array<struct<word: bigint, words: bigint, item_id: string>>>"


def _hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = lower(data)
    starts, ends, rows = words(data, bounds, ALPHANUMERIC)
    return span_hashes(prefix_hashes(data), starts, ends), rows


def _separated(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Word ids with a zero before each row and one at the end."""
    spread = np.zeros(len(ids) + len(rows), dtype=np.int64)
    spread[np.arange(len(ids)) + np.repeat(np.arange(1, len(rows)), np.diff(rows))] = ids
    return spread


@dataclass
class Passages:
    """A block of benchmark items: their words as ids, and where their windows start."""

    vocabulary: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[str | None, str | None]], window: int) -> Passages:
        parts = [_hashed_words(*part) for part in slices(pa.array([text for _, text in rows], pa.string()), 1 << 62)]
        hashes, bounds = parts[0] if parts else (np.empty(0, np.uint64), np.zeros(1, np.int64))
        vocabulary, ids = np.unique(hashes, return_inverse=True)
        sizes = np.diff(bounds)
        windows = np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0)
        return cls(vocabulary, _separated(ids + 1, bounds),
                   ragged(bounds[:-1] + np.arange(1, len(bounds)), windows),
                   np.repeat(np.minimum(sizes, window), windows),
                   np.repeat(np.array([item for item, _ in rows], dtype=object), windows))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their next ``depth`` ids, by doubling the compared length."""
    rank, span = text, 1
    while span < depth:
        following = np.concatenate([rank[span:], np.zeros(min(span, len(rank)), dtype=np.int64)])
        rank = np.unique(rank * (rank.max() + 1) + following, return_inverse=True)[1]
        span *= 2
    return np.argsort(rank, kind="stable")


def _search(text: np.ndarray, order: np.ndarray, passages: Passages, after: bool) -> np.ndarray:
    """For each window, the first suffix that is not below it or, with ``after``, the first above it."""
    depth = np.arange(passages.lengths.max())
    inside = depth < passages.lengths[:, None]
    wanted = np.where(inside, passages.text[np.minimum(passages.starts[:, None] + depth, len(passages.text) - 1)], 0)
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        found = np.where(inside, text[np.minimum(order[middle][:, None] + depth, len(text) - 1)], 0)
        column = (found != wanted).argmax(axis=1)[:, None]
        difference = np.take_along_axis(found - wanted, column, axis=1)[:, 0]
        up = (low < high) & ((difference <= 0) if after else (difference < 0))
        high = np.where((low < high) & ~up, middle, high)
        low = np.where(up, middle + 1, low)
    return low


def find_matches(data: np.ndarray, bounds: np.ndarray, passages: Passages) -> tuple[np.ndarray, ...]:
    """Words of each row, and row, first word, length and window number of each longest match."""
    hashes, rows = _hashed_words(data, bounds)
    none = np.empty(0, np.int64)
    if not len(passages.starts) or not len(hashes):
        return np.diff(rows), none, none, none, none
    at = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
    spread = _separated(np.where(passages.vocabulary[at] == hashes, at + 1, 0), rows)
    gaps = np.flatnonzero(spread == 0)
    runs = np.diff(gaps)
    kept = np.flatnonzero(runs > passages.lengths.min())
    if not len(kept):
        return np.diff(rows), none, none, none, none
    places = np.append(ragged(gaps[kept], runs[kept]), gaps[-1])
    text = spread[places]
    order = suffix_array(text, int(passages.lengths.max()))
    first, last = _search(text, order, passages, after=False), _search(text, order, passages, after=True)
    window = np.repeat(np.arange(len(first)), last - first)
    start = order[ragged(first, last - first)]
    item_start = passages.starts[window]
    # A place whose previous words agree too belongs to a match that starts earlier.
    fresh_match = (text[start - 1] != passages.text[item_start - 1]) | (text[start - 1] == 0)
    window, start, item_start = window[fresh_match], start[fresh_match], item_start[fresh_match]
    length = passages.lengths[window].copy()
    growing = np.arange(len(length))
    while len(growing):
        following = text[start[growing] + length[growing]]
        growing = growing[(following != 0) & (following == passages.text[item_start[growing] + length[growing]])]
        length[growing] += 1
    row_starts = rows + np.arange(1, len(rows) + 1)
    row = np.searchsorted(row_starts, places[start], side="right") - 1
    return np.diff(rows), row, places[start] - row_starts[row], length, window


def _find(passages: Passages, column: pa.Array) -> pa.Array:
    counts, sizes, lists = [], [np.zeros(1, np.int64)], []
    for data, bounds in slices(column):
        n_words, row, word, length, found = find_matches(data, bounds, passages)
        order = np.lexsort((found, word, row))
        counts.append(n_words)
        sizes.append(np.bincount(row, minlength=len(n_words)))
        lists.append((word[order], length[order], passages.items[found[order]]))
    word, length, items = (np.concatenate([p[i] for p in lists]) if lists else [] for i in range(3))
    matches = pa.StructArray.from_arrays(
        [pa.array(word, pa.int64()), pa.array(length, pa.int64()), pa.array(items, pa.string())],
        ["word", "words", "item_id"])
    return pa.StructArray.from_arrays([
        pa.array(np.concatenate(counts) if counts else [], pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), matches)],
        ["n_words", "matches"])


def _finder(passages: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return _find(passages.value, texts)

    # Marked so that filters and projections on the result do not search again.
    return find.asNondeterministic()


def find_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", found: str = "contamination", window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with its word count and its longest verbatim matches with benchmark items in ``found``.

    Words are runs of ASCII letters and digits and of anything beyond ASCII, A-Z
    lower-cased. A match has its first word (from 0), its length in words and the
    item's id; each holds at least ``window`` words, or all of a shorter item.
    Texts that are null or without words match nothing, on either side. An item
    with a null id matches under a null id. Repeated documents are judged each on
    their own and repeated items give a match each. Other columns pass through.

    The benchmark is collected in blocks of about ``block_bytes`` of text. Between
    blocks the documents are written out, so that a worker holds one block.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    column = fresh(documents, "found_part")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        part = _finder(spark.sparkContext.broadcast(Passages.of([tuple(r) for r in rows], window)))(F.col(text))
        if block == 0:
            documents = documents.withColumn(found, part)
        else:
            documents = cut_lineage(documents).withColumn(column, part).withColumn(found, F.struct(
                F.col(found).n_words.alias("n_words"),
                F.array_sort(F.concat(F.col(found).matches, F.col(column).matches)).alias("matches"))).drop(column)
    return documents


def hit_words(matches: Column) -> Column:
    """How many words lie inside matches, which are sorted by their first word."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(matches, start, lambda seen, m: F.struct(
        (seen.n + F.greatest(F.lit(0), m.word + m.words - F.greatest(seen.end, m.word))).alias("n"),
        F.greatest(seen.end, m.word + m.words).alias("end")), lambda seen: seen.n)


def is_contaminated(found: Column) -> Column:
    """True where benchmark passages cover at least a twentieth of the words."""
    hit = hit_words(found.matches)
    return (hit > 0) & (20 * hit >= found.n_words)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **names) -> DataFrame:
    """The documents without those that benchmark passages cover by a twentieth or more."""
    found = fresh(documents, "contamination")
    return find_passages(documents, benchmark, found=found, **names).where(
        ~is_contaminated(F.col(found))).drop(found)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the items they come from, and the verdict."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    matches = F.col("contamination.matches")
    items = F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.item_id)))
    return found.select(
        "doc_id", F.col("contamination.n_words").alias("n_words"), hit_words(matches).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated(F.col("contamination")).alias("contaminated"),
        F.array_max(F.transform(matches, lambda m: m.words)).alias("longest_match"))
