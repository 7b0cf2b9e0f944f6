"""Removal of repeated passages by a depth-limited radix sort of text windows.

A passage is repeated if a window of ``WINDOW`` bytes starts in more than one
place of the corpus. Windows are ordered by ever longer parts of their bytes, and
groups of one drop out after each pass, so what is left in the end are exactly the
repeated windows:

1. The first digit of a window is the half-window string in it with the smallest
   hash. Neighbouring windows share it, so a run of them is one row, about one for
   every hundred bytes. A corpus-wide order by leading bytes would need a row for each byte.
2. Runs that agree in all their bytes are repeated as a whole. Other runs that share a
   digit lie at the edges of repeated passages. They are cut into pieces at fixed distances
   from the digit, whose next digit is what all windows of a full piece have in common.
3. Only windows of pieces that share this digit too, and differ, are compared one by one.

Every pass is a grouped count, so a passage that very many documents share is
summed up before it is shuffled. Strings are compared by two hashes of 62 bits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.arrays import prefix_hashes, ragged, slices, span_hashes
from eventide.llm.frames import brief_tables, cut_lineage, fresh

WINDOW = 400
RUNS_AT_ONCE = 4096
#: Windows in a piece of a run; close to the root of their number in a run, which gives the fewest rows.
PIECE = 16
RUN = "array<struct<start: bigint, windows: bigint, digit: bigint, bytes: bigint, anchor: bigint, inner: boolean>>"
PIECES = "array<struct<start: bigint, digit: bigint, bytes: bigint, windows: array<bigint>>>"
PIECE_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("digit", pa.int64()), ("bytes", pa.int64()),
                                 ("windows", pa.list_(pa.int64()))]))
KEPT = "struct<kept: binary, removed: array<struct<start: bigint, length: bigint>>>"


def _lists(sizes: list[np.ndarray], **columns: list[np.ndarray]) -> pa.Array:
    """Lists of structs from each row's size and flat columns."""
    ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
    flat = [pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64)) for parts in columns.values()]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(flat, list(columns)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    padded = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    through = np.minimum.accumulate(padded, axis=1).ravel()
    onward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:len(values) - width + 1], through[width - 1:len(values)])


def window_runs(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one first digit: row, start in it, windows, digit, hash of all bytes, where
    the digit's string starts, and whether it occurs twice in them, so that windows of the run can equal each other."""
    none = np.empty(0, np.int64)
    if len(data) < window:
        return none, none, none, none, none, none, none.astype(bool)
    half, n = window // 2, len(data)
    width = window - half + 1
    sums = prefix_hashes(data)
    strings = span_hashes(sums, np.arange(n - half + 1), np.arange(half, n + 1))
    digits = _sliding_minimum(strings, width)
    sizes = np.diff(bounds)
    long = sizes >= window
    edges = np.zeros(len(digits) + 1, dtype=np.int64)
    edges[bounds[:-1][long]] += 1
    edges[bounds[:-1][long] + sizes[long] - window + 1] -= 1
    inside = np.cumsum(edges[:-1]) > 0
    new = np.ones(len(digits) + 1, dtype=bool)
    new[1:-1] = (digits[1:] != digits[:-1]) | (inside[1:] != inside[:-1])
    new[bounds[:-1][long]] = True
    cuts = np.flatnonzero(new)
    kept = inside[cuts[:-1]]
    start, end = cuts[:-1][kept], cuts[1:][kept]
    twice, anchor = np.zeros(len(start), dtype=bool), np.zeros(len(start), dtype=np.int64)
    for i in range(0, len(start), RUNS_AT_ONCE):
        some = slice(i, i + RUNS_AT_ONCE)
        digit = digits[start[some], None]
        first = start[some] + (strings[start[some, None] + np.arange(width)] == digit).argmax(axis=1)
        last = end[some] - 1 + width - 1 - (
            strings[end[some, None] - 1 + np.arange(width)[::-1]] == digit).argmax(axis=1)
        twice[some], anchor[some] = first != last, first
    row = np.searchsorted(bounds, start, side="right") - 1
    return (row, start - bounds[row], end - start, digits[start].view(np.int64),
            span_hashes(sums, start, end + window - 1).view(np.int64), anchor - bounds[row], twice)


def _runs(window: int) -> Callable[..., Column]:
    @F.arrow_udf(RUN)
    def runs(texts: pa.Array) -> pa.Array:
        sizes, parts = [], []
        for data, bounds in slices(texts):
            row, *rest = window_runs(data, bounds, window)
            sizes.append(np.bincount(row, minlength=len(bounds) - 1))
            parts.append(rest)
        names = "start", "windows", "digit", "bytes", "anchor", "inner"
        return _lists(sizes, **{name: [p[i] for p in parts] for i, name in enumerate(names)})

    return runs.asNondeterministic()


def run_pieces(data: np.ndarray, run: np.ndarray, start: np.ndarray, anchor: np.ndarray, width: np.ndarray,
               window: int) -> tuple[np.ndarray, ...]:
    """Pieces of runs, from each window's run, start, anchor and piece width: first window, digit, hash of all bytes;
    and the hash of each window."""
    if not len(start):
        return start, start, start, start
    piece = (anchor - start) // width
    first = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (run[1:] != run[:-1])]))
    last = np.append(first[1:], len(start)) - 1
    sums = prefix_hashes(data)
    # What the windows of a full piece share, of which this one may be a part.
    shared = anchor[first] - piece[first] * width[first]
    digit = span_hashes(sums, shared, shared - width[first] + 1 + window)
    return (first, digit.view(np.int64), span_hashes(sums, start[first], start[last] + window).view(np.int64),
            span_hashes(sums, start, start + window).view(np.int64))


def _pieces(window: int, width: int) -> Callable[..., Column]:
    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        out, done = [pa.array([], PIECE_TYPE)], 0
        for data, bounds in slices(texts):
            part = wanted.slice(done, len(bounds) - 1)
            done += len(bounds) - 1
            runs, counts = part.flatten(), part.value_lengths().to_numpy()
            first, length, anchor = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            inner = runs.field(3).to_numpy(zero_copy_only=False).astype(bool)
            row = np.repeat(np.arange(len(counts)), counts)
            spread = lambda values: np.repeat(values, length)
            start = ragged(first + bounds[row], length)
            begins, digit, whole, single = run_pieces(data, spread(np.arange(len(row))), start, spread(anchor + bounds[row]),
                                                      spread(np.where(inner, 1, width)), window)
            owner = spread(row)[begins]
            windows = pa.ListArray.from_arrays(pa.array(np.append(begins, len(start)).astype(np.int32)), pa.array(single))
            found = pa.StructArray.from_arrays([
                pa.array(start[begins] - bounds[owner]), pa.array(digit), pa.array(whole), windows], fields=list(PIECE_TYPE.value_type))
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(counts)))]).astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(ends), found).cast(PIECE_TYPE))
        return pa.concat_arrays(out)

    return pieces.asNondeterministic()


def _cut(window: int) -> Callable[..., Column]:
    @F.arrow_udf(KEPT)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, sizes, starts, lengths, done = [], [], [], [], 0
        for data, bounds in slices(texts):
            part = spans.slice(done, len(bounds) - 1)
            done += len(bounds) - 1
            runs, counts = part.flatten(), part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            first, windows = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            first = first + np.repeat(bounds[:-1], counts)
            depth = np.bincount(first, minlength=len(data) + 1) - np.bincount(
                first + windows + window - 1, minlength=len(data) + 1)
            covered = np.cumsum(depth[:-1]) > 0
            kept += [data[a:b][~covered[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])]
            # Runs of removed bytes, ended by each row's end.
            change = np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))
            edge = np.zeros(len(data) + 1, dtype=bool)
            edge[bounds[1:-1]] = True
            both = edge[:-1] & covered & np.concatenate([[False], covered[:-1]])
            start = np.flatnonzero((change[:-1] > 0) | both)
            end = np.flatnonzero((change < 0) | np.append(both, False))
            row = np.searchsorted(bounds, start, side="right") - 1
            sizes.append(np.bincount(row, minlength=len(bounds) - 1))
            starts.append(start - bounds[row])
            lengths.append(end - start)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), _lists(sizes, start=starts, length=lengths)], ["kept", "removed"])

    return cut.asNondeterministic()


def _repeated(texts: DataFrame, window: int, brief: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Where repeated windows start: ``row``, ``start`` and how many follow each other."""
    runs = brief(texts.select("row", F.explode(_runs(window)(F.col("text"))).alias("run")).select("row", "run.*"))
    contents = brief(runs.groupBy("digit", "bytes").agg(
        F.count("*").alias("copies"), F.max("inner").alias("inner"),
        F.min(F.struct("row", "start", "windows", "anchor")).alias("first")))
    shared = contents.groupBy("digit").agg(F.count("*").alias("n"), F.max("inner").alias("inner")).where("n > 1 OR inner")
    whole = runs.join(contents.where("copies > 1"), ["digit", "bytes"], "left_semi").select("row", "start", "windows")
    # One run of each content stands for all its copies. Where a digit can stand twice in a window, pieces are single windows.
    edges = contents.select("digit", "first").join(shared, "digit").groupBy("first.row").agg(
        F.collect_list(F.struct("first.start", "first.windows", "first.anchor", "inner")).alias("wanted"))
    pieces = brief(texts.join(edges, "row").select("row", F.explode(
        _pieces(window, PIECE)(F.col("text"), F.col("wanted"))).alias("piece")).select("row", "piece.*"))
    contents = brief(pieces.groupBy("digit", "bytes").agg(F.count("*").alias("copies")))
    equal = pieces.join(contents.where("copies > 1"), ["digit", "bytes"], "left_semi").select(
        "row", "start", F.size("windows").cast("long").alias("windows"))
    differ = contents.groupBy("digit").agg(F.count("*").alias("n")).where("n > 1")
    single = brief(pieces.join(differ, "digit", "left_semi").select(
        "row", "start", "digit", F.posexplode("windows").alias("place", "hash")))
    again = single.groupBy("digit", "hash").agg(F.count("*").alias("n")).where("n > 1")
    return whole.unionByName(equal).unionByName(single.join(again, ["digit", "hash"], "left_semi").select(
        "row", (F.col("start") + F.col("place")).alias("start"), F.lit(1).cast("long").alias("windows")))


def remove_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id", repeats: str = "repeats",
                   window: int = WINDOW) -> DataFrame:
    """Every document with the bytes that are left of it and the spans removed from it in ``repeats``.

    Removed is each byte inside a string of ``window`` bytes that also starts
    elsewhere, in the same text or another one; every copy goes, the first too.
    Matches are found in the input and never cross texts. Null texts count as empty,
    texts shorter than the window stay whole, and repeated rows are copies like any
    other. What is left can end inside a character, so it is binary. A column named
    like ``repeats`` is replaced, others pass through.
    """
    row, spans = fresh(documents, "row"), fresh(documents, "spans")
    placed = documents.withColumn(row, F.xxhash64(key, text))
    texts = placed.select(F.col(row).alias("row"), F.col(text).alias("text"))
    with brief_tables(documents.sparkSession) as brief:
        found = cut_lineage(_repeated(texts, window, brief).groupBy("row").agg(
            F.collect_list(F.struct("start", "windows")).alias("spans")))
    return placed.join(found.select(F.col("row").alias(row), F.col("spans").alias(spans)), row, "left").withColumn(
        repeats, _cut(window)(F.col(text), F.col(spans))).drop(row, spans)


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeated passages, in how many spans, and a digest of the rest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    removed = F.col("repeats.removed")
    return remove_repeats(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(removed, F.lit(0).cast("long"), lambda n, span: n + span.length).alias("n_removed"),
        F.size(removed).cast("long").alias("n_spans"), F.sha2(F.col("repeats.kept"), 256).alias("kept_sha256"))
