"""Byte-level BPE: whole texts to token ids and back.

A text is split by the vocabulary's pattern and each piece merged on its own.
The pair ranks of a piece lie in a segment tree over its byte positions whose
root holds the lowest rank; going down to the left wherever the left half has
that rank finds its leftmost place. A merge changes two or three leaves, each a
logarithmic update. Pieces of a similar length are merged side by side, one
tree per row of an array, and each distinct piece is merged once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from eventide.llm.arrays import prefix_hashes, ragged, slices, span_hashes

#: The split pattern of the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = np.int32(2**31 - 1)
KEPT_PIECES = 400_000
TOKENS_AT_ONCE = 1 << 20
CELLS_AT_ONCE = 1 << 18


class Vocabulary:
    """Token bytes by id, and the id that each pair of adjacent tokens merges into."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        by_id = dict(zip(ranks.values(), ranks))
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs = np.array([p for p, _ in pairs] + [2**63 - 1], dtype=np.int64)
        self.merged = np.array([r for _, r in pairs] + [NO_PAIR], dtype=np.int32)

    @staticmethod
    def parse(lines: bytes) -> dict[bytes, int]:
        """Token bytes and ranks from the lines of a rank file."""
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}

    @classmethod
    def read(cls, lines: bytes) -> Vocabulary:
        return cls(cls.parse(lines))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], NO_PAIR)


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all pieces, and where each piece's ids start and how many they are."""
    found, done = [np.empty(0, np.int32)], 0
    starts, counts = np.zeros((2, len(pieces)), dtype=np.int64)
    lengths = np.array([len(p) for p in pieces], dtype=np.int64)
    widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
    for width in np.unique(widths):
        same = np.flatnonzero(widths == width)
        step = max(1, CELLS_AT_ONCE // int(width))
        for i in range(0, len(same), step):
            rows = same[i:i + step]
            ids, counts[rows] = _merge_rows([pieces[r] for r in rows], lengths[rows], int(width), vocabulary)
            starts[rows] = done + np.cumsum(counts[rows]) - counts[rows]
            found.append(ids)
            done += len(ids)
    return np.concatenate(found), starts, counts


def _merge_rows(pieces: list[bytes], lengths: np.ndarray, width: int,
                vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    n = len(pieces)
    inside = np.arange(width) < lengths[:, None]
    ids = np.full((n, width), -1, dtype=np.int32)
    ids[inside] = vocabulary.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    # The live neighbours of each position; ``width`` stands for none.
    after = np.where(np.arange(1, width + 1) < lengths[:, None], np.arange(1, width + 1), width).astype(np.int32)
    before = np.broadcast_to(np.arange(-1, width - 1, dtype=np.int32), (n, width)).copy()
    tree = np.full((n, 2 * width), NO_PAIR, dtype=np.int32)
    paired = inside[:, 1:]
    tree[:, width:-1][paired] = vocabulary.pair_ranks(ids[:, :-1][paired], ids[:, 1:][paired])
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2

    def update(rows: np.ndarray, at: np.ndarray, ranks: np.ndarray | np.int32) -> None:
        node = at + width
        tree[rows, node] = ranks
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def repair(rows: np.ndarray, left: np.ndarray) -> None:
        right = after[rows, left]
        update(rows, left, np.where(right < width, vocabulary.pair_ranks(
            ids[rows, left], ids[rows, np.minimum(right, width - 1)]), NO_PAIR))

    rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
    while len(rows):
        lowest, node = tree[rows, 1], np.ones(len(rows), dtype=np.int64)
        while node[0] < width:
            node = 2 * node
            node += tree[rows, node] != lowest
        left = node - width
        right = after[rows, left]
        ids[rows, left], ids[rows, right] = lowest, -1
        update(rows, right, NO_PAIR)
        beyond = after[rows, right]
        after[rows, left] = beyond
        more = beyond < width
        before[rows[more], beyond[more]] = left[more]
        repair(rows, left)
        previous = before[rows, left]
        more = previous >= 0
        if more.any():
            repair(rows[more], previous[more])
        rows = rows[tree[rows, 1] != NO_PAIR]
    live = ids >= 0
    return ids[live], live.sum(axis=1)


def _classes() -> np.ndarray:
    """For each code point: 0 white space, 1 letter, 2 number, 3 anything else."""
    table = np.full(0x110000, 3, dtype=np.uint8)
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            table[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return table


def split_pieces(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``PATTERN`` splits rows of UTF-8 text: byte bounds of all pieces, and each row's bounds among them."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    at = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
    rows = np.searchsorted(at, bounds)
    kind = np.concatenate([classes[points], [0, 0, 0]])
    points = np.concatenate([points, [0, 0, 0]])
    row_start = np.zeros(len(kind), dtype=bool)
    row_start[rows] = True
    start = row_start.copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last white space before a word is a piece of its own, or part of the word's if it is a blank.
    last = np.flatnonzero((kind[:-1] == 0) & (kind[1:] != 0) & ~row_start[1:])
    start[last] = True
    start[last[points[last] == 32] + 1] = False
    # Contractions: an apostrophe that starts a piece, with one or two letters of the same row.
    quote = np.flatnonzero((points[:-3] == 39) & start[:-3] & ~row_start[1:-2])
    one, two = points[quote + 1], np.where(row_start[quote + 2], 0, points[quote + 2])
    pair = (two == 101) & ((one == 114) | (one == 118)) | (one == 108) & (two == 108)
    short = quote[np.isin(one, [ord(c) for c in "stmd"])]
    start[np.concatenate([short, quote[pair]]) + 1] = False
    start[short + 2] = start[quote[pair] + 3] = True
    starts = np.flatnonzero(start[:len(at) - 1])
    return np.append(at[starts], at[-1]), np.searchsorted(starts, rows)


class Encoder:
    """Encodes columns of text, keeping the ids of some ``KEPT_PIECES`` pieces between calls.

    Pieces are told apart by 64-bit hashes of their bytes.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.classes = _classes()
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.starts = self.counts = np.empty(0, np.int64)
        self.pool = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has; a null has none."""
        ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        for data, bounds in slices(texts):
            pieces, rows = split_pieces(data, bounds, self.classes)
            hashes = span_hashes(prefix_hashes(data), pieces[:-1], pieces[1:])
            distinct, first, codes = np.unique(hashes, return_index=True, return_inverse=True)
            places = self._learn(distinct, lambda i: data[pieces[first[i]]:pieces[first[i] + 1]].tobytes())[codes]
            lengths = self.counts[places]
            ids.append(self.pool[ragged(self.starts[places], lengths)])
            counts.append(np.diff(np.concatenate([[0], np.cumsum(lengths)])[rows]))
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, hashes: np.ndarray, piece: Callable[[int], bytes]) -> np.ndarray:
        """Places of the pieces with these sorted hashes among the known ones; merges those that are new."""
        if len(self.known) > KEPT_PIECES:
            self.forget()
        at = np.searchsorted(self.known, hashes)
        unseen = np.flatnonzero(np.append(self.known, 0)[at] != hashes if len(self.known) else hashes == hashes)
        raw = [piece(i) for i in unseen]
        whole = np.array([self.vocabulary.ranks.get(r, -1) for r in raw], dtype=np.int32)
        apart = np.flatnonzero(whole < 0)
        ids, starts, counts = merge_pieces([raw[i] for i in apart], self.vocabulary)
        # A piece that is a token keeps that id; the ids of the others follow.
        new_starts, new_counts = len(self.pool) + np.arange(len(unseen)), np.ones(len(unseen), dtype=np.int64)
        new_starts[apart], new_counts[apart] = len(self.pool) + len(unseen) + starts, counts
        self.pool = np.concatenate([self.pool, whole, ids])
        known = np.concatenate([self.known, hashes[unseen]])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.starts = np.concatenate([self.starts, new_starts])[order]
        self.counts = np.concatenate([self.counts, new_counts])[order]
        return np.searchsorted(self.known, hashes)


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(Vocabulary.read(ranks))


def _ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    """The rank file for every executor: the driver reads it, and it is as small as a vocabulary."""
    with open(rank_file, "rb") as lines:
        return spark.sparkContext.broadcast(lines.read())


def encode(texts: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Every row with the token ids of its whole text in ``ids``.

    A null or empty text has no ids. Strings that look like special tokens are
    ordinary text. Rows are independent, so repeated rows have equal ids, and
    other columns pass through; one named like ``ids`` is replaced.
    """
    ranks = _ranks(texts.sparkSession, rank_file)

    @F.arrow_udf(ArrayType(IntegerType()))
    def token_ids(column: pa.Array) -> pa.Array:
        found, counts = _encoder(ranks.value).encode(column)
        bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(found))

    # Marked so that later filters and projections reuse the ids instead of encoding again.
    return texts.withColumn(ids, token_ids.asNondeterministic()(F.col(text)))


def decode(encoded: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Every row with the UTF-8 bytes that its ids stand for in ``decoded``; a null decodes to no bytes."""
    ranks = _ranks(encoded.sparkSession, rank_file)

    @F.arrow_udf(BinaryType())
    def token_bytes(column: pa.Array) -> pa.Array:
        vocabulary = _encoder(ranks.value).vocabulary
        found = column.flatten().to_numpy(zero_copy_only=False)
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(vocabulary.lengths[found])])
        bounds = ends[np.concatenate([[0], np.cumsum(sizes)])]
        parts = [found[first:first + TOKENS_AT_ONCE] for first in range(0, len(found), TOKENS_AT_ONCE)]
        data = np.concatenate([np.empty(0, np.uint8), *(
            vocabulary.data[ragged(vocabulary.starts[part], vocabulary.lengths[part])] for part in parts)])
        return pa.Array.from_buffers(pa.large_binary(), len(column), [
            None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())

    return encoded.withColumn(decoded, token_bytes(F.col(ids)))


def token_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(documents, rank_file), rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
