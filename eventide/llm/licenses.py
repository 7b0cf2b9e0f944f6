"""Licence notices in text, found in spite of small edits.

A notice that may hold k edits is cut into k + 1 pieces, one of which must stand
unchanged in any such copy. Places of the pieces give candidate stretches, in
which the exact notice is looked up first and then, between exact places, a
regular expression with a bound on errors verifies and locates edited copies.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.arrays import ALPHANUMERIC

#: Phrases that state a licence, by label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Openings of licence texts and notices, by label.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 10

_SPACED = bytes(b + 32 * (65 <= b <= 90) if ALPHANUMERIC[b + 32 * (65 <= b <= 90)] else 32 for b in range(256))


class Notice:
    """One notice with its exact pieces and its error-bounded pattern."""

    def __init__(self, phrase: str, label: str) -> None:
        self.phrase, self.label = phrase, label
        self.exact = f" {phrase} ".encode()
        self.edits = len(phrase) // CHARACTERS_PER_EDIT
        cuts = [len(phrase) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.pieces = [(a, phrase[a:b].encode()) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(
            rb"(?e)(?<= )(?:" + regex.escape(phrase.encode(), literal_spaces=True) + b"){e<=%d}(?= )" % self.edits)

    def stretches(self, text: bytes) -> list[tuple[int, int]]:
        """Where a copy could lie: around each piece, overlapping stretches joined."""
        around = []
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                around.append((max(0, at - offset - self.edits - 1),
                               at - offset + len(self.phrase) + self.edits + 1))
                at = text.find(piece, at + 1)
        joined: list[tuple[int, int]] = []
        for first, last in sorted(around):
            if joined and first <= joined[-1][1]:
                joined[-1] = joined[-1][0], max(last, joined[-1][1])
            else:
                joined.append((first, last))
        return joined

    def places(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, end and number of edits of each copy."""
        found = []
        for first, last in self.stretches(text):
            start = first
            while start < last:
                exact = text.find(self.exact, start, last)
                if self.edits:
                    found += [(*m.span(), sum(m.fuzzy_counts)) for m in
                              self.pattern.finditer(text, start, exact + 1 if exact >= 0 else last)]
                if exact < 0:
                    break
                start = exact + len(self.exact) - 1
                found.append((exact + 1, start, 0))
        return found


@lru_cache(maxsize=4)
def _notices(phrases: tuple[tuple[str, str], ...]) -> list[Notice]:
    return [Notice(*item) for item in phrases]


def find_notices(text: str, phrases: tuple[tuple[str, str], ...]) -> tuple[int, list[dict]]:
    """Number of words, and each notice with its first word, number of words and edits."""
    own = text.encode().translate(_SPACED).split()
    spaced = b" ".join([b"", *own, b""])
    found = [(start, end, edits, notice) for notice in _notices(phrases) for start, end, edits in notice.places(spaced)]
    if not found:
        return len(own), []
    blanks = np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32)
    place = lambda at: int(np.searchsorted(blanks, at))
    return len(own), sorted(({"word": place(start) - 1, "words": place(end) - place(start) + 1, "edits": edits,
                              "phrase": notice.phrase, "label": notice.label}
                             for start, end, edits, notice in found), key=lambda m: tuple(m.values()))


FOUND = ("struct<n_words: bigint, notices: array<struct<word: bigint, words: bigint, edits: bigint, "
         "phrase: string, label: string>>>")
_ARROW = pa.struct([("n_words", pa.int64()), ("notices", pa.list_(pa.struct(
    [("word", pa.int64()), ("words", pa.int64()), ("edits", pa.int64()),
     ("phrase", pa.string()), ("label", pa.string())])))])


def scan_licenses(documents: DataFrame, text: str = "text", found: str = "licenses",
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """Every document with its word count and the licence notices of its whole text in ``found``.

    Words are runs of ASCII letters and digits and of anything beyond ASCII, A-Z
    lower-cased; a notice is matched over words joined by single blanks. Null and
    empty texts have no words and no notices. Rows are independent. A column
    named like ``found`` is replaced, others pass through.
    """
    wanted = tuple((phrases or NOTICES | PHRASES).items())

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        rows = (find_notices(value.as_py() or "", wanted) for value in texts)
        return pa.array([{"n_words": n, "notices": notices} for n, notices in rows], _ARROW)

    # Marked so that filters and projections on the result do not scan again.
    return documents.withColumn(found, scan.asNondeterministic()(F.col(text)))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: unedited licence phrases, their labels, and the labels of all notices with a score.

    The score is the share of the best notice's characters that are unedited; 0 without any.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    notices = F.col("licenses.notices")
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m.label))), ",")
    stated = F.filter(notices, lambda m: (m.edits == 0) & m.phrase.isin(*PHRASES))
    starts = F.transform(stated, lambda m: m.word)
    return scan_licenses(documents).select(
        "doc_id", F.col("licenses.n_words").alias("n_words"), F.size(stated).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(stated).alias("base_labels"), labels(notices).alias("labels"),
        F.coalesce(F.array_max(F.transform(notices, lambda m: 1 - m.edits / F.length(m.phrase))),
                   F.lit(0.0)).alias("score"))
