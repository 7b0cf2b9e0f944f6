"""Quality rules: a likelihood ratio of hashed n-grams, after fixed limits on length and repetition.

Two multinomials over hashed one- and two-token grams are counted, one over
trusted texts and one over the whole raw corpus. A document's score is the mean
log ratio of its grams, so length does not matter; documents that read less like
trusted text than ``MIN_SCORE`` are rejected. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import fresh

BUCKETS = 10_000
#: Clean text scores close to 0; text with a fifth of its grams foreign to trusted text scores below this.
MIN_SCORE = -0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEATED_WORDS = 5
#: The trusted texts are a sample of at most so many labelled documents.
TRUSTED_DOCUMENTS = 20_000

_SPACE = r"[ \x09-\x0D]"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def grams(text: Column) -> Column:
    """Hashed grams of one and of two tokens; a token is a run of letters and digits or of other marks."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"), F.lit(0))
    bucket = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")
    return _with(tokens, lambda t: F.concat(F.transform(t, lambda a: bucket(a)), F.zip_with(
        F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))), F.slice(t, 2, F.size(t)),
        lambda a, b: bucket(a, b))))


def gram_weights(raw: DataFrame, trusted: DataFrame, text: str = "text") -> list[float]:
    """Each bucket's log ratio of trusted to raw frequency.

    Counts cover every text of both frames, with one added to each bucket; null and
    empty texts add nothing, repeated rows count each time. Without any trusted gram
    there is nothing to compare with: all weights are 0, so that every document scores
    0 and only the base rules decide.
    """
    count = lambda frame, name: frame.select(F.explode(grams(F.col(text))).alias("bucket")).groupBy("bucket").agg(
        F.count("*").alias(name))
    both = count(raw, "raw").join(count(trusted, "trusted"), "bucket", "full").fillna(0).collect()
    # One number for each bucket, however large the corpus is.
    raw_total, trusted_total = (sum(r[name] for r in both) + BUCKETS for name in ("raw", "trusted"))
    if trusted_total == BUCKETS:
        return [0.0] * BUCKETS
    weights = [math.log(raw_total / trusted_total)] * BUCKETS
    for r in both:
        weights[r.bucket] += math.log((r.trusted + 1) / (r.raw + 1))
    return weights


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that occur twice or more in the same text."""
    last = F.size(words) - REPEATED_WORDS + 1
    windows = F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                           lambda i: F.xxhash64(F.slice(words, i, REPEATED_WORDS))))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        none = F.array(F.lit(None).cast("struct<h: bigint, i: int>"))
        # Equal windows are neighbours now; a window is repeated if either neighbour equals it.
        both = _with(placed, lambda p: F.zip_with(
            F.zip_with(p, F.concat(none, F.slice(p, 1, F.size(p) - 1)),
                       lambda a, b: F.struct(a.i.alias("i"), F.coalesce(a.h == b.h, F.lit(False)).alias("r"), a.h.alias("h"))),
            F.concat(F.slice(p, 2, F.size(p)), none),
            lambda a, b: F.when(a.r | F.coalesce(a.h == b.h, F.lit(False)), a.i)))
        starts = F.array_sort(F.filter(both, lambda i: i.isNotNull()))
        return _with(starts, lambda s: F.aggregate(
            F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.coalesce(b - a, F.lit(REPEATED_WORDS)),
                                                                        F.lit(REPEATED_WORDS))),
            F.lit(0), lambda n, step: n + step))

    return F.coalesce(_with(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w))), F.lit(0)).cast("long")


def judge(documents: DataFrame, weights: list[float], text: str = "text", quality: str = "quality",
          min_score: float = MIN_SCORE) -> DataFrame:
    """Every document with its counts, score and verdict in the struct ``quality``.

    Words are runs without ASCII white space. ``base_failed`` marks documents of under
    ten words, or with over a fifth of their words in repeated windows; these and
    those that score below ``min_score`` are not ``kept``. A null text counts as
    empty: no words, score 0, not kept. Rows are judged each on their own, repeated
    ones alike; a column named like ``quality`` is replaced, others pass through.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words, hashed = fresh(documents, "words_"), fresh(documents, "grams_")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    # Written as text, the weights become a single constant when the plan is optimized.
    weight = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")
    score = F.aggregate(F.col(hashed), F.lit(0.0), lambda total, b: total + F.get(weight, b)) / F.size(hashed)
    counted = documents.withColumns({
        words: F.array_remove(F.split(body, f"{_SPACE}+"), ""), hashed: grams(F.col(text))}).withColumn(quality, F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            _with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            _with(F.col(words), repeated_words).alias("n_repeat_words"),
            F.when(F.size(hashed) > 0, score).otherwise(0.0).alias("score")))
    found = F.col(quality)
    failed = (found.n_words < MIN_WORDS) | (100 * found.n_repeat_words > MAX_REPEATED_PERCENT * found.n_words)
    return counted.withColumn(quality, found.withField("base_failed", failed)).withColumn(
        quality, found.withField("kept", ~found.base_failed & (found.score >= min_score))).drop(words, hashed)


def trusted_sample(documents: DataFrame, labels: DataFrame, limit: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Documents labelled as good, at most ``limit`` of them, chosen by a hash of the id."""
    ids = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return documents.join(F.broadcast(ids), "doc_id", "left_semi")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with trusted text taken from those labelled as good."""
    quality = fresh(documents, "quality")
    weights = gram_weights(documents, trusted_sample(documents, labels))
    return judge(documents, weights, quality=quality).where(F.col(quality).kept).drop(quality)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, its score and whether it is kept."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge(documents, gram_weights(documents, trusted_sample(documents, labels))).select(
        "doc_id", *(F.col(f"quality.{c}") for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")))
