"""Quality rules against plain Python counts, and their verdicts on labels they have not seen."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from eventide.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_counts(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a " * 30, "é🙂 |#|  x \x0b y\r\n" * 3, "a b c d e\n" * 2, "x\n\nx\n x\n" * 2]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(40)]
    texts += [" ".join(f"{rng.randrange(300)}" for _ in range(3000)), texts[-1]]
    documents = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id int, text string, words_ string")
    judged = quality.judge(documents, quality.gram_weights(documents, documents))
    assert judged.columns == [*documents.columns, "quality"]
    for r in judged.collect():
        found = r.quality
        assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words,
                found.base_failed) == counts(texts[r.id])
        # Trusted and raw text are the same here, so no document reads unlike trusted text.
        assert abs(found.score) < 1e-9 and found.kept == (not found.base_failed)
    assert quality.judge(documents.limit(0), quality.gram_weights(documents.limit(0), documents)).count() == 0


def test_held_out_labels(spark, tables_odd):
    documents = spark.read.parquet(f"{tables_odd}/documents.parquet")
    labels = spark.read.parquet(f"{tables_odd}/labels.parquet").where("quality IS NOT NULL")
    seen = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    weights = quality.gram_weights(documents, quality.trusted_sample(documents, labels.where(seen)))
    judged = quality.judge(documents, weights).drop("quality_").join(
        labels.where(~seen).select("doc_id", F.col("quality").alias("good")), "doc_id").where("NOT quality.base_failed")
    right = {r.good: r.right for r in judged.groupBy("good").agg(
        F.avg((F.col("quality.kept") == (F.col("good") == 1)).cast("double")).alias("right")).collect()}
    assert right[1] > 0.97 and right[0] > 0.8


def test_without_trusted_text_only_the_base_rules_decide(spark, tables_small):
    documents = spark.read.parquet(f"{tables_small}/documents.parquet")
    labels = spark.read.parquet(f"{tables_small}/labels.parquet").where("quality = 0")
    judged = quality.judge(documents, quality.gram_weights(documents, quality.trusted_sample(documents, labels)))
    assert judged.where("quality.score <> 0 OR quality.kept = quality.base_failed").isEmpty()
    assert quality.keep_good(documents, labels).count() == judged.where("NOT quality.base_failed").count() > 0


def test_filter_keeps_the_columns(spark, tables_small):
    documents = spark.read.parquet(f"{tables_small}/documents.parquet")
    kept = quality.keep_good(documents, spark.read.parquet(f"{tables_small}/labels.parquet"))
    assert kept.columns == documents.columns and 0 < kept.count() < documents.count()
