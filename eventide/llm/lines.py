"""Removal of lines that repeat an earlier line, up to one changed word.

Exact repeats go at any length, such as menu items and short footers; a changed
word is allowed in lines of six words or more. Equal lines share a hash of their words.

Lines within one edit (a word replaced, added or left out) become equal when the
right word is deleted, so every line is joined on hashes of its variants with one
word deleted. The deleted word's place verifies the distance: equal variants that
lack the same word differ by one replacement at most.

Such lines also agree in their first or last half. Only lines that share a half
with a different line are spelled out in variants; no others can match. Groups are
summed up by their earliest line, so no group is ever gathered in one place.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.frames import brief_tables, cut_lineage, fresh

#: In shorter lines one word is no small change; only their exact repeats go.
MIN_WORDS = 6


def line_words(line: Column) -> Column:
    """Lower-case words of a line, split at ASCII white space."""
    return F.array_remove(F.split(F.lower(line), r"[ \x09-\x0D]+"), "")


def word_hashes(line: Column) -> Column:
    """A hash of each word of a line; all further hashes are made of these."""
    return F.transform(line_words(line), lambda word: F.xxhash64(word))


def _half_keys(words: Column) -> Column:
    """Hashes of the first and last halves, for a line's own length and for one word less."""
    n = F.size(words)
    return F.array_distinct(F.flatten(F.array(*(F.array(
        F.xxhash64(F.lit("first"), F.slice(words, F.lit(1), half)),
        F.xxhash64(F.lit("last"), F.slice(words, n - half + 1, half)),
    ) for half in (F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int"))))))


def _variants(words: Column) -> Column:
    """The line itself as variant 0, and a variant without each of its words."""
    return F.transform(F.sequence(F.lit(0), F.size(words)), lambda gap: F.struct(
        gap.alias("gap"), F.when(gap == 0, F.xxhash64(words)).otherwise(F.xxhash64(F.concat(
            F.slice(words, F.lit(1), F.greatest(gap - 1, F.lit(0))), F.slice(words, gap + 1, F.size(words))))).alias("variant")))


def _edited(texts: DataFrame, lines: DataFrame, first: DataFrame, brief: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Contents of lines that lie one edit from the earliest place of a different line."""
    halves = lines.select("content", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    near = halves.join(shared, "half", "left_semi").select("content").distinct()
    wanted = first.join(near, "content", "left_semi").groupBy(F.col("first.row").alias("row")).agg(
        F.array_sort(F.collect_list("first.line")).alias("wanted"))
    kept = texts.join(wanted, "row").select("wanted", F.posexplode(F.split("text", "\n")).alias("line", "body"))
    variants = brief(kept.where(F.array_contains("wanted", F.col("line"))).select(word_hashes(F.col("body")).alias("words")).select(
        F.xxhash64("words").alias("content"), F.explode(_variants(F.col("words"))).alias("v")).select("content", "v.*"))
    common = variants.groupBy("variant").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low < high")
    placed = brief(variants.join(common, "variant", "left_semi").join(first, "content"))
    same_gap = placed.groupBy("variant", "gap").agg(F.min("first").alias("earliest"))
    longer = placed.where("gap > 0").groupBy("variant").agg(F.min("first").alias("earliest"))
    whole = placed.where("gap = 0").select("variant", F.col("first").alias("earliest"))
    late = [placed.where("gap > 0").join(same_gap, ["variant", "gap"]), placed.where("gap > 0").join(whole, "variant"),
            placed.where("gap = 0").join(longer, "variant")]
    found = [pairs.where("earliest < first").select("content") for pairs in late]
    return found[0].union(found[1]).union(found[2]).distinct()


def remove_repeated_lines(documents: DataFrame, text: str = "text", key: str = "doc_id",
                          counts: str | None = None) -> DataFrame:
    """Every document without the lines that an earlier line repeats, exactly or up to one word.

    Earlier is a smaller ``key``, then a smaller line number; a null key comes first.
    All lines are judged as they stand in the input, so a line goes if any earlier
    line is near, even one that goes itself. Case and white space do not matter.
    Lines of under six words go only if an earlier line has the same words, and lines
    without a word stay. Null texts stay null, a text can become empty,
    and rows that repeat both key and text fare alike. With ``counts``, a struct of
    that name tells how many ``lines`` a changed text had and how many were ``removed``.
    """
    row, edits = fresh(documents, "row"), fresh(documents, "edits")
    keyed = documents.withColumn(row, F.xxhash64(key, text))
    texts = keyed.select(F.col(row).alias("row"), F.col(text).alias("text"))
    split = keyed.select(F.col(key).alias("key"), F.col(row).alias("row"), F.posexplode(F.split(text, "\n")).alias("line", "body"))
    with brief_tables(documents.sparkSession) as brief:
        lines = brief(split.withColumn("words", word_hashes(F.col("body"))).select(
            "key", "row", "line", F.when(F.size("words") > 0, F.xxhash64("words")).alias("content"),
            F.when(F.size("words") >= MIN_WORDS, _half_keys(F.col("words"))).alias("halves")))
        first = brief(lines.where("content IS NOT NULL").groupBy("content").agg(
            F.min(F.struct("key", "row", "line")).alias("first")))
        edited = brief(_edited(texts, lines, first, brief)).withColumn("edited", F.lit(True))
        judged = lines.drop("halves").join(first.join(edited, "content", "left"), "content", "left")
        repeated = F.col("edited").isNotNull() | ~F.col("first").eqNullSafe(F.struct("key", "row", "line"))
        flags = cut_lineage(judged.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(
            "line", (F.col("content").isNotNull() & repeated).alias("gone")))).alias("flags")).where(
            F.exists("flags", lambda flag: flag.gone)))
    joined = keyed.join(flags.select(F.col("row").alias(row), F.col("flags").alias(edits)), row, "left")
    kept = F.filter(F.zip_with(F.split(text, "\n"), edits, lambda line, flag: F.when(~flag.gone, line)),
                    lambda line: line.isNotNull())
    changed = joined.withColumn(text, F.when(F.col(edits).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
    if counts:
        changed = changed.withColumn(counts, F.when(F.col(edits).isNotNull(), F.struct(
            F.size(edits).alias("lines"), F.size(F.filter(edits, lambda flag: flag.gone)).alias("removed"))))
    return changed.drop(row, edits)


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after line removal and the number of lines removed."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents, counts="counts").select(
        "doc_id", "text", F.coalesce("counts.removed", F.lit(0)).alias("n_removed_lines"))
