"""Token totals that follow a changing corpus.

A store keeps, for every committed batch, signed rows per document (a revised
count is the old one negated and the new one) and their sums by source, language
and tokenizer version. Totals are the sums of these sums, so a commit costs what
it changes and a read costs a few rows for each batch.

A batch becomes visible when its line is appended to the log, by one atomic file
rename. A batch that is committed again, after a failure or by two writers, adds
nothing: the log's first line of a batch counts, and only its folder is read.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import PATTERN, Vocabulary
from eventide.session import job_folder

GROUP = ["source", "lang", "tokenizer"]
SUMS = ["documents", "tokens"]
LOG = "batch string, folder string"
LEDGER = "doc_id bigint, source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(documents: DataFrame, rank_file: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Every document with the number of tokens in its whole text; null and empty texts have none."""
    with open(rank_file, "rb") as lines:
        ranks = documents.sparkSession.sparkContext.broadcast(lines.read())
    known: dict[str, tiktoken.Encoding] = {}

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if not known:
            known["own"] = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                                             mergeable_ranks=Vocabulary.parse(ranks.value))
        return pa.array([len(known["own"].encode_ordinary(value.as_py() or "")) for value in texts], pa.int64())

    # Marked so that later uses of the count do not tokenize again.
    return documents.withColumn(tokens, count.asNondeterministic()(F.col(text)))


def create_store(spark: SparkSession, store: str) -> str:
    """An empty store in a new folder."""
    spark.createDataFrame([], LOG).write.parquet(f"{store}/log")
    return store


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder of each committed batch; one line for each commit."""
    log = spark.read.schema(LOG).parquet(f"{store}/log").groupBy("batch").agg(F.min("folder").alias("folder"))
    return {row.batch: row.folder for row in log.collect()}


def _read(spark: SparkSession, store: str, kind: str, schema: str) -> DataFrame:
    folders = [f"{store}/{kind}/{folder}" for folder in _committed(spark, store).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def ledger(spark: SparkSession, store: str) -> DataFrame:
    """The documents that the totals hold, each with its group and tokens."""
    return _read(spark, store, "rows", LEDGER).groupBy("doc_id", *GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, as of the last commit."""
    schema = LEDGER.split(", ", 1)[1]
    return _read(spark, store, "sums", schema).groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")


def commit(spark: SparkSession, store: str, batch: str, changes: DataFrame) -> None:
    """Apply a batch of changes once, however often it is committed.

    ``changes`` has ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``tokens`` and
    ``deleted``. A document that the store holds under the same tokenizer version is
    replaced, or removed if ``deleted``; deleting an unknown one changes nothing. Of
    several rows for one document and version the greatest counts, deletions last.
    Null ids, sources, languages and versions are values of their own, a null count
    is 0 and other columns are ignored. An empty batch is committed like any other.
    """
    if batch in _committed(spark, store):
        return
    held = ledger(spark, store)
    latest = changes.groupBy("doc_id", "tokenizer").agg(F.max(F.struct(
        F.coalesce("deleted", F.lit(False)).alias("deleted"), F.coalesce("tokens", F.lit(0)).alias("tokens"),
        "source", "lang")).alias("new"))
    same = held.doc_id.eqNullSafe(latest.doc_id) & held.tokenizer.eqNullSafe(latest.tokenizer)
    removed = held.join(latest, same, "left_semi").withColumns(
        {"documents": -F.col("documents"), "tokens": -F.col("tokens")})
    added = latest.where(~F.col("new.deleted")).select(
        "doc_id", "new.source", "new.lang", "tokenizer", F.lit(1).cast("long").alias("documents"), "new.tokens")
    folder = uuid.uuid4().hex
    removed.unionByName(added).write.parquet(f"{store}/rows/{folder}")
    # Summed from what was written, so that both agree whatever is computed again.
    spark.read.schema(LEDGER).parquet(f"{store}/rows/{folder}").groupBy(*GROUP).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(f"{store}/sums/{folder}")
    spark.createDataFrame([(batch, folder)], LOG).coalesce(1).write.mode("append").parquet(f"{store}/log")


def corpus_token_totals(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token totals of all documents, and beside them the totals without repeated texts.

    All documents are counted and committed, which gives ``documents`` and ``tokens``.
    A second batch then deletes the copies of each text but the one with the smallest
    id, which gives ``distinct_documents`` and ``distinct_tokens``; these are 0 where
    a group holds nothing but such copies.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    store = create_store(spark, job_folder(spark, "token-counts"))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn(
        "tokenizer", F.lit(os.path.basename(rank_file)))
    commit(spark, store, "documents", count_tokens(documents, rank_file).withColumn("deleted", F.lit(False)))
    whole = totals(spark, store)
    keyed = documents.select("doc_id", "source", "lang", "tokenizer", F.sha2("text", 256).alias("digest"))
    first = keyed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = keyed.join(first, "digest").where("doc_id > first_id")
    commit(spark, store, "copies", copies.withColumns({"tokens": F.lit(0).cast("long"), "deleted": F.lit(True)}))
    both = whole.withColumns({f"distinct_{name}": F.lit(0).cast("long") for name in SUMS}).unionByName(
        totals(spark, store).select(*GROUP, *(F.lit(0).cast("long").alias(name) for name in SUMS),
                                    *(F.col(name).alias(f"distinct_{name}") for name in SUMS)))
    return both.groupBy(*GROUP).agg(*(F.sum(name).alias(name) for name in both.columns if name not in GROUP))
