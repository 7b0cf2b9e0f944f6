"""How text filters interact: what each removes at each place of every order they can run in.

A document's outcome under all orders depends only on which filters it fails. Each
such mask becomes one big integer of 64-bit fields: a field for every step of every
order, which is 1 if that step removes the document, and a few for its failures.
Documents are counted by part and mask, so a part of any size arrives as a few rows;
their integers are then summed per part, and the fields of the sum are the counts. A
field overflows only at 2^64 documents, so no field ever runs into the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.exact_copies import group_copies

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5


class Outcomes:
    """The packed outcomes of every mask of failed filters, and how to read their sums."""

    def __init__(self, n_filters: int) -> None:
        self.n = n_filters
        self.orders = np.array(list(permutations(range(n_filters)))).reshape(-1, n_filters)
        self.steps = self.orders.size
        self.packed = [int.from_bytes(self._fields(mask).astype("<u8").tobytes(), "little") for mask in range(1 << n_filters)]

    def _fields(self, mask: int) -> np.ndarray:
        """One field for each step, then the document itself, its failures, and the failure that is its only one."""
        fails = (mask >> np.arange(self.n)) & 1
        failing = fails[self.orders]
        removed = failing * (np.cumsum(failing, axis=1) == 1)
        return np.concatenate([removed.ravel(), [1], fails, fails * (fails.sum() == 1)])

    def unpack(self, total: int) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
        """Removed documents by order and step, all documents, failures by filter, and sole failures by filter."""
        fields = np.frombuffer(total.to_bytes(8 * (self.steps + 1 + 2 * self.n), "little"), "<u8").astype(np.int64)
        removed, documents, fails, alone = np.split(fields, np.cumsum([self.steps, 1, self.n]))
        return removed.reshape(self.orders.shape), int(documents[0]), fails, alone


def _part_rows(names: list[str], lost: list[str], schema: pa.Schema) -> Callable[[pa.Table], pa.Table]:
    """The rows of one part, from its document counts by mask."""
    known: list[Outcomes] = []

    def rows(counts: pa.Table) -> pa.Table:
        if not known:
            known.append(Outcomes(len(names)))
        outcomes = known[0]
        masks = [outcomes.packed[mask] for mask in counts["mask"].to_pylist()]
        total = {name: sum(n * packed for n, packed in zip(counts[name].to_pylist(), masks)) for name in ["documents", *lost]}
        removed, documents, fails, alone = outcomes.unpack(total["documents"])
        orders = outcomes.orders
        by_filter = np.array([removed[orders == i].sum() for i in range(outcomes.n)])
        columns = {
            "part": [counts["part"][0].as_py()] * orders.size,
            "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], outcomes.n),
            "step": np.tile(np.arange(1, outcomes.n + 1), len(orders)),
            "filter": np.array(names)[orders.ravel()],
            "kept": (documents - np.cumsum(removed, axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(),
            "unique_fails": alone[orders.ravel()],
            **{f"{name}_lost": outcomes.unpack(total[name])[0].ravel() for name in lost},
            "shapley": by_filter[orders.ravel()],
        }
        return pa.table({name: pa.array(columns[name], schema.field(name).type) for name in schema.names}, schema)

    return rows


def audit_filters(documents: DataFrame, failures: dict[str, Column], part: Column,
                  watched: dict[str, Column] | None = None) -> DataFrame:
    """Per part, order of the filters and step: documents kept after it, removed by it, and failing it too late.

    ``failures`` says for each filter which documents fail it. ``redundant`` counts those
    that an earlier step had removed, ``unique_fails`` those that fail no other filter, and
    ``shapley`` what the filter removes summed over all orders; divided by their number it is
    the filter's fair share. Each condition in ``watched`` adds a column ``<name>_lost``
    with how many such documents the step removes. A null condition does not hold and a null
    part is the empty string. Repeated rows count each time. Every part has a row for each
    step, zeros included; no documents give no rows. Rows grow with the factorial of the
    number of filters, so five make 600 for each part.
    """
    names, watched = list(failures), watched or {}
    holds = lambda condition: F.coalesce(condition, F.lit(False))
    mask = sum((F.when(holds(failed), 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    counts = documents.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), *(
        holds(condition).alias(name) for name, condition in watched.items())).groupBy("part", "mask").agg(
            F.count("*").alias("documents"), *(F.count_if(F.col(name)).alias(name) for name in watched))
    longs = ["kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in watched), "shapley"]
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), ("filter", pa.string()),
                        *((name, pa.int64()) for name in longs)])
    spark_schema = "part string, filter_order string, step int, filter string, " + ", ".join(f"{name} bigint" for name in longs)
    return counts.groupBy("part").applyInArrow(_part_rows(names, list(watched), schema), spark_schema)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of five usual text filters by source, with good and toxic documents lost.

    A: under 50 words. B: under 65% of the words are distinct. C: over 5% of the characters
    are capitals. D: holds a symbol that prose lacks. E: repeats the text of a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", text.alias("text"), F.array_remove(F.split(text, r"[ \x09-\x0D]+"), "").alias("words"))
    judged = documents.select("doc_id", "source", "text", F.size("words").alias("n_words"), F.struct(
        (F.size("words") < MIN_WORDS).alias("A"),
        (100 * F.size(F.array_distinct("words")) < MIN_DISTINCT_PERCENT * F.size("words")).alias("B"),
        (100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > MAX_CAPITALS_PERCENT * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D")).alias("fails"))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = group_copies(judged).join(labels, "doc_id", "left")
    failures = {name: F.col(f"fails.{name}") for name in "ABCD"} | {"E": F.col("doc_id") > F.col("copies.keep")}
    return audit_filters(found, failures, F.col("source"), {"good": F.col("good"), "toxic": F.col("toxic")})
