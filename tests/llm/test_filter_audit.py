"""The filter audit against running the filters one after the other in every order."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from eventide.llm import filter_audit


def plain(rows, names):
    """Rows are (part, failed filters, good, toxic)."""
    parts = defaultdict(list)
    for part, *row in rows:
        parts[part or ""].append(row)
    out = {}
    for part, members in parts.items():
        shares = Counter()
        for order in permutations(names):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                shares[name] += len(gone)
                left = [m for m in left if name not in m[0]]
                out[part, "".join(order), step] = [
                    name, len(left), len(gone), sum(name in m[0] for m in members) - len(gone),
                    sum(m[0] == {name} for m in members), sum(bool(m[1]) for m in gone), sum(bool(m[2]) for m in gone)]
        for key, row in out.items():
            if key[0] == part:
                row.append(shares[row[0]])
    return out


def found(frame):
    return {(r.part, r.filter_order, r.step): list(r)[3:] for r in frame.collect()}


def test_against_running_the_filters(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "", None]), {n for n in "XYZ" if rng.random() < 0.4}, rng.random() < 0.3,
             rng.choice([True, False, None])) for _ in range(300)] + [("clean", set(), True, False)]
    frame = spark.createDataFrame([(p, sorted(f), g, t) for p, f, g, t in rows], "mask string, f array<string>, good boolean, toxic boolean")
    failures = {n: F.when(F.array_contains("f", n), True) for n in "XYZ"}
    audit = filter_audit.audit_filters(frame, failures, F.col("mask"), {"good": F.col("good"), "toxic": F.col("toxic")})
    assert found(audit) == plain(rows, "XYZ")
    assert filter_audit.audit_filters(frame.limit(0), failures, F.col("mask")).count() == 0


def test_fields_hold_large_counts():
    outcomes = filter_audit.Outcomes(5)
    count = (1 << 62) + 12345
    removed, documents, fails, alone = outcomes.unpack(outcomes.packed[0b00101] * count)
    assert removed.shape == (120, 5) and set(removed.ravel()) == {0, count} and (removed.sum(axis=1) == count).all()
    assert documents == count and list(fails) == [count, 0, count, 0, 0] and not alone.any()


def test_documents(spark, tables_odd):
    documents = spark.read.parquet(f"{tables_odd}/documents.parquet").collect()
    labels = spark.read.parquet(f"{tables_odd}/labels.parquet").collect()
    good, toxic = {r.doc_id for r in labels if r.quality == 1}, {r.doc_id for r in labels if r.toxic == 1}
    first = {}
    for r in documents:
        first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    rows = []
    for r in documents:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": r.doc_id > first[text]}
        rows.append((r.source, {n for n, failed in fails.items() if failed}, r.doc_id in good, r.doc_id in toxic))
    assert found(filter_audit.filter_interactions(spark, tables_odd)) == plain(rows, "ABCDE")
