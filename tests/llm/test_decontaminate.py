"""Contamination found by suffix arrays against a plain scan over words."""

import hashlib
import random
import re

from eventide.llm import decontaminate

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        size = min(window, len(theirs))
        wanted = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), len(hit), found


def made_up(seed=5):
    """Made-up texts over few words, so that windows repeat, overlap and nearly match."""
    rng = random.Random(seed)
    speak = lambda n: " ".join(rng.choice(["a", "B", "cé", "d1", "e"]) for _ in range(n))
    items = [("1", speak(30)), ("2", speak(13)), ("3", speak(6)), ("4", ""), ("5", None), ("10", "…")]
    items.append(("11", items[0][1]))
    texts = [None, "", "...", "a", items[0][1], items[0][1].upper() + "!", speak(3000)]
    for _ in range(60):
        passage = words(rng.choice(items[:3])[1])
        cut = rng.randrange(len(passage))
        texts.append(" ".join([speak(rng.randrange(60)), *passage[cut // 2:], speak(rng.randrange(40))]))
    return items, texts + texts[-3:]


def check(spark, items, texts, **options):
    documents = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "id int, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.find_passages(documents, benchmark, **options)
    rows = {r.id: r for r in found.withColumn("hit", decontaminate.hit_words(found.contamination.matches)).collect()}
    bad = set()
    for i, text in enumerate(texts):
        n, hit, ids = scan(text, items)
        assert rows[i].n_words == "own"
        assert (rows[i].contamination.n_words, rows[i].hit) == (n, hit)
        assert {m.item_id for m in rows[i].contamination.matches} == ids
        bad |= {i} if hit and 20 * hit >= n else set()
    kept = decontaminate.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.id for r in kept.collect()} == set(range(len(texts))) - bad


def test_against_a_scan(spark):
    check(spark, *made_up())


def test_benchmark_in_blocks(spark):
    check(spark, *made_up(6), block_bytes=60)


def test_empty_tables_and_longest_match(spark):
    benchmark = spark.createDataFrame([("x", " ".join(map(str, range(40))))], "item_id string, text string")
    documents = spark.createDataFrame([(1, "so " + " ".join(map(str, range(5, 30))) + " on")], "id int, text string")
    match, = decontaminate.find_passages(documents, benchmark).first().contamination.matches
    assert (match.word, match.words, match.item_id) == (1, 25, "x")
    assert decontaminate.find_passages(documents.limit(0), benchmark).count() == 0
    assert decontaminate.find_passages(documents, benchmark.limit(0)).first().contamination.matches == []


def test_report(spark, tables_odd):
    rows = {r.doc_id: r for r in decontaminate.contamination_report(spark, tables_odd).collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{tables_odd}/benchmark.parquet").collect()]
    for doc in spark.read.parquet(f"{tables_odd}/documents.parquet").limit(150).collect():
        n, hit, ids = scan(doc.text, items)
        row = rows[doc.doc_id]
        assert (row.n_words, row.n_hit, row.n_items) == (n, hit, len(ids))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()


def test_words_made_to_collide(spark):
    """Two different words whose polynomial hashes agree modulo any power of two, for every odd factor."""
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    a, b = ("".join("ab"[bit ^ side] for bit in bits) for side in (0, 1))
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = decontaminate.find_passages(frame([(1, a), (2, b)], "doc_id int, text string"),
                                        frame([("item", a)], "item_id string, text string")).collect()
    assert {r.doc_id for r in found if r.contamination.matches} == {1}
