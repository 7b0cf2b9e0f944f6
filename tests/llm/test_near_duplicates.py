"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from eventide.llm import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def plain(documents):
    sets = [(key, shingles(text)) for key, text in documents]
    group = list(range(len(sets)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group[top(i)] = top(j)
    smallest = {}
    for i, (key, _) in enumerate(sets):
        smallest[top(i)] = min(key, smallest.get(top(i), key))
    return {key: (len(s), smallest[top(i)]) for i, (key, s) in enumerate(sets)}


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(frame).collect()}


def test_against_all_pairs(spark, monkeypatch):
    """Made-up texts: chains of edits around the threshold, a shared passage, and odd ones."""
    monkeypatch.setattr(near_duplicates, "COMMON_SHARE", 0.02)
    rng = random.Random(11)
    speak = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    passage, texts = speak(40), [None, "", " \n", "one", "ONE", "one two three", "a b c d e", "a b c d e f", "a " * 5000]
    for _ in range(14):
        words = speak(rng.randrange(8, 150))
        for _ in range(rng.randrange(1, 12)):
            words = list(words)
            for _ in range(rng.randrange(1, 5)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
            words += speak(rng.randrange(3))
            texts.append(" ".join(words))
    texts += [" ".join(speak(30) + passage + speak(10)) for _ in range(40)]
    texts += texts[20:26]
    documents = list(enumerate(texts))
    rng.shuffle(documents)
    frame = spark.createDataFrame([(*d, "own") for d in documents], "doc_id int, text string, set string")
    assert found(frame.repartition(3)) == plain(documents)
    kept = near_duplicates.keep_one_of_each(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {group for _, group in plain(documents).values()}
    assert found(frame.limit(0)) == {}


def test_report(spark, tables_small):
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_small}/documents.parquet").collect()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_report(
        spark, tables_small).collect()} == plain(documents)
