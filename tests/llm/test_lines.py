"""Line removal against a comparison of all pairs of lines."""

import random
import re

from eventide.llm import lines


def near(a, b):
    """Whether two word lists are equal up to one word replaced, added or left out."""
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def plain(documents):
    split = [[w for w in re.split(r"[ \x09-\x0D]+", line.lower()) if w]
             for _, text in documents for line in (text or "").split("\n")]
    at, out = 0, {}
    for key, text in documents:
        if text is None:
            out[key] = None
            continue
        kept = []
        for line in text.split("\n"):
            words = split[at]
            edited = len(words) >= 6 and any(len(w) >= 6 and near(w, words) for w in split[:at])
            if not words or not (edited or words in split[:at]):
                kept.append(line)
            at += 1
        out[key] = "\n".join(kept)
    return out


def test_against_all_pairs(spark):
    rng = random.Random(2)
    base = [rng.choices("abcdefgh", k=rng.randrange(4, 14)) for _ in range(12)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            i = rng.randrange(len(words))
            words[i:i + rng.randrange(2)] = rng.choices("abxy", k=rng.randrange(2))
        return rng.choice([" ", "  "]).join(words).capitalize()

    documents = [(i, "\n".join(line() for _ in range(rng.randrange(12)))) for i in range(60)]
    documents += [(60, documents[3][1]), (61, ""), (62, "\n\n"), (63, "one two\none two\n"), (64, "é " * 3000 + "\n" + "é " * 3000)]
    # A null text has no lines at all, so it comes last here.
    documents.append((65, None))
    frame = spark.createDataFrame([(*d, "own") for d in documents], "doc_id int, text string, row string")
    found = lines.remove_repeated_lines(frame.repartition(5))
    assert found.columns == frame.columns
    assert {r.doc_id: r.text for r in found.collect()} == plain(documents)
    assert lines.remove_repeated_lines(frame.limit(0)).count() == 0


def test_repeated_rows_and_null_keys(spark):
    text = "one two three four five six\nseven"
    frame = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text.upper())], "doc_id int, text string")
    assert sorted((r.doc_id or 0, r.text) for r in lines.remove_repeated_lines(frame).collect()) == [
        (0, text), (1, ""), (1, ""), (2, "")]


def test_short_lines_go_only_if_repeated_exactly(spark):
    frame = spark.createDataFrame([(1, "Home\n\nAll rights reserved"), (2, "home \n\nNo rights reserved\nall  rights reserved")],
                                  "doc_id int, text string")
    assert {r.doc_id: r.text for r in lines.remove_repeated_lines(frame).collect()} == {
        1: "Home\n\nAll rights reserved", 2: "\nNo rights reserved"}


def test_report(spark, tables_small):
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_small}/documents.parquet").orderBy("doc_id").collect()]
    assert {r.doc_id: r.text for r in lines.line_report(spark, tables_small).collect()} == plain(documents)
