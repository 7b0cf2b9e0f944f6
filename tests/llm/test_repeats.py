"""Removed passages against a plain count of all windows."""

import hashlib
import random
from collections import Counter

from eventide.llm import repeats


def plain(texts, window):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(raw[i:i + window] for raw in raws for i in range(len(raw) - window + 1))
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - window + 1):
            if seen[raw[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        yield bytes(b for b, g in zip(raw, gone) if not g), [len(s) for s in bytes(gone).split(b"\0") if s]


def check(spark, texts, window, **options):
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, row string")
    found = {r.doc_id: r for r in repeats.remove_repeats(frame, window=window, **options).collect()}
    for i, (kept, lengths) in enumerate(plain(texts, window)):
        assert found[i].row == "own" and found[i].repeats.kept == kept, i
        assert [s.length for s in found[i].repeats.removed] == lengths, i


def test_against_all_windows(spark):
    """Made-up texts that share passages at any offset, repeat themselves or are periodic."""
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefghijklmnopé ") for _ in range(n))
    common = [noise(n) for n in (20, 21, 25, 60, 200)]
    texts = [None, "", "x" * 19, "y" * 20, "z" * 21, "w" * 300, "ab" * 60, noise(5000), common[4], common[4]]
    for _ in range(80):
        passage = rng.choice(common)
        cut = rng.randrange(4)
        texts.append(noise(rng.randrange(60)) + passage[cut:] + noise(rng.randrange(60)) + rng.choice(common)[:30])
    check(spark, texts, 20)
    check(spark, [None, "", "short"], 20)


def test_documents(spark, tables_small):
    texts = [r.text for r in spark.read.parquet(f"{tables_small}/documents.parquet").orderBy("doc_id").collect()]
    rows = repeats.repeat_report(spark, tables_small).orderBy("doc_id").collect()
    for row, text, (kept, lengths) in zip(rows, texts, plain(texts, 400), strict=True):
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len((text or "").encode()), sum(lengths), len(lengths))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
