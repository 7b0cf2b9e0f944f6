"""Licence notices: exact places against a scan over words, and edited copies."""

import random
import re

from eventide.llm import licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def scan(text):
    own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase, label in licenses.PHRASES.items():
        words = phrase.split()
        places += [(i, label) for i in range(len(own)) if own[i:i + len(words)] == words]
    return len(own), sorted(places)


def test_report(spark, tmp_path):
    rng = random.Random(3)
    parts = ["under the", "MIT", "license", "apache", "Apache License, Version 2", "2.0", "cc-by-nc", "cc by", "nc",
             "under the MIT license", "é", "-", "under"]
    texts = [None, "", "...", *(" ".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(150))]
    spark.createDataFrame(list(enumerate(texts + texts[-5:])), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    for row in licenses.license_report(spark, str(tmp_path)).collect():
        n, places = scan((texts + texts[-5:])[row.doc_id])
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base) == (n, len(places))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score == 1 or not places)


def test_edited_notice_is_located(spark):
    text = "so: Permision is hereby granted, fre of charge, to any persons obtaining a copy of it"
    frame = spark.createDataFrame([(text, 1)], "text string, licenses int")
    row = licenses.scan_licenses(frame).first()
    notice, = row.licenses.notices
    assert (notice.label, notice.word, notice.words, notice.edits) == ("mit", 1, 13, 3)
    assert licenses.scan_licenses(frame.limit(0)).count() == 0
