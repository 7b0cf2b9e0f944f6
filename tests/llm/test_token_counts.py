"""Token totals follow inserts, revisions and deletions, and replayed batches change nothing."""

import base64
import os

import tiktoken

from eventide.llm import bpe, token_counts

CHANGE = "doc_id long, source string, lang string, tokenizer string, tokens long, deleted boolean, extra string"


def totals(spark, store):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in token_counts.totals(spark, store).collect()}


def test_commits(spark, tmp_path):
    store = token_counts.create_store(spark, f"{tmp_path}/store")
    apply = lambda batch, *rows: token_counts.commit(
        spark, store, batch, spark.createDataFrame([(*r, "x") for r in rows], CHANGE))
    assert totals(spark, store) == {}
    first = [(1, "a", "en", "v1", 10, False), (2, "a", "en", "v1", 5, False), (None, None, None, "v1", None, None),
             (2, "a", "en", "v1", 5, False), (3, "b", "de", "v1", 7, False)]
    apply("one", *first)
    expected = {("a", "en", "v1"): (2, 15), (None, None, "v1"): (1, 0), ("b", "de", "v1"): (1, 7)}
    assert totals(spark, store) == expected
    apply("one", (9, "a", "en", "v1", 100, False))
    assert totals(spark, store) == expected
    apply("two", (1, "b", "de", "v1", 11, False), (2, None, None, "v1", None, True), (8, "a", "en", "v1", 1, True),
          (3, "b", "de", "v2", 6, False))
    assert totals(spark, store) == {(None, None, "v1"): (1, 0), ("b", "de", "v1"): (2, 18), ("b", "de", "v2"): (1, 6)}
    apply("empty")
    apply("back", (2, "a", "en", "v1", 4, False))
    assert totals(spark, store)["a", "en", "v1"] == (1, 4)


def test_a_second_writer_of_a_batch_adds_nothing(spark, tmp_path, monkeypatch):
    store = token_counts.create_store(spark, f"{tmp_path}/store")
    rows = spark.createDataFrame([(1, "a", "en", "v1", 10, False, "")], CHANGE)
    seen = token_counts._committed
    monkeypatch.setattr(token_counts, "_committed", lambda *_: {})
    token_counts.commit(spark, store, "one", rows)
    token_counts.commit(spark, store, "one", rows)
    monkeypatch.setattr(token_counts, "_committed", seen)
    assert totals(spark, store) == {("a", "en", "v1"): (1, 10)}


def test_corpus(spark, tables_small):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    first, expected = {}, {}
    for r in spark.read.parquet(f"{tables_small}/documents.parquet").orderBy("doc_id").collect():
        tokens = len(encoding.encode_ordinary(r.text or ""))
        kept = r.text is None or first.setdefault(r.text, r.doc_id) == r.doc_id
        sums = expected.setdefault((r.source, r.lang, "byte_bpe_50k.tiktoken"), [0, 0, 0, 0])
        sums[:] = [a + b for a, b in zip(sums, [1, tokens, kept, tokens * kept])]
    assert {(r.source, r.lang, r.tokenizer): [r.documents, r.tokens, r.distinct_documents, r.distinct_tokens]
            for r in token_counts.corpus_token_totals(spark, tables_small).collect()} == expected


def test_a_source_of_copies_keeps_its_totals(spark, tmp_path):
    spark.createDataFrame([(1, "a", "en", "one text"), (2, "b", "en", "one text"), (3, None, "en", None)],
                          "doc_id long, source string, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = token_counts.corpus_token_totals(spark, str(tmp_path)).collect()
    assert {r.source: (r.documents, r.distinct_documents) for r in found} == {"a": (1, 1), "b": (1, 0), None: (1, 1)}
    assert {r.source: r.tokens for r in found}["b"] == {r.source: r.tokens for r in found}["a"] > 0
