"""The pipeline from documents to token ids, and what it leaves of them."""

import os

import corpus_pipeline
from eventide.llm import bpe


def test_run(spark, tables_small):
    documents = spark.read.parquet(f"{tables_small}/documents.parquet")
    found = corpus_pipeline.run(spark, tables_small)
    assert found.columns == [*documents.columns, "token_ids"]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = bpe.decode(found, ranks).collect()
    assert 100 < len(rows) < documents.count()
    assert len({r.doc_id for r in rows}) == len({r.text for r in rows}) == len(rows)
    assert all(r.text.strip() and r.decoded == r.text.encode() and r.n_chars == len(r.text) for r in rows)


def test_stages(spark, tables_odd):
    documents = docs = spark.read.parquet(f"{tables_odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_odd)
        assert docs.dtypes == documents.dtypes
    result = corpus_pipeline.run(spark, tables_odd)
    assert result.columns == [*documents.columns, "token_ids"]
    assert 0 < result.count() < documents.count()
    assert result.where("n_chars <> length(text)").isEmpty()


def test_no_documents(spark, tables_small, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables_small}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
