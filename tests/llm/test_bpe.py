"""Byte-level BPE against the library that defines the ids, and the round trip."""

import base64
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm import bpe

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = ["", " ", "\n\n  a", "a" * 5000, "The cat's hat isn't 12345 <|endoftext|>", "naïve  Ωμέγα 漢字🙂\t\r\n end ",
       "!" * 70 + "x", "thwhbleea " * 300, "  x", "internationalization" * 40]


@pytest.fixture(scope="module")
def reference():
    with open(RANK_FILE, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder():
    with open(RANK_FILE, "rb") as lines:
        return bpe.Encoder(bpe.Vocabulary.read(lines.read()))


def test_odd_texts(encoder, reference):
    ids, counts = encoder.encode(pa.array([None, *ODD]))
    rows = np.split(ids, np.cumsum(counts)[:-1])
    assert [r.tolist() for r in rows] == [[]] + [reference.encode_ordinary(t) for t in ODD]


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=40) | st.text("aslrevdmt'! \n\u00a01", max_size=40))
def test_any_text(encoder, reference, text):
    assert encoder.encode(pa.array([text]))[0].tolist() == reference.encode_ordinary(text)


def test_long_texts_and_a_full_memory(encoder, reference, monkeypatch):
    monkeypatch.setattr(bpe, "TOKENS_AT_ONCE", 7)
    monkeypatch.setattr(bpe, "CELLS_AT_ONCE", 64)
    monkeypatch.setattr(bpe, "KEPT_PIECES", 5)
    text = " ".join(ODD)
    assert encoder.encode(pa.array([text, text]))[0].tolist() == 2 * reference.encode_ordinary(text)


def test_frames(spark, reference):
    rows = [(i, t, "x") for i, t in enumerate([None, *ODD, ODD[4]])]
    frame = spark.createDataFrame(rows, "id long, text string, decoded string")
    out = bpe.decode(bpe.encode(frame, RANK_FILE), RANK_FILE)
    assert out.columns == ["id", "text", "decoded", "token_ids"]
    found = {r.id: r for r in out.collect()}
    for i, text, _ in rows:
        assert found[i].token_ids == reference.encode_ordinary(text or "")
        assert found[i].decoded.decode() == (text or "")
    assert bpe.encode(frame.limit(0), RANK_FILE).count() == 0
