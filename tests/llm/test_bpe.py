"""BPE ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prepkit.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SPECIAL = "<|endoftext|>"


@pytest.fixture(scope="module")
def codecs():
    with open(PATH, encoding="utf-8") as f:
        return bpe.ByteBpe(f.read()), Tokenizer.from_file(PATH)


def same(codecs, text):
    own, library = codecs
    expected = library.encode(text, add_special_tokens=False).ids
    ids = own.encode(text)
    assert ids.tolist() == expected, text[:80]
    assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("text", [
    "", " ", "  a  b \n\n c\t", "It's they'll WE'RE", "a" * 500, "ab" * 300, "  x\x1c\x1d y", "naïve ÉCOLE straße 数据 🙂👍🏽",
    f"one{SPECIAL}two {SPECIAL} {SPECIAL}{SPECIAL}", "<|endoftext|", "0123456789" * 9, "=" * 257 + "-" * 63, "\r\n\r\n  \r", "\x00\x01￿\U0010ffff"])
def test_chosen_texts(codecs, text):
    same(codecs, text)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("abehinorst '", max_size=120) | st.text("aA1 .\n\t", max_size=60))
def test_random_texts(codecs, text):
    same(codecs, text)


def test_documents_of_the_corpus(codecs, spark, sf0001):
    for row in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect():
        same(codecs, row.text or "")


def test_round_trip_of_odd_rows(documents, codecs):
    long = "word soup, " * 20_000
    docs = documents([(1, None), (2, ""), (3, "Hello there"), (3, "Hello there"), (None, "x"), (5, long)]).withColumn("n_tokens", F.lit("clash"))
    with open(PATH, encoding="utf-8") as f:
        rows = bpe.round_trip(docs, f.read(), digests=True).collect()
    assert len(rows) == 6
    for r in rows:
        text = {1: "", 2: "", 3: "Hello there", None: "x", 5: long}[r.doc_id]
        ids = codecs[1].encode(text, add_special_tokens=False).ids
        assert (r.n_tokens, r.token_ids, r.decoded) == (len(ids), ids, text)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
