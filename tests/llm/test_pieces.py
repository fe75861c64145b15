"""SentencePiece ids and decoded texts against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from prepkit.llm import jobs, pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codecs():
    with open(PATH, "rb") as f:
        return pieces.PieceCodec(f.read()), SentencePieceProcessor(model_file=PATH)


def same(codecs, text):
    own, library = codecs
    expected = library.encode(text)
    ids = own.encode(text)
    assert ids.tolist() == expected, text[:80]
    assert own.decode(ids) == library.decode(expected)
    own.check()


@pytest.mark.parametrize("text", [
    "", " ", "  a  b \n\n c\t", "It's they'll WE'RE", "a" * 5000, "ab" * 300, " " * 333, "naïve ÉCOLE straße 数据 🙂👍🏽", "²³.½", "<s> </s><unk><0x0A>",
    "▁a▁▁b", "0123456789" * 9, "=" * 257 + "-" * 63, "\r\n\r\n  \r", "\x00\x01￿\U0010ffff", "thequickbrownfoxjumpsoverthelazydog" * 20])
def test_chosen_texts(codecs, text):
    same(codecs, text)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("abehinorst '", max_size=120) | st.text("aA1 .\n\t²", max_size=60) | st.text("thequickbrown", min_size=40, max_size=200))
def test_random_texts(codecs, text):
    same(codecs, text)


def test_a_difference_from_the_library_is_an_error(codecs):
    with open(PATH, "rb") as f:
        altered = pieces.PieceCodec(f.read())
    altered.urgency = {name: -rank for name, rank in altered.urgency.items()}
    altered.encode("some words to merge")
    with pytest.raises(ValueError, match="differently"):
        altered.check()


def test_round_trip_of_odd_rows(documents, codecs):
    long = "word soup, " * 20_000
    docs = documents([(1, None), (2, ""), (3, "Hello there"), (3, "Hello there"), (None, "x"), (5, long)]).withColumn("n_tokens", F.lit("clash"))
    with open(PATH, "rb") as f:
        model = f.read()
    rows = pieces.round_trip(docs, model, digests=True).collect()
    assert len(rows) == 6 and pieces.round_trip(docs.filter("false"), model).count() == 0
    for r in rows:
        text = {1: "", 2: "", 3: "Hello there", None: "x", 5: long}[r.doc_id]
        ids = codecs[1].encode(text)
        assert (r.n_tokens, r.token_ids, r.decoded) == (len(ids), ids, text)


def test_digests_of_the_whole_table(spark, sf0001, codecs):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = jobs.tokenize_into_pieces(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        ids = codecs[1].encode(texts[r.doc_id])
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(codecs[1].decode(ids).encode()).hexdigest()
