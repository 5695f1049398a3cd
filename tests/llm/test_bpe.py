"""Byte-pair encoding against the tokenizers library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import pyarrow as pa

from shoplens.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
VOCABULARY = bpe.read_vocabulary(PATH)
ENCODER = bpe.Encoder(VOCABULARY)


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


# made-up texts: empty, special tokens inside words, odd white space, very long words
ODD = [
    None,
    "",
    "   \n\t ",
    "It's TIME<|endoftext|>now <|startoftext|>  <|endoftext",
    "ΑΣ ΟΔΟΣ İstanbul é ﬁ 12345 a\x1cb\x85c d",
    "a" * 700 + " " + "héLLo" * 300,
    "日本語テキスト" * 40 + "!?" * 200,
    "same same same",
]


def test_texts_encode_and_decode_as_the_library_does(spark):
    df = spark.createDataFrame([(i % 3, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    rows = (
        df.select("text", bpe.encode("text", VOCABULARY).alias("tokens"))
        .select("text", "tokens", bpe.decode("tokens", VOCABULARY).alias("decoded"))
        .collect()
    )
    assert len(rows) == len(ODD)
    for row in rows:
        ids = library_ids(row.text)
        assert row.tokens == ids
        assert row.decoded == LIBRARY.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert df.select(bpe.encode("text", VOCABULARY)).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aabbcdeéßñ' 's12.,!|\n<>"), max_size=90))
def test_any_text_encodes_as_the_library_does(text):
    assert ENCODER(pa.array([text])).to_pylist() == [library_ids(text)]


@pytest.mark.parametrize("word", ["ab", "thing" * 12, "zzzzzzzzzz", "aabbaabbab"])
def test_both_trees_merge_alike(word):
    ranks = dict(zip(VOCABULARY.pairs.tolist(), VOCABULARY.ranks.tolist()))
    long = bpe.merge_long(word.encode(), VOCABULARY, ranks)
    short, _ = bpe.merge_short([word.encode()], VOCABULARY)
    assert long.tolist() == short.tolist()
