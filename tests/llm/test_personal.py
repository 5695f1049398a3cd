"""Personal data: patterns against plain regular expressions, and what the tagger learns.

All addresses and numbers here are made up or reserved for documentation.
"""

import os
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoplens.llm import personal

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))


@pytest.fixture(scope="module")
def model(documents):
    return personal.fit_tagger(documents.where("doc_id % 2 = 0"))


@given(st.text(alphabet="a1.@-é ", max_size=40))
def test_email_and_ip_patterns(text):
    assert list(personal.emails(text)) == [m.span() for m in EMAIL.finditer(text)]
    ips = [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
    assert [(a, b) for kind, a, b in personal.pattern_spans(text) if kind == "ip"] == ips


def test_patterns():
    text = "é a.b@mail.example.com 4111 1111-1111 1111, 4111111111111112 +1 (310) 555-4510 or 192.0.2.1 192.0.2.999 +12 34"
    found = [(kind, text[a:b]) for kind, a, b in personal.pattern_spans(text)]
    assert found == [
        ("email", "a.b@mail.example.com"),
        ("ip", "192.0.2.1"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (310) 555-4510"),
    ]


def test_tagger_finds_held_out_data_and_other_spellings(documents, model):
    texts = [r.text for r in documents.where("doc_id % 2 = 1 AND text RLIKE '[0-9@]'").limit(800).collect()]
    tagged = personal.tagged_spans(texts, model)
    base = [set(personal.pattern_spans(t)) for t in texts]
    assert sum(len(b & set(t)) for b, t in zip(base, tagged)) > 0.7 * sum(map(len, base))
    plain = "Onder the eratan of 1 (771) 555-1655 ingth the erand thatre."
    ((kind, start, end, is_base),) = personal.find_all([plain], model)[0]
    assert (kind, is_base) == ("phone", False) and plain[start:end].endswith("(771) 555-1655")


def test_texts_without_personal_data_stay(documents, model):
    clean = documents.where("NOT text RLIKE '[0-9@]'").select("text").limit(200)
    assert all(r.text == r.m for r in clean.select("text", personal.masked("text", model).alias("m")).collect())


def test_odd_texts(spark, model):
    mail = "x" * 70 + "@example.com"  # longer than a window
    rows = [(1, None), (1, ""), (2, "a " * 5000 + mail + " b"), (2, "9" * 5000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = df.select(personal.personal_data("text", model).alias("s"), personal.masked("text", model).alias("m")).collect()
    assert [len(r.s) for r in got] == [0, 0, 1, 0]
    assert [r.m for r in got] == [None, "", "a " * 5000 + "[email] b", "9" * 5000]
    assert df.limit(0).select(personal.masked("text", model)).collect() == []
