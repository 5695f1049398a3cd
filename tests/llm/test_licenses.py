"""Licence scans against a plain walk over the words."""

import os
import re

from shoplens.llm import licenses


def walk(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = []
    for phrase, label in licenses.PHRASES.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), {x for _, x in places}


def test_phrases_and_notices(spark):
    # made-up documents around notices: changed words, two copies, loose words
    mit = dict(licenses.NOTICES)  # the last notice of each label
    texts = {
        1: None,
        2: "",
        3: "The MIT\nLicense and the mit-license, or apache license.",
        4: f"Erthan of. {mit['cc-by-nc']} Thatre {mit['cc-by-nc']}",
        5: licenses.NOTICES[0][1].replace("hereby granted", "hereby freely granted"),
        6: "free of charge to any person",
        7: "Ünder the GNU General Public License. " * 30,
    }
    rows = [*texts.items(), (3, texts[3])]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, words string")
    got = licenses.scan(df).collect()
    assert len(got) == len(rows)
    for r in got:
        n, base, first, last, labels = walk(texts[r.doc_id])
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, base, first, last)
        assert r.base_labels == ",".join(sorted(labels))
        assert 0 <= r.score <= 1
    assert {r.doc_id: r.labels for r in got} == {1: "", 2: "", 3: "apache,mit", 4: "cc-by-nc", 5: "mit", 6: "", 7: "gpl"}
    assert licenses.scan(df.limit(0)).collect() == []


def test_capitals_belong_to_their_words(spark):
    df = spark.createDataFrame([("The MIT License, ÜBER alles",)], "text string")
    assert df.select(licenses.words(df.text)).first()[0] == ["the", "mit", "license", "ÜBER", "alles"]


def test_all_small_documents(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text for r in df.select("doc_id", "text").collect()}
    for r in licenses.scan(df).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == walk(texts[r.doc_id])[:4]
