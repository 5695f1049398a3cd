"""Collocations against counting every phrase, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import collocations


def plain_counts(rows):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts[lang, ()] += 0
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            counts[lang, ()] += len(words)
            for n in range(1, 5):
                counts.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(counts, least, inside):
    result = set()
    for (lang, words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((2_000_000 * a // (left + right), k, left, right))
            around = [
                n for (other, longer), n in counts.items()
                if other == lang and n >= least and len(longer) > len(words)
                and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            ]
            if not any(100 * n >= inside * a for n in around):
                score, _, left, right = min(cuts)
                result.add((lang, " ".join(words), a, left, right, score))
    return result


def made_up(n, seed=2):
    rng = random.Random(seed)
    words = ["New", "york", "CITY", "of", "the", "a", "É", "é", "x1", "\x85y", "no\xa0break", "."]
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\r\n"]) for _ in range(rng.randrange(40)))
        yield rng.choice(["en", "fr", None, "und", ""]), text + rng.choice(["", " rare%d words%d" % (i, i), " New york city of"])


@pytest.mark.parametrize("block, part, size", [(1 << 20, 1 << 24, 1 << 20), (300, 900, 50)])
def test_equals_counting_every_phrase(spark, monkeypatch, block, part, size):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    monkeypatch.setattr(collocations, "PARTITION_BYTES", part)
    monkeypatch.setattr(collocations, "SLICE_BYTES", size)
    rows = [*made_up(400), ("en", None), (None, None), ("de", ""), ("en", "a b " * 500 + "."), ("en", "a b " * 500 + ".")]
    counts = plain_counts(rows)
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = {(r.lang, tuple(r.phrase.split(" ")) if r.words else (), r.n) for r in collocations.frequent_phrases(df, 12).collect()}
    assert found == {(*key, n) for key, n in counts.items() if n >= 12 or not key[1]}
    want = plain_collocations(counts, 12, 80)
    assert {tuple(r) for r in collocations.collocations(df, 12, 80).collect()} == want and len(want) > 100


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string"), 2, 80).collect() == []


def test_merged_summaries_keep_every_frequent_key(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 10)
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 4000, 6000), np.repeat(np.arange(5000, 5020), 30)])
    rng.shuffle(keys)
    summary = collocations.Summary(len(keys) // 30)
    for part in np.array_split(keys, 50):
        summary.add(*np.unique(part, return_counts=True))
    assert set(range(5000, 5020)) <= set(summary.reaching(30).tolist())
    assert 0 < summary.lost < 30 and len(summary.merge()[0]) <= len(keys) // 30


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 4 * 10**18
    rows = [("en", 1, "a", big), ("en", 1, "b", big - 1), ("en", 2, "a b", big - 3)]
    counts = spark.createDataFrame(rows, "lang string, words int, phrase string, n long")
    assert [tuple(r) for r in collocations.scored(counts, 80).collect()] == [("en", "a b", big - 3, big, big - 1, 2_000_000 * (big - 3) // (2 * big - 1))]
