"""Packing: exact round trip of the tokens, gapless sequences, and few of them."""

import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest_bins(lengths, capacity):
    """Brute force: the smallest number of bins for a handful of pieces."""
    for bins in itertools.count(-(-sum(lengths) // capacity)):
        seen = {tuple([capacity] * bins)}
        for n in sorted(lengths, reverse=True):
            seen = {
                tuple(sorted(s[:i] + (s[i] - n,) + s[i + 1 :])) for s in seen for i in range(bins) if s[i] >= n
            }
        if seen:
            return bins


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=8))
def test_fixed_sets_belong_to_a_best_packing(lengths):
    left = Counter(lengths)
    fixed = packing.fix_dominating(left, 20)
    assert sum(n for n, _ in fixed) + fewest_bins(list(left.elements()), 20) == fewest_bins(lengths, 20)


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), max_size=20))
def test_plan_holds_every_piece_once(counts):
    placed = Counter()
    for bins, content in packing.plan_bins(counts, 50):
        assert bins > 0 and sum(length * n for length, n in content) <= 50
        for length, n in content:
            placed[length] += bins * n
    assert placed == Counter(counts)


def test_documents_come_back_from_their_sequences(spark):
    # made-up texts: null, empty, repeated, much longer than a sequence
    texts = [None, "", "one two three"] + ["same text " * 9] * 40 + ["long words here " * n for n in range(1, 60, 3)]
    texts += [" " * 1_000_000, "a" + "\n" * 1_000_000 + " b<|endoftext|>"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    with open(PATH, encoding="utf-8") as f:
        vocabulary = f.read()
    pieces = df.select("doc_id", F.lit("x").alias("offset"), F.inline(packing.token_pieces("text", vocabulary, 2, 64)))
    rows = packing.place(pieces, 64).collect()

    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.tokens) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.piece, np.frombuffer(r.tokens, "<u4").tolist()))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    library = Tokenizer.from_file(PATH)
    for doc_id, text in enumerate(texts):
        parts = sorted(documents[doc_id])
        assert [p for _, p, _ in parts] == list(range(len(parts)))
        assert all(len(ids) == 64 for _, _, ids in parts[1:])
        joined = [i for _, _, ids in parts for i in ids]
        assert joined == library.encode(text or "", add_special_tokens=False).ids + [2]
    assert len(sequences) <= sum(r.length for r in rows) / 64 + 2


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, length long")
    assert packing.place(df, 64).collect() == []


@pytest.mark.parametrize("lengths, bins", [([], 0), ([10], 1), ([6, 4, 6, 4], 2), ([10] * 7, 7)])
def test_small_plans(lengths, bins):
    assert sum(n for n, _ in packing.plan_bins(Counter(lengths), 10)) == bins
