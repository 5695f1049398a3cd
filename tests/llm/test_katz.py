"""The backoff model against a plain count of made-up texts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplens.llm import katz

START, END = "<s>", "</s>"


def good_turing(counts):
    """What is left of each count after discounting counts up to 5."""
    found = Counter(counts.values())
    tail = 6 * found[6] / max(found[1], 1)

    def left(n):
        factor = ((n + 1) * found[n + 1] / (n * found[n]) - tail) / (1 - tail) if n <= 5 and tail < 1 else 1
        return n * factor if 0 < factor < 1 else n

    return {k: left(n) for k, n in counts.items()}


def backoff_model(chains, order):
    """``p(word, before)`` of the training chains for up to ``order - 1`` words before, and the word counts."""
    runs = [Counter(tuple(c[i : i + n]) for c in chains for i in range(n == 1, len(c) - n + 1)) for n in range(1, order + 1)]
    kept = [good_turing(counts) for counts in runs]
    total, mass = sum(runs[0].values()), sum(kept[0].values())
    size = total + 1 if total - mass < 1 else total

    def p(word, before):
        if not before:
            return kept[0].get((word,), size - mass) / size
        after = {run[-1]: run for run in runs[len(before)] if run[:-1] == before}
        if not after:
            return p(word, before[1:])
        n, left = (sum(c[run] for run in after.values()) for c in (runs[len(before)], kept[len(before)]))
        room = n + 1 if n - left < 1e-9 else n
        if word in after:
            return kept[len(before)][after[word]] / room
        return (room - left) / room * p(word, before[1:]) / (1 - sum(p(w, before[1:]) for w in after))

    return p, {word: n for (word,), n in runs[0].items()}


@pytest.mark.parametrize("order, block_words", [(1, 1 << 22), (2, 1 << 22), (2, 6), (3, 6), (4, 12)])
def test_scores(spark, monkeypatch, order, block_words):
    monkeypatch.setattr(katz, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(katz, "PARTITION_WORDS", 20)
    train = ["a b a b c", "b a c c", "a b", None, "d a b a", "b b a e f g", "A h i", "j a k", "c d d b", "a b a b d"]
    probes = [f"a {w}" for w in "abcdefgh"] + ["a", "", "new", "a new b", "new new", "b c a d", "b a b a b c c"]
    rows = list(enumerate(train + probes)) + [(0, train[0])]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    got = katz.score(df, F.col("doc_id") < len(train), order).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows)

    chains = {i: (START, *(t or "").lower().split(), END) for i, t in rows}
    trained = [chains[i] for i, _ in rows if i < len(train)]
    p, counts = backoff_model(trained, order)
    for before in {c[max(0, i - order + 1) : i] for c in chains.values() for i in range(1, len(c))}:
        assert math.isclose(sum(p(w, before) for w in [*counts, "new"]), 1)

    total, size = sum(counts.values()), len(counts)
    for r in got:
        chain = chains[r.doc_id]
        tokens = chain[1:]
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + size + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(r.base_score, base)
        expected = sum(math.log10(p(w, chain[max(0, i - order + 2) : i + 1])) for i, w in enumerate(tokens))
        assert math.isclose(r.score, expected)


def test_empty_table(spark):
    assert katz.score(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).collect() == []
