"""Text measures, the line model and its verdicts."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import crf, quality


def best_path(scores, moves):
    """Brute force over all label sequences."""
    labels = range(scores.shape[1])

    def total(path):
        return sum(s[p] for s, p in zip(scores, path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))

    return max(itertools.product(labels, repeat=len(scores)), key=total)


def test_decoding_and_marginals_match_all_paths():
    rng = np.random.default_rng(5)
    scores = [rng.normal(size=(n, 3)) for n in (1, 4, 2, 5)]
    moves = rng.normal(size=(3, 3))
    together, lengths = crf.padded(scores)
    found = crf.viterbi(together, lengths, moves)
    for s, n, path in zip(scores, lengths, found):
        assert tuple(path[:n]) == best_path(s, moves)
    single, _ = crf.marginals(together, np.arange(5) < lengths[:, None], moves)
    s = scores[1]
    paths = list(itertools.product(range(3), repeat=4))
    weights = np.exp([sum(s[t, p] for t, p in enumerate(q)) + sum(moves[a, b] for a, b in zip(q, q[1:])) for q in paths])
    want = [[weights[[q[t] == k for q in paths]].sum() / weights.sum() for k in range(3)] for t in range(4)]
    assert np.allclose(single[1, :4], want)


def test_measures():
    assert quality.measure("") == dict.fromkeys(quality.MEASURES.names, 0)
    text = "a b c d a b c\n\n x# y \n x# y \n \n \na a a a"
    assert quality.measure(text) == {"n_words": 13, "word_chars": 19, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 10}


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = quality.fit_line_model(documents, labels.where(~held_out))
    rows = quality.judged(documents.join(labels.where(held_out), "doc_id"), model)
    wrong = rows.where("measures.n_words >= 50").groupBy("row.quality").agg(
        F.avg(F.when(F.col("kept") != (F.col("row.quality") == 1), 1).otherwise(0)).alias("share")
    )
    share = dict(wrong.collect())
    assert share[1] < 0.01 and share[0] < 0.15


def test_odd_rows(spark):
    # made-up rows: null and empty texts, a column named like a result, no labels
    df = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "word " * 3, 5)], "doc_id long, text string, kept int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_line_model(df, labels)
    rows = quality.judged(df, model).collect()
    assert [r.kept for r in rows] == [False] * 3 and [r.row.kept for r in rows] == [5] * 3
    varied = " ".join(f"word{i}" for i in range(80))
    assert quality.judged(spark.createDataFrame([(1, varied)], "doc_id long, text string"), model).first().kept
    assert quality.judged(df.limit(0), model).collect() == []


def test_long_texts_are_decoded_alone(monkeypatch):
    sizes = [1] * 70 + [5, 6, 40, 500]
    monkeypatch.setattr(quality, "PADDED_LINES", 100)
    found = list(quality.groups(list(range(len(sizes))), sizes))
    assert [i for group in found for i in group] == list(range(len(sizes)))
    assert all(len(group) == 1 or len(group) * sizes[group[-1]] <= 100 for group in found)
    assert found[-2:] == [[72], [73]]

    rng = np.random.default_rng(1)
    model = quality.ChainModel(rng.normal(size=(quality.FEATURES, 2)), rng.normal(size=(2, 2)))
    texts = ["\n".join(rng.choice(["Some words here.", "HOME | ABOUT", "12 34", ""], n)) for n in [0, 3, 300, 7, 40, 3]]
    alone = [quality.content_shares([text], model)[0] for text in texts]
    assert np.allclose(quality.content_shares(texts, model), alone)
