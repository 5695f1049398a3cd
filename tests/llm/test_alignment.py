"""Comparison of two tokenizers against a plain walk over the tokens of made-up texts."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplens.llm import alignment
from shoplens.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = "the of tokenization größer naïve 12345 e.g. señor \U0001f600 Straße déjà ﬁne ... can't".split()
TEXTS = [" ".join(WORDS[(i * k) % len(WORDS)] for k in range(1, 5 + i % 9)) for i in range(60)]
TEXTS += [None, "", " ", "  two  blanks  ", "line\nline\r\n\ttab", "mark ▁ here", "<|endoftext|> <s> <unk>", "x\x00y", "​é"]
TEXTS += [TEXTS[3]] * 5 + ["word " * 3000]


@pytest.fixture(scope="module")
def files():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as v, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as m:
        return v.read(), m.read()


def spans(tokens):
    at, result = 0, []
    for i, token in tokens:
        result.append((at, at + len(token), i))
        at += len(token)
    return result


def plain_walk(texts):
    a_side = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    byte_of = {letter: i for i, letter in enumerate(byte_letters())}

    def a_bytes(i):
        return bytes(byte_of[c] for c in a_side.id_to_token(i))

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    results, links_of, count = [], [], Counter()
    for text in texts:
        a = [(i, a_bytes(i)) for i in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, b_bytes(i)) for i in b_side.encode(text)] if text else []
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
            a = b = []
        a, b = spans(a), spans(b)
        links, j = [], 0
        for start, end, i in a:
            while b[j][1] <= start:
                j += 1
            links += [(i, other) for s, e, other in b[j : j + end - start + 1] if s < end and e > start]
        borders = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [
            "|".join(",".join(str(i) for _, e, i in side if low < e <= high) for side in (a, b))
            for low, high in zip([0, *borders], borders)
        ]
        digest = sha256(";".join(groups).encode()).hexdigest() if a else ""
        results.append([len(a), len(b), len(groups), len(links), digest])
        links_of.append(links)
        count.update(links)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(*r, sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links)) for r, links in zip(results, links_of)]


@pytest.mark.parametrize("chars, bytes_each", [(1 << 22, 1 << 23), (200, 300)])
def test_equals_a_plain_walk(spark, monkeypatch, files, chars, bytes_each):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", chars)
    monkeypatch.setattr(alignment, "PARTITION_BYTES", bytes_each)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").repartition(3)
    rows = sorted(alignment.compare_tokenizers(df, *files).collect())
    assert [r.id for r in rows] == list(range(len(TEXTS)))
    assert [tuple(r[1:]) for r in rows] == plain_walk(TEXTS)
    assert sum(r.n_a == 0 for r in rows) >= 3 and sum(r.n_best < r.n_links for r in rows) > 10


def test_empty_table_and_texts_without_tokens(spark, files):
    nothing = spark.createDataFrame([], "id long, text string")
    assert alignment.compare_tokenizers(nothing, *files).collect() == []
    empty = spark.createDataFrame([(None, None), (7, "")], "id long, text string")
    assert {tuple(r) for r in alignment.compare_tokenizers(empty, *files).collect()} == {(i, 0, 0, 0, 0, "", 0, 0) for i in (None, 7)}
