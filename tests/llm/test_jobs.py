"""What the jobs return, column by column, on made-up tables with odd rows, against plain Python and the tokenizer library."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shoplens.llm import jobs

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", "   ", "One, two THREE.\nfour five!", "One, two THREE.\nfour five!", "naïve Straße déjà vu 42%", "<|endoftext|> as text",
    "new york city " * 40, "long text of many words " * 20_000, "\n" * 3000, "mail someone@example.org or +49 30 1234567 now",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i * 3, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    pages = [(1, "https://EXAMPLE.net/en/a?b"), (2, "http://www.example.net/de/"), (3, "x://a.example.com/de/"), (4, None), (5, "no address"), (6, "ftp://b.org/fr/x#y")]
    spark.createDataFrame(pages + pages[:1], "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    vectors = [(5, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (9, [0.0, 1.0], 1), (11, None, 1), (12, [1.0, 0.0], None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def digest(text):
    return sha256(text.encode()).hexdigest()


def by_id(df):
    rows = {r[0]: r for r in df.collect()}
    assert list(rows) and len(rows) == len(TEXTS)
    return [rows[i * 3] for i in range(len(TEXTS))]


def test_encoded_documents(spark, folder, empty):
    library = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    for row, text in zip(by_id(jobs.encoded_documents(spark, folder)), TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row[1:4] == (len(ids), digest(" ".join(map(str, ids))), digest(decoded))
    assert jobs.encoded_documents(spark, empty).collect() == []


def test_packed_documents(spark, folder, empty):
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    pieces = defaultdict(list)
    for r in jobs.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want, start = [], 0
        for piece, length in enumerate([(len(ids) - 1) % 1024 + 1] + [1024] * ((len(ids) - 1) // 1024)):
            part = np.array(ids[start : start + length], "<u4").tobytes()
            want.append((piece, start, length, zlib.crc32(part)))
            start += length
        assert sorted(pieces[i * 3]) == want
    assert jobs.packed_documents(spark, empty).collect() == []


def test_near_duplicate_documents(spark, folder, empty):
    marks = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = Counter(" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))) if words else {}
        ones = np.zeros(64, int)
        for shingle, n in shingles.items():
            ones += n * np.array([xxhash.xxh64_intdigest(shingle, 42) >> b & 1 for b in range(64)])
        marks.append(sum(1 << b for b in range(64) if 2 * ones[b] > sum(shingles.values())))
    groups = list(range(len(marks)))
    for _ in marks:
        groups = [min(groups[j] for j in range(len(marks)) if (marks[i] ^ marks[j]).bit_count() <= 3) for i in range(len(marks))]
    got = by_id(jobs.near_duplicate_documents(spark, folder))
    assert [(r.fingerprint, r.component_id) for r in got] == [(f"{m:016x}", g * 3) for m, g in zip(marks, groups)]
    assert jobs.near_duplicate_documents(spark, empty).collect() == []


def test_judged_pages(spark, folder):
    got = Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in jobs.judged_pages(spark, folder).collect())
    want = [
        (1, "example.net", "/en/a", "example.net/en/", "allow"), (2, "www.example.net", "/de/", "net/", "block"),
        (3, "a.example.com", "/de/", "example.com/de/", "block"), (4, "", "", None, "allow"), (5, "", "", None, "allow"),
        (6, "b.org", "/fr/x", "org/fr/", "allow"),
    ]
    assert got == Counter(want + want[:1])


def test_near_duplicate_embeddings(spark, folder):
    got = {tuple(r) for r in jobs.near_duplicate_embeddings(spark, folder).collect()}
    assert got == {(5, 1, 2, False), (2, 1, 2, True), (9, 0, 9, True), (11, 0, 11, True), (12, 0, 12, True)}


def test_ranked_collocations(spark, folder, empty):
    rows = jobs.ranked_collocations(spark, folder).collect()
    best = {r.lang: r for r in rows if r["rank"] == 1}
    assert set(best) == {"en", "und"} and Counter(r.lang for r in rows)["en"] == max(r["rank"] for r in rows if r.lang == "en")
    words = len(" ".join(t or "" for t in TEXTS[1::2]).split())
    assert tuple(best["en"]) == ("en", 1, "city new york city", 39, 40, 40, words, 975_000)
    assert not any(r.phrase == "york city" for r in rows)  # it stands in longer phrases only
    assert jobs.ranked_collocations(spark, empty).collect() == []


def test_compared_tokenizers(spark, folder, empty):
    rows = by_id(jobs.compared_tokenizers(spark, folder))
    assert rows[0][1:] == rows[1][1:] == (0, 0, 0, 0, 0, 0, "") and rows[3][1:] == rows[4][1:]
    assert all(r.n_links == r.n_a + r.n_b - r.n_groups and r.n_best <= r.n_links <= r.count_sum for r in rows)
    assert jobs.compared_tokenizers(spark, empty).collect() == []
