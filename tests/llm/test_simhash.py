"""SimHash fingerprints and groups against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplens.llm import simhash
from shoplens.operators.components import components


def plain_fingerprint(text, words=3):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        lower = lower.replace(space, " ")
    tokens = [t for t in lower.split(" ") if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    """Brute force: repeat over all pairs until no label falls."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_fingerprints(spark):
    # made-up texts: none, no words, few words, non-ASCII capitals and spaces, repeats
    texts = [None, "", " \n", "One", "one two", "Äb C d\te\x1cf", "a b c " * 50, "the quick brown fox jumps over"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = df.select("text", simhash.fingerprint("text", 3).alias("f")).collect()
    assert [r.f & (2**64 - 1) for r in rows] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("largest", [20_000, 7])
def test_groups_match_all_pairs(spark, monkeypatch, largest):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", largest)
    rng = random.Random(3)
    marks = [0, 0, 7]
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(12):
            flips = sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
            marks.append(centre ^ flips)
    rng.shuffle(marks)
    rows = [(i, int(np.uint64(m).astype(np.int64))) for i, m in enumerate(marks)]
    df = spark.createDataFrame([*rows, rows[0], (999, None)], "doc_id long, mark long")
    linked = [(i, j) for i in range(len(marks)) for j in range(i) if (marks[i] ^ marks[j]).bit_count() <= 3]
    want = smallest_reachable(range(len(marks)), linked) | {999: 999}
    got = simhash.grouped(df).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: r.component_id for r in got} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (200, 201), (201, 200)]
    found = components(spark.createDataFrame(links, "x long, y long"))
    assert {r.node: r.root for r in found.collect()} == (
        {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200}
    )


def test_one_document_of_each_group_stays(spark):
    text = "some made up words that repeat in two rows of the table"
    rows = [(1, text, "a"), (1, text, "a"), (None, text.upper(), "b"), (4, "another text altogether", None), (5, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string").coalesce(1)
    kept = simhash.first_of_each_group(df, 3)
    assert kept.columns == df.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [1, 4, 5]
    assert simhash.first_of_each_group(df.where(F.lit(False)), 3).collect() == []
