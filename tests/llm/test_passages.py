"""Removal of repeated passages, on made-up texts."""

import random
from collections import Counter

import pytest

from shoplens.llm import passages


def brute_force(rows):
    """Walk the documents by id; lines go that stand in two neighbouring lines, or one long line, seen before."""
    seen, result = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: r[0]):
        lines, gone = (text or "").split("\n"), set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                filled = [line for line in lines[a : b + 1] if line.strip()]
                ends = lines[a].strip() and lines[b].strip()
                if ends and (len(filled) == 2 or a == b and len(lines[a].split(" ")) >= 50):
                    run = tuple(lines[a : b + 1])
                    gone |= set(range(a, b + 1)) if run in seen else set()
                    seen.add(run)
        for start in range(len(lines)):  # runs of few words stay
            if start in gone and start - 1 not in gone:
                end = start
                while end in gone:
                    end += 1
                if len(" ".join(lines[start:end]).split()) < passages.LEAST_WORDS:
                    gone -= set(range(start, end))
        result[doc_id] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return result


def test_repeated_passages_go_and_the_rest_stays(spark):
    long = " ".join(f"word{i}" for i in range(60))
    block = "\n".join(f"line {i} of a block that many pages carry" for i in range(12))
    rows = [(i, f"own start {i}\n{block}\nown end {i}") for i in range(6)]
    rows += [(10, f"x\n{long}\ny"), (11, f"z\n{long}\n{long}"), (12, "short line"), (13, "short line"), (14, None), (15, "")]
    rows += [rows[0], (16, "\n\n\n\n"), (17, "\n\n\n\n")]
    df = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, places string, removed_passages int")
    got = passages.without_repeated_passages(df).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    want = brute_force(rows)
    assert {r.doc_id: r.text for r in got} == want
    assert want[11] == "z" and want[12] == want[13] == "short line"
    assert want[3] == "own start 3\nown end 3"
    assert {r.removed_passages for r in got if r.doc_id in (0, 10, 12, 14, 15)} == {0}
    assert {r.removed_passages for r in got if r.doc_id in (1, 5, 11)} == {1}
    assert passages.without_repeated_passages(df.limit(0)).collect() == []


@pytest.mark.parametrize("n_lines, n_words", [(2, 30), (3, 20), (4, 15)])
def test_short_passages_go_whole_wherever_they_stand(spark, n_lines, n_words):
    passage = "\n".join(" ".join(f"w{i}x{j}" for j in range(n_words)) for i in range(n_lines))
    rows = [(i, f"own {i}\nstart {i}\n{passage}\nend {i}") for i in range(30)]
    got = passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {0: rows[0][1]} | {i: f"own {i}\nstart {i}\nend {i}" for i in range(1, 30)}


def test_short_repeats_stay(spark):
    # made-up code files that close their blocks alike
    rows = [(i, f"def f{i}(x) {{\n    if (x) {{\n        g{i}(x)\n    }}\n}}\n") for i in range(9)]
    got = passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == dict(rows) and {r.removed_passages for r in got} == {0}


def test_random_lines(spark, monkeypatch):
    monkeypatch.setattr(passages, "LEAST_WORDS", 4)
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choice(["", " ", *"abcdefghijkl"]) for _ in range(rng.randrange(12)))) for i in range(150)]
    got = passages.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(rows)
    assert {c for r in got for c in r.text} >= set("abcdefghijkl")
