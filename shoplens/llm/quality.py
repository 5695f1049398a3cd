"""Telling documents of running text from junk, by counts and by labelling lines.

A linear-chain conditional random field marks each line as content or
boilerplate from its shape: symbols, capitals, repeated words, length.  A
document is kept if enough of its text is content.  The field learns from
documents whose quality is known: their lines take the document's label.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from shoplens.llm.crf import ChainModel, fit, padded, viterbi
from shoplens.llm.columns import task_column

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
FEATURES = 9
TRAINING_DOCUMENTS = 2000  # labelled documents that the field is fitted on
TRAINING_LINES = 32  # longer documents are cut into runs of so many lines for fitting
PADDED_LINES = 1 << 17  # texts decoded together have no more lines, padding included
MIN_WORDS = 50
REPEATED_PERCENT = 50
CONTENT_SHARE = 0.5

_SYMBOL_BYTES = SYMBOLS.encode()
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_MARKS = b"!?|~^=_+"

MEASURES = StructType(
    [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
)


def measure(text: str) -> dict[str, int]:
    """Words, their characters, symbols, lines seen before and words in repeated three-word windows."""
    words = text.encode().split()  # bytes split at ASCII white space only
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            repeated_lines += line in seen
            seen.add(line)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": repeated_lines,
        "n_repeat_words": words_in_repeats(words),
    }


def words_in_repeats(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = np.zeros(len(words), bool)
    twice = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    for shift in range(3):
        covered[shift : shift + len(windows)] |= twice
    return int(covered.sum())


def line_features(text: str) -> np.ndarray:
    """One row of numbers between 0 and about 1 for every line with a word; characters of each line last."""
    rows = []
    for line in text.encode().split(b"\n"):
        words = line.split()
        if not words:
            continue
        size = len(line)

        def share(chars: bytes) -> float:
            return (size - len(line.translate(None, chars))) / size

        rows.append(
            (
                1.0,
                min(1.0, 5 * share(_SYMBOL_BYTES)),
                share(_CAPITALS),
                share(_SMALL),
                share(_DIGITS),
                min(1.0, 5 * share(_MARKS)),
                1 - len(set(words)) / len(words),
                math.log1p(len(words)) / 5,
                min(2.0, size / len(words) / 10),
                size,
            )
        )
    return np.array(rows, np.float64).reshape(-1, FEATURES + 1)


def groups(texts: list[int], sizes: list[int]) -> Iterator[list[int]]:
    """Texts of similar, rising sizes, few enough that padding stays under ``PADDED_LINES``; a longer text goes alone."""
    start = 0
    for end in range(1, len(texts) + 1):
        if end == len(texts) or end - start == 64 or (end - start + 1) * sizes[end] > PADDED_LINES:
            yield texts[start:end]
            start = end


def content_shares(texts: list[str], model: ChainModel) -> list[float]:
    """Share of each text's characters in lines labelled as content; 0 for texts without words."""
    lines = [line_features(t) for t in texts]
    order = [i for i, x in enumerate(lines) if len(x)]
    shares = [0.0] * len(texts)
    order.sort(key=lambda i: len(lines[i]))
    for group in groups(order, [len(lines[i]) for i in order]):
        x, lengths = padded([lines[j] for j in group])
        labels = viterbi(x[..., :FEATURES] @ model.weights, lengths, model.moves)
        content = (x[..., FEATURES] * (labels == 1)).sum(1) / x[..., FEATURES].sum(1)
        for j, share in zip(group, content.tolist()):
            shares[j] = share
    return shares


def measures(text: Column | str) -> Column:
    """The counts of ``measure``; null counts as empty."""

    def make() -> Callable[[pa.Array], pa.Array]:
        kind = pa.struct([(n, pa.int64()) for n in MEASURES.names])
        return lambda texts: pa.array([measure(t or "") for t in texts.to_pylist()], kind)

    return task_column(make, MEASURES)(text)


def content_share(text: Column | str, model: ChainModel) -> Column:
    def make() -> Callable[[pa.Array], pa.Array]:
        return lambda texts: pa.array(content_shares([t or "" for t in texts.to_pylist()], model), pa.float64())

    return task_column(make, DoubleType())(text)


def fit_line_model(documents: DataFrame, labels: DataFrame) -> ChainModel:
    """Fit the field on the documents whose ``quality`` (0 or 1) is known.

    At most ``TRAINING_DOCUMENTS`` are used, chosen by a hash of their id.
    Without any label, every line counts as content.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_DOCUMENTS)

    def make() -> Callable[[pa.Array], pa.Array]:
        kind = pa.list_(pa.float64())
        return lambda texts: pa.array([line_features(t or "").ravel() for t in texts.to_pylist()], kind)

    features = task_column(make, ArrayType(DoubleType()))("text").alias("lines")
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    xs, ys = [], []
    for row in texts.select("quality", features).collect():
        lines = np.array(row.lines).reshape(-1, FEATURES + 1)[:, :FEATURES]
        for i in range(0, len(lines), TRAINING_LINES):
            xs.append(lines[i : i + TRAINING_LINES])
            ys.append(np.full(len(xs[-1]), row.quality))
    if not xs:
        return ChainModel(np.eye(FEATURES, 2, 1), np.zeros((2, 2)))
    return fit(xs, ys, 2)


def judged(documents: DataFrame, model: ChainModel) -> DataFrame:
    """Rows ``(row, measures, content_share, base_failed, kept)``; ``row`` holds the document's own columns.

    Texts under ``MIN_WORDS`` words and texts that mostly repeat themselves
    fail outright; for the rest the share of content decides.
    """
    found = documents.select(
        F.struct("*").alias("row"), measures("text").alias("measures"), content_share("text", model).alias("content_share")
    )
    repeats = F.col("measures.n_repeat_words") * 100 > F.col("measures.n_words") * REPEATED_PERCENT
    failing = found.withColumn("base_failed", (F.col("measures.n_words") < MIN_WORDS) | repeats)
    return failing.withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= CONTENT_SHARE))
