"""Finding and masking personal data: e-mail and IP addresses, card and phone numbers.

Patterns find what is written the usual way.  A character-level bidirectional
LSTM with a linear-chain field learns from those finds what such data looks
like in its surroundings and adds other spellings, such as phone numbers
without a country sign.  It reads overlapping windows; each character takes
the tag of the window in which it lies deepest, so spans join across windows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from shoplens.llm.columns import task_column
from shoplens.llm.lstm import Tagger, new_tagger, tag, train

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 48
EDGE = (WINDOW - STRIDE) // 2
UNITS = 16
EPOCHS = 12
TRAINING_DOCUMENTS = 2000  # documents the tagger learns from
TRAINING_WINDOWS = 4000  # windows of those documents, at most
WINDOWS_AT_ONCE = 2048

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGITS = re.compile(r"[^0-9]+")

SPAN = StructType(
    [StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("base", BooleanType())]
)
Span = tuple[str, int, int]

# Letters count as small or capital, digits as digits; other ASCII characters stand for themselves.
SYMBOL_OF = np.arange(130)
SYMBOL_OF[[*range(97, 123), 128]] = 97
SYMBOL_OF[65:91] = 65
SYMBOL_OF[48:58] = 48
PAD = 129


def digits(text: str) -> str:
    return NO_DIGITS.sub("", text)


def passes_luhn(number: str) -> bool:
    values = [int(c) for c in reversed(number)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def plausible(kind: str, text: str) -> bool:
    """Whether a span's digits fit its kind."""
    if kind == "email":
        return "@" in text.strip("@") and "." in text
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    number = digits(text)
    if kind == "card":
        return 13 <= len(number) <= 19 and passes_luhn(number)
    return 9 <= len(number) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mailbox, ``@`` and dotted domain; the mailbox reaches back as far as it can."""
    free = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > free and text[start - 1] in MAILBOX:
            start -= 1
        if start < domain.start():
            free = domain.end()
            yield start, free


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and then start."""
    found = [("email", a, b) for a, b in emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if plausible(kind, m.group())]
    return found


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return SYMBOL_OF[np.minimum(codes, 128)]


def windows_of(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of the windows that hold a digit or ``@``, as every kind does, and where the windows start."""
    chars = np.full(2 * EDGE + max(1, -(-len(text) // STRIDE)) * STRIDE, PAD)
    chars[EDGE : EDGE + len(text)] = symbols(text)
    windows = np.lib.stride_tricks.sliding_window_view(chars, WINDOW)[::STRIDE]
    telling = np.flatnonzero(((windows == 48) | (windows == ord("@"))).any(1))
    return windows[telling], telling * STRIDE - EDGE


def tagged_spans(texts: list[str], model: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    cut = [windows_of(t) for t in texts]
    windows = np.concatenate([w for w, _ in cut]) if cut else np.zeros((0, WINDOW), int)
    parts = [tag(model, windows[i : i + WINDOWS_AT_ONCE]) for i in range(0, len(windows), WINDOWS_AT_ONCE)]
    tags = np.concatenate(parts) if parts else np.zeros((0, WINDOW), np.int8)
    result, done = [], 0
    for text, (_, starts) in zip(texts, cut):
        own = np.zeros(len(text) + STRIDE + 2, np.int8)
        for start, window in zip(starts.tolist(), tags[done : done + len(starts)]):
            own[start + EDGE + 1 : start + EDGE + 1 + STRIDE] = window[EDGE : EDGE + STRIDE]
        done += len(starts)
        own[len(text) + 1 :] = 0
        edges = np.flatnonzero(np.diff(own)).tolist()
        spans = []
        for a, b in zip(edges, edges[1:]):
            if own[a + 1]:
                inner = text[a:b].strip(" \t\r\n,;:.")
                a += text[a:b].find(inner)
                spans.append((KINDS[own[a + 1] - 1], a, a + len(inner)))
        result.append(spans)
    return result


def find_all(texts: list[str], model: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """Pattern spans and the plausible, free-standing ones that the tagger adds, by kind and then start."""
    result = []
    for text, guesses in zip(texts, tagged_spans(texts, model)):
        base = pattern_spans(text)
        taken = sorted((a, b) for _, a, b in base)
        starts, ends = np.array(taken, int).reshape(-1, 2).T
        ends = np.maximum.accumulate(ends)
        added = []
        for kind, a, b in guesses:
            before = np.searchsorted(starts, b) - 1
            whole = not (text[a - 1 : a].isalnum() or text[b : b + 1].isalnum())
            if (before < 0 or ends[before] <= a) and whole and plausible(kind, text[a:b]):
                added.append((kind, a, b, False))
        spans = [(*s, True) for s in base] + added
        result.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return result


def fit_tagger(documents: DataFrame) -> Tagger:
    """Train the tagger on what the patterns find in a sample of ``documents``.

    The sample holds at most ``TRAINING_DOCUMENTS`` different texts with digits
    or ``@``, those with the smallest hashes; only their texts are gathered.  In half of the phone numbers the country sign is masked,
    so that the tagger learns to do without.
    """
    telling = documents.where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("text").alias("mark"))
    marks = [r.mark for r in telling.select("mark").distinct().orderBy("mark").limit(TRAINING_DOCUMENTS).collect()]
    sample = telling.where(F.col("mark") <= max(marks, default=0)).groupBy("mark").agg(F.min("text").alias("text"))
    rows = sorted(sample.collect())
    all_windows, all_tags = [np.zeros((0, WINDOW), int)], [np.zeros((0, WINDOW), int)]
    for row in rows:
        text = row.text
        tags = np.zeros(len(text) + 2 * WINDOW, int)
        for i, (kind, a, b) in enumerate(pattern_spans(text)):
            if kind == "phone" and i % 2 == 0:
                text = f"{text[:a]} {text[a + 1 :]}"
                a += 1
            tags[EDGE + a : EDGE + b] = KINDS.index(kind) + 1
        windows, starts = windows_of(text)
        all_windows.append(windows)
        all_tags.append(tags[(starts + EDGE)[:, None] + np.arange(WINDOW)])
    windows, tags = np.concatenate(all_windows), np.concatenate(all_tags)
    chosen = np.random.default_rng(2).permutation(len(windows))[:TRAINING_WINDOWS]
    model = new_tagger(len(SYMBOL_OF), UNITS, len(KINDS) + 1)
    return train(model, windows[chosen], tags[chosen], EPOCHS) if len(chosen) else model


def personal_data(text: Column | str, model: Tagger) -> Column:
    """Spans of personal data as ``(kind, start, end, base)`` in code points; null counts as empty.

    ``base`` tells the spans of the patterns from those that the tagger adds.
    """

    def make() -> Callable[[pa.Array], pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))

        def apply(texts: pa.Array) -> pa.Array:
            found = find_all([t or "" for t in texts.to_pylist()], model)
            return pa.array([[dict(zip(SPAN.names, s)) for s in spans] for spans in found], kind)

        return apply

    return task_column(make, ArrayType(SPAN))(text)


def masked(text: Column | str, model: Tagger) -> Column:
    """The text with each span replaced by its kind in brackets; null stays null."""

    def mask(text: str, spans: list) -> str:
        parts, end = [], 0
        for kind, a, b, _ in sorted(spans, key=lambda s: s[1]):
            if b > end:  # spans of different kinds may overlap
                parts += [text[end:a], f"[{kind}]"] if a >= end else []
                end = b
        return "".join([*parts, text[end:]])

    def make() -> Callable[[pa.Array], pa.Array]:
        def apply(texts: pa.Array) -> pa.Array:
            plain = texts.to_pylist()
            found = find_all([t or "" for t in plain], model)
            return pa.array([None if t is None else mask(t, s) for t, s in zip(plain, found)], pa.string())

        return apply

    return task_column(make, StringType())(text)
