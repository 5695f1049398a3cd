"""Packing token sequences of different lengths into as few fixed-size sequences as possible.

Lengths are at most the capacity, so how many pieces have each length is a
small table however large the corpus is.  The packing is planned on that
table: first the sets of lengths that provably belong together in some best
packing are fixed (Martello and Toth's dominance), then best fit, longest
first, places the rest.  The pieces themselves are numbered within their
length by Spark and look up their place in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from shoplens.llm import bytelevel
from shoplens.llm.columns import task_column
from shoplens.sources.sinks import saved

PIECE = StructType(
    [
        StructField("piece", IntegerType()),
        StructField("start", LongType()),
        StructField("length", LongType()),
        StructField("tokens", BinaryType()),
    ]
)
PLACE = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])
GROUPS = 256  # parts in which the pieces of one length are numbered side by side

Bin = tuple[tuple[int, int], ...]  # (length, how many of it), in order of their place


def token_pieces(text: Column | str, vocabulary: str, end_id: int, capacity: int) -> Column:
    """A text's tokens by a byte-level ``vocabulary`` (the text of its file) and ``end_id``, cut into pieces of ``capacity`` tokens; only the first may be shorter.

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers.  A null
    text counts as empty and gives one piece with the end token alone.
    """

    def make() -> Callable[[pa.Array], pa.Array]:
        encode = bytelevel.encoder(vocabulary, special=True)

        def cut(text: str | None) -> list[dict]:
            ids = np.array([*encode(text or ""), end_id], "<u4")
            bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            return [
                {"piece": i, "start": a, "length": b - a, "tokens": ids[a:b].tobytes()}
                for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
            ]

        kind = pa.list_(
            pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary())])
        )
        return lambda texts: pa.array(map(cut, texts.to_pylist()), kind)

    return task_column(make, ArrayType(PIECE))(text)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, Bin]]:
    """Bins for ``counts[length]`` pieces of each length, as (how many bins, what each holds)."""
    left = Counter({length: n for length, n in counts.items() if n})
    return fix_dominating(left, capacity) + best_fit(left, capacity)


def fix_dominating(left: Counter, capacity: int) -> list[tuple[int, Bin]]:
    """Take from ``left`` the sets that some best packing contains, longest piece first.

    A set dominates if whatever else could stand beside its longest piece fits
    in the places of the set's other pieces.
    """
    fixed = []
    for longest in sorted(left, reverse=True):
        while left[longest]:
            left[longest] -= 1
            others = dominating_others(+left, capacity - longest)
            left[longest] += 1
            if others is None:
                break
            content = Counter([longest, *others])
            bins = min(left[length] // n for length, n in content.items())
            for length, n in content.items():
                left[length] -= bins * n
            fixed.append((bins, tuple(sorted(content.items(), reverse=True))))
    return fixed


def dominating_others(left: Counter, room: int) -> list[int] | None:
    """The one or two lengths that dominate every way to fill ``room``; None if no such set is found."""
    lengths = sorted(left)
    at = bisect_left(lengths, room + 1)
    if not at:
        return []
    best = lengths[at - 1]
    smallest = [n for n in lengths[:3] for _ in range(min(left[n], 3))][:3]
    if best == room or len(smallest) < 2 or sum(smallest[:2]) > room:
        return [best]
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    rest = left - Counter([best])
    second = max((n for n in rest if n <= room - best), default=0)
    for low in lengths[bisect_left(lengths, second + 1) :]:
        partner = max((n for n in left if low <= n <= room - low and (n != low or left[n] > 1)), default=0)
        if partner and low + partner > best:
            return None
    return [best, second] if second else [best]


def best_fit(left: Counter, capacity: int) -> list[tuple[int, Bin]]:
    """Longest pieces first, each into the fullest bin that still takes it; equal bins are filled together."""
    rooms: list[int] = []  # free room of the open bins, ascending
    open_bins: dict[int, list[tuple[int, Bin]]] = {}

    def put(bins: int, content: Bin, room: int) -> None:
        if room not in open_bins:
            insort(rooms, room)
        open_bins.setdefault(room, []).append((bins, content))

    for length in sorted(+left, reverse=True):
        pieces = left[length]
        while pieces:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                bins, content = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], rooms[at]
            else:
                room, content = capacity, ()
                bins = -(-pieces // (room // length))
            each = min(room // length, pieces)
            filled = min(bins, pieces // each)
            if filled < bins:
                put(bins - filled, content, room) if content else None
            put(filled, (*content, (length, each)), room - each * length)
            pieces -= filled * each
    return [group for groups in open_bins.values() for group in groups]


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Every sequence is filled from 0 without gaps.  Equal rows get places of
    their own; an empty table stays empty.  Columns that already have one of
    the two names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"), "length")
    rows = saved(pieces.withColumn("id", F.monotonically_increasing_id())).withColumn("group", F.expr(f"id % {GROUPS}"))
    counted = np.zeros((capacity + 1, GROUPS), np.int64)
    for length, group, n in rows.groupBy("length", "group").count().collect():  # at most capacity * GROUPS rows
        counted[length, group] = n
    before = np.cumsum(counted, axis=1) - counted

    runs = []
    used: Counter = Counter()
    first = 0
    for bins, content in plan_bins(dict(enumerate(counted.sum(1).tolist())), capacity):
        offset = 0
        for length, each in content:
            runs.append((length, used[length], each, first, offset))
            used[length] += bins * each
            offset += each * length
        first += bins
    runs.sort()
    run_length, run_start, run_each, run_first, run_offset = np.array(runs or [(0, 0, 1, 0, 0)], np.int64).T
    run_key = (run_length << 48) + run_start

    def make() -> Callable[..., pa.Array]:
        def apply(length: pa.Array, group: pa.Array, number: pa.Array) -> pa.Array:
            length, group = length.to_numpy(zero_copy_only=False), group.to_numpy(zero_copy_only=False)
            rank = before[length, group] + number.to_numpy(zero_copy_only=False) - 1
            run = np.searchsorted(run_key, (length.astype(np.int64) << 48) + rank, "right") - 1
            bin_, slot = np.divmod(rank - run_start[run], run_each[run])
            places = [pa.array(run_first[run] + bin_), pa.array(run_offset[run] + slot * length)]
            return pa.StructArray.from_arrays(places, ["sequence_id", "offset"])

        return apply

    numbered = rows.withColumn("number", F.row_number().over(Window.partitionBy("length", "group").orderBy("id")))
    placed = numbered.select("row", task_column(make, PLACE)("length", "group", "number").alias("place"))
    return placed.select("row.*", "place.*")
