"""Windowed counts over event time.

``sliding_counts`` counts rows per key for every epoch-aligned window of
``size`` seconds that starts every ``slide`` seconds, emitting only windows
that hold at least one row.  A row lies in ``size / slide`` windows, which is
12 for an hour sliding by five minutes and 720 for an hour sliding by five
seconds.  Assigning every row to every window (what ``F.window`` with a slide
does) multiplies the input by that factor before the shuffle.  Instead:

1. Rows are counted per key and *slice* (the ``slide``-wide interval they
   fall in); this is a map-side-combined aggregate, so a hot key costs one
   partial count per task, not one shuffled row per event.
2. For a small overlap each window is counted at the last slice of the key
   that it covers, from the few slices before it ("panes").  Slices are put in
   order per key; the many more windows are neither shuffled nor held.
3. For a large overlap a window's count is a difference of prefix sums: a
   slice adds its count at the first window that covers it and removes it
   ``k`` windows later.  The running total over these change points is
   computed as a two-level scan (per key and day-long block, plus block
   offsets from a small per-block table), and each constant stretch is
   expanded to the window ends it covers.  The work is proportional to the
   slices plus the output rows, and no task holds more than one block of
   one key.

Window ends are carried as integer slice numbers until the final projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import floor_div, micros, to_micros

# Above this many windows per row, counts use the prefix-sum plan.
PANES_MAX_OVERLAP = 48


def slice_counts(df: DataFrame, keys: list[str], slide_us: int, ts: str = "ts") -> DataFrame:
    """Row counts per key and slice number ``floor(ts / slide)``."""
    return (
        df.select(*keys, floor_div(micros(ts), slide_us).alias("_slice"))
        .groupBy(*keys, "_slice")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def _panes(slices: DataFrame, keys: list[str], k: int) -> DataFrame:
    in_order = Window.partitionBy(*keys).orderBy("_slice")
    near = F.collect_list(F.struct("_slice", "_n")).over(in_order.rangeBetween(1 - k, 0))
    last_end = F.least(F.lead("_slice").over(in_order), F.col("_slice") + k)
    lasting = slices.select(*keys, "_slice", "_n", near.alias("_near"), last_end.alias("_last"))
    ends = lasting.withColumn("_end", F.explode(F.sequence(F.col("_slice") + 1, "_last")))
    covered = F.filter("_near", lambda x: x["_slice"] >= F.col("_end") - k)
    several = F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x["_n"])
    return ends.select(*keys, "_end", F.when(F.size("_near") == 1, F.col("_n")).otherwise(several).alias("_count"))


def _prefix_sums(slices: DataFrame, keys: list[str], k: int, block: int) -> DataFrame:
    # Change points: +n where a slice enters the window sequence, -n k windows later.
    change = (
        slices.select(
            *keys,
            F.explode(
                F.array(
                    F.struct((F.col("_slice") + 1).alias("e"), F.col("_n").alias("d")),
                    F.struct((F.col("_slice") + 1 + k).alias("e"), (-F.col("_n")).alias("d")),
                )
            ).alias("_c"),
        )
        .groupBy(*keys, F.col("_c.e").alias("_e"))
        .agg(F.sum("_c.d").alias("_d"))
        .withColumn("_blk", floor_div(F.col("_e"), block))
    )
    local_w = Window.partitionBy(*keys, "_blk").orderBy("_e")
    local = change.select(
        *keys,
        "_blk",
        "_e",
        F.sum("_d").over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_v"),
        F.lead("_e").over(local_w).alias("_next"),
    )
    # One row per key and block: its net change (the running total at its
    # last change point) and its first change point.  Taken from the scan
    # above, so the change points are computed once.
    blocks_w = Window.partitionBy(*keys).orderBy("_blk")
    blocks = (
        local.groupBy(*keys, "_blk")
        .agg(F.max_by("_v", "_e").alias("_tot"), F.min("_e").alias("_first"))
        .select(
            *[F.col(c).alias(f"_b_{c}") for c in keys],
            F.col("_blk").alias("_b_blk"),
            F.coalesce(
                F.sum("_tot").over(blocks_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_prior"),
            F.lead("_first").over(blocks_w).alias("_next_first"),
        )
    )
    on = reduce(
        lambda a, b: a & b,
        [local[c].eqNullSafe(blocks[f"_b_{c}"]) for c in keys],
        local["_blk"] == blocks["_b_blk"],
    )
    joined = local.join(blocks, on, "inner")
    value = F.col("_v") + F.col("_prior")
    # A positive stretch ends within k windows, so with block >= k the next
    # change point is in this block or is the first one of the next block.
    stop = F.coalesce(F.col("_next"), F.col("_next_first"))
    return joined.where(value > 0).select(
        *keys,
        F.explode(F.sequence(F.col("_e"), stop - 1)).alias("_end"),
        value.alias("_count"),
    )


def sliding_counts(
    df: DataFrame,
    keys: list[str],
    size_s: float,
    slide_s: float,
    count_col: str = "count",
    ts: str = "ts",
    method: str = "auto",
) -> DataFrame:
    """Rows per key and sliding window: keys, window_start, window_end, count.

    ``method`` is ``"panes"``, ``"prefix"`` or ``"auto"`` (panes for small
    overlaps, prefix sums for large ones).  Windows whose size is not a
    multiple of the slide use Spark's own window assignment.
    """
    size_us, slide_us = to_micros(size_s), to_micros(slide_s)
    if size_us % slide_us:
        win = F.window(ts, f"{size_us} microseconds", f"{slide_us} microseconds")
        return (
            df.groupBy(*keys, win.alias("_w"))
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), count_col)
        )
    return counts_of_slices(slice_counts(df, keys, slide_us, ts), keys, size_s, slide_s, count_col, method)


def counts_of_slices(
    slices: DataFrame, keys: list[str], size_s: float, slide_s: float, count_col: str = "count", method: str = "auto",
    in_parts: bool = False,
) -> DataFrame:
    """``sliding_counts`` of rows already counted by ``slice_counts``; with ``in_parts`` a slice may have several rows."""
    slide_us = to_micros(slide_s)
    k = to_micros(size_s) // slide_us
    if method == "auto":
        method = "panes" if k <= PANES_MAX_OVERLAP else "prefix"
    if method == "panes":
        if in_parts:
            slices = slices.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_n"))
        counts = _panes(slices, keys, k)
    elif method == "prefix":
        block = max(k, to_micros(86_400) // slide_us)
        counts = _prefix_sums(slices, keys, k, block)
    else:
        raise ValueError(f"unknown method {method!r}")
    return counts.select(
        *keys,
        F.timestamp_micros((F.col("_end") - k) * F.lit(slide_us)).alias("window_start"),
        F.timestamp_micros(F.col("_end") * F.lit(slide_us)).alias("window_end"),
        F.col("_count").cast("long").alias(count_col),
    )


def contenders(slices: DataFrame, groups: list[str], item: str, k: int, n: int) -> DataFrame:
    """The ``slices`` of items that can be among the first ``n`` of their group in a window of ``k`` slices.

    Every window holds a whole block of half its size, so its ``n``-th count is
    no smaller than the block's.  An item with fewer rows in all windows around
    a slice cannot be among the first there.  What is left out changes no
    ranking, and few items are counted in every window."""
    size = (k + 1) // 2
    blocks = slices.groupBy(*groups, item, floor_div(F.col("_slice"), size).alias("_block")).agg(F.sum("_n").alias("_total"))
    # how many items have each total, so that no task puts items in order
    totals = blocks.groupBy(*groups, "_block", "_total").agg(F.count(F.lit(1)).alias("_items"))
    reached = F.sum("_items").over(Window.partitionBy(*groups, "_block").orderBy(F.desc("_total")))
    nth = totals.withColumn("_reached", reached).where(F.col("_reached") >= n).groupBy(*groups, "_block").agg(F.max("_total").alias("_least"))
    # a slice's windows hold its own block or a neighbour, whichever asks for the least
    near = nth.select(*groups, F.explode(F.sequence(F.col("_block") - 1, F.col("_block") + 1)).alias("_block"), "_least")
    least = near.groupBy(*groups, "_block").agg(F.min("_least").alias("_least"), F.count(F.lit(1)).alias("_known"))
    least = least.where((F.col("_known") == 3) & (F.col("_least") > 1)).drop("_known")
    around = Window.partitionBy(*groups, item).orderBy("_slice").rangeBetween(1 - k, k - 1)
    counted = slices.select("*", F.sum("_n").over(around).alias("_most"), floor_div(F.col("_slice"), size).alias("_block"))
    joined = counted.join(least if groups else F.broadcast(least), [*groups, "_block"], "left")
    return joined.where(F.col("_least").isNull() | (F.col("_most") >= F.col("_least"))).select(*slices.columns)


def leading_counts(
    df: DataFrame, groups: list[str], item: str, n: int, size_s: float, slide_s: float, count_col: str = "count"
) -> DataFrame:
    """``sliding_counts`` per group and item, as far as the first ``n`` items of a group's windows need them."""
    keys, slide_us = [*groups, item], to_micros(slide_s)
    if to_micros(size_s) % slide_us:
        return sliding_counts(df, keys, size_s, slide_s, count_col)
    slices = contenders(slice_counts(df, keys, slide_us), groups, item, to_micros(size_s) // slide_us, n)
    return counts_of_slices(slices, keys, size_s, slide_s, count_col)


def tumbling_agg(
    df: DataFrame, keys: list[str], aggs: dict[str, Column], size_s: float = 3600, ts: str = "ts"
) -> DataFrame:
    """Named aggregates per tumbling window and key: window_start, window_end, keys, aggs."""
    size = to_micros(size_s)
    return (
        # grouped by the window's number, which takes less memory than its bounds
        df.where(F.col(ts).isNotNull())
        .groupBy(floor_div(micros(ts), size).alias("_w"), *keys)
        .agg(*[c.alias(n) for n, c in aggs.items()])
        .select(*bounds_of_window("_w", size), *keys, *aggs.keys())
    )


def bounds_of_window(number: str, size_us: int) -> list[Column]:
    """window_start and window_end of the tumbling window with this number."""
    return [
        F.timestamp_micros(F.col(number) * size_us).alias("window_start"),
        F.timestamp_micros((F.col(number) + 1) * size_us).alias("window_end"),
    ]
