"""Top-N rows per group.

``row_number() <= n`` over a window is planned by Spark with a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task forwards at most ``n`` rows per group: a group with millions of
candidates costs no more shuffle than a small one.

Each map task still puts all its candidates in order.  ``top_counts`` spares
that where few groups share very many candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order_cols`` order, numbered
    from 1 in ``rank_col`` (distinct ranks, ties broken by the order columns)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


PART_OF_ITEMS = 16


def top_counts(counts: DataFrame, group_cols: list[str], count_col: str, item_col: str, n: int) -> DataFrame:
    """``top_n`` by count, then lower item, of groups few enough to broadcast.

    The ``n``-th best of one in ``PART_OF_ITEMS`` items is found first.  No item
    behind it can be among the group's first ``n``, so only the others are put
    in order: the result is exact, and tasks hold few rows."""
    order = [F.desc(count_col), F.asc(item_col)]
    some = counts.where(F.pmod(F.xxhash64(item_col), F.lit(PART_OF_ITEMS)) == 0)
    nth = top_n(some, group_cols, order, n).where(F.col("rank") == n)
    nth = nth.select(*group_cols, F.col(count_col).alias("_least"), F.col(item_col).alias("_item"))
    behind = (F.col(count_col) < F.col("_least")) | ((F.col(count_col) == F.col("_least")) & (F.col(item_col) > F.col("_item")))
    near = counts.join(F.broadcast(nth), group_cols, "left").where(~F.coalesce(behind, F.lit(False)))
    return top_n(near.select(*counts.columns), group_cols, order, n)
