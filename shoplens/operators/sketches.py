"""Frequent items with bounded memory (Misra-Gries summaries).

Each task keeps, per group, at most ``capacity`` (item, count) pairs.  When a
summary grows past the capacity it is reduced: the ``capacity + 1``-th largest
count is subtracted from the largest ``capacity`` counts (floored at 0) and
the rest are dropped.  Every reduction removes at least ``capacity + 1``
times what any single item loses, so an item's estimate undercounts its true
count by at most ``N / (capacity + 1)``, N being the group's row count.
Summaries of different tasks merge by adding counts, and the bound holds for
the merged summary with N the total.  Keeping ``capacity`` entries (rather
than dropping zeros) means a group with at least k distinct items always
reports k of them.

Memory per task is ``capacity`` entries per group plus one input batch,
whatever the partition size; the merge shuffles at most ``capacity`` rows
per group and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(summary: pd.Series, capacity: int) -> pd.Series:
    if len(summary) <= capacity:
        return summary
    frame = summary.rename("c").reset_index()
    frame = frame.sort_values(["c", frame.columns[0]], ascending=[False, True], kind="stable")
    cut = frame["c"].iloc[capacity]
    kept = frame.iloc[:capacity]
    return pd.Series((kept["c"] - cut).clip(lower=0).to_numpy(), index=kept.iloc[:, 0].to_numpy())


def _summarize(group_col: str, item_col: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict = {}
        for pdf in batches:
            counts = pdf.groupby([group_col, item_col]).size()
            for group, part in counts.groupby(level=0):
                fresh = part.droplevel(0).astype("int64")
                current = summaries.get(group)
                merged = fresh if current is None else current.add(fresh, fill_value=0).astype("int64")
                summaries[group] = _reduce(merged, capacity)
        rows = [
            pd.DataFrame({group_col: group, item_col: s.index.astype("int64"), "count": s.to_numpy(dtype="int64")})
            for group, s in summaries.items()
        ]
        yield pd.concat(rows) if rows else pd.DataFrame(
            {group_col: pd.Series(dtype="int64"), item_col: pd.Series(dtype="int64"), "count": pd.Series(dtype="int64")}
        )

    return run


def frequent_items(df: DataFrame, group_col: str, item_col: str, capacity: int = 1000) -> DataFrame:
    """Estimated counts of the frequent items of each group: group_col,
    item_col, estimate.  ``group_col`` and ``item_col`` must be integral and
    non-NULL; estimates undercount by at most N / (capacity + 1)."""
    schema = f"{group_col} long, {item_col} long, count long"
    summaries = df.select(
        F.col(group_col).cast("long").alias(group_col), F.col(item_col).cast("long").alias(item_col)
    ).mapInPandas(_summarize(group_col, item_col, capacity), schema)
    return summaries.groupBy(group_col, item_col).agg(F.sum("count").alias("estimate"))
