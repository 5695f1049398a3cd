"""Repairing the raw clickstream (``user_id, item_id, category_id, behavior, ts``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEHAVIORS = ("pv", "cart", "fav", "buy")


def clean_behavior() -> Column:
    """The known behavior that a row spells in its own way, else NULL."""
    word = F.lower(F.trim("behavior"))
    return F.when(word.isin(*BEHAVIORS), word)


def clean_behavior_log(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean events, unusable rows).

    Unusable rows, whose behavior is no known one, stay as they came.  The
    others get the plain spelling of their behavior and, where the category is
    missing, the lowest one that any row names for the item.  What is then
    equal in every column is one event.  Cleaning clean events changes nothing.

    Few rows lack a category, so only they, without repeats, meet the item
    table; all others go straight to the removal of repeats.
    """
    unusable = clicks.where(clean_behavior().isNull())
    usable = clicks.withColumn("behavior", clean_behavior()).where("behavior IS NOT NULL")
    lacking = usable.where("category_id IS NULL").distinct()
    known = clicks.where("category_id IS NOT NULL").groupBy("item_id").agg(F.min("category_id").alias("category_id"))
    filled = lacking.drop("category_id").join(known, "item_id", "left").select(clicks.columns)
    return usable.where("category_id IS NOT NULL").union(filled).distinct(), unusable
