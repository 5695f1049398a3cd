"""Removing passages of several lines that repeat across documents.

Every two neighbouring lines are looked up together, blank lines between them
included, and so is every line as long as a passage.  What stands at an earlier
place too goes.  A repeated run of lines consists of repeated pairs, so it goes
from its first line to its last, whatever surrounds it, unless it has very few
words: closing brackets and the like repeat everywhere.  Equal hashes are
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shoplens.llm.columns import task_column
from shoplens.sources.sinks import saved

PASSAGE_WORDS = 50  # a single line counts as a passage from this length on
LEAST_WORDS = 10  # a repeated run of lines with fewer words stays
SHORTER = StructType([StructField("text", StringType()), StructField("removed", LongType())])


def units(lines: list[str]) -> list[tuple[int, int]]:
    """First and last line of every pair of neighbouring lines with text, and of every line of passage length."""
    filled = [i for i, line in enumerate(lines) if line and not line.isspace()]
    long = [(i, i) for i in filled if lines[i].count(" ") + 1 >= PASSAGE_WORDS]
    return [*zip(filled, filled[1:]), *long]


def unit_hashes(text: Column | str) -> Column:
    """The hashes of a text's units, in order."""

    def make() -> Callable[[pa.Array], pa.Array]:
        def hashes(text: str | None) -> list[int]:
            lines = (text or "").split("\n")
            return [xxhash.xxh64_intdigest("\n".join(lines[a : b + 1])) - 2**63 for a, b in units(lines)]

        return lambda texts: pa.array(map(hashes, texts.to_pylist()), pa.list_(pa.int64()))

    return task_column(make, ArrayType(LongType()))(text)


def unit_texts(text: Column, places: Column) -> Column:
    """The texts of the units at ``places``."""

    def make() -> Callable[..., pa.Array]:
        def cut(text: str | None, places: list[int]) -> list[str]:
            lines = (text or "").split("\n")
            found = units(lines)
            return ["\n".join(lines[found[p][0] : found[p][1] + 1]) for p in places]

        return lambda texts, places: pa.array(map(cut, texts.to_pylist(), places.to_pylist()), pa.list_(pa.string()))

    return task_column(make, ArrayType(StringType()))(text, places)


def without_units(text: Column, places: Column) -> Column:
    """The text without the lines of the units at ``places``, and how many runs of lines that took out."""

    def make() -> Callable[..., pa.Array]:
        def strip(text: str | None, places: list[int] | None) -> dict:
            if not text or not places:
                return {"text": text, "removed": 0}
            lines = text.split("\n")
            found = units(lines)
            gone = {i for p in places for i in range(found[p][0], found[p][1] + 1)}
            for start in [i for i in gone if i - 1 not in gone]:
                run = range(start, next(i for i in count(start) if i not in gone))
                if sum(len(lines[i].split()) for i in run) < LEAST_WORDS:
                    gone.difference_update(run)
            kept = "\n".join(line for i, line in enumerate(lines) if i not in gone)
            return {"text": kept, "removed": sum(i - 1 not in gone for i in gone)}

        kind = pa.struct([("text", pa.string()), ("removed", pa.int64())])
        return lambda texts, places: pa.array(map(strip, texts.to_pylist(), places.to_pylist()), kind)

    return task_column(make, SHORTER)(text, places)


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages taken out of ``text``, and how many in ``removed_passages``.

    The copy in the document with the smallest ``doc_id`` stays, and with it
    the first copy of every line.  Rows equal in id and text count as one
    document.  Every row stays, with a shorter or empty text at worst; null
    texts stay null.  Runs of fewer than ``LEAST_WORDS`` words stay everywhere.
    """
    documents = documents.drop("removed_passages")
    keyed = documents.select(F.struct("doc_id", F.xxhash64("text")).alias("document"), F.struct("*").alias("row"))
    text = F.col("row.text")

    hashed = saved(keyed.select("document", unit_hashes(text).alias("hashes")).dropDuplicates(["document"]))
    places = hashed.select("document", F.posexplode("hashes").alias("place", "hash"))
    repeated = saved(places.groupBy("hash").count().where("count > 1").select("hash"))
    copies = saved(places.join(repeated, "hash", "left_semi"))

    by_document = copies.groupBy("document").agg(F.sort_array(F.collect_list(F.struct("place", "hash"))).alias("at"))
    found = keyed.join(saved(by_document), "document")
    pairs = F.arrays_zip(F.col("at.hash").alias("hash"), unit_texts(text, F.col("at.place")).alias("unit"))
    texts = found.select(F.inline(pairs).alias("hash", "unit"))
    equal = texts.groupBy("hash").agg((F.min("unit") == F.max("unit")).alias("equal")).where("equal")

    first = copies.groupBy("hash").agg(F.min(F.struct("document", "place")).alias("first"))
    later = copies.join(saved(first.join(equal, "hash", "left_semi")), "hash").where(F.struct("document", "place") != F.col("first"))
    gone = later.groupBy("document").agg(F.collect_list("place").alias("places"))
    joined = keyed.join(gone, "document", "left").select("row", without_units(text, F.col("places")).alias("shorter"))
    kept = [F.col("shorter.text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in documents.columns]
    return joined.select(*kept, F.col("shorter.removed").alias("removed_passages"))
