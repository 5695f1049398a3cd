"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared by pigeonring filtering.  The 64 bits form a ring of
four segments.  If two fingerprints differ in at most 3 bits, some segment
starts a chain whose first 1, 2, 3 and 4 segments differ in at most 0, 1, 2
and 3 bits, its share of the whole budget.  So linked fingerprints agree on a
segment and on one half of the next one: those 24 bits are the join key, and
the longer chains are checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from shoplens.llm.columns import task_column
from shoplens.operators.components import components
from shoplens.sources.sinks import saved

SEGMENTS, BITS = 4, 16
MAX_DISTANCE = SEGMENTS - 1  # the budget of a chain is then one bit less than its segments
SEED = 42
SHINGLES_AT_ONCE = 1 << 16
LARGEST_BUCKET = 20_000  # fingerprints compared in one task; larger buckets are compared part by part
COMPARED_AT_ONCE = 1 << 20
LINK = StructType([StructField("a", LongType()), StructField("b", LongType())])


def fingerprint(text: Column | str, words: int) -> Column:
    """64-bit SimHash of a text's shingles of ``words`` words, A-Z lower-cased, as a signed long.

    A bit is set if more than half of the shingle hashes have it.  A text of
    fewer words is one shingle; one without words, or null, gives zero.
    """

    def simhash(text: str | None) -> int:
        tokens = (text or "").encode().lower().split()  # bytes split at ASCII white space only
        if not tokens:
            return 0
        last = max(len(tokens) - words + 1, 1)
        counts = np.zeros(64, np.int64)
        for i in range(0, last, SHINGLES_AT_ONCE):
            part = tokens[i : i + min(SHINGLES_AT_ONCE, last - i) + words - 1]
            shingles = zip(*(part[j:] for j in range(words))) if len(part) >= words else [part]
            hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, shingles)], ">u8")
            counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        return int(np.packbits(2 * counts > last).view(">i8")[0])

    def make() -> Callable[[pa.Array], pa.Array]:
        return lambda texts: pa.array(map(simhash, texts.to_pylist()), pa.int64())

    return task_column(make, LongType())(text)


def bucket_keys(fingerprint: Column) -> Column:
    """The keys under which a fingerprint meets all others within the distance: start, half and 24 bits."""

    def segment(i: int) -> Column:
        return F.shiftrightunsigned(fingerprint, BITS * (SEGMENTS - 1 - i % SEGMENTS)).bitwiseAND(0xFFFF)

    keys = []
    for start in range(SEGMENTS):
        following = segment(start + 1)
        for half, bits in enumerate((F.shiftright(following, 8), following.bitwiseAND(0xFF))):
            keys.append(F.lit((start << 1 | half) << 24) + F.shiftleft(segment(start), 8) + bits)
    return F.array(*keys)


def chain_masks(start: int) -> list[tuple[np.uint64, int]]:
    """Bits of the chains of 2, 3, ... segments from ``start``, each with how many may differ."""
    masks, bits = [], 0
    for n in range(SEGMENTS):
        bits |= 0xFFFF << (BITS * (SEGMENTS - 1 - (start + n) % SEGMENTS))
        masks.append((np.uint64(bits), n))
    return masks[1:]


def links_within(bucket: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of a bucket just as all its close pairs would.

    Groups grow outward from one fingerprint.  What has been reached is never
    compared again, so a dense group costs little more than its size.
    """
    masks = chain_masks(start)
    found = []
    waiting = bucket.view(np.uint64)
    while len(waiting) > 1:
        root, waiting = waiting[:1], waiting[1:]
        frontier = root
        while len(frontier) and len(waiting):
            rows = max(1, COMPARED_AT_ONCE // len(waiting))
            differing = frontier[:rows, None] ^ waiting
            close = np.ones(differing.shape, bool)
            for mask, budget in masks:
                close &= np.bitwise_count(differing & mask) <= budget
            reached = close.any(0)
            frontier = np.concatenate([frontier[rows:], waiting[reached]])
            found += [(root.view(np.int64)[0], other) for other in waiting[reached].view(np.int64)]
            waiting = waiting[~reached]
    return found


def close_links(fingerprints: DataFrame) -> DataFrame:
    """Links between different fingerprints that connect all those within the distance.

    ``fingerprints`` has one column of distinct longs.  A bucket above
    ``LARGEST_BUCKET`` is split into parts, and every two parts are compared.
    """
    keyed = fingerprints.toDF("fingerprint").withColumn("key", F.explode(bucket_keys(F.col("fingerprint"))))
    sizes = keyed.groupBy("key").count().where(F.col("count") > LARGEST_BUCKET)
    parts = F.coalesce(F.ceil(F.col("count") / LARGEST_BUCKET), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    split = (
        keyed.join(sizes, "key", "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    )
    pair = (F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    buckets = split.groupBy("key", *pair).agg(F.collect_list("fingerprint").alias("bucket")).where(F.size("bucket") > 1)

    def make() -> Callable[..., pa.Array]:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))

        def apply(keys: pa.Array, buckets: pa.Array) -> pa.Array:
            values, ends = buckets.flatten().to_numpy(), np.cumsum(buckets.value_lengths().to_numpy())
            return pa.array(
                [
                    [{"a": a, "b": b} for a, b in links_within(bucket, key >> 25)]
                    for key, bucket in zip(keys.to_pylist(), np.split(values, ends[:-1]))
                ],
                kind,
            )

        return apply

    return buckets.select(F.inline(task_column(make, ArrayType(LINK))("key", "bucket")))


def grouped(rows: DataFrame) -> DataFrame:
    """Add ``component_id`` to rows ``(id, fingerprint)``: the smallest id that chains of close fingerprints reach.

    Rows without a fingerprint stay alone, with their own id.  ``rows`` is read
    more than once, so pass a saved table.
    """
    key, mark = rows.columns
    distinct = rows.where(F.col(mark).isNotNull()).groupBy(F.col(mark).alias("node")).agg(F.min(key).alias("smallest"))
    roots = components(close_links(distinct.select("node")))
    rooted = distinct.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    labels = rooted.join(smallest, "root").select(F.col("node").alias(mark), "component_id")
    joined = rows.join(labels, mark, "left")
    return joined.select(key, mark, F.coalesce("component_id", key).alias("component_id"))


def first_of_each_group(documents: DataFrame, words: int) -> DataFrame:
    """One document of each group of near-duplicates of ``text``, with all its columns."""
    numbered = documents.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id"), fingerprint("text", words).alias("mark")
    )
    numbered = saved(numbered)
    first = grouped(numbered.select("id", "mark")).where("id = component_id").select("id")
    return numbered.join(first, "id", "left_semi").select("row.*")
