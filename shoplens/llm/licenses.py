"""Finding licence notices in texts, with SQL functions only.

Every run of three words of every text is joined to the places where known
notices have it.  Matches on one diagonal (place in the text less place in the
notice) belong to one copy of the notice.  Neighbouring diagonals are merged,
so a few added or missing words do not split a copy, and a span counts if it
holds most of the notice in about the notice's length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 3
DRIFT = 3  # words by which neighbouring diagonals of one copy may differ
COVERAGE = 0.8

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening words of common licence notices, by label.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mit", "Licensed under the MIT License."),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]


def words(text: Column) -> Column:
    """Runs of letters and digits; none for null.

    ASCII words are lower-cased.  Others stay as they are: no notice has any,
    and lower-casing them is slow.
    """
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return F.transform(found, lambda w: F.when(F.octet_length(w) == F.char_length(w), F.lower(w)).otherwise(w))


def grams(words: Column) -> Column:
    """Every run of ``GRAM`` words, in order."""

    def gram(word: Column, i: Column) -> Column:
        return F.concat_ws(" ", word, *(F.get(words, i + j) for j in range(1, GRAM)))

    return F.slice(F.transform(words, gram), F.lit(1), F.greatest(F.size(words) - (GRAM - 1), F.lit(0)))


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """Where phrases stand, as ``(place, label)`` by the word they start with."""

    def label(word: Column, i: Column) -> Column:
        result = F.lit(None).cast("string")
        for phrase, name in phrases.items():
            first, *rest = phrase.split(" ")
            same = word == first
            for j, other in enumerate(rest, 1):
                same = same & (F.get(words, i + j) == other)
            result = F.when(same, name).otherwise(result)
        return F.struct(i.cast("long").alias("place"), result.alias("label"))

    return F.filter(F.transform(words, label), lambda p: p["label"].isNotNull())


def notice_grams(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """The hashed grams of each notice with their places; a few hundred rows."""
    rows = []
    for notice, (label, text) in enumerate(notices):
        parts = re.findall(WORD, text.lower())
        found = [" ".join(parts[i : i + GRAM]) for i in range(len(parts) - GRAM + 1)]
        rows += [(notice, label, len(found), i, gram) for i, gram in enumerate(found)]
    table = spark.createDataFrame(rows, "notice int, label string, length int, notice_place int, gram string")
    return table.withColumn("gram", F.xxhash64("gram"))


def notice_spans(texts: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """Copies of notices in ``texts``, rows ``(key, words)``: ``(key, label, first_word, last_word, coverage)``."""
    found = texts.select("key", F.posexplode_outer(grams(F.col("words"))).alias("place", "gram"))
    found = found.withColumn("gram", F.xxhash64("gram"))  # hashed out here, where it is compiled
    known = F.broadcast(notice_grams(texts.sparkSession, notices))
    votes = found.join(known, "gram").withColumn("diagonal", F.col("place") - F.col("notice_place"))
    group = ["key", "notice", "label", "length"]
    diagonals = votes.groupBy(*group, "diagonal").agg(
        F.count_distinct("place").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last")
    )
    in_order = Window.partitionBy("key", "notice").orderBy("diagonal")
    starts = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(in_order) > DRIFT).cast("int"), F.lit(1))
    copies = diagonals.withColumn("starts", starts).withColumn("copy", F.sum("starts").over(in_order))
    spans = copies.groupBy(*group, "copy").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first_word"), (F.max("last") + GRAM - 1).alias("last_word")
    )
    size = F.col("last_word") - F.col("first_word") - GRAM + 2
    coverage = F.least(F.lit(1.0), F.col("votes") / F.greatest("length", size))
    verified = spans.withColumn("coverage", coverage).where(F.col("coverage") >= COVERAGE)
    return verified.select("key", "label", "first_word", "last_word", "coverage")


def scan(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document ``(doc_id, text)``: word count, phrase places, labels and the best notice's coverage.

    Null texts count as empty.  Rows equal in id and text get equal results.
    """
    key = F.struct("doc_id", F.xxhash64("text")).alias("key")
    texts = documents.select(key, words(F.col("text")).alias("words"))
    spans = notice_spans(texts, notices).groupBy("key")
    # equal rows vote together, which leaves labels as they are
    notices_found = spans.agg(F.collect_set("label").alias("found"), F.max("coverage").alias("coverage"))
    counted = texts.select("key", F.size("words").alias("n_words"), phrase_places(F.col("words"), phrases).alias("places"))
    base = F.array_sort(F.array_distinct("places.label"))
    every = F.array_sort(F.array_union("places.label", F.coalesce("found", F.array().cast("array<string>"))))
    return counted.join(notices_found, "key", "left").select(
        "key.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.place").alias("first_word"),
        F.array_max("places.place").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.coalesce("coverage", F.lit(0.0)).alias("score"),
    )
