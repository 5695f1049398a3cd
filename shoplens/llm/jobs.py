"""The operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)``, reads whole tables and returns one
DataFrame.  Tokenizer files are looked up in ``tokenizer_dir``, by default the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import alignment, bpe, collocations, katz, licenses, neardup, neighbours, packing, passages, personal, quality, simhash, urls
from shoplens.operators.topk import top_n
from shoplens.sources.sinks import saved

SEQUENCE_TOKENS = 1024
SIMHASH_WORDS = 3
EMBEDDING_COSINE = 0.93
HOST_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the word vocabulary and decoded again, as counts and digests.

    The digests let two runs, or two implementations, be compared without
    moving the tokens.  A null text counts as empty.
    """
    vocabulary = bpe.read_vocabulary(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    documents = table(spark, data_dir, "documents")
    encoded = documents.select("doc_id", bpe.encode("text", vocabulary).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode("ids", vocabulary).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def token_pieces(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    vocabulary = read_text(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return documents.select("doc_id", F.inline(packing.token_pieces("text", vocabulary, end_id=2, capacity=SEQUENCE_TOKENS)))


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The tokens of each piece of each document and where they lie in the training sequences."""
    return packing.place(token_pieces(documents, tokenizer_dir), SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where all documents lie in sequences of 1024 tokens, one row per piece, with a checksum of its tokens."""
    pieces = token_pieces(table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.place(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), SEQUENCE_TOKENS)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, the host rule that fits it and whether its address is allowed.

    Without a fitting rule the vocabulary decides.  A null address is allowed.
    """
    url = F.col("url")
    parts = table(spark, data_dir, "pages").select(
        "page_id", urls.host(url).alias("host"), urls.path(url).alias("path"), urls.vocabulary_hits(url).alias("hits")
    )
    ruled = parts.withColumn("rule", urls.fitting_rule(F.col("host"), F.col("path"), HOST_RULES))
    by_vocabulary = F.when(urls.blocked_by_vocabulary(F.col("hits")), "block").otherwise("allow")
    by_rule = F.create_map(*(F.lit(x) for item in HOST_RULES.items() for x in item))[F.col("rule")]
    return ruled.select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_vocabulary).alias("verdict"), "hits.strict", "hits.soft"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    documents = table(spark, data_dir, "documents")
    marked = saved(documents.select("doc_id", simhash.fingerprint("text", SIMHASH_WORDS).alias("fingerprint")))
    grouped = simhash.grouped(marked)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, less the passages that an earlier document already has."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.without_repeated_passages(documents)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text measures and whether it is kept as running text."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_line_model(documents, table(spark, data_dir, "labels"))
    verdicts = quality.judged(documents, model)
    return verdicts.select("row.doc_id", "measures.*", "base_failed", "kept", "content_share")


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, and all spans as ``kind:start:end``.

    Counts and digest cover what the patterns find; ``spans`` has the tagger's finds too.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = personal.fit_tagger(documents)
    found = documents.select("doc_id", personal.personal_data("text", model).alias("spans"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["base"])
    counts = map(count, personal.KINDS)
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names or quotes, and where the names stand."""
    return licenses.scan(table(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, 5)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a model of six sevenths of the documents."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return katz.score(documents, ~held_out).withColumn("trained", ~F.col("trained")).withColumnRenamed("trained", "held_out")


def ranked_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most, with all counts behind the score."""
    counts = saved(collocations.frequent_phrases(table(spark, data_dir, "documents").select("lang", "text"), least=30))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = top_n(collocations.scored(counts, inside=80), ["lang"], order, 2000)
    words = counts.where("words = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def compared_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the sentence-piece vocabulary cut each document, and how usual its pairs of tokens are."""
    vocabulary = read_text(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    with open(tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as f:
        compared = alignment.compare_tokenizers(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary, f.read())
    return compared.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links to near-duplicates of the same label, and whether it is the one of its group to keep."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    linked = neardup.near_duplicates(vectors, EMBEDDING_COSINE)
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
