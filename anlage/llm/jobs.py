"""Corpus jobs: each reads its tables under a folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anlage.llm import (
    alignment,
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    packing,
    privacy,
    quality,
    token_files,
    top_k,
    toxicity,
    urls,
)
from anlage.llm.labelled import held_out
from anlage.operators.keys import stage_table
from anlage.session import scratch_path
from anlage.sources.catalog import table_path

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Permitted sequence lengths and their costs: attention makes long ones dearer.
SEQUENCE_COSTS = {size: size * (1 + size / 65536) for size in (2048, 4096, 8192, 16384)}
END_ID = 1
#: Weights of the sources in the mix, in turn; its size as a share of the corpus, and how often a source may be used.
MIX_WEIGHTS, MIX_SHARE, MIX_ROUNDS = [3, 1, 2], 1.5, 2


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other values."""
    return decontamination.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, and whether it is at least 0.3."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.learn(docs, read(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 80 % of shared two-word shingles."""
    groups = near_duplicates.near_duplicate_groups(read(spark, root, "documents"), words=2, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is at least 0.7."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality.train(docs, read(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(read(spark, root, "documents"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = read(spark, root, "pages").select("page_id", "url")
    return urls.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "ratio")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products for each hundredth vector, components in 1/1024."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read(spark, root, "embeddings").where(sound & (F.size("embedding") > 0)).select("vec_id", whole.alias("vector"))
    return top_k.top_inner_products(vectors, F.col("vec_id") % 100 == 0, 10)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed as byte tokens, each with an end token."""
    return packing.pack(byte_lengths(read(spark, root, "documents")), "n_tokens", SEQUENCE_COSTS)


def byte_lengths(docs: DataFrame) -> DataFrame:
    """doc_id and n_tokens: the UTF-8 bytes of the text and an end token."""
    return docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("n_tokens"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, read back: place, size and checksum of each.

    The tokenizer is read from the folder that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read(spark, root, "documents"), path, definition, END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = privacy.personal_data(read(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < 4)

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{privacy.KINDS[kind]}")

    counts = [number(kind) for kind in range(4)]
    return found.select("doc_id", *counts, F.sha2(privacy.listed(base), 256).alias("base_sha256"), privacy.listed(F.col("spans")).alias("spans"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how
    common the links between their tokens are in all documents.

    Both are read from the folder that ``TOKENIZER_DIR`` names.
    """
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    return alignment.link_support(read(spark, root, "documents"), *files).withColumnRenamed("groups", "groups_sha256")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    words = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    docs = stage_table(read(spark, root, "documents").select("doc_id", "source", words.alias("size")), "document-sizes")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    return mixing.mix(docs, mixing.source_targets(sizes, MIX_WEIGHTS, MIX_SHARE, MIX_ROUNDS)).select("doc_id", "size", "source_size", "target", "taken")
