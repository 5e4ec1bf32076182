"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
and read again as the next stage's ``docs``. All but the last return the columns
of ``documents``. ``root`` holds the other tables: labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anlage.llm import decontamination, jobs, near_duplicates, packing, privacy, quality
from anlage.llm.names import free_names
from anlage.operators.keys import stage_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose lines look good; those scored under 0.7 go."""
    field = quality.train(docs, jobs.read(spark, root, "labels"))
    [score] = free_names(docs, "quality_score")
    return quality.score(docs, field, score).where(F.col(score) >= 0.7).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.read(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the text."""
    clean = privacy.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document's bytes in training sequences."""
    return packing.pack(jobs.byte_lengths(docs), "n_tokens", jobs.SEQUENCE_COSTS)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs = jobs.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
