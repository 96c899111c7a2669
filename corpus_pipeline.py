"""A training corpus from raw documents: five stages over the ``documents`` table.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and returns packed
sequences. Each stage takes (spark, docs, folder), works on all documents that the
stage before it kept, and is written as Parquet before the next one starts, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import jobs, language_id, packing, secret_scan, simhash
from stockyard.session import run_folder
from stockyard.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are written in a language; ``lang`` is filled in where it was missing and can be told for sure."""
    model = language_id.train(docs)
    told = docs.withColumn("_told", language_id.language(model))
    if model.languages:
        told = told.where(F.col("_told.lang") != language_id.UNDETERMINED)
    lang = F.coalesce("lang", F.when(~F.col("_told.ambiguous"), F.col("_told.lang")))
    return told.withColumn("lang", lang).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each SimHash near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, some not at all."""
    return jobs.mixed_documents(docs, read_table(spark, folder, "labels"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in sequences of fixed length."""
    return packing.pack(jobs.sized_documents(docs))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the last result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
