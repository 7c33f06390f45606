"""Prepare a corpus for language-model training, from raw documents to token ids.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept and the folder of tables, and all but the last
return the columns of ``documents``.  ``run`` writes every step's result under
``spark.checkpoint.dir`` and reads it again, so that a lost executor never
costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import bpe, decontaminate, language_id, line_dedup, queries, similarity_join
from bidlens.session import checkpoint_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.drop_undetermined(docs, language_id.fit_samples(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that ten or more documents share, and count the characters anew."""
    kept = line_dedup.drop_shared_lines(docs, queries.SHARED_LINE_DOCUMENTS).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    return decontaminate.drop_contaminated(docs, queries.read_table(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.add_tokens(docs, bpe.read_definition(queries.default_vocabulary()))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("similar_documents", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the whole table ``documents``."""
    docs = queries.read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, folder), spark, name)
    return docs
