"""The operators applied with production settings to a folder of tables.

Every function takes the session and the folder and reads whole tables.
"""

from __future__ import annotations

import os
from importlib import resources

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm import (bpe, conversation_repair, decontaminate, kd_shards, language_id, language_model, line_dedup, main_text, personal_data,
                         quality_votes, ranked_search, repeated_passages, similarity_join)
from bidlens.llm.groups import map_runs
from bidlens.llm.rows import map_rows

#: SQL that states what :func:`ranked_documents` returns.
RANKED_DOCUMENTS_SQL = resources.files("bidlens.llm").joinpath("sql", "ranked_documents.sql").read_text()

SHARDS = 40
SHARED_LINE_DOCUMENTS = 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal bytes, each compact in length, script and line length.

    The dimensions depend on the text alone, so equal texts share a shard
    unless a cut falls among them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.length(text).alias("chars"), F.regexp_count(text, F.lit("\n")).alias("breaks"))
    dimensions = [F.log1p("chars"), (F.col("size") - 16) / F.greatest(F.col("chars"), F.lit(1)),
                  F.log1p(F.col("chars") / (F.col("breaks") + 1))]
    placed = kd_shards.kd_shards(sized, dimensions, F.col("size"), F.col("text_crc32"), F.col("doc_id"), shards=SHARDS)
    return kd_shards.with_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs, SHARED_LINE_DOCUMENTS).select(
        "doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"), F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document and its number of links."""
    return similarity_join.similar_documents(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items and where they stand."""
    return decontaminate.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_votes.judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Documents whose crc32 of the id leaves 1 modulo 3 are held out of learning.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1
    samples = language_id.fit_samples(docs.where(~held_out))
    return language_id.identify(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return repeated_passages.repeated_passages(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with a digest of the four basic kinds."""
    found = personal_data.find_personal_data(F.col("text"))
    basic = ["email", "ip", "card", "phone"]

    def listed(kinds: list[str]) -> Column:
        spans = F.flatten(F.array(*[F.col(k) for k in kinds]))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    docs = read_table(spark, folder, "documents").select("doc_id", *[c.alias(k) for k, c in found.items()])
    return docs.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in basic],
                       F.sha2(F.encode(listed(basic), "UTF-8"), 256).alias("base_sha256"), listed([*found]).alias("spans"),
                       F.transform(F.flatten(F.array(*[F.col(k) for k in found])), lambda s: s["score"]).alias("scores"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    ``vocabulary`` is a ``tokenizers`` JSON file; by default ``byte_bpe_50k.json``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    factory = bpe.encoder_factory(bpe.read_definition(vocabulary or default_vocabulary()))

    def make():
        import hashlib

        encoder, sha = factory(), lambda b: hashlib.sha256(b).hexdigest()

        def digest(i, t):
            ids = encoder.encode(t)
            return [(i, len(ids), sha(np.ascontiguousarray(ids, "<u4").tobytes()), sha(encoder.decode(ids).encode()))]
        return digest

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return map_rows(docs, make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each item of the benchmark best, by shared terms."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of its repaired turns."""
    import hashlib

    repairs, turns = conversation_repair.repair_conversations(conversations)

    def digest(conversation, rows):
        sha = hashlib.sha256()
        for k, (role, text) in enumerate(rows):
            sha.update(f"{chr(10) if k else ''}{role}:{text}".encode())
        return [(conversation, sha.hexdigest())]

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    digests = map_runs(turns.select("conv_id", "role", "text"), digest, f"conv_id {id_type}, repaired_sha256 string")
    return repairs.join(digests, "conv_id", "left").fillna(hashlib.sha256().hexdigest(), "repaired_sha256")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, learned from six sevenths of them.

    Documents whose crc32 of the id leaves 2 modulo 7 are held out of learning.
    """
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 2
    scored = language_model.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
