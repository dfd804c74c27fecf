"""Each operator applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import (
    exact_dedup,
    filter_audit,
    language_id,
    line_dedup,
    merkle,
    mixing,
    packing,
    passages,
    quality,
    secret_scan,
    similarity_join,
    suffixes,
    vector_search,
)
from meterlens.llm.sampling import fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similarity_join.ngram_jaccard_components(_table(spark, folder, "documents"), width=3, percent=90)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents placed in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier line repeats."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts that are equal but for white space."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of each document that repeat those of earlier documents."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with a quality label, without the fifth held out for testing."""
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    return _table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id").where(fold(F.col("doc_id"), 5) != 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    scored = quality.score_quality(_table(spark, folder, "documents"), labelled_documents(spark, folder))
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out."""
    docs, held_out = _table(spark, folder, "documents"), fold(F.col("doc_id"), 4) == 2
    found = language_id.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur before."""
    left = suffixes.remove_repeated_strings(_table(spark, folder, "documents"), 100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"), query_every=50, k=5)


def _record(text: Column) -> list[Column]:
    return [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents by language, and whether altered copies pass it.

    The copies of about a third of the documents have their capitals A to Z
    replaced by small letters; those that had any must fail.
    """
    capitals, altered = filter_audit.CAPITALS, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    copy = F.when(altered, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    leaves = _table(spark, folder, "documents").select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("key"), merkle.row_hash(*_record(F.col("text"))).alias("leaf"), merkle.row_hash(*_record(copy)).alias("copy")
    )
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    proofs = merkle.merkle_proofs(leaves).withColumn("folded_root", merkle.fold_proof(F.col("copy"), F.col("proof")))
    return proofs.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in all orders."""
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = filter_audit.mark_failures(_table(spark, folder, "documents")).join(labels, "doc_id", "left")
    return filter_audit.filter_interactions(marked.withColumn("part", F.coalesce("source", F.lit(""))), list("ABCDE"), ["good", "toxic"])


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, with a digest of the three basic kinds."""
    basic = [rule.kind for rule in secret_scan.RULES[:3]]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    return secret_scan.find_secrets(_table(spark, folder, "documents")).select("doc_id", *counts, F.sha2(listed(of_kinds(*basic)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
