"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the documents that the stage before it
left and the folder of tables, and returns a DataFrame.  All but the last
return the columns of ``documents``.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

packs the documents of FOLDER into OUTPUT.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.line_dedup import dedup_lines
from meterlens.llm.mixing import mixed_documents
from meterlens.llm.packing import pack_documents
from meterlens.llm.quality import score_quality
from meterlens.llm.queries import labelled_documents
from meterlens.llm.scratch import Scratch
from meterlens.llm.similarity_join import ngram_jaccard_components

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model takes for bad go."""
    scores = score_quality(docs.withColumn("doc_id", F.xxhash64("doc_id", "text")), labelled_documents(spark, folder))
    bad = scores.where("predicted = 0").select(F.col("doc_id").alias("bad")).distinct()
    return docs.join(bad, F.xxhash64("doc_id", "text") == F.col("bad"), "left_anti").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that repeat an earlier one go, and documents of which nothing is left."""
    left = dedup_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, one stays."""
    groups = ngram_jaccard_components(docs, width=5, percent=80)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are taken as often as their source's weight asks for."""
    return mixed_documents(docs).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents get their places in sequences of 2048 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], capacity=2048)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, each written before the next one reads it."""
    scratch, docs = Scratch(spark, "corpus-pipeline"), spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
