"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import quality, toxicity, whitening
from ledgerlens.llm.decontamination import find_contamination
from ledgerlens.llm.line_dedup import remove_repeated_lines
from ledgerlens.llm.mixing import fair_queue
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.packing import pack
from ledgerlens.llm.surrogates import replace_personal_data
from ledgerlens.llm.topk import top_k
from ledgerlens.llm.workspace import arrow_function


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of ten words that a benchmark item also has."""
    found = find_contamination(_table(spark, data_dir, "documents").select("doc_id", "text"),
                               _table(spark, data_dir, "benchmark"), "found")
    items = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), width=3, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words a mix weighted 1, 2, 3 by source takes from it."""
    served = F.sum(F.when(F.col("served"), F.col("size")).otherwise(0))
    return (fair_queue(_table(spark, data_dir, "documents"))
            .groupBy("doc_id").agg(F.first("source").alias("source"), F.first("size").alias("size"),
                                   F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                                   served.alias("taken")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that no earlier document or line already had, or had nearly."""
    return remove_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by made-up ones of the same kind."""
    return replace_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"), key="corpus-release-1")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected quality grade of every document, and whether it more likely than not reaches the upper one."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit(docs, _table(spark, data_dir, "labels"))
    rated = quality.rate(docs, model, "rating")
    return rated.select("doc_id", "rating.expected", "rating.reaches",
                        (F.coalesce(F.get("rating.reaches", F.lit(0)), F.lit(1.0)) >= 0.5).alias("selected"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt without the fifth that is held out for evaluation."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model, "toxicity")
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
                         "toxicity.passages")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's coordinates on the first sixteen principal components, scaled to unit variance."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    shares = [float(e / model.trace) for e in model.eigenvalues] if model else []
    error = model.identity_error if model else 0.0
    placed = (whitening.whiten(vectors, model, "w").where("w IS NOT NULL")
              .select("vec_id", "w.n", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened")))
    explained = F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("place"))
    return placed.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
                         explained.alias("explained"), F.lit(error).alias("identity_error"))


def _checksums(ids: pa.Array) -> pa.Array:
    return pa.array([zlib.crc32(np.asarray(row.values, "<i4").tobytes()) for row in ids], pa.int64())


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048, with a checksum of each piece."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        pieces = pack(_table(spark, data_dir, "documents"), f.read())
    return pieces.select("doc_id", "piece", "start", F.size("ids").cast("long").alias("length"),
                         arrow_function(_checksums, "long")("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long").alias("offset"))
