"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, data_dir), decides on every document the stage before
it kept, and returns documents with their columns unchanged. ``run`` writes each
stage's result as Parquet to the shared folder and hands the written table on, so a
failure repeats one stage and not the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import quality
from ledgerlens.llm.decontamination import find_contamination
from ledgerlens.llm.line_dedup import remove_repeated_lines
from ledgerlens.llm.mixing import mix
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.workspace import Workspace, fresh_name, small_side

PASSAGE_WORDS = 8  # shorter benchmark texts occur in ordinary prose and count as whole lines or sentences only


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that more likely than not miss the upper quality grade."""
    model = quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    name = fresh_name(docs, "rating")
    reaches = F.coalesce(F.get(F.col(name)["reaches"], F.lit(0)), F.lit(1.0))
    return quality.rate(docs, model, name).where(reaches >= 0.5).drop(name)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that occurred before; a document of nothing else goes."""
    name = fresh_name(docs, "removed")
    cut = remove_repeated_lines(docs, output=name)
    return _counted(cut.where((F.col(name) == 0) | (F.trim("text") != "")).drop(name))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(small_side(copies, 8), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, or a short item as a whole line or sentence."""
    name = fresh_name(docs, "contamination")
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), name, passage_words=PASSAGE_WORDS)
    return found.where(F.col(name)["n_hit"] == 0).drop(name)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Weigh the sources and number the documents in training order, repeated where a source is short.

    Sort by ``position`` to read them in that order.
    """
    return mix(docs, position_col=fresh_name(docs, "position"))


def _counted(docs: DataFrame) -> DataFrame:
    """The character count of shortened texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    written = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written.save(stage(spark, docs, data_dir))
    return docs
