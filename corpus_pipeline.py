"""Turn the documents of a data folder into token counts of a clean, mixed training corpus.

Each stage takes all documents that the one before it kept and returns a table
with the columns of ``documents``; the last returns token counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.llm.jobs import MODEL_FILE
from authtrail.llm.language import fit_languages, identify
from authtrail.llm.mixing import mix_sources
from authtrail.llm.near_duplicates import keep_one_of_each_group
from authtrail.llm.piece_tokenizer import encode_and_decode
from authtrail.llm.quality import judge_quality
from authtrail.session import cut_lineage, prepare


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the labelled documents."""
    model = fit_languages(docs.select("text", "lang"))
    judged = docs.withColumn("found_language", identify(F.col("text"), model, spark))
    return judged.where("found_language.accepted").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; short documents are judged like others."""
    # Ids can be null or repeated; rows with the same id and text are judged alike.
    marked = docs.withColumn("text_digest", F.xxhash64("text"))
    judged = judge_quality(marked, spark.read.parquet(f"{sf_dir}/labels.parquet"), carried=("text_digest",))
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias("rejected_id"), F.col("text_digest").alias("rejected_digest"))
    same = F.col("doc_id").eqNullSafe(F.col("rejected_id")) & (F.col("text_digest") == F.col("rejected_digest"))
    return marked.join(rejected.distinct(), same, "left_anti").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    return keep_one_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that every source has the same share of the text, in random order."""
    return mix_sources(docs).select(*docs.columns)


def count_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text with the model in the folder TOKENIZER_DIR, and decode it again."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("identify_languages", identify_languages),
    ("apply_quality_rules", apply_quality_rules),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mix_to_weights", mix_to_weights),
    ("count_tokens", count_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is stored before the next reads it."""
    prepare(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
