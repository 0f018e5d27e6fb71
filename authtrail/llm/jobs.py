"""The text operations applied to the tables of a data folder.

Every job takes a session and a folder that holds ``documents``, ``pages`` and
``labels`` as Parquet, reads its whole table and returns one row per document,
page or copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.llm.alignment import align_tokens
from authtrail.llm.language import fit_languages, identify
from authtrail.llm.main_text import extract_main_text
from authtrail.llm.mixing import mix_sources
from authtrail.llm.near_duplicates import similar_groups
from authtrail.llm.packing import pack_documents
from authtrail.llm.piece_tokenizer import encode_and_decode
from authtrail.llm.quality import COUNTS, judge_quality
from authtrail.llm.shards import balanced_shards
from authtrail.llm.spelling import group_spellings
from authtrail.llm.url_filter import judge_urls, rule_table
from authtrail.llm.warc import store_and_read_back
from authtrail.session import prepare

SHARDS = 40
MODEL_FILE = "piece_bpe_32k.model"
BYTE_MODEL_FILE = "byte_bpe_50k.json"
# Tokens of a training sequence, and the id that ends a document there.
SEQUENCE_TOKENS = 1024
SEQUENCE_END = 2
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other furniture, and its length."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, URL_RULES)).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there; shards are contiguous and of nearly equal bytes."""
    placed = balanced_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the quarter of the documents marked held_out."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = fit_languages(documents.where(~held_out).select("text", "lang"))
    judged = documents.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model, spark).alias("found"))
    return judged.select("doc_id", "held_out", "found.*")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a record of a web archive, as read back from the written archives."""
    return store_and_read_back(_table(spark, data_dir, "pages"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similar_groups(_table(spark, data_dir, "documents"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that every source has the same share of the text, in random order."""
    return mix_sources(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    judged = judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), min_words=50)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "quality")


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text.

    ``model_path`` defaults to the BPE model in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_and_decode(_table(spark, data_dir, "documents"), path)


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are in all of them.

    ``tokenizer_dir`` holds both vocabularies and defaults to the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(_table(spark, data_dir, "documents"), os.path.join(folder, BYTE_MODEL_FILE), os.path.join(folder, MODEL_FILE))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with their usual spellings."""
    return group_spellings(_table(spark, data_dir, "documents"))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of all tokenized documents and their places in as few training sequences as possible.

    ``tokenizer_path`` defaults to the byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL_FILE)
    return pack_documents(_table(spark, data_dir, "documents"), path, SEQUENCE_TOKENS, SEQUENCE_END)
