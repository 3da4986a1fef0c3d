"""From raw documents to token ids: grade, clean, deduplicate, mix, encode.

Every stage takes what the one before it kept, and the folder with the labels.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import line_dedup, queries, simhash_dedup, source_mixing
from starmart.llm.storage import stored
from starmart.session import share_package

SHINGLE_WORDS = 3
MAX_BITS = 2


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return queries.grade_with_labels(docs, labels).where("kept").select(docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without their source's boilerplate, with their new length."""
    cleaned = line_dedup.drop_boilerplate_lines(docs, site="source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_first_of_groups(docs, shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.mix(docs, queries.SOURCE_WEIGHTS, share=queries.MIX_SHARE, max_repeats=queries.MAX_REPEATS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text, one row per copy of a document."""
    return queries.encoded_digests(docs.select("doc_id", "text"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", clean_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next stage."""
    docs = share_package(spark).read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
