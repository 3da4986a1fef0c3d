"""Each preparation step applied to a whole table of a data folder.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and
``pages`` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    centroid_clustering,
    embedding_dedup,
    line_dedup,
    lm_scoring,
    personal_data,
    quality_classifier,
    quality_rules,
    sentencepiece_codec,
    shard_placement,
    simhash_dedup,
    source_mixing,
    warc_archive,
)
from starmart.session import new_run_dir, share_package

# What each source counts in the mix, in turn, and the mix's size against all documents.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SHARE = 1.5
MAX_REPEATS = 2.0
SHARDS = [f"shard-{n:03d}" for n in range(128)]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return share_package(spark).read.parquet(f"{data_dir}/{name}.parquet")


def bpe_model() -> bytes:
    """The SentencePiece model of the folder that TOKENIZER_DIR names."""
    return sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def grade_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade ``docs`` with a model of those that have labels."""
    grades = labels.select("doc_id", quality_classifier.grade_of_labels(F.col("quality"), F.col("toxic")).alias("grade"))
    rated = quality_classifier.rated_texts(docs, grades)
    return quality_classifier.grade_texts(docs, quality_classifier.train(rated, n_grades=3))


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return grade_with_labels(docs, _table(spark, data_dir, "labels")).drop("text")


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that a large share of their source repeats."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate_lines(docs, site="source")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times all documents takes."""
    drawn = source_mixing.draw(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEATS)
    # Repeated rows are drawn together; each of them is a row of the result.
    each = drawn.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).drop("row")
    return each.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = lm_scoring.score_texts(_table(spark, data_dir, "documents"), training=~held_out)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def group_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all vectors."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents by their fingerprints."""
    return simhash_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard that each document is written to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "n_chars")
    return shard_placement.place_on_shards(docs, "doc_id", SHARDS)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it passes the rules."""
    return quality_rules.judge_texts(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read every record back through the index."""
    folder = new_run_dir(spark, "llm/archives")
    index = warc_archive.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc_archive.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return encoded_digests(_table(spark, data_dir, "documents").select("doc_id", "text"))


def encoded_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row."""
    return sentencepiece_codec.encode_texts(docs.select("doc_id", "text"), bpe_model(), decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable vector, with how tight the clusters are."""
    clustered = centroid_clustering.cluster_vectors(_table(spark, data_dir, "embeddings"))
    return clustered.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        centroid_clustering.centroid_digest(F.col("centroid")).alias("centroid_sha256"),
    )


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain patterns' spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = found.withColumn("_plain", F.filter("spans", lambda span: ~span["added"]))
    counts = {f"n_{kind}": F.size(F.filter("_plain", lambda span: span["kind"] == F.lit(kind))) for kind in ("email", "ip", "card", "phone")}
    return found.select(
        "doc_id",
        *[n.cast("long").alias(name) for name, n in counts.items()],
        F.sha2(personal_data.span_list(F.col("_plain")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )
