"""Exact ranking over a whole table without a single-partition window.

``rank() OVER (ORDER BY v DESC)`` with no partition sends every row to one
task.  :func:`rank_desc` computes the same SQL ``RANK`` (ties share a rank,
the next rank skips) in a distributed way:

1. count rows per distinct value (a partial aggregation, so a value held by a
   third of all rows costs one partial row per task);
2. cut the value range into buckets at approximate quantiles (only the few
   cut points reach the driver);
3. within each bucket, a window sums the counts of larger values, and a tiny
   per-bucket table adds the counts of all higher buckets;
4. join the rank back to the rows by value.

The quantiles only balance the buckets; the ranks are exact whatever they are.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def rank_desc(
    df: DataFrame,
    value: str,
    rank_col: str = "rank",
    buckets: int = DEFAULT_BUCKETS,
    total_col: str | None = None,
) -> DataFrame:
    """``df`` with ``rank_col`` = 1 + number of rows with a strictly larger ``value``.

    NULL values rank after every non-NULL value, as in a descending sort with
    NULLs last.  The output has ``df``'s columns plus ``rank_col``, and the
    total row count as ``total_col`` when it is given.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    non_null = counts.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_v"))
    cuts = sorted(set(non_null.approxQuantile("_v", probs, 0.01))) if probs else []
    cuts = [c for c in cuts if c not in (float("-inf"), float("inf"))]
    if cuts:
        # Bucketizer finds each value's bucket by binary search over the cut points.
        splits = [float("-inf"), *cuts, float("inf")]
        bucketizer = Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep")
        counts = bucketizer.transform(counts.withColumn("_v", F.col(value).cast("double")))
        bucket = F.col("_b").cast("int")
    else:
        counts = counts.withColumn("_b", F.lit(0))
        bucket = F.lit(0)
    # NULL sorts last: it gets a bucket below every value.
    counts = counts.withColumn(
        "_bucket", F.when(F.col(value).isNull(), F.lit(-1)).otherwise(bucket)
    ).drop("_v", "_b")

    within = Window.partitionBy("_bucket").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = counts.withColumn("_larger_here", F.coalesce(F.sum("_n").over(within), F.lit(0)))

    totals = counts.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    # One row per bucket: a bounded table, so a single-partition window is fine.
    higher = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_n").over(higher), F.lit(0)).alias("_larger_above"),
        F.sum("_bucket_n").over(Window.partitionBy(F.lit(1))).cast("bigint").alias("_all"),
    )
    ranks = counts.join(F.broadcast(offsets), "_bucket").select(
        F.col(value).alias("_rank_value"),
        (F.col("_larger_here") + F.col("_larger_above") + 1).cast("bigint").alias(rank_col),
        "_all",
    )
    ranked = df.join(ranks, F.col(value).eqNullSafe(F.col("_rank_value")), "left")
    extra = [F.col("_all").alias(total_col)] if total_col else []
    return ranked.select(*df.columns, rank_col, *extra)
