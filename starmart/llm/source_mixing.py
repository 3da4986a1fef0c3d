"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: the source's
target size divided by its size.  The expected copies are summed over the
source's documents in order of size, one random offset is added, and a
document is emitted once for every integer that the sum crosses at it.  As
neighbours in that order are equally long, what a source contributes differs
from its target by about one document.

The running sum is spread over range partitions of (source, size, id): each
partition numbers its own rows, and only one count per source and partition is
summed up.  No source has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import word_list


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target``: each source's part of ``share`` times the size of all sources.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    Targets follow the weights but stop at ``max_repeats`` times the source's
    size; the excess goes to the other sources by weight until none is above.
    Sources without a positive weight get 0.
    """
    everything = Window.partitionBy(F.lit(1))
    cap = F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_repeats))).otherwise(0.0)
    capped = sources.withColumns({"_cap": cap, "_weight": F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)) * 1.0})
    capped = capped.withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
    # Sources reach their cap in the order of cap over weight.
    order = Window.orderBy(
        F.when(F.col("_weight") > 0, F.col("_cap") / F.col("_weight")).asc_nulls_last(), "source"
    )
    filled = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.when(open_weight > 0, (F.col("_total") - filled) / open_weight)
    levels = capped.withColumns({"_level": level, "_rank": F.row_number().over(order)})
    full = F.col("_cap") <= F.col("_level") * F.col("_weight")
    final = F.min(F.when(~full, F.struct("_rank", "_level"))).over(everything)["_level"]
    return levels.withColumn("_final", final).withColumn(
        "target", F.when(F.coalesce(full, F.lit(True)), F.col("_cap")).otherwise(F.col("_final") * F.col("_weight"))
    ).drop("_cap", "_weight", "_total", "_level", "_rank", "_final")


def repeating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code point order with NULL last, the given weights over and over."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(position, F.lit(len(weights)))))


def draw(
    docs: DataFrame,
    weights: list[float] | DataFrame,
    share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 7,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """How often each document is in the mix.

    ``weights`` is a table (source, weight) or a list that the sources take in
    turn.  ``share`` is the mix's size in words over that of ``docs``.  Returns
    ``doc_id, source, size, rows, source_size, target, copies``, one row per
    distinct (id, source, size); ``rows`` counts the input rows behind it,
    which are drawn together.  The same seed and documents give the same mix.
    Texts without words have size 0 and are drawn like others, but a source
    without any words gives nothing; NULL is a source of its own.  Empty input gives an empty result.
    """
    keys = ["doc_id", "source", "size"]
    sizes = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.size(word_list(F.col(text))).cast("long").alias("size"),
        ).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")),
        "document-sizes",
    )
    # One row per source from here on.
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    if isinstance(weights, DataFrame):
        given = weights.select(F.col("source").alias("_source"), "weight")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    else:
        sources = repeating_weights(sources, weights)
    targets = source_targets(sources, share, max_repeats)

    ordered = stored(
        sizes.repartitionByRange("source", "size", "doc_id").withColumn("part", F.spark_partition_id()),
        "documents-by-size",
    )
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("source", "part").agg(F.count(F.lit(1)).alias("_n")).select(
        "source", "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    plan = stored(
        offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
            F.col("o.source").alias("_source"), F.col("part").alias("_part"), "_before", "source_size", "target"
        ),
        "mixing-plan",
    )
    in_part = Window.partitionBy("source", "part").orderBy("size", "doc_id")
    position = F.row_number().over(in_part) + F.col("_before")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor(F.col("_position") * rate + offset) - F.floor((F.col("_position") - 1) * rate + offset)
    matches = F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part"))
    return (
        ordered.join(plan, matches)
        .withColumn("_position", position)
        .select(*keys, "rows", "source_size", "target", crossed.cast("long").alias("copies"))
    )


def mix(docs: DataFrame, weights: list[float] | DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`draw` says, columns unchanged."""
    doc_id, source = options.get("doc_id", "doc_id"), options.get("source", "source")
    drawn = draw(docs, weights, text=text, **options).where(F.col("copies") > 0).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.col("copies").alias("_copies"),
    )
    same = (
        F.col(doc_id).eqNullSafe(F.col("_id"))
        & F.col(source).eqNullSafe(F.col("_source"))
        & (F.size(word_list(F.col(text))) == F.col("_size"))
    )
    return (
        docs.join(drawn, same)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*[docs[c] for c in docs.columns])
    )
