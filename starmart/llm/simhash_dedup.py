"""Near-duplicate texts by 64-bit SimHash fingerprints and vantage-point trees.

A fingerprint keeps, for each bit, the majority among the hashes of a text's
word shingles, so texts that share most shingles differ in few bits.  All
pairs of fingerprints within a given number of bits are found exactly:

* A vantage-point tree splits the fingerprints by their distance from chosen
  points.  It is built from a bounded sample; its leaves are the shards.
* By the triangle inequality, two fingerprints within ``k`` bits can only be
  on different sides of a boundary if the inner one is less than ``k`` bits
  away from it.  Those few are copied to the outer side as well, so each close
  pair meets in a shard; all other branches are pruned.
* Shards compare their fingerprints in blocks and return links that hold the
  groups they found together, never all pairs.

The sample only balances the shards.  Texts with equal fingerprints are one
node of the graph, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import Groups, in_units, units
from starmart.llm.components import connected_components
from starmart.llm.storage import hash_sample, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# About as many fingerprints serve to build the tree, and the size aimed at for its shards.
SAMPLE_ROWS = 100_000
SHARD_ROWS = 2_000
# A boundary must save at least a tenth of the comparisons.
WORTHWHILE = 0.9
_VANTAGE_POINTS = 8
_CHUNK = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, 0 for one without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    with fewer words than a shingle is a single shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(majority.view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {id_type}, fingerprint long")


@dataclass
class Shard:
    number: int


@dataclass
class Split:
    """A vantage point; fingerprints up to ``radius`` bits away are inside."""

    point: np.uint64
    radius: int
    inside: Split | Shard
    outside: Split | Shard


def build_tree(sample: np.ndarray, shard_share: float, max_bits: int, seed: int = 11) -> Split | Shard:
    """A vantage-point tree whose leaves hold up to ``shard_share`` of the sample each.

    Of some vantage points and all radii, the boundary that leaves the fewest
    pairs to compare is taken.  Fingerprints copied across it count on both sides.
    """
    random, shards = np.random.default_rng(seed), count()

    def grow(points: np.ndarray) -> Split | Shard:
        if len(points) <= max(2, shard_share * len(sample)):
            return Shard(next(shards))
        options = []
        for point in random.choice(points, _VANTAGE_POINTS):
            reached = np.cumsum(np.bincount(np.bitwise_count(points ^ point), minlength=65)) / len(points)
            inside, outside = reached, 1 - np.concatenate((np.zeros(max_bits), reached))[:65]
            pairs = inside**2 + outside**2
            options.append((pairs.min(), point, int(pairs.argmin())))
        pairs, point, radius = min(options)
        if pairs > WORTHWHILE:
            # So alike that boundaries hardly part them; the shard is compared in blocks.
            return Shard(next(shards))
        distance = np.bitwise_count(points ^ point).astype(np.int16)
        return Split(point, radius, grow(points[distance <= radius]), grow(points[distance > radius - max_bits]))

    return grow(sample)


def shards_of(tree: Split | Shard, prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs of a shard and the positions of the fingerprints that belong to it."""
    waiting = [(tree, np.arange(len(prints)))]
    while waiting:
        node, rows = waiting.pop()
        if not len(rows):
            continue
        if isinstance(node, Shard):
            yield node.number, rows
            continue
        distance = np.bitwise_count(prints[rows] ^ node.point).astype(np.int16)
        waiting.append((node.inside, rows[distance <= node.radius]))
        waiting.append((node.outside, rows[distance > node.radius - max_bits]))


def close_links(prints: DataFrame, column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all within ``max_bits`` bits of each other.

    Fingerprints a chain of close pairs connects are connected by the links
    returned, and no others are.
    """
    total = prints.count()
    sample = np.sort(hash_sample(prints, F.xxhash64(column), SAMPLE_ROWS, total).toPandas()[column].to_numpy(np.int64))
    tree = build_tree(sample.view(np.uint64), SHARD_ROWS / max(1, total), max_bits)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for shard, rows in shards_of(tree, own.view(np.uint64), max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard)), pa.array(own[rows])], names=["shard", "print"]
                )

    def compare(pack: pd.DataFrame) -> pd.DataFrame:
        own = pack["print"].to_numpy(np.int64)
        bits, groups = own.view(np.uint64), Groups(len(own))
        for left, right in units(pack):
            for row in left:
                near = right[np.bitwise_count(bits[right] ^ bits[row]) <= max_bits]
                if len(near) > (left is right):
                    groups.link(row, near)
        linked = np.flatnonzero(groups.of != np.arange(len(own)))
        return pd.DataFrame({"a": own[linked], "b": own[groups.of[linked]]})

    routed = stored(prints.select(column).mapInArrow(route, "shard long, print long"), "fingerprint-shards")
    return in_units(routed, "shard", "print").groupBy("pack").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id that can be reached over fingerprints
    at most ``max_bits`` bits apart.  NULL and blank texts have fingerprint 0
    and link like any other; long texts are read whole, and an empty table
    gives an empty result.  Repeated rows are returned as often as they came;
    rows without an id get the component of their fingerprint.
    """
    marked = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    found = connected_components(close_links(nodes, "fingerprint", max_bits), "a", "b")
    grouped = nodes.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    grouped = stored(grouped, "fingerprint-groups")
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select(F.col("fingerprint").alias("_print"), "component_id")
    return marked.join(named, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first_of_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Rows without an id come last, and of rows with the same id any one is kept.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    # Unlike ids, these keys are never NULL or repeated; the smallest one names its group.
    key = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col("_row").alias("row"))
    groups = near_duplicate_groups(numbered.withColumn("_key", key), "_key", text, **options)
    dropped = groups.where(F.col("doc_id.row") != F.col("component_id.row")).select(F.col("doc_id.row").alias("_dropped"))
    return numbered.join(dropped, F.col("_row") == F.col("_dropped"), "left_anti").select(docs.columns)
