"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated at random by sign flips and fast Hadamard transforms; its
hash is the axis it then points along most, with the sign.  Vectors at a small
angle often agree in it.  Two such hashes name a bucket, and several tables of
buckets make up for chance.  In each table a vector enters its home bucket and
the next most likely ones (multiprobe), so fewer tables are needed.

Within a bucket all vectors are compared in blocks by exact cosine similarity.
A pair that shares several buckets counts in the first of them only, which its
bucket lists tell without any look at other buckets.  Buckets return counts
and links that hold their groups together, never all pairs.  Equal vectors are
compared once, however many rows hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.blocks import Groups, in_units, units
from starmart.llm.components import connected_components
from starmart.llm.storage import stored

MIN_COSINE = 0.9
TABLES = 6
PROBES = 3
SEED = 17
_ROUNDS = 3


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of the rows; their length is a power of two."""
    n, width, step = x.shape[0], x.shape[1], 1
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def buckets(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, seed: int = SEED) -> np.ndarray:
    """Buckets of each row, shaped (rows, tables, probes); a table's first is the home bucket.

    The further buckets replace one of the two hashes by the axis that came
    second: first the hash that was closest to falling that way.
    """
    if not 1 <= probes <= 3:
        raise ValueError("a table has a home bucket and up to two further ones")
    rows, length = vectors.shape
    # At least two axes, so that there is a second best one.
    width = 1 << max(1, length - 1).bit_length()
    padded = np.zeros((rows, width))
    padded[:, :length] = vectors
    random, every = np.random.default_rng(seed), np.arange(rows)
    found = np.empty((rows, tables, probes), np.int64)
    for table in range(tables):
        best, second, gap = [], [], []
        for _ in range(2):
            turned = padded
            for signs in random.choice([-1.0, 1.0], (_ROUNDS, width)):
                turned = _hadamard(turned * signs)
            size = np.abs(turned)
            first = size.argmax(axis=1)
            top = size[every, first]
            size[every, first] = -1
            other = size.argmax(axis=1)
            best.append(2 * first + (turned[every, first] < 0))
            second.append(2 * other + (turned[every, other] < 0))
            gap.append(top - size[every, other])
        span = 2 * width
        home = best[0] * span + best[1]
        turn_first, turn_second = second[0] * span + best[1], best[0] * span + second[1]
        easier = gap[0] <= gap[1]
        options = [home, np.where(easier, turn_first, turn_second), np.where(easier, turn_second, turn_first)]
        for probe in range(probes):
            found[:, table, probe] = options[probe]
    return found


def _counted_before(a: np.ndarray, b: np.ndarray, place: np.ndarray, probes: int) -> np.ndarray:
    """Whether two rows' bucket lists meet in an earlier table, or in a smaller bucket of this one."""
    tables = a.shape[1] // probes
    a, b = a.reshape(-1, tables, probes), b.reshape(-1, tables, probes)
    shared = a[:, :, :, None] == b[:, :, None, :]
    table, bucket = place[:, 0], place[:, 1]
    earlier = shared.any(axis=(2, 3)) & (np.arange(tables) < table[:, None])
    rows = np.arange(len(a))
    smaller = shared[rows, table].any(axis=2) & (a[rows, table] < bucket[:, None])
    return earlier.any(axis=1) | smaller.any(axis=1)


def _compare(pack: pd.DataFrame, min_cosine: float, probes: int) -> pd.DataFrame:
    """For each vector of a pack, how many rows it newly links to, and one vector of its group."""
    ids, copies = pack["id"].to_numpy(np.int64), pack["copies"].to_numpy(np.int64)
    places = pack[["table", "bucket"]].to_numpy(np.int64)
    lists = np.stack(pack["buckets"].to_numpy())
    counts, groups = np.zeros(len(ids), np.int64), Groups(len(ids))
    lengths = pack["vector"].map(len).to_numpy()
    for left, right in units(pack):
        if lengths[left[0]] != lengths[right[0]]:
            continue
        inner = np.stack(pack["vector"].to_numpy()[right]).astype(np.float64)
        inner /= np.linalg.norm(inner, axis=1)[:, None]
        outer = inner
        if left is not right:
            outer = np.stack(pack["vector"].to_numpy()[left]).astype(np.float64)
            outer /= np.linalg.norm(outer, axis=1)[:, None]
        for at in range(0, len(left), 100):
            i, j = np.nonzero(outer[at : at + 100] @ inner.T >= min_cosine)
            i, j = left[at + i], right[j]
            real = i < j if left is right else i != j
            i, j = i[real], j[real]
            if not len(i):
                continue
            new = ~_counted_before(lists[i], lists[j], places[i], probes)
            np.add.at(counts, i[new], copies[j[new]])
            np.add.at(counts, j[new], copies[i[new]])
            starts = np.flatnonzero(np.r_[True, np.diff(i) != 0])
            for row, others in zip(i[starts], np.split(j, starts[1:])):
                groups.link(row, others)
    linked = np.flatnonzero((counts > 0) | (groups.of != np.arange(len(ids))))
    return pd.DataFrame({"a": ids[linked], "b": ids[groups.of[linked]], "links": counts[linked]})


def near_duplicate_vectors(
    rows: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = MIN_COSINE,
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """Links and groups of vectors with a cosine similarity of at least ``min_cosine``.

    Returns per row ``vec_id``; ``n_links``, the other rows it links to;
    ``component_id``, the smallest id that links lead to; and ``kept``, whether
    that is the row's own.  Every pair counted has been checked in double
    precision; pairs that share no bucket are missed.  Vectors that are NULL,
    empty, zero or hold NULL, NaN or infinite values link with nothing, and
    neither do vectors of different lengths.  Rows with a repeated id are
    returned as often as they came and share their links.
    """
    own = rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = stored(
        own.where(usable)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("id").isNotNull()),
        "distinct-vectors",
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(batch.schema.get_field_index("vector"))
            values, offsets = vectors.values.to_numpy(), vectors.offsets.to_numpy()
            lengths = np.diff(offsets)
            for length in np.unique(lengths):
                picked = np.flatnonzero(lengths == length)
                same = values[offsets[picked][:, None] + np.arange(length)].astype(np.float64)
                lists = buckets(same, tables, probes).reshape(len(picked), -1)
                ends = np.arange(len(picked) + 1, dtype=np.int32) * lists.shape[1]
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(lists.ravel()))
                chosen = batch.take(pa.array(picked))
                yield pa.RecordBatch.from_arrays([*chosen.columns, column], names=[*chosen.schema.names, "buckets"])

    kind = classes.schema["vector"].dataType.simpleString()
    members = (
        classes.mapInArrow(hashed, f"vector {kind}, id long, copies long, buckets array<long>")
        .select("*", F.posexplode("buckets").alias("_place", "bucket"))
        .withColumn("table", F.floor(F.col("_place") / probes))
        .withColumn("key", F.xxhash64("table", "bucket", F.size("vector")))
        .drop("_place")
    )
    members = stored(members, "vector-buckets")
    found = stored(
        in_units(members, "key", "id")
        .groupBy("pack")
        .applyInPandas(lambda pack: _compare(pack, min_cosine, probes), "a long, b long, links long"),
        "vector-links",
    )
    groups = connected_components(found, "a", "b")
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = stored(
        classes.join(counts, F.col("id") == F.col("a"), "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            F.col("vector").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "vector-groups",
    )
    return own.join(named, usable & (F.col("vector") == F.col("_vector")), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
