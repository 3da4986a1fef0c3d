"""Scoring texts with a bigram model held in a log-frequency Bloom filter.

The filter holds, for every n-gram, one entry per step of its quantised
count: an n-gram seen often enough for step k has the entries 1 to k.  Asking
for step 1, 2, ... until one is missing gives the count back, rounded down to
a power of the quantisation base.

N-grams are counted over the whole training part, and every word and every
pair is kept.  The filter takes a few bits per entry and grows with the
training part.  It is broadcast in slices of at most :data:`SLICE_BYTES`:
the texts are read once per slice, and the counts found in each are put
together, so scores don't depend on the number of slices.

A word's probability mixes the pair's count with the word's own probability in
proportion to how often the word before it was seen.  Unknown words share the
probability that words seen once have in the training part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

# Largest part of the filter that is broadcast at a time.
SLICE_BYTES = 256 << 20
# Ratio of neighbouring quantised counts.
COUNT_STEP = 1.5
# Weight, in words seen, of a word's own probability against its pairs.
BACKOFF_WEIGHT = 50.0
# Words that make up at least one in this many are looked up by the scoring
# tasks themselves when exact counts are asked for; the others are joined.
FREQUENT_WORDS = 4_000_000

_BITS_PER_ENTRY = 12
_PROBES = 5
_SEGMENT_WORDS = 1 << 14
_SEGMENT_BITS = 64 * _SEGMENT_WORDS
_CHUNK_BYTES = 4 << 20
# The end of a text, which is also what comes before its first word.
_END = np.int64(-1)
# What a byte adds to the hash of a word: nothing for white space, the same for both cases of a letter.
_POSITION_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
_BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of a few megabytes each, with the position of their first one."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // _CHUNK_BYTES)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(texts)]):
        if stop > start:
            yield int(start), texts.slice(start, stop - start)


@dataclass
class Tokens:
    """Tokens of some texts, one after the other, each text closed by an end."""

    keys: np.ndarray  # distinct tokens as 64-bit hashes
    index: np.ndarray  # for every token, its position in ``keys``
    lengths: np.ndarray  # tokens per text

    def pairs(self) -> np.ndarray:
        """For every token, the hash of it and the one before it."""
        mixed = _mixed(self.keys)
        # The last token is an end, which is also what comes before the first one.
        before = mixed[np.roll(self.index, 1)]
        return _mixed(before * np.uint64(3) + mixed[self.index]).view(np.int64)


def tokenise(texts: pa.StringArray) -> Tokens:
    """Words between ASCII white space, A-Z lower-cased, then an end for every text.

    A word's hash is the sum of its bytes' random numbers, each times a power
    for its position; white space adds nothing.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    size = int(offsets[-1] - offsets[0])
    body = np.frombuffer(data, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    in_word = np.append(_BYTE_VALUES[body] != 0, False)
    # A word begins after white space and where a text begins.
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    begins[offsets] = in_word[offsets]
    starts = np.flatnonzero(begins)
    lengths = np.diff(np.concatenate(([0], np.cumsum(begins)))[offsets]) + 1
    hashes = np.full(lengths.sum(), _END)
    if len(starts):
        sizes = np.diff(np.append(starts, size))
        place = np.arange(starts[0], size) - np.repeat(starts, sizes)
        powers = np.cumprod(np.full(sizes.max(), _POSITION_FACTOR))
        summed = np.add.reduceat(_BYTE_VALUES[body[starts[0] :]] * powers[place], starts - starts[0])
        inner = np.ones(len(hashes), bool)
        inner[np.cumsum(lengths) - 1] = False
        hashes[inner] = _mixed(summed).view(np.int64)
    index, keys = pd.factorize(hashes)
    return Tokens(keys, index, lengths)


def _segments(keys: np.ndarray, n_segments: int) -> np.ndarray:
    """The segment of the filter that holds each key."""
    return ((_mixed(keys) >> np.uint64(32)) * np.uint64(n_segments) >> np.uint64(32)).astype(np.int64)


def _places(keys: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """For a step of each key, the word within the segment and the bits in it, so that a probe reads one word."""
    value = _mixed(keys.view(np.uint64) + np.uint64((step * 0x9E3779B97F4A7C15) % 2**64))
    bits = np.zeros(len(keys), np.uint64)
    for probe in range(_PROBES):
        bits |= np.uint64(1) << (value >> np.uint64(6 * probe) & np.uint64(63))
    return (value >> np.uint64(32) & np.uint64(_SEGMENT_WORDS - 1)).astype(np.int64), bits


def _steps(counts):
    """The quantised count of ``counts``: 1 for a count of 1, one more for each power of the base."""
    return np.floor(np.log(counts) / np.log(COUNT_STEP) + 1e-9).astype(np.int64) + 1


@dataclass
class LanguageModel:
    """A slice of the Bloom filter of quantised counts, with the totals needed for probabilities."""

    segments: np.ndarray  # one row of 64-bit words per segment of the slice
    first: int  # number of the slice's first segment
    n_segments: int  # segments of the whole filter
    total: float  # sum of the quantised counts of all words
    unknown: float  # probability of all words not seen

    @property
    def last(self) -> bool:
        """Whether no slice follows."""
        return self.first + len(self.segments) >= self.n_segments

    def steps(self, keys: np.ndarray) -> np.ndarray:
        """Quantised count of each key, 0 if it wasn't seen or belongs to another slice."""
        found = np.zeros(len(keys), np.uint8)
        if not len(self.segments):
            return found
        segment = _segments(keys, self.n_segments) - self.first
        alive = np.flatnonzero((segment >= 0) & (segment < len(self.segments)))
        keys, start = keys[alive], segment[alive] * _SEGMENT_WORDS
        words, step = self.segments.reshape(-1), 0
        while len(alive):
            step += 1
            word, bits = _places(keys, step)
            hit = words[start + word] & bits == bits
            alive, keys, start = alive[hit], keys[hit], start[hit]
            found[alive] = step
        return found

    def token_steps(self, tokens: Tokens) -> np.ndarray:
        """For every token, the quantised counts of it and of its pair with the one before it."""
        return np.stack((self.steps(tokens.keys)[tokens.index], self.steps(tokens.pairs())), axis=1)

    def log_probabilities(self, steps: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the one before it, from the counts of all slices."""
        counts = np.concatenate(([0.0], COUNT_STEP ** np.arange(256.0)))
        alone = (1 - self.unknown) * counts / max(self.total, 1.0)
        alone[0] = self.unknown
        # Rounded up, so that the pairs of a word never add up to more than it.
        above = np.concatenate(([0.0], counts[2:]))
        # The last token is an end, which is also what comes before the first one.
        context = above[np.roll(steps[:, 0], 1)]
        together = np.minimum(counts[steps[:, 1]], context)
        return np.log10((together + BACKOFF_WEIGHT * alone[steps[:, 0]]) / (context + BACKOFF_WEIGHT))


def count_grams(texts: DataFrame) -> DataFrame:
    """Stored counts ``key, pair, n`` of all words and of all pairs of neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in _chunks(batch.column(0)):
                tokens = tokenise(part)
                words = np.bincount(tokens.index, minlength=len(tokens.keys))
                pairs, together = np.unique(tokens.pairs(), return_counts=True)
                columns = [
                    np.concatenate((tokens.keys, pairs)),
                    np.arange(len(words) + len(pairs)) >= len(words),
                    np.concatenate((words, together)),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "pair", "n"])

    counted = texts.mapInArrow(run, "key long, pair boolean, n long").groupBy("key", "pair").agg(F.sum("n").alias("n"))
    return stored(counted, "gram-counts")


def build_model(grams: DataFrame, slice_bytes: int = SLICE_BYTES) -> Iterator[LanguageModel]:
    """The model for the counts of :func:`count_grams`, one slice after the other."""
    words = grams.where(~F.col("pair"))
    steps = (F.floor(F.log("n") / float(np.log(COUNT_STEP)) + 1e-9) + 1).cast("long")
    entries = grams.agg(F.sum(steps)).first()[0] or 0
    n_words, total, once = words.agg(
        F.sum("n"), F.sum(F.pow(F.lit(COUNT_STEP), steps - 1.0)), F.count(F.when(F.col("n") == 1, 1))
    ).first()
    n_segments = -(-entries * _BITS_PER_ENTRY // _SEGMENT_BITS)

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        keys, reached = part["key"].to_numpy(np.int64), _steps(part["n"].to_numpy())
        words = np.zeros(_SEGMENT_WORDS, np.uint64)
        for step in range(1, int(reached.max()) + 1):
            np.bitwise_or.at(words, *_places(keys[reached >= step], step))
        return pd.DataFrame({"segment": part["segment"].iloc[:1], "bits": [words.tobytes()]})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = _segments(batch.column(0).to_numpy(), n_segments)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], names=["key", "n", "segment"])

    unknown = (once + 1) / ((n_words or 0) + 2)
    if not n_segments:
        yield LanguageModel(np.zeros((0, _SEGMENT_WORDS), np.uint64), 0, 0, 0.0, unknown)
        return
    filled = stored(
        grams.select("key", "n")
        .mapInArrow(place, "key long, n long, segment long")
        .groupBy("segment")
        .applyInPandas(fill, "segment long, bits binary"),
        "count-filter",
    )
    per_slice = max(1, slice_bytes * 8 // _SEGMENT_BITS)
    for first in range(0, n_segments, per_slice):
        segments = np.zeros((min(per_slice, n_segments - first), _SEGMENT_WORDS), np.uint64)
        for row in filled.where(F.col("segment").between(first, first + len(segments) - 1)).toLocalIterator():
            segments[row["segment"] - first] = np.frombuffer(row["bits"], np.uint64)
        yield LanguageModel(segments, first, n_segments, total, unknown)


def _probe(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """``row`` and ``steps``, the counts that one slice of the model has for the tokens of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in _chunks(batch.column(1)):
                tokens = tokenise(part)
                ends = np.concatenate(([0], np.cumsum(tokens.lengths)))
                steps = shared.value.token_steps(tokens)
                found = [steps[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                rows = batch.column(0).slice(start, len(part))
                yield pa.RecordBatch.from_arrays([rows, pa.array(found, pa.binary())], names=["row", "steps"])

    return texts.select("row", "text").mapInArrow(run, "row long, steps binary")


def _with_earlier_slices(texts: DataFrame, models: Iterator[LanguageModel]) -> tuple[DataFrame, LanguageModel]:
    """``texts`` with ``found``, the counts of all slices but the last, and the last slice."""
    context, model, found = texts.sparkSession.sparkContext, next(models), None
    if model.last:
        return texts.withColumn("found", F.array().cast("array<binary>")), model
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    while not model.last:
        shared = context.broadcast(model)
        probed = stored(_probe(texts, shared), "found-counts")
        shared.destroy()
        found = probed if found is None else found.union(probed)
        model = next(models)
    found = found.groupBy(F.col("row").alias("_row")).agg(F.collect_list("steps").alias("found"))
    return texts.join(found, F.col("row") == F.col("_row")).drop("row", "_row"), model


def score_texts(
    docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Score every row of ``docs`` with a model of the rows for which ``training`` holds.

    Returns ``doc_id``; ``n_tokens`` (words and one end); ``n_known``, those
    seen in training; ``train_tokens``; ``base_score``, the log10 probability
    under single words with 0.1 added to each count; ``score``, that of the
    model; and ``training``.  NULL texts are empty: an end and nothing else.  A
    NULL in ``training`` counts as true.  Repeated rows are scored one by one,
    and with no training rows all words are unknown.
    """
    own = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(training, F.lit(True)).alias("training"),
    )
    grams = count_grams(own.where("training").select("text"))
    words = grams.where(~F.col("pair")).select("key", "n")
    n_words, n_types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = words.where(F.col("n") * FREQUENT_WORDS >= n_words).toPandas().sort_values("key")
    own, last = _with_earlier_slices(own, build_model(grams, slice_bytes))
    shared = docs.sparkSession.sparkContext.broadcast(
        (last, frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, keys, counts = shared.value
        for batch in batches:
            for start, part in _chunks(batch.column(1)):
                tokens = tokenise(part)
                starts = np.cumsum(tokens.lengths) - tokens.lengths
                at = np.minimum(np.searchsorted(keys, tokens.keys), max(0, len(keys) - 1))
                known = keys[at] == tokens.keys if len(keys) else np.zeros(len(tokens.keys), bool)
                base = np.where(known, np.log10(counts[at] + 0.1), 0.0) if len(keys) else np.zeros(len(known))
                here = known[tokens.index]
                others = tokens.keys[tokens.index[~here]]
                ends = np.concatenate(([0], np.cumsum(np.add.reduceat(~here, starts, dtype=np.int64))))
                rows = batch.slice(start, len(part))
                steps = model.token_steps(tokens)
                earlier = rows.column(3).to_pylist()
                for found in zip(*earlier):
                    steps += np.frombuffer(b"".join(found), np.uint8).reshape(-1, 2)
                columns = [
                    rows.column(0),
                    rows.column(2),
                    pa.array(tokens.lengths),
                    pa.array(np.add.reduceat(here, starts, dtype=np.int64)),
                    pa.array(np.add.reduceat(base[tokens.index], starts)),
                    pa.array(np.add.reduceat(model.log_probabilities(steps), starts)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(others)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "training", "n_tokens", "frequent", "base", "score", "others"]
    id_type = own.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, training boolean, n_tokens long, frequent long, base double, score double, "
        "others array<long>"
    )
    scored = stored(
        own.select("doc_id", "text", "training", "found").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()),
        "text-scores",
    )
    rest = (
        scored.select("row", F.explode("others").alias("_key"))
        .join(words, F.col("_key") == F.col("key"), "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rest"), F.count("n").alias("rare"))
        .withColumnRenamed("row", "_row")
    )
    spread = float(np.log10(n_words + 0.1 * (n_types + 1)))
    return scored.join(rest, F.col("row") == F.col("_row"), "left").select(
        "doc_id",
        "n_tokens",
        (F.col("frequent") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(n_words).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * spread).alias("base_score"),
        "score",
        "training",
    )
