"""Quality rules for texts: fixed limits, then robust outliers among their peers.

Each text gets counts of its words, symbols, repeated lines and repeated
passages.  Very short or very repetitive texts fail outright.  The others are
compared with the texts of the same language and source: their transformed
statistics form a vector, and a text far from the bulk of its peers is
rejected.

The bulk is described by a minimum-covariance-determinant estimate.  Starting
from medians and quartiles, each step takes the share of vectors that lie
closest to the current centre, and re-estimates centre and covariance from
them; the determinant falls with every step until it settles.  One step is one
aggregation: rows are counted and summed per group and distance bin, and the
closest share is read off the running sums over the bins.  Everything is
built-in expressions; a group that holds a third of all rows is reduced to its
bins before any shuffle.

Small groups borrow from larger ones: the sums that describe a group are
blended with those of its language, by the number of texts behind each.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.words import WHITE_SPACE, word_list

WINDOW = 5
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Share of a group's vectors that the estimate rests on; the rest may be of any kind.
BULK = 0.75
# Probability, under a normal distribution, that a regular text is rejected.
FALSE_ALARM = 1e-3
# Smallest standard deviation per statistic: most texts have no symbols or
# repeats at all, and a statistic that never varies must not make a first
# symbol an outlier.
MIN_SPREAD = 0.5
# Every group is described as if it held this many more texts, typical of its
# language; every language likewise, with texts typical of all.  The smaller a
# group, the more it is judged by its language.
PRIOR_TEXTS = 200
MAX_STEPS = 6
_BINS_PER_E_FOLD = 20


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of every text; a NULL text counts as empty.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``: characters
    of ``#*$%&|<>``; ``n_dup_lines``: non-blank lines equal to an earlier line;
    ``n_repeat_words``: words in five-word windows that occur more than once.
    Columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    hashed = docs.withColumn("_words", word_list(body)).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "_windows": F.when(
                F.size("_words") >= WINDOW,
                F.transform(
                    F.sequence(F.lit(0), F.size("_words") - WINDOW),
                    lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
            "_lines": F.filter(
                F.transform(F.split(body, "\n"), lambda x: F.when(F.btrim(x, F.lit(WHITE_SPACE)) != "", F.xxhash64(x))),
                lambda x: x.isNotNull(),
            ),
        }
    )
    # Sorting brings equal windows together; texts without any skip it.
    ordered = hashed.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    starts = ordered.withColumn(
        "_starts",
        F.array_sort(
            F.transform(
                F.filter(
                    "_sorted",
                    lambda x, i: F.coalesce(F.get("_sorted", i - 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce(F.get("_sorted", i + 1)["h"] == x["h"], F.lit(False)),
                ),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.aggregate(
        F.transform(
            "_starts", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - p, F.lit(WINDOW)))
        ),
        F.lit(0),
        lambda total, n: total + n,
    )
    return starts.withColumns(
        {
            "word_chars": F.length(F.translate(body, WHITE_SPACE, "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        }
    ).drop("_words", "_windows", "_lines", "_sorted", "_starts")


def _statistics() -> list[Column]:
    """The transformed statistics of a text; NULL where one without words has none."""
    words, chars = F.col("n_words").cast("double"), F.col("word_chars").cast("double")
    return [
        F.log(words),
        4 * F.log(F.try_divide(chars, words)),
        F.log1p(F.try_divide(100 * F.col("n_symbols"), chars)),
        F.log1p(F.col("n_dup_lines").cast("double")),
        F.log1p(F.try_divide(100 * F.col("n_repeat_words"), words)),
    ]


def _chi_square(p: int, quantile: float) -> float:
    """Quantile of the chi-square distribution by the cube-root normal approximation."""
    spread = 2 / (9 * p)
    return p * (1 - spread + NormalDist().inv_cdf(quantile) * spread**0.5) ** 3


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre`` by the Cholesky factor in ``factor``."""
    solved: list[Column] = []
    for i in range(p):
        rest = F.get("x", F.lit(i)) - F.get("centre", F.lit(i))
        for j in range(i):
            rest = rest - F.get("factor", F.lit(i * p + j)) * solved[j]
        solved.append(rest / F.get("factor", F.lit(i * p + i)))
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def _with_factor(estimates: DataFrame, p: int) -> DataFrame:
    """Replace the covariance columns ``v_i_j`` by ``factor`` and the log determinant."""
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"v_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}")
            entry = F.sqrt(rest) if i == j else rest / F.col(f"f_{j}_{j}")
            estimates = estimates.withColumn(f"f_{i}_{j}", entry)
    cells = [F.col(f"f_{i}_{j}") if j <= i else F.lit(0.0) for i in range(p) for j in range(p)]
    log_det = sum((F.log(f"f_{i}_{i}") for i in range(1, p)), F.log("f_0_0")) * 2
    return estimates.select("peers", "centre", F.array(*cells).alias("factor"), log_det.alias("log_det"))


def _first_estimates(vectors: DataFrame, p: int, min_spread: float) -> DataFrame:
    """Medians as the centre, quartile distances as the spread, no correlation."""
    quartiles = [F.percentile_approx(F.get("x", F.lit(i)), [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(p)]
    spread = [(F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349 for i in range(p)]
    return _with_factor(
        vectors.groupBy("peers").agg(*quartiles).select(
            "peers",
            F.array(*[F.get(f"q{i}", F.lit(1)) for i in range(p)]).alias("centre"),
            *[
                (spread[i] * spread[i] + min_spread**2 if i == j else F.lit(0.0)).alias(f"v_{i}_{j}")
                for i in range(p)
                for j in range(i + 1)
            ],
        ),
        p,
    )


def _binned(vectors: DataFrame, estimates: DataFrame, p: int) -> DataFrame:
    """Each vector with the bin of its distance from its peers' centre."""
    bin_of = F.floor(F.log(F.greatest("distance", F.lit(1e-6))) * _BINS_PER_E_FOLD)
    return vectors.join(estimates, "peers").withColumn("distance", _distance(p)).withColumn("bin", bin_of)


def _closest_share(binned: DataFrame, share: float, sums: dict[str, Column]) -> DataFrame:
    """Per group, count and sums over the closest ``share`` of its vectors, in whole bins."""
    bins = binned.groupBy("peers", "bin").agg(F.count(F.lit(1)).alias("n"), *[s.alias(k) for k, s in sums.items()])
    group = Window.partitionBy("peers")
    upward = group.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = bins.select(
        "peers", "bin", F.sum("n").over(group).alias("n_all"), F.sum("n").over(upward).alias("n"),
        *[F.sum(k).over(upward).alias(k) for k in sums],
    )
    reached = running.where(F.col("n") >= share * F.col("n_all"))
    return reached.withColumn("_first", F.row_number().over(group.orderBy("bin"))).where("_first = 1").drop("_first")


def _blended(bulk: DataFrame, names: list[str], prior_texts: float) -> DataFrame:
    """``peers`` and the mean of every sum per text, blended with those of the language and of all texts."""
    totals = [F.sum(c).alias(c) for c in ["n", *names]]
    overall = bulk.agg(*totals).first()
    typical = {c: overall[c] / overall["n"] if overall["n"] else 0.0 for c in names}
    by_lang = bulk.groupBy(F.col("peers.lang").alias("_lang")).agg(*totals).select(
        "_lang",
        *[((F.col(c) + prior_texts * typical[c]) / (F.col("n") + prior_texts)).alias(f"_{c}") for c in names],
    )
    return bulk.join(by_lang, F.col("peers.lang").eqNullSafe(F.col("_lang"))).select(
        "peers", *[((F.col(c) + prior_texts * F.col(f"_{c}")) / (F.col("n") + prior_texts)).alias(c) for c in names]
    )


def _next_estimates(binned: DataFrame, p: int, share: float, min_spread: float, prior_texts: float) -> DataFrame:
    """Centre and covariance of the closest share of every group, blended with its language's."""
    x = [F.get("x", F.lit(i)) for i in range(p)]
    sums = {f"s_{i}": F.sum(x[i]) for i in range(p)}
    sums |= {f"s_{i}_{j}": F.sum(x[i] * x[j]) for i in range(p) for j in range(i + 1)}
    bulk = stored(_closest_share(binned, share, sums), "text-bulk")
    mean = [F.col(f"s_{i}") for i in range(p)]
    return _with_factor(
        _blended(bulk, list(sums), prior_texts).select(
            "peers",
            F.array(*mean).alias("centre"),
            *[
                (
                    F.greatest(F.col(f"s_{i}_{i}") - mean[i] * mean[i], F.lit(0.0)) + min_spread**2
                    if i == j
                    else F.col(f"s_{i}_{j}") - mean[i] * mean[j]
                ).alias(f"v_{i}_{j}")
                for i in range(p)
                for j in range(i + 1)
            ],
        ),
        p,
    )


def judge_texts(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    bulk: float = BULK,
    false_alarm: float = FALSE_ALARM,
    min_spread: float = MIN_SPREAD,
    prior_texts: float = PRIOR_TEXTS,
) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    Returns ``doc_id``, the counts of :func:`text_counts`, ``base_failed``
    (too few words, or too many in repeated passages), ``distance`` (squared
    distance from the peers; a group whose median is above that of a chi-square
    distribution is scaled down towards it, others are not scaled; NULL for failed
    texts) and ``kept``.  NULL languages and sources are groups of their own,
    and the smaller a group, the more its language decides (``prior_texts``).
    Texts of any length are counted whole.  Repeated rows are judged alike, and
    an empty table gives an empty result.
    """
    counted = text_counts(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.struct(F.col(lang).alias("lang"), F.col(source).alias("source")).alias("peers"),
            F.col(text).alias("text"),
        )
    ).drop("text")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    texts = stored(counted.withColumn("base_failed", failed), "text-counts")
    passed = texts.where(~F.col("base_failed"))

    statistics = _statistics()
    p = len(statistics)
    vectors = passed.select("peers", F.array(*statistics).alias("x"))

    estimates = stored(_first_estimates(vectors, p, min_spread), "text-estimates")
    previous = None
    for _ in range(MAX_STEPS):
        binned = _binned(vectors, estimates, p)
        estimates = stored(_next_estimates(binned, p, bulk, min_spread, prior_texts), "text-estimates")
        volume = estimates.agg(F.sum("log_det")).first()[0]
        if volume is None or previous is not None and abs(previous - volume) < 0.01 * max(1.0, abs(volume)):
            break
        previous = volume

    half = _closest_share(_binned(vectors, estimates, p), 0.5, {})
    median = F.exp((F.col("bin") + 0.5) / _BINS_PER_E_FOLD) / _chi_square(p, 0.5)
    # The median distance of a few texts says little, so it hardly scales theirs.
    weight = F.col("n_all") / (F.col("n_all") + prior_texts)
    scale = half.select("peers", F.pow(F.greatest(median, F.lit(1.0)), weight).alias("scale"))
    final = stored(estimates.join(scale, "peers").drop("log_det"), "text-peer-estimates")
    judged = texts.join(final, "peers", "left").withColumn("x", F.array(*statistics))
    return judged.withColumn("distance", F.when(~F.col("base_failed"), _distance(p) / F.col("scale"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= _chi_square(p, 1 - false_alarm))).alias("kept"),
        "distance",
    )
