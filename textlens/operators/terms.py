"""Term statistics over tokenised corpora.

Every operator here is a hash aggregation with a map-side partial phase, so
hot tokens (``the``, ``,``) are combined inside each task before the shuffle.
Distributions of term frequencies are computed from the *frequency spectrum*
(how many terms have each count), which is tiny compared with the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.text import cloud_words


def explode_tokens(df: DataFrame, tokens_col: str, keep: Sequence[str] = (), out: str = "token") -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns carried along."""
    return df.select(*keep, F.explode(tokens_col).alias(out))


def drop_stop_tokens(tokens: DataFrame, stop_words: Sequence[str], col: str = "token") -> DataFrame:
    """Filter exploded tokens against a stop-word list, ignoring case.

    Filtering after the explode keeps the test inside whole-stage code
    generation (a literal ``IN`` list becomes a hash set lookup).
    """
    if not stop_words:
        return tokens
    return tokens.where(~F.lower(F.col(col)).isin(list(stop_words)))


def term_counts(tokens: DataFrame, by: Sequence[str] = (), col: str = "token") -> DataFrame:
    """Occurrences per distinct token (and per ``by`` group)."""
    return tokens.groupBy(*by, col).agg(F.count(F.lit(1)).alias("n"))


def top_terms(counts: DataFrame, k: int = 25, by: Sequence[str] = (), col: str = "token") -> DataFrame:
    """The ``k`` largest counts, ties by token in code-point order, ranked from 1.

    Without groups this is a ``TakeOrderedAndProject``; with groups the rank
    filter is planned as a per-partition group limit before the shuffle.
    """
    order = [F.desc("n"), F.col(col).asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = counts.orderBy(*order).limit(k)
    # Ranking the at most k rows left after the limit.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def frequency_spectrum(counts: DataFrame, k: int | None = 5) -> DataFrame:
    """How many distinct terms occur once, twice, ...; the ``k`` largest groups.

    Groups are ranked by their number of terms, then by larger frequency.
    """
    spectrum = counts.groupBy(F.col("n").alias("frequency")).agg(F.count(F.lit(1)).alias("terms"))
    order = [F.desc("terms"), F.desc("frequency")]
    if k is None:
        return spectrum
    top = spectrum.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "frequency", "terms")


def _log_spectrum(scoped_counts: DataFrame) -> DataFrame:
    """``scope, x = ln(n), terms``: the log-frequency distribution, compressed."""
    return scoped_counts.groupBy("scope", "n").agg(F.count(F.lit(1)).alias("terms")).select(
        "scope", F.log(F.col("n").cast("double")).alias("x"), "terms"
    )


def log_frequency_histogram(scoped_counts: DataFrame, max_bins: int = 50) -> DataFrame:
    """Density histogram of ln(count) per scope, with a Freedman-Diaconis bin count.

    ``scoped_counts`` has columns ``scope, token, n``. Bin width is
    2 IQR m^(-1/3) (m terms), at most ``max_bins`` bins, or floor(sqrt(m))
    bins when the IQR is 0. Empty bins are listed; density sums to 1.
    """
    spec = _log_spectrum(scoped_counts)
    stats = spec.groupBy("scope").agg(
        F.sum("terms").alias("m"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.percentile("x", [0.25, 0.75], F.col("terms")).alias("q"),
    )
    iqr = F.col("q")[1] - F.col("q")[0]
    m = F.col("m").cast("double")
    fd_bins = F.ceil((F.col("hi") - F.col("lo")) / (2 * iqr * F.pow(m, -1.0 / 3)))
    sqrt_bins = F.floor(F.sqrt(m))
    bins = F.greatest(F.least(F.when(iqr > 0, fd_bins).otherwise(sqrt_bins), F.lit(max_bins)), F.lit(1))
    stats = stats.select(
        "scope", "m", "lo", "hi",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(bins).cast("int").alias("bins"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    # stats has one row per scope.
    stats = F.broadcast(stats)
    binned = spec.join(stats, "scope").select(
        "scope",
        F.when(F.col("width") == 0, F.lit(0))
        .otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")), F.col("bins") - 1))
        .cast("int").alias("bin"),
        "terms",
    ).groupBy("scope", "bin").agg(F.sum("terms").alias("n"))
    all_bins = stats.select("scope", "m", "lo", "hi", "bins", "width",
                            F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    upper = F.when(F.col("bin") == F.col("bins") - 1, F.col("hi")).otherwise(
        F.col("lo") + (F.col("bin") + 1) * F.col("width"))
    out = all_bins.join(binned, ["scope", "bin"], "left").select(
        "scope",
        "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    return out.join(stats.select("scope", "m", "width"), "scope").select(
        "scope", "bin", "lower", "upper", "n",
        F.when(F.col("width") == 0, F.lit(1.0)).otherwise(F.col("n") / (F.col("m") * F.col("width"))).alias("density"),
    )


def log_frequency_density(scoped_counts: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ln(count) per scope on an evenly spaced grid.

    Bandwidth is s m^(-1/5) with s the sample standard deviation; the grid
    reaches three bandwidths past the smallest and largest value. Scopes with
    fewer than two terms or zero spread give no rows.
    """
    if points < 2:
        raise ValueError("points must be at least 2")
    spec = _log_spectrum(scoped_counts)
    w = F.col("terms").cast("double")
    stats = spec.groupBy("scope").agg(
        F.sum(w).alias("m"),
        F.sum(w * F.col("x")).alias("sx"),
        F.sum(w * F.col("x") * F.col("x")).alias("sxx"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    var = (F.col("sxx") - F.col("sx") * F.col("sx") / F.col("m")) / (F.col("m") - 1)
    stats = stats.where(F.col("m") >= 2).withColumn(
        "b", F.sqrt(F.greatest(var, F.lit(0.0))) * F.pow(F.col("m"), -0.2)
    ).where(F.col("b") > 0)
    stats = stats.select(
        "scope", "m", "b",
        (F.col("lo") - 3 * F.col("b")).alias("g0"),
        ((F.col("hi") - F.col("lo") + 6 * F.col("b")) / (points - 1)).alias("step"),
    )
    # stats has one row per scope.
    grid = spec.join(F.broadcast(stats), "scope").select(
        "scope", "x", "terms", "m", "b", "g0", "step",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    )
    g = F.col("g0") + F.col("point") * F.col("step")
    contrib = F.col("terms") * F.exp(-F.pow(g - F.col("x"), 2) / (2 * F.col("b") * F.col("b")))
    return grid.groupBy("scope", "point", "m", "b", "g0", "step").agg(F.sum(contrib).alias("s")).select(
        "scope",
        F.col("point").cast("int").alias("point"),
        (F.col("g0") + F.col("point") * F.col("step")).alias("x"),
        (F.col("s") / (F.col("m") * F.col("b") * math.sqrt(2 * math.pi))).alias("density"),
    )


def length_stats(lengths: DataFrame, by: str = "split", key: str = "id") -> DataFrame:
    """Per group: documents, longest length, smallest key of a longest row, mean length."""
    longest = F.max(F.struct(F.col("length"), (-F.col(key)).alias("neg_key")))
    return lengths.groupBy(by).agg(
        F.count(F.lit(1)).alias("documents"),
        longest.alias("_longest"),
        F.avg("length").alias("mean_tokens"),
    ).select(
        by,
        "documents",
        F.col("_longest.length").cast("long").alias("max_tokens"),
        (-F.col("_longest.neg_key")).alias("max_id"),
        "mean_tokens",
    )


def length_histogram(lengths: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``length`` between its minimum and maximum.

    The last bin also holds the maximum; all bins are listed, empty or not.
    """
    row = lengths.agg(F.min("length").alias("lo"), F.max("length").alias("hi")).first()
    spark = lengths.sparkSession
    if row is None or row.lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = float(row.lo), float(row.hi)
    nbins = 1 if hi == lo else bins
    width = (hi - lo) / nbins
    if width == 0:
        bin_expr = F.lit(0)
    else:
        bin_expr = F.least(F.floor((F.col("length") - F.lit(lo)) / F.lit(width)), F.lit(nbins - 1))
    counts = lengths.groupBy(bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # One row per bin: at most ``bins`` rows.
    all_bins = spark.range(nbins).select(F.col("id").cast("int").alias("bin"))
    upper = F.when(F.col("bin") == nbins - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width))
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        upper.alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def cloud_term_weights(filtered_counts: DataFrame, stop_words: Sequence[str], k: int = 200) -> DataFrame:
    """The word -> relative weight table a word cloud of the filtered tokens draws.

    Words are extracted from each distinct token (weighted by its count), a
    trailing 's is removed, digit-only and stop words are dropped, and a
    plural in ``s`` (not ``ss``) is folded into its singular when both occur.
    The corpus is never concatenated: the work is one aggregation of counts.
    """
    words = filtered_counts.select(F.explode(cloud_words("token")).alias("word"), "n")
    if stop_words:
        words = words.where(~F.lower("word").isin(list(stop_words)))
    counts = words.groupBy("word").agg(F.sum("n").alias("n"))
    plural = counts.where(
        F.col("word").endswith("s") & ~F.col("word").endswith("ss") & (F.length("word") > 1)
    ).select(F.col("word").alias("plural"), F.expr("substring(word, 1, length(word) - 1)").alias("base"),
             F.col("n").alias("plural_n"))
    folded = plural.join(counts.select(F.col("word").alias("base")), "base", "left_semi")
    extra = folded.groupBy("base").agg(F.sum("plural_n").alias("extra"))
    merged = (
        counts.join(folded.select(F.col("plural").alias("word")), "word", "left_anti")
        .join(extra.withColumnRenamed("base", "word"), "word", "left")
        .select("word", (F.col("n") + F.coalesce(F.col("extra"), F.lit(0))).cast("long").alias("n"))
    )
    order = [F.desc("n"), F.col("word").asc()]
    top = merged.orderBy(*order).limit(k)
    # At most k rows remain; the largest count is taken over them.
    return top.select("word", "n", (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))


def _log_likelihood(k: F.Column, n: F.Column, x: F.Column) -> F.Column:
    return k * F.log(F.greatest(x, F.lit(1e-10))) + (n - k) * F.log(F.greatest(1 - x, F.lit(1e-10)))


def collocations(word_lists: DataFrame, stop_words: Sequence[str], threshold: float = 30.0,
                 col: str = "words") -> DataFrame:
    """Adjacent word pairs whose Dunning log-likelihood ratio G² exceeds ``threshold``.

    ``word_lists`` has one array of words per document, in order; pairs never
    span documents, and a pair holding a stop word is not counted.
    """
    stops = list(stop_words)

    def is_stop(c):
        return F.lower(c).isin(stops) if stops else F.lit(False)

    words = word_lists.select(F.col(col).alias("w"))
    unigrams = words.select(F.explode("w").alias("word")).where(~is_stop(F.col("word")))
    unigram_counts = unigrams.groupBy("word").agg(F.count(F.lit(1)).alias("c"))
    pairs = words.select(
        F.explode(F.arrays_zip(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))),
                               F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))))).alias("p")
    ).select(F.col("p.0").alias("first"), F.col("p.1").alias("second"))
    pairs = pairs.where(~is_stop(F.col("first")) & ~is_stop(F.col("second")))
    pair_counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("pair_count"))
    total = unigrams.count()
    c1 = unigram_counts.select(F.col("word").alias("first"), F.col("c").alias("c1"))
    c2 = unigram_counts.select(F.col("word").alias("second"), F.col("c").alias("c2"))
    scored = pair_counts.join(c1, "first").join(c2, "second")
    n_all = F.lit(float(total))
    c12 = F.col("pair_count").cast("double")
    c1c, c2c = F.col("c1").cast("double"), F.col("c2").cast("double")
    p = c2c / n_all
    p1 = c12 / c1c
    p2 = (c2c - c12) / (n_all - c1c)
    g2 = -2 * (
        _log_likelihood(c12, c1c, p) + _log_likelihood(c2c - c12, n_all - c1c, p)
        - _log_likelihood(c12, c1c, p1) - _log_likelihood(c2c - c12, n_all - c1c, p2)
    )
    return scored.select("first", "second", F.col("pair_count").cast("long").alias("pair_count"),
                         g2.alias("g2")).where(F.col("g2") > threshold)


def approx_distinct_terms(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct tokens overall and per class, in one pass.

    ``tokens`` has one row per token occurrence with its document's ``label``.
    """
    row = tokens.agg(
        F.approx_count_distinct("token", rsd).alias("all"),
        F.approx_count_distinct(F.when(F.col("label") == 0, F.col("token")), rsd).alias("c0"),
        F.approx_count_distinct(F.when(F.col("label") == 1, F.col("token")), rsd).alias("c1"),
    )
    return row.select(F.explode(F.array(
        F.struct(F.lit("all").alias("scope"), F.col("all").alias("distinct_terms")),
        F.struct(F.lit("0").alias("scope"), F.col("c0").alias("distinct_terms")),
        F.struct(F.lit("1").alias("scope"), F.col("c1").alias("distinct_terms")),
    )).alias("r")).select("r.scope", F.col("r.distinct_terms").cast("long").alias("distinct_terms"))


# Deciles plus the two outer quartiles.
LENGTH_QUANTILES = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def approx_length_quantiles(lengths: DataFrame, by: str = "split", qs: Sequence[float] = LENGTH_QUANTILES,
                            accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of ``length`` per group (rank error at most 1/accuracy)."""
    qs = list(qs)
    agg = lengths.groupBy(by).agg(F.percentile_approx("length", qs, accuracy).alias("v"))
    return agg.select(by, F.posexplode("v").alias("i", "length")).select(
        by,
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("length").cast("long").alias("length"),
    )
