"""Mix sources to target weights by repeating documents.

The sizes of each source are summed, its target gives a repetition rate, and
every document is taken floor(rate) times plus once more with a probability
equal to the rate's fraction. The draw is a hash of the document's key, so a
rerun takes the same documents.

The cut between drawn and not drawn hash values is set from a histogram of
sizes over hash values, not at the fraction itself, and each source uses the
hash seed that brings it closest to its target. This matters for sources with
few or very uneven documents; for large ones the cut is the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from textlens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
HASH_BUCKETS = 1024
SEEDS = 8


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _targets(sizes: DataFrame, weights: list[float], max_repeats: int) -> DataFrame:
    """Target of each source: its share by weight, at most ``max_repeats`` times its size.

    What a capped source cannot take goes to the others by weight. With the
    sources in order of cap / weight, the level that every uncapped source
    gets per unit of weight is the largest of (total - caps before) / (weights
    from here on). The windows run over one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("place"))
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes.withColumn("place", place)
            .withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def _bucket(seed: Column) -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id"), seed), F.lit(HASH_BUCKETS)).cast("int")


def mix_sources(docs: DataFrame, weights: list[float], max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Add size, source_size, target and copies (how often the mix takes the document).

    Sources take the weights in code point order, NULL last, starting over
    when there are more sources than weights. Targets share out the total
    size. A document without words, or with NULL text, has size 0. Rows that
    repeat a key are drawn alike. All input columns stay; those named like an
    added column are replaced. An empty table gives an empty result.
    """
    kept = docs.drop("size", "source_size", "target", "copies")
    sized = kept.withColumn("size", word_count("text"))
    seeds = F.explode(F.array(*[F.lit(seed + i) for i in range(SEEDS)]))
    by_bucket = written(sized.select("source", "size", "doc_id", seeds.alias("_seed"))
                        .groupBy("source", "_seed", _bucket(F.col("_seed")).alias("_bucket"))
                        .agg(F.sum("size").alias("bucket_size")), "source-sizes")
    totals = (by_bucket.filter(F.col("_seed") == seed).groupBy("source")
              .agg(F.sum("bucket_size").alias("source_size")))
    targets = _targets(totals, weights, max_repeats)

    # For each source: the seed and the last hash bucket whose documents get one more copy.
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    wanted = F.col("target") - whole * F.col("source_size")
    reached = F.sum("bucket_size").over(Window.partitionBy("source", "_seed").orderBy("_bucket"))
    cuts = (by_bucket.withColumn("reached", reached)
            .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("error", F.abs(F.col("reached") - wanted))
            .groupBy("_source", "source_size", "target")
            .agg(F.min(F.struct("error", "_seed", "_bucket")).alias("best"))
            .select("_source", "source_size", "target", whole.alias("_whole"), "best._seed",
                    F.when(F.col("best.error") < wanted, F.col("best._bucket")).otherwise(-1).alias("_cut")))
    drawn = (_bucket(F.col("_seed")) <= F.col("_cut")).cast("int")
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", (F.col("_whole") + drawn).cast("int"))
            .drop("_source", "_whole", "_seed", "_cut"))


def repeated(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    times = F.transform(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))), lambda i: i.cast(T.IntegerType()))
    return (mixed.filter(F.col("copies") > 0).withColumn("_copy", F.explode(times)).select(*columns))
