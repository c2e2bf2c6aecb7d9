"""Corpus profiling jobs: label counts, term frequencies, distributions, word cloud.

Each job takes a session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the tables (registered as views under their names); the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import text as tx
from textlens.operators import corpus as corpus_ops
from textlens.operators import sketches, terms
from textlens.plans.common import exploded_review_tokens, reviews, stop_words
from textlens.sources.tables import table_path
from textlens.workspace import run_dir

# Token, label and stop-word rules shared by the SQL statements below.
TOKENS_SQL = r"regexp_extract_all(lower(review), '[^ \t\n\r\f\x0B]+')"
LABEL_SQL = (
    r"CASE WHEN regexp_replace(label, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') IN ('0', '1') "
    r"THEN CAST(regexp_replace(label, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS INTEGER) END"
)
STOP_SQL = "(SELECT lower(word) FROM stop_words WHERE list_name = 'default')"
KEPT_TOKENS_SQL = f"""
  SELECT review_id, split, {LABEL_SQL} AS label, token
  FROM (SELECT review_id, split, label, unnest({TOKENS_SQL}) AS token FROM reviews)
  WHERE lower(token) NOT IN {STOP_SQL}
"""


# ---------------------------------------------------------------- per-row views

def typed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews as ``id, split, text, label`` with malformed labels as NULL."""
    return corpus_ops.typed_corpus(reviews(spark, data_dir))


TYPED_CORPUS_SQL = f"SELECT review_id AS id, split, review AS text, {LABEL_SQL} AS label FROM reviews"


def reviews_of_class(spark: SparkSession, data_dir: str, label: int = 1) -> DataFrame:
    """The reviews of one sentiment class (default: positive)."""
    return corpus_ops.filter_by_label(typed_corpus(spark, data_dir), label)


REVIEWS_OF_CLASS_SQL = f"SELECT * FROM ({TYPED_CORPUS_SQL}) WHERE label = 1"


def longest_review_lookup(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Fetch reviews by key for spot checks.

    Without an explicit list the keys are the longest review of each split,
    each listed twice, plus one key past the largest, which matches nothing.
    """
    corpus = typed_corpus(spark, data_dir)
    if ids is not None:
        return corpus_ops.lookup_rows(corpus, ids)
    lengths = reviews(spark, data_dir).select("review_id", "split", F.size(tx.tokenize("review")).alias("length"))
    longest = terms.length_stats(lengths, key="review_id").select(F.col("max_id").alias("id"))
    past_end = corpus.agg((F.max("id") + 1).alias("id"))
    keys = longest.unionByName(longest).unionByName(past_end)
    return corpus_ops.lookup_rows(corpus, keys)


LONGEST_REVIEW_LOOKUP_SQL = f"""
WITH lengths AS (SELECT review_id, split, coalesce(len({TOKENS_SQL}), 0) AS length FROM reviews),
longest AS (
  SELECT l.split, min(l.review_id) AS id FROM lengths l
  JOIN (SELECT split, max(length) AS m FROM lengths GROUP BY split) x ON l.split = x.split AND l.length = x.m
  GROUP BY l.split
)
SELECT review_id AS id, split, review AS text, {LABEL_SQL} AS label
FROM reviews WHERE review_id IN (SELECT id FROM longest)
"""


def review_token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of each review, with and without empty pieces."""
    return reviews(spark, data_dir).select(
        "review_id", tx.tokenize("review").alias("tokens"), tx.tokenize_keep_empty("review").alias("tokens_keep_empty")
    )


def kept_review_tokens(spark: SparkSession, data_dir: str, list_name: str = "default") -> DataFrame:
    """Each review's tokens without the words of one stop-word list."""
    words = stop_words(spark, data_dir, list_name)
    return reviews(spark, data_dir).select(
        "review_id", tx.remove_stop_words(tx.tokenize("review"), words).alias("kept")
    )


def review_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, punctuation marks and clitics of each lower-cased review."""
    return reviews(spark, data_dir).select("review_id", tx.word_tokenize("review").alias("tokens"))


def review_ngram_features(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each review's kept tokens followed by its runs of 2..n adjacent kept tokens."""
    words = stop_words(spark, data_dir)
    kept = tx.remove_stop_words(tx.tokenize("review"), words)
    return reviews(spark, data_dir).select("review_id", tx.word_ngrams(kept, n).alias("features"))


def training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with a valid label as its labelled training line.

    Tokens come from the line-file tokenizer, minus the default stop words.
    """
    words = stop_words(spark, data_dir)
    df = reviews(spark, data_dir).select("review_id", "split", "review", tx.valid_label("label").alias("label"))
    df = df.where(F.col("label").isNotNull())
    tokens = tx.remove_stop_words(tx.word_tokenize("review"), words)
    return df.select("review_id", "split", tx.labeled_line("label", tokens).alias("value"))


# ---------------------------------------------------------------- counts

def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: documents, documents with a usable label, and empty texts."""
    df = reviews(spark, data_dir)
    empty = F.col("review").isNull() | F.col("review").rlike("^[ \\t\\n\\r\\f\\x0B\\p{Z}]*$")
    return df.groupBy("split").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(tx.valid_label("label")).alias("labelled"),
        F.count(F.when(empty, 1)).alias("empty_texts"),
    )


CORPUS_COUNTS_SQL = f"""
SELECT split, count(*) AS documents, count({LABEL_SQL}) AS labelled,
       count(*) FILTER (WHERE review IS NULL OR regexp_full_match(review, '[ \\t\\n\\r\\f\\x0B\\p{{Z}}]*')) AS empty_texts
FROM reviews GROUP BY split
"""


def label_counts(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Documents per split and label; unusable labels form a NULL group."""
    df = reviews(spark, data_dir)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.groupBy("split", tx.valid_label("label").alias("label")).agg(F.count(F.lit(1)).alias("n"))


LABEL_COUNTS_SQL = f"SELECT split, {LABEL_SQL} AS label, count(*) AS n FROM reviews GROUP BY ALL"


def raw_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every raw token over all reviews."""
    return terms.term_counts(exploded_review_tokens(spark, data_dir, keep=()))


RAW_TERM_COUNTS_SQL = f"""
SELECT token, count(*) AS n FROM (SELECT unnest({TOKENS_SQL}) AS token FROM reviews) GROUP BY token
"""


def kept_token_rows(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return terms.drop_stop_tokens(exploded_review_tokens(spark, data_dir, keep=keep), stop_words(spark, data_dir))


def filtered_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over all reviews after stop-word removal."""
    return terms.term_counts(kept_token_rows(spark, data_dir))


FILTERED_TERM_COUNTS_SQL = f"SELECT token, count(*) AS n FROM ({KEPT_TOKENS_SQL}) GROUP BY token"


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept-token occurrences within each class, in one aggregation."""
    kept = kept_token_rows(spark, data_dir, keep=("label",)).where(F.col("label").isNotNull())
    return terms.term_counts(kept, by=("label",))


CLASS_TERM_COUNTS_SQL = f"""
SELECT label, token, count(*) AS n FROM ({KEPT_TOKENS_SQL}) WHERE label IS NOT NULL GROUP BY label, token
"""


def frequency_spectrum(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` commonest term frequencies of the filtered counts."""
    return terms.frequency_spectrum(filtered_term_counts(spark, data_dir), k)


FREQUENCY_SPECTRUM_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY terms DESC, frequency DESC) AS INTEGER) AS rank, frequency, terms
FROM (SELECT n AS frequency, count(*) AS terms FROM ({FILTERED_TERM_COUNTS_SQL}) GROUP BY n)
QUALIFY rank <= 5
"""


def top_raw_terms(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` commonest raw tokens."""
    return terms.top_terms(raw_term_counts(spark, data_dir), k).select(
        F.col("rank").cast("int"), "token", "n")


TOP_RAW_TERMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM ({RAW_TERM_COUNTS_SQL}) QUALIFY rank <= 25
"""


def top_filtered_terms(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` commonest tokens after stop-word removal."""
    return terms.top_terms(filtered_term_counts(spark, data_dir), k).select(
        F.col("rank").cast("int"), "token", "n")


TOP_FILTERED_TERMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM ({FILTERED_TERM_COUNTS_SQL}) QUALIFY rank <= 25
"""


def top_class_terms(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` commonest kept tokens of each class."""
    return terms.top_terms(class_term_counts(spark, data_dir), k, by=("label",)).select(
        "label", F.col("rank").cast("int"), "token", "n")


TOP_CLASS_TERMS_SQL = f"""
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM ({CLASS_TERM_COUNTS_SQL}) QUALIFY rank <= 25
"""


# ---------------------------------------------------------------- lengths

def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews(spark, data_dir).select("review_id", "split", F.size(tx.tokenize("review")).alias("length"))


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: documents, longest length in tokens, its smallest key, mean length."""
    return terms.length_stats(_lengths(spark, data_dir), key="review_id")


LENGTH_STATS_SQL = f"""
WITH l AS (SELECT review_id, split, coalesce(len({TOKENS_SQL}), 0) AS length FROM reviews)
SELECT split, count(*) AS documents, max(length) AS max_tokens,
       arg_min(review_id, (-length, review_id)) AS max_id, avg(length) AS mean_tokens
FROM l GROUP BY split
"""


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of review length in tokens."""
    return terms.length_histogram(_lengths(spark, data_dir), bins)


LENGTH_HISTOGRAM_SQL = f"""
WITH l AS (SELECT coalesce(len({TOKENS_SQL}), 0) AS length FROM reviews),
s AS (SELECT min(length)::DOUBLE AS lo, max(length)::DOUBLE AS hi,
             CASE WHEN max(length) = min(length) THEN 1 ELSE 10 END AS bins FROM l),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM s, range(s.bins)),
c AS (SELECT CASE WHEN s.hi = s.lo THEN 0
                  ELSE least(floor((length - s.lo) / ((s.hi - s.lo) / s.bins)), s.bins - 1) END::INTEGER AS bin,
             count(*) AS n
      FROM l, s GROUP BY 1)
SELECT b.bin, s.lo + b.bin * (s.hi - s.lo) / s.bins AS lower,
       CASE WHEN b.bin = s.bins - 1 THEN s.hi ELSE s.lo + (b.bin + 1) * (s.hi - s.lo) / s.bins END AS upper,
       coalesce(c.n, 0) AS n
FROM b CROSS JOIN s LEFT JOIN c ON b.bin = c.bin
"""


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of review length per split."""
    return terms.approx_length_quantiles(_lengths(spark, data_dir))


# ---------------------------------------------------------------- distributions

def _scoped_filtered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``scope, token, n`` for scope 'all' and the two classes, in one aggregation."""
    kept = kept_token_rows(spark, data_dir, keep=("label",))
    scopes = F.array(F.lit("all"), F.col("label").cast("string"))
    scoped = kept.select(F.explode(F.filter(scopes, lambda s: s.isNotNull())).alias("scope"), "token")
    return scoped.groupBy("scope", "token").agg(F.count(F.lit(1)).alias("n"))


def log_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of ln(term count), overall and per class."""
    return terms.log_frequency_histogram(_scoped_filtered_counts(spark, data_dir))


def log_frequency_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian density curve of ln(term count), overall and per class."""
    return terms.log_frequency_density(_scoped_filtered_counts(spark, data_dir), points)


_SCOPED_LOG_SQL = f"""
scoped AS (
  SELECT 'all' AS scope, token, count(*) AS n FROM ({KEPT_TOKENS_SQL}) GROUP BY token
  UNION ALL
  SELECT CAST(label AS VARCHAR), token, count(*) FROM ({KEPT_TOKENS_SQL}) WHERE label IS NOT NULL GROUP BY label, token
),
x AS (SELECT scope, ln(n) AS x FROM scoped)
"""

LOG_FREQUENCY_DENSITY_SQL = f"""
WITH {_SCOPED_LOG_SQL},
s AS (SELECT scope, count(*) AS m, min(x) AS lo, max(x) AS hi,
             stddev_samp(x) * pow(count(*), -0.2) AS b FROM x GROUP BY scope HAVING count(*) >= 2),
g AS (SELECT scope, m, b, CAST(p.range AS INTEGER) AS point,
             lo - 3 * b + p.range * (hi - lo + 6 * b) / 199 AS gx
      FROM s, range(200) p WHERE b > 0)
SELECT g.scope, g.point, g.gx AS x,
       sum(exp(-pow(g.gx - x.x, 2) / (2 * g.b * g.b))) / (g.m * g.b * sqrt(2 * pi())) AS density
FROM g JOIN x ON g.scope = x.scope GROUP BY g.scope, g.point, g.gx, g.m, g.b
"""

LOG_FREQUENCY_HISTOGRAM_SQL = f"""
WITH {_SCOPED_LOG_SQL},
q AS (SELECT scope, count(*) AS m, min(x) AS lo, max(x) AS hi,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM x GROUP BY scope),
s AS (SELECT scope, m, lo, hi,
             CASE WHEN hi = lo THEN 1
                  ELSE greatest(least(CASE WHEN iqr > 0 THEN ceil((hi - lo) / (2 * iqr * pow(m, -1.0 / 3)))
                                           ELSE floor(sqrt(m)) END, 50), 1) END::INTEGER AS bins FROM q),
w AS (SELECT *, (hi - lo) / bins AS width FROM s),
b AS (SELECT w.*, CAST(r.range AS INTEGER) AS bin FROM w, range(w.bins) r),
c AS (SELECT x.scope, CASE WHEN w.width = 0 THEN 0
                          ELSE least(floor((x.x - w.lo) / w.width), w.bins - 1) END::INTEGER AS bin, count(*) AS n
      FROM x JOIN w ON x.scope = w.scope GROUP BY 1, 2)
SELECT b.scope, b.bin, b.lo + b.bin * b.width AS lower,
       CASE WHEN b.bin = b.bins - 1 THEN b.hi ELSE b.lo + (b.bin + 1) * b.width END AS upper,
       coalesce(c.n, 0) AS n,
       CASE WHEN b.width = 0 THEN 1.0 ELSE coalesce(c.n, 0) / (b.m * b.width) END AS density
FROM b LEFT JOIN c ON b.scope = c.scope AND b.bin = c.bin
"""


# ---------------------------------------------------------------- word cloud

def cloud_term_weights(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """Relative weights of the ``k`` biggest words of a word cloud of the filtered reviews."""
    return terms.cloud_term_weights(filtered_term_counts(spark, data_dir), stop_words(spark, data_dir), k)


CLOUD_TERM_WEIGHTS_SQL = f"""
WITH counts AS ({FILTERED_TERM_COUNTS_SQL}),
raw_words AS (SELECT unnest(regexp_extract_all(token, '[\\p{{L}}\\p{{N}}_][\\p{{L}}\\p{{N}}_'']+')) AS word, n FROM counts),
words AS (
  SELECT word, sum(n) AS n FROM (SELECT regexp_replace(word, '''s$', '') AS word, n FROM raw_words)
  WHERE word <> '' AND NOT regexp_full_match(word, '\\p{{N}}+') AND lower(word) NOT IN {STOP_SQL}
  GROUP BY word
),
folded AS (
  SELECT p.word AS plural, s.word AS base, p.n FROM words p JOIN words s
  ON p.word LIKE '%s' AND p.word NOT LIKE '%ss' AND length(p.word) > 1 AND s.word = left(p.word, length(p.word) - 1)
),
merged AS (
  SELECT w.word, w.n + coalesce((SELECT sum(f.n) FROM folded f WHERE f.base = w.word), 0) AS n
  FROM words w WHERE w.word NOT IN (SELECT plural FROM folded)
),
top AS (SELECT word, n FROM merged ORDER BY n DESC, word LIMIT 200)
SELECT word, n, n / (SELECT max(n) FROM top) AS weight FROM top
"""


def _review_cloud_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review, its word-cloud words in order, stop words included, so that neighbours stay neighbours."""
    return reviews(spark, data_dir).select(
        F.flatten(F.transform(tx.tokenize("review"), tx.cloud_words)).alias("words"))


def collocations(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Adjacent word pairs of the filtered reviews with Dunning G² above ``threshold``."""
    return terms.collocations(_review_cloud_words(spark, data_dir), stop_words(spark, data_dir), threshold)


def review_length_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and their lengths in tokens per title, to find the titles that skew a job."""
    lengths = reviews(spark, data_dir).select("movie_id", F.size(tx.tokenize("review")).cast("long").alias("length"))
    total = lengths.count()
    return lengths.groupBy("movie_id").agg(
        F.count("*").alias("reviews"), (F.count("*") / F.lit(float(total))).alias("share"),
        F.sum("length").alias("total_tokens"), F.avg("length").alias("mean_tokens"),
        F.median("length").alias("median_tokens"), F.max("length").alias("max_tokens"))


REVIEW_LENGTH_BY_MOVIE_SQL = f"""
WITH l AS (SELECT movie_id, coalesce(len({TOKENS_SQL}), 0) AS length FROM reviews)
SELECT movie_id, count(*) AS reviews, count(*) / (SELECT count(*) FROM l) AS share, sum(length) AS total_tokens,
       avg(length) AS mean_tokens, median(length) AS median_tokens, max(length) AS max_tokens
FROM l GROUP BY movie_id
"""


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the quality label that a separate table holds for them."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return corpus_ops.attach_labels(docs, labels, "doc_id", "quality")


LABELLED_DOCUMENTS_SQL = """
SELECT doc_id AS id, text, quality AS label FROM documents JOIN labels USING (doc_id)
"""


# ---------------------------------------------------------------- sketches

def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct kept tokens overall and per class (HyperLogLog++)."""
    return terms.approx_distinct_terms(kept_token_rows(spark, data_dir, keep=("label",)))


def heavy_hitter_terms(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` commonest kept tokens from mergeable bounded-memory summaries."""
    return sketches.heavy_hitters(kept_token_rows(spark, data_dir), k)


# ---------------------------------------------------------------- profile job

def _profile_scoped_counts(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """``scope, token, n`` for scopes raw, filtered, 0 and 1 of one split, in one aggregation."""
    words = stop_words(spark, data_dir)
    toks = exploded_review_tokens(spark, data_dir, keep=("split", "label")).where(F.col("split") == split)
    is_kept = ~F.lower("token").isin(words) if words else F.lit(True)
    scopes = F.array(
        F.lit("raw"),
        F.when(is_kept, F.lit("filtered")),
        F.when(is_kept, F.col("label").cast("string")),
    )
    scoped = toks.select(F.explode(F.filter(scopes, lambda s: s.isNotNull())).alias("scope"), "token")
    return scoped.groupBy("scope", "token").agg(F.count(F.lit(1)).alias("n"))


def review_term_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None, split: str = "train",
                        k: int = 25) -> DataFrame:
    """Profile the training reviews and write every profile table to ``out_dir``.

    Tables written: ``top_terms`` (25 commonest tokens per scope: raw,
    filtered and each class), ``label_counts``, ``frequency_spectrum``,
    ``log_frequency_histogram`` and ``cloud_term_weights``. All of them are
    derived from one aggregation of per-scope token counts. Returns the top
    terms as read back from the written table.
    """
    out = out_dir or run_dir(spark, "review-term-profile")
    counts = _profile_scoped_counts(spark, data_dir, split).persist()
    try:
        top = terms.top_terms(counts, k, by=("scope",)).select("scope", F.col("rank").cast("int"), "token", "n")
        top.write.parquet(f"{out}/top_terms")
        label_counts(spark, data_dir, split).write.parquet(f"{out}/label_counts")
        filtered = counts.where(F.col("scope") == "filtered").select("token", "n")
        terms.frequency_spectrum(filtered, 5).write.parquet(f"{out}/frequency_spectrum")
        by_class = counts.where(F.col("scope") != "raw").withColumn(
            "scope", F.when(F.col("scope") == "filtered", F.lit("all")).otherwise(F.col("scope")))
        terms.log_frequency_histogram(by_class).write.parquet(f"{out}/log_frequency_histogram")
        terms.cloud_term_weights(filtered, stop_words(spark, data_dir)).write.parquet(
            f"{out}/cloud_term_weights")
    finally:
        counts.unpersist()
    return spark.read.parquet(f"{out}/top_terms")


REVIEW_TERM_PROFILE_SQL = f"""
WITH t AS (
  SELECT {LABEL_SQL} AS label, token FROM (SELECT label, unnest({TOKENS_SQL}) AS token FROM reviews WHERE split = 'train')
), scoped AS (
  SELECT 'raw' AS scope, token FROM t
  UNION ALL SELECT 'filtered', token FROM t WHERE lower(token) NOT IN {STOP_SQL}
  UNION ALL SELECT CAST(label AS VARCHAR), token FROM t WHERE label IS NOT NULL AND lower(token) NOT IN {STOP_SQL}
), c AS (SELECT scope, token, count(*) AS n FROM scoped GROUP BY scope, token)
SELECT scope, CAST(row_number() OVER (PARTITION BY scope ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM c QUALIFY rank <= 25
"""
