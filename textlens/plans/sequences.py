"""Jobs over encoded corpora: dictionaries, encoding, decoding, padding and holdouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions import sequences as sq
from textlens.functions import text as tx
from textlens.operators import corpus as corpus_ops
from textlens.operators import dictionary
from textlens.plans.profile import raw_term_counts
from textlens.sources.corpus_csv import write_corpus_csv
from textlens.sources.tables import read_table
from textlens.workspace import run_dir


def _encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encoded_reviews")


def build_word_index(spark: SparkSession, data_dir: str, max_words: int = 100_000) -> DataFrame:
    """The frequency-ranked dictionary of raw review tokens."""
    return dictionary.build_word_index(raw_term_counts(spark, data_dir), max_words)


BUILD_WORD_INDEX_SQL = r"""
SELECT token AS word, CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, n
FROM (SELECT token, count(*) AS n
      FROM (SELECT unnest(regexp_extract_all(lower(review), '[^ \t\n\r\f\x0B]+')) AS token FROM reviews)
      GROUP BY token)
QUALIFY rank <= 100000
"""


def reserve_special_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionary with ids shifted by three and the four markers added."""
    return dictionary.reserve_special_tokens(read_table(spark, data_dir, "word_index"))


RESERVE_SPECIAL_TOKENS_SQL = """
SELECT word AS token, CAST(rank + 3 AS INTEGER) AS token_id FROM word_index
UNION ALL SELECT * FROM (VALUES ('<PAD>', 0), ('<START>', 1), ('<UNK>', 2), ('<UNUSED>', 3)) t(token, token_id)
"""


def encode_review_tokens(spark: SparkSession, data_dir: str, num_words: int = 10_000) -> DataFrame:
    """Raw review tokens as word ids of the given dictionary."""
    docs = read_table(spark, data_dir, "reviews").select("review_id", tx.tokenize("review").alias("tokens"))
    return dictionary.encode_tokens(docs, read_table(spark, data_dir, "word_index"), "review_id",
                                    num_words=num_words)


ENCODE_REVIEW_TOKENS_SQL = r"""
WITH t AS (
  SELECT review_id, unnest(regexp_extract_all(lower(review), '[^ \t\n\r\f\x0B]+')) AS token,
         generate_subscripts(regexp_extract_all(lower(review), '[^ \t\n\r\f\x0B]+'), 1) AS pos
  FROM reviews
), e AS (
  SELECT t.review_id, t.pos, CASE WHEN w.rank + 3 < 10000 THEN w.rank + 3 ELSE 2 END AS id
  FROM t LEFT JOIN word_index w ON w.word = t.token
)
SELECT r.review_id,
       list_concat([1], coalesce((SELECT list(e.id ORDER BY e.pos) FROM e WHERE e.review_id = r.review_id), [])) AS ids
FROM reviews r
"""


def decode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded reviews back to space-joined words."""
    return dictionary.decode_ids(_encoded(spark, data_dir), read_table(spark, data_dir, "word_index"), "seq_id")


DECODE_SEQUENCES_SQL = """
WITH v AS (
  SELECT word AS token, rank + 3 AS token_id FROM word_index
  UNION ALL SELECT * FROM (VALUES ('<PAD>', 0), ('<START>', 1), ('<UNK>', 2), ('<UNUSED>', 3)) t(token, token_id)
), x AS (SELECT seq_id, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM encoded_reviews)
SELECT s.seq_id, coalesce((SELECT string_agg(coalesce(v.token, '?'), ' ' ORDER BY x.pos)
                           FROM x LEFT JOIN v ON v.token_id = x.id WHERE x.seq_id = s.seq_id), '') AS text
FROM encoded_reviews s
"""


def strip_decoded_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded reviews with every start marker followed by a space removed."""
    decoded = decode_sequences(spark, data_dir)
    return decoded.select("seq_id", tx.strip_start_marker("text").alias("text"))


STRIP_DECODED_START_SQL = f"""
SELECT seq_id, replace(text, '<START> ', '') AS text FROM ({DECODE_SEQUENCES_SQL})
"""


def cap_vocabulary(spark: SparkSession, data_dir: str, num_words: int = 10_000) -> DataFrame:
    """Encoded reviews with ids at or above ``num_words`` replaced by the unknown id."""
    return _encoded(spark, data_dir).select("seq_id", sq.cap_vocabulary("ids", num_words).alias("ids"))


CAP_VOCABULARY_SQL = "SELECT seq_id, list_transform(ids, lambda i: CASE WHEN i >= 10000 THEN 2 ELSE i END) AS ids FROM encoded_reviews"


def pad_keep_head(spark: SparkSession, data_dir: str, length: int = 250) -> DataFrame:
    """Encoded reviews cut or zero-padded to ``length``, keeping the first ids."""
    return _encoded(spark, data_dir).select("seq_id", sq.pad_keep_head("ids", length).alias("ids"))


PAD_KEEP_HEAD_SQL = """
SELECT seq_id, CASE WHEN len(ids) >= 250 THEN ids[1:250]
                    ELSE list_concat(ids, list_transform(range(250 - len(ids)), lambda x: 0)) END AS ids
FROM encoded_reviews
"""


def pad_keep_tail(spark: SparkSession, data_dir: str, length: int = 256) -> DataFrame:
    """Encoded reviews cut or zero-padded to ``length``, keeping the last ids."""
    return _encoded(spark, data_dir).select("seq_id", sq.pad_keep_tail("ids", length).alias("ids"))


PAD_KEEP_TAIL_SQL = """
SELECT seq_id, CASE WHEN len(ids) >= 256 THEN ids[len(ids) - 255:len(ids)]
                    ELSE list_concat(ids, list_transform(range(256 - len(ids)), lambda x: 0)) END AS ids
FROM encoded_reviews
"""


def sequence_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each encoded review before and after both paddings."""
    df = _encoded(spark, data_dir)
    return df.select(
        "seq_id", "split",
        F.size("ids").alias("length"),
        F.size(sq.pad_keep_head("ids", 250)).alias("length_250"),
        F.size(sq.pad_keep_tail("ids", 256)).alias("length_256"),
    )


SEQUENCE_LENGTHS_SQL = """
SELECT seq_id, split, CAST(len(ids) AS INTEGER) AS length, 250 AS length_250, 256 AS length_256 FROM encoded_reviews
"""


def assign_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of each encoded review within its split, in key order."""
    df = _encoded(spark, data_dir).select("seq_id", "split")
    return corpus_ops.assign_row_index(df, "seq_id", ["split"])


ASSIGN_ROW_INDEX_SQL = """
SELECT seq_id, split, row_number() OVER (PARTITION BY split ORDER BY seq_id) - 1 AS row_index FROM encoded_reviews
"""


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(spark, data_dir).where(F.col("split") == "train")


def holdout_head(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """Validation role for the first ``n`` training sequences in key order."""
    return corpus_ops.holdout_head(_train_rows(spark, data_dir).select("seq_id"), "seq_id", n)


HOLDOUT_HEAD_SQL = """
SELECT seq_id, CASE WHEN row_number() OVER (ORDER BY seq_id) <= 10000 THEN 'validation' ELSE 'train' END AS role
FROM encoded_reviews WHERE split = 'train'
"""


def holdout_tail(spark: SparkSession, data_dir: str, fraction: float = 0.4) -> DataFrame:
    """Validation role for the last ``fraction`` of training sequences in key order."""
    return corpus_ops.holdout_tail(_train_rows(spark, data_dir).select("seq_id"), "seq_id", fraction)


HOLDOUT_TAIL_SQL = """
SELECT seq_id, CASE WHEN row_number() OVER (ORDER BY seq_id) - 1 >= floor(count(*) OVER () * 6 / 10)
                    THEN 'validation' ELSE 'train' END AS role
FROM encoded_reviews WHERE split = 'train'
"""


def padded_sets(encoded: DataFrame, num_words: int = 10_000, head_length: int = 250, head_holdout: int = 10_000,
                tail_length: int = 256, tail_fraction: float = 0.4) -> DataFrame:
    """Both fixed-length inputs of the embedding classifiers with their roles.

    ``head250``: capped ids cut to their first 250, the first training rows
    validate. ``tail256``: capped ids cut to their last 256, the last 40% of
    training rows validate. Test rows have role ``test`` in both.
    """
    capped = encoded.select("seq_id", "split", "label", sq.cap_vocabulary("ids", num_words).alias("ids"))
    train = capped.where(F.col("split") == "train")
    test = capped.where(F.col("split") == "test").withColumn("role", F.lit("test"))
    head = corpus_ops.holdout_head(train, "seq_id", head_holdout).unionByName(test).select(
        F.lit("head250").alias("variant"), "seq_id", "role", sq.pad_keep_head("ids", head_length).alias("ids"),
        "label")
    tail = corpus_ops.holdout_tail(train, "seq_id", tail_fraction).unionByName(test).select(
        F.lit("tail256").alias("variant"), "seq_id", "role", sq.pad_keep_tail("ids", tail_length).alias("ids"),
        "label")
    return head.unionByName(tail)


def padded_training_sets(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         head_holdout: int = 10_000) -> DataFrame:
    """Write both padded training inputs as a table partitioned by variant and role."""
    out = out_dir or run_dir(spark, "padded-training-sets")
    padded_sets(_encoded(spark, data_dir), head_holdout=head_holdout).write.partitionBy(
        "variant", "role").parquet(out)
    return spark.read.parquet(out).select("variant", "seq_id", "role", "ids", "label")


PADDED_TRAINING_SETS_SQL = f"""
WITH c AS (SELECT seq_id, split, label, list_transform(ids, lambda i: CASE WHEN i >= 10000 THEN 2 ELSE i END) AS ids
           FROM encoded_reviews),
h AS (SELECT seq_id, label, ids, CASE WHEN split = 'test' THEN 'test'
             WHEN row_number() OVER (PARTITION BY split ORDER BY seq_id) <= 10000 THEN 'validation' ELSE 'train' END AS role
      FROM c),
t AS (SELECT seq_id, label, ids, CASE WHEN split = 'test' THEN 'test'
             WHEN row_number() OVER (PARTITION BY split ORDER BY seq_id) - 1
                  >= floor(count(*) OVER (PARTITION BY split) * 6 / 10) THEN 'validation' ELSE 'train' END AS role
      FROM c)
SELECT 'head250' AS variant, seq_id, role,
       CASE WHEN len(ids) >= 250 THEN ids[1:250] ELSE list_concat(ids, list_transform(range(250 - len(ids)), lambda x: 0)) END AS ids,
       label FROM h
UNION ALL
SELECT 'tail256', seq_id, role,
       CASE WHEN len(ids) >= 256 THEN ids[len(ids) - 255:len(ids)] ELSE list_concat(ids, list_transform(range(256 - len(ids)), lambda x: 0)) END,
       label FROM t
"""


def decoded_corpus(encoded: DataFrame, index: DataFrame) -> DataFrame:
    """``split, row_index, seq_id, review, label``: each split decoded on its own."""
    decoded = dictionary.decode_ids(encoded.select("seq_id", "ids"), index, "seq_id")
    text = decoded.select("seq_id", tx.strip_start_marker("text").alias("review"))
    numbered = corpus_ops.assign_row_index(encoded.select("seq_id", "split", "label"), "seq_id", ["split"])
    return numbered.join(text, "seq_id").select("split", "row_index", "seq_id", "review", "label")


def decode_corpus_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the encoded corpus and write one headed CSV folder per split.

    Each folder holds columns ``index, reviews, labels``; ``index`` is the
    row's position within its split. Returns the decoded rows.
    """
    out = out_dir or run_dir(spark, "decoded-corpus")
    rows = decoded_corpus(_encoded(spark, data_dir), read_table(spark, data_dir, "word_index")).persist()
    try:
        for split in [r.split for r in rows.select("split").distinct().collect()]:
            part = rows.where(F.col("split") == split).select(
                F.col("row_index").alias("index"), F.col("review").alias("reviews"), F.col("label").alias("labels"))
            write_corpus_csv(part, f"{out}/{split}")
        result = rows.select("split", "row_index", "seq_id", "review", "label")
        result.write.parquet(f"{out}/_decoded")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{out}/_decoded")


DECODE_CORPUS_FILES_SQL = f"""
SELECT e.split, row_number() OVER (PARTITION BY e.split ORDER BY e.seq_id) - 1 AS row_index, e.seq_id,
       replace(d.text, '<START> ', '') AS review, e.label
FROM encoded_reviews e JOIN ({DECODE_SEQUENCES_SQL}) d ON d.seq_id = e.seq_id
"""
