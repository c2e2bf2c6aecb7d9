"""Column functions on small made-up rows, including awkward white space and labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from textlens.functions import sequences as sq
from textlens.functions import text as tx


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_tokenize_edges(spark):
    assert one(spark, tx.tokenize("t"), "A  b\tC\n") == ["a", "b", "c"]
    assert one(spark, tx.tokenize_keep_empty("t"), "A  b\tC\n") == ["a", "", "b", "c"]
    assert one(spark, tx.tokenize("t"), "") == []
    assert one(spark, tx.tokenize_keep_empty("t"), "") == [""]
    assert one(spark, tx.tokenize_keep_empty("t"), "  ") == []
    assert one(spark, tx.tokenize("t"), None) == []
    assert one(spark, tx.tokenize_keep_empty("t"), None) == []
    # A no-break space does not split; punctuation stays attached.
    assert one(spark, tx.tokenize("t"), "Film, Great\r\nend\x0bx\x0cy") == ["film, great", "end", "x", "y"]


def test_word_tokenize_examples(spark):
    assert one(spark, tx.word_tokenize("t"), "Don't go, it's well-made.") == [
        "do", "n't", "go", ",", "it", "'s", "well-made", "."]
    assert one(spark, tx.word_tokenize("t"), "<br />") == ["<", "br", "/", ">"]
    assert one(spark, tx.word_tokenize("t"), None) == []


def test_stop_words_keep_order_and_repeats(spark):
    expr = tx.remove_stop_words(tx.tokenize("t"), ["The", "br"])
    assert one(spark, expr, "the film BR the film, br>") == ["film", "film,", "br>"]


def test_labels(spark):
    rows = [(" 1",), ("0 ",), ("1.0",), ("pos",), ("",), (None,), ("2",), ("\t0\n",)]
    got = [r.l for r in spark.createDataFrame(rows, "t string").select(tx.valid_label("t").alias("l")).collect()]
    assert got == [1, 0, None, None, None, None, None, 0]


def test_line_and_ngrams(spark):
    df = spark.createDataFrame([(1, ["great", "film", "great", "cast"]), (0, [])], "label int, t array<string>")
    lines = [r.l for r in df.select(tx.labeled_line("label", "t").alias("l")).collect()]
    assert lines == ["__label__1 great film great cast", "__label__0"]
    grams = [r.g for r in df.select(tx.word_ngrams("t", 3).alias("g")).collect()]
    assert grams[0] == ["great", "film", "great", "cast", "great film", "film great", "great cast",
                        "great film great", "film great cast"]
    assert grams[1] == []
    short = spark.createDataFrame([(["a"],)], "t array<string>").select(tx.word_ngrams("t", 2).alias("g")).first().g
    assert short == ["a"]


def test_start_marker_and_cloud_words(spark):
    assert one(spark, tx.strip_start_marker("t"), "<START> a <START> b <START>") == "a b <START>"
    assert one(spark, tx.cloud_words("t"), "film's,") == ["film"]
    assert one(spark, tx.cloud_words("t"), "1995") == []


def test_sequence_padding(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5],), ([1, 2],), ([],)], "ids array<int>")
    head = [r.x for r in df.select(sq.pad_keep_head("ids", 3).alias("x")).collect()]
    tail = [r.x for r in df.select(sq.pad_keep_tail("ids", 3).alias("x")).collect()]
    assert head == [[1, 2, 3], [1, 2, 0], [0, 0, 0]]
    assert tail == [[3, 4, 5], [1, 2, 0], [0, 0, 0]]
    capped = df.select(sq.cap_vocabulary("ids", 3).alias("x")).first().x
    assert capped == [1, 2, 2, 2, 2]
