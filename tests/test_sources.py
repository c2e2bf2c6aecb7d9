"""Round trips through the file formats, with made-up rows that stress quoting."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

from pyspark.sql import functions as F

from textlens.sources import corpus_csv, word_index


def fresh():
    return tempfile.mkdtemp(prefix="textlens-test-")


# Made-up review texts for the test: quotes, commas, CR LF, tabs, non-ASCII, empty and NULL.
ROWS = [(1, 'a "quoted", text\r\nnext\tline', "1"), (2, "", " 0 "), (3, None, "pos"), (4, "  lead ", None),
        (5, "Ünïcödé 漢字", "1")]


def test_corpus_csv_round_trip(spark):
    out = os.path.join(fresh(), "c")
    df = spark.createDataFrame(ROWS, "index long, reviews string, labels string")
    corpus_csv.write_corpus_csv(df.repartition(2), out)
    back = sorted(corpus_csv.read_corpus_csv(spark, out).collect())
    assert [(r.id, r.text, r.label) for r in back] == [
        (1, ROWS[0][1], 1), (2, "", 0), (3, None, None), (4, "  lead ", None), (5, "Ünïcödé 漢字", 1)]
    parsed = []
    for f in glob.glob(f"{out}/*.csv"):
        with open(f, newline="", encoding="utf-8") as fh:
            rows = list(csv.reader(fh))
            assert rows[0] == ["index", "reviews", "labels"]
            parsed += rows[1:]
    assert sorted(r[1] for r in parsed) == sorted((r[1] or "") for r in ROWS)


def test_corpus_csv_blank_key_header(spark):
    d = fresh()
    with open(os.path.join(d, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(',reviews,labels\n0,"multi\nline",1\n1,x,oops\n')
    back = sorted(corpus_csv.read_corpus_csv(spark, d).collect())
    assert [(r.id, r.text, r.label) for r in back] == [(0, "multi\nline", 1), (1, "x", None)]


def test_word_index_json(spark):
    out = os.path.join(fresh(), "w")
    # Made-up dictionary entries with quotes, backslashes and non-ASCII words.
    rows = [("don't", 1), ('say "hi"', 2), ("back\\slash", 3), ("ёлка", 4), ("漢字", 5)]
    word_index.write_word_index(spark.createDataFrame(rows, "word string, rank int"), out)
    assert sorted(tuple(r) for r in word_index.read_word_index(spark, out).collect()) == sorted(rows)
    d = fresh()
    with open(os.path.join(d, "index.json"), "w", encoding="utf-8") as fh:
        fh.write('{\n  "caf\\u00e9": 7,\n  "\\"q\\"": 8\n}\n')
    assert sorted(tuple(r) for r in word_index.read_word_index(spark, d).collect()) == [('"q"', 8), ("café", 7)]
