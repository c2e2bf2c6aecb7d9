"""Feature estimators: vocabularies, count and TF-IDF vectors, n-gram bags.

Vocabulary choice is done here rather than by ``CountVectorizer.fit``,
whose tie-breaks depend on partition layout; the chosen list is then
frozen into a stock ``CountVectorizerModel`` so fitted pipelines save and
load with Spark ML's own persistence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.text import NOT_SEPARATOR_RUN

# Spark SQL text of the white-space tokenizer, for use inside saved pipelines.
TOKENIZE_SQL = (
    "SELECT *, coalesce(regexp_extract_all(lower({text}), '{pattern}', 0), array()) AS {out} FROM __THIS__"
)
# Runs of two or more word characters of any script, the TF-IDF term rule.
TERM_PATTERN = "[\\p{L}\\p{N}_]{2,}"


def _sql_pattern(pattern: str) -> str:
    return pattern.replace("\\", "\\\\")


def tokenizer_stage(text_col: str = "review", out: str = "tokens") -> SQLTransformer:
    """Saved-pipeline stage: lower-case and split at white space (NULL -> [])."""
    return SQLTransformer(statement=TOKENIZE_SQL.format(text=text_col, pattern=_sql_pattern(NOT_SEPARATOR_RUN),
                                                        out=out))


def term_stage(text_col: str = "review", out: str = "terms") -> SQLTransformer:
    """Saved-pipeline stage: lower-cased runs of two or more word characters."""
    return SQLTransformer(statement=TOKENIZE_SQL.format(text=text_col, pattern=_sql_pattern(TERM_PATTERN), out=out))


def stop_word_stage(words: Sequence[str], input_col: str = "tokens", out: str = "kept") -> StopWordsRemover:
    return StopWordsRemover(inputCol=input_col, outputCol=out, stopWords=list(words), caseSensitive=False)


def term_document_stats(docs: DataFrame, tokens_col: str) -> DataFrame:
    """``token, n, df``: total occurrences and documents containing each token, in one aggregation."""
    occurrences = F.transform(F.col(tokens_col), lambda t: F.struct(t.alias("token"), F.lit(1).alias("occ"),
                                                                     F.lit(0).alias("doc")))
    presence = F.transform(F.array_distinct(F.col(tokens_col)), lambda t: F.struct(t.alias("token"),
                                                                                  F.lit(0).alias("occ"),
                                                                                  F.lit(1).alias("doc")))
    rows = docs.select(F.explode(F.concat(occurrences, presence)).alias("e")).select("e.*")
    return rows.groupBy("token").agg(F.sum("occ").cast("long").alias("n"), F.sum("doc").cast("long").alias("df"))


def fit_vocabulary(docs: DataFrame, tokens_col: str = "kept", size: int = 1024, min_df: int = 5,
                   alphabetical: bool = False) -> DataFrame:
    """``token, position, n, df`` of the ``size`` commonest tokens with df >= ``min_df``.

    Ranked by total count, ties by token in code-point order. Positions
    follow that rank, or code-point order with ``alphabetical``. Raises when
    no token qualifies instead of returning an empty vocabulary.
    """
    stats = term_document_stats(docs, tokens_col).where(F.col("df") >= min_df)
    order = [F.desc("n"), F.col("token").asc()]
    top = stats.orderBy(*order).limit(size)
    rows = top.collect()
    if not rows:
        raise ValueError(f"no token occurs in at least {min_df} documents; the vocabulary would be empty")
    pos_order = [F.col("token").asc()] if alphabetical else order
    # At most ``size`` rows: the vocabulary is small by construction.
    vocab = docs.sparkSession.createDataFrame(rows, top.schema)
    return vocab.select("token", (F.row_number().over(Window.orderBy(*pos_order)) - 1).cast("int").alias("position"),
                        "n", "df")


def vocabulary_list(vocab: DataFrame) -> list[str]:
    """Vocabulary tokens in position order (the table is bounded by its ``size``)."""
    return [r.token for r in vocab.orderBy("position").select("token").collect()]


def count_vectorizer(vocabulary: Sequence[str], input_col: str = "kept", out: str = "counts") -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol=input_col, outputCol=out, minTF=1.0)


def sparse_arrays(df: DataFrame, key: str, vector_col: str, size: int, values_name: str = "counts") -> DataFrame:
    """``key, size, indices, <values_name>``: the entries of the sparse vectors ``vector_col`` as arrays.

    They are read as stored, so the work follows the entries of a vector and not its size.
    """
    entries = F.unwrap_udt(vector_col)
    return df.select(key, F.lit(size).alias("size"), entries["indices"].alias("indices"),
                     entries["values"].alias(values_name))


def idf_table(model, vocabulary: Sequence[str], spark) -> DataFrame:
    """``token, position, df, idf`` of a fitted ``IDFModel`` (bounded by the vocabulary)."""
    rows = [(t, i, int(d), float(v)) for i, (t, d, v) in enumerate(zip(vocabulary, model.docFreq, model.idf))]
    return spark.createDataFrame(rows, "token string, position int, df bigint, idf double")


def count_feature_pipeline(words: Sequence[str], vocabulary: Sequence[str], text_col: str = "review") -> list:
    """Stages raw text -> tokens -> kept tokens -> count vector (no fitting needed)."""
    return [
        tokenizer_stage(text_col, "tokens"),
        stop_word_stage(words, "tokens", "kept"),
        count_vectorizer(vocabulary, "kept", "counts"),
    ]


def fit_count_features(train: DataFrame, words: Sequence[str], vocabulary: Sequence[str],
                       text_col: str = "review") -> PipelineModel:
    """Fitted count and TF-IDF stages (IDF fitted on ``train`` only)."""
    stages = count_feature_pipeline(words, vocabulary, text_col) + [IDF(inputCol="counts", outputCol="tfidf")]
    return Pipeline(stages=stages).fit(train)


def fit_normalized_tfidf(train: DataFrame, words: Sequence[str], max_features: int = 500,
                         text_col: str = "review") -> tuple[PipelineModel, DataFrame]:
    """The second TF-IDF: ``max_features`` alphabetical terms, IDF + 1, unit-length rows.

    Returns the fitted stages (raw text -> ``normalized`` vector) and the
    vocabulary side table ``token, position, n, df, idf``.
    """
    spark = train.sparkSession
    terms = Pipeline(stages=[term_stage(text_col, "terms"), stop_word_stage(words, "terms", "kept_terms")])
    term_model = terms.fit(train)
    docs = term_model.transform(train)
    vocab = fit_vocabulary(docs, "kept_terms", size=max_features, min_df=1, alphabetical=True)
    vocab_rows = vocab.orderBy("position").collect()
    n_docs = train.count()
    idf_plus_one = [math.log((n_docs + 1) / (r.df + 1)) + 1 for r in vocab_rows]
    side = spark.createDataFrame(
        [(r.token, r.position, r.n, r.df, idf_plus_one[i]) for i, r in enumerate(vocab_rows)],
        "token string, position int, n bigint, df bigint, idf double",
    )
    stages = list(term_model.stages) + [
        count_vectorizer([r.token for r in vocab_rows], "kept_terms", "term_counts"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf_plus_one), inputCol="term_counts", outputCol="weighted"),
        Normalizer(p=2.0, inputCol="weighted", outputCol="normalized"),
    ]
    return PipelineModel(stages=stages), side
