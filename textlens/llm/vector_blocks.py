"""Search a table of vectors block by block for the nearest rows of a query set.

Queries and vectors are dealt into blocks of bounded size. Every pair of a
query block and a vector block is one task, which returns the best rows of
each of its queries; a window keeps the best of all blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERIES_PER_BLOCK = 4096
VECTORS_PER_BLOCK = 8192

# (query ids, query vectors, vector ids, vectors) to rows (query_id, vec_id, score)
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple]]


def ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... (counts[i] of them) for every i, end to end."""
    ends = np.cumsum(counts)
    return np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def usable(vectors: DataFrame, *others: str) -> DataFrame:
    """vec_id, embedding (as doubles) and other columns of the vectors with finite components, not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), *others)
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def nearest_rows(vectors: DataFrame, is_query: Column, search: BlockSearch, k: int, score_type: str,
                 best_first: Column) -> DataFrame:
    """query_id, rank, vec_id and score of the k best rows that ``search`` finds for each query.

    ``best_first`` orders scores; ties go to the smaller vec_id. Only vectors
    of a query's length are compared with it. A very common vector is spread
    over all blocks like any other rows.
    """
    rows = usable(vectors).withColumn("width", F.size("embedding"))
    counted = rows.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    vector_blocks = counted[0] // VECTORS_PER_BLOCK + 1
    query_blocks = counted[1] // QUERIES_PER_BLOCK + 1
    dealt = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = (rows.filter(is_query).withColumn("query_block", dealt(query_blocks))
               .withColumn("vector_block", every(vector_blocks)))
    others = rows.withColumn("vector_block", dealt(vector_blocks)).withColumn("query_block", every(query_blocks))

    def best(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = search(queries["vec_id"].to_numpy(), np.stack(queries["embedding"]),
                       others["vec_id"].to_numpy(), np.stack(others["embedding"]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    block = ["width", "query_block", "vector_block"]
    found = (queries.groupBy(*block).cogroup(others.groupBy(*block))
             .applyInPandas(best, f"query_id long, vec_id long, score {score_type}"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(best_first, "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
