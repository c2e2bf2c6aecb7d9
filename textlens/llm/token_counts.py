"""Count BPE tokens by merging symbol pairs in order of rank, without making ids.

Each word starts as one symbol per byte. A heap gives the adjacent pair of the
lowest rank (the leftmost among equals); the pair is merged in a linked list
and the new neighbours join the heap. The token count is the number of initial
symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.word_bpe import END_OF_WORD, WordSplitter, WordValues, texts_of


def merged_length(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Tokens of one word written in byte symbols."""
    symbols = [*word[:-1], word[-1] + END_OF_WORD]
    n = len(symbols)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(ranks[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = left + right, None
        merges += 1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (pair := (symbols[a], symbols[b])) in ranks:
                heapq.heappush(heap, (ranks[pair], a, *pair))
    return n - merges


class TokenCounter:
    """Counts the tokens of whole texts."""

    def __init__(self, spec: str):
        self.splitter = WordSplitter(spec)
        merges = json.loads(spec)["model"]["merges"]
        self.ranks = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): i for i, m in enumerate(merges)}
        self.by_chunk = WordValues(self.splitter, lambda word: merged_length(word, self.ranks), sum).by_chunk

    def count(self, text: str) -> int:
        total = 0
        for i, part in enumerate(self.splitter.parts(text)):
            total += 1 if i % 2 else sum(map(self.by_chunk.__getitem__, self.splitter.chunks(part)))
        return total


@lru_cache(maxsize=1)
def counter(spec: str) -> TokenCounter:
    """One counter per Python worker, so that its caches serve all its tasks."""
    return TokenCounter(spec)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Size of each document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    NULL and empty texts have 0 bytes and tokens. Rows are independent:
    repeated ids and NULL ids stay as they are, other columns are not read.
    ``tokenizer_file`` is read once on the driver and sent to the workers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = counter(spec.value)
        for batch, texts in texts_of(batches):
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_bytes": [len(t.encode()) for t in texts],
                "n_tokens": [own.count(t) for t in texts],
            })

    counted = docs.select("doc_id", "text").mapInPandas(sizes, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
