"""Pack tokenised documents into sequences of fixed capacity with harmonic classes.

A piece whose length lies between capacity / (k + 1) and capacity / k belongs
to class k, and every sequence of class k takes exactly k pieces. Each worker
fills the sequences of its own documents, so nothing is shuffled.

Plain harmonic packing wastes up to half a sequence for lengths just above a
class border. Such a document is cut: its first piece takes the size that
fills a sequence of the next class, and the rest, now much shorter, is classed
in turn. What is left in unfinished sequences when a worker runs out of
documents is laid end to end and cut at powers of two.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from textlens.llm.word_bpe import WordSplitter, WordValues, texts_of

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")


class TokenEncoder:
    """Whole texts to token ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, spec: str):
        self.splitter = WordSplitter(spec)
        model = self.splitter.tokenizer.model
        self.by_chunk = WordValues(
            self.splitter, lambda w: np.array([t.id for t in model.tokenize(w)], "<u4").tobytes(), b"".join).by_chunk

    def encode(self, text: str) -> bytes:
        out = []
        for i, part in enumerate(self.splitter.parts(text)):
            if i % 2:
                out.append(self.splitter.specials[part].to_bytes(4, "little"))
            else:
                out.extend(map(self.by_chunk.__getitem__, self.splitter.chunks(part)))
        return b"".join(out)


@lru_cache(maxsize=1)
def encoder(spec: str) -> TokenEncoder:
    """One encoder per Python worker, so that its caches serve all its tasks."""
    return TokenEncoder(spec)


def cut_lengths(length: int, capacity: int, min_fill: float, min_piece: int) -> Iterator[int]:
    """Lengths of the pieces a document is cut into.

    A piece stays whole if k copies of it fill a sequence to ``min_fill``,
    or if a cut would leave less than ``min_piece`` tokens on either side.
    """
    while length > capacity:
        yield capacity
        length -= capacity
    while length:
        k = capacity // length
        first = min(capacity // (k + 1), length - min_piece)
        if k * length >= min_fill * capacity or first < min_piece:
            first = length
        yield first
        length -= first


class HarmonicPacker:
    """Fills sequences with pieces; keeps only the pieces of unfinished sequences."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequences = count(first_sequence)
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def _place(self, pieces: list[tuple]) -> Iterator[tuple]:
        sequence, offset = next(self.sequences), 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            yield doc_id, start, length, zlib.crc32(ids), doc_tokens, sequence, offset
            offset += length

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Take one piece (doc_id, start, ids, doc_tokens); rows of the sequence it completes."""
        k = self.capacity // (len(piece[2]) // 4)
        self.open[k].append(piece)
        if len(self.open[k]) == k:
            yield from self._place(self.open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """Rows of the pieces left over, end to end in sequences of power-of-two sizes."""
        rest = [p for k in sorted(self.open) for p in self.open[k]]
        tokens = sum(len(p[2]) // 4 for p in rest)
        rest.reverse()
        while tokens:
            room = min(self.capacity, 1 << (tokens.bit_length() - 1))
            tokens -= room
            pieces = []
            while room:
                doc_id, start, ids, doc_tokens = rest.pop()
                taken = min(room, len(ids) // 4)
                pieces.append((doc_id, start, ids[:4 * taken], doc_tokens))
                if 4 * taken < len(ids):
                    rest.append((doc_id, start + taken, ids[4 * taken:], doc_tokens))
                room -= taken
            yield from self._place(pieces)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2,
                   min_fill: float = 0.99, min_piece: int = 32) -> DataFrame:
    """Pack every document, closed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before
    it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    numbers), doc_tokens, sequence_id and offset within the sequence.
    NULL and empty texts give one piece that holds ``end_id`` alone.
    Repeated rows are packed as often as they occur.

    ``capacity`` should be a power of two. A worker holds at most the
    unfinished sequence of each class, whatever the size of its input.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(spec.value)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
        frame = lambda rows: pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
        for batch, texts in texts_of(batches):
            rows: list[tuple] = []
            ids_of_rows = [None if pd.isna(d) else int(d) for d in batch["doc_id"]]
            for doc_id, text in zip(ids_of_rows, texts):
                ids, start = own.encode(text) + end, 0
                for length in cut_lengths(len(ids) // 4, capacity, min_fill, min_piece):
                    piece = (doc_id, start, ids[4 * start:4 * (start + length)], len(ids) // 4)
                    rows.extend(packer.add(piece))
                    start += length
            yield frame(rows)
        yield frame(list(packer.finish()))

    return docs.select("doc_id", "text").mapInPandas(pack, PIECES)
