"""Column expressions for integer id sequences (encoded documents)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAD_ID = 0
START_ID = 1
UNKNOWN_ID = 2
UNUSED_ID = 3
# Ids below this are reserved markers; a word of rank r has id r + ID_OFFSET.
ID_OFFSET = 3

# The reserved marker tokens and their fixed ids.
SPECIAL_TOKENS = [("<PAD>", 0), ("<START>", 1), ("<UNK>", 2), ("<UNUSED>", 3)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cap_vocabulary(ids: Column | str, num_words: int = 10_000) -> Column:
    """Replace every id of at least ``num_words`` with the unknown id."""
    return F.transform(_col(ids), lambda i: F.when(i >= num_words, F.lit(UNKNOWN_ID)).otherwise(i))


def pad_keep_head(ids: Column | str, length: int = 250) -> Column:
    """Exactly ``length`` ids: the first ones of long rows, zeros appended to short ones."""
    return F.slice(F.concat(_col(ids), F.array_repeat(F.lit(PAD_ID), length)), 1, length)


def pad_keep_tail(ids: Column | str, length: int = 256) -> Column:
    """Exactly ``length`` ids: the last ones of long rows, zeros appended to short ones."""
    seq = _col(ids)
    tail = F.when(F.size(seq) > length, F.slice(seq, F.size(seq) - length + 1, length)).otherwise(seq)
    return pad_keep_head(tail, length)


def sequence_length(ids: Column | str) -> Column:
    return F.size(_col(ids))
