"""Hashes of words, word shingles and character n-grams, computed on whole arrays of a text."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
SPACES = (0x20, *range(0x09, 0x0E))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose outputs look random (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, equal for A-Z and a-z and 0 for white space; which bytes are in words."""
    lower = np.arange(256)
    lower[ord("A"):ord("Z") + 1] += 32
    values = mixed((lower + 1).astype(_U) * _ODD)
    in_word = np.ones(256, np.int8)
    in_word[list(SPACES)] = 0
    return values * in_word.astype(_U), in_word


@lru_cache(maxsize=None)
def _powers_up_to(exponent: int) -> np.ndarray:
    powers = np.full(1 << exponent, _ODD)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(text: str) -> np.ndarray:
    """One hash per word, in order; words end at ASCII white space and ignore the case of A-Z."""
    values, in_word = _byte_values()
    data = np.frombuffer(text.encode(), np.uint8)
    borders = np.diff(in_word[data], prepend=np.int8(0))
    starts = np.flatnonzero(borders == 1)
    if not len(starts):
        return np.empty(0, _U)
    data = data[starts[0]:]
    starts = starts - starts[0]
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    powers = _powers_up_to(max(12, int(lengths.max()).bit_length()))
    return mixed(np.add.reduceat(values[data] * powers[place], starts))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = len(hashes) - size + 1
    out = np.full(runs, _U(size))
    for i in range(size):
        out = out * _ODD + hashes[i:i + runs]
    return np.unique(mixed(out))


def gram_bins(symbols: np.ndarray, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Counts of hashed n-grams of a symbol array, for several n, in 2**bits bins."""
    counts = np.zeros(1 << bits, np.int64)
    for n in sizes:
        runs = len(symbols) - n + 1
        if runs <= 0:
            continue
        out = np.full(runs, n, np.uint32)
        for i in range(n):
            out = (out ^ symbols[i:i + runs]) * np.uint32(0x9E3779B1)
            out ^= out >> np.uint32(15)
        counts += np.bincount(out >> np.uint32(32 - bits), minlength=1 << bits)
    return counts
