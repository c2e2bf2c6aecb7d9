"""Split text the way a word-level BPE tokenizer does, one white-space chunk at a time.

The tokenizer file fixes the normaliser (NFC, white space, lower case), the
split pattern and the merges. Most chunks of a corpus repeat, so callers look
chunks up in a cache and only unseen ones are split and merged.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import regex
from tokenizers import Tokenizer

# The split pattern of the tokenizer file, for text that is already lower case.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Printable ASCII and the Latin-1 letters: no normalisation can change these.
PLAIN = re.compile("[!-~ß-öø-ÿ]+")
END_OF_WORD = "</w>"
# About 130 MB in each Python worker, which keeps them for its later tasks.
MAX_CACHED_CHUNKS = 340_000
MAX_CACHED_LENGTH = 64


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level BPE files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordSplitter:
    """Yields white-space chunks of a text and the BPE words inside one chunk."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.specials = {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        self._symbols = byte_symbols()

    def parts(self, text: str) -> list[str]:
        """The text cut at special tokens; these are the parts at odd positions."""
        return self._special.split(text) if "<" in text else [text]

    def chunks(self, text: str) -> list[str]:
        """Lower-case chunks between spaces and line feeds."""
        if not text.isascii():
            # Lower case letter by letter: the final form of sigma is not used.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().replace("\n", " ").split(" ")

    def words(self, chunk: str) -> list[str]:
        """The BPE words of a chunk, written in byte symbols."""
        if PLAIN.fullmatch(chunk):
            found = WORDS.findall(chunk)
            if chunk.isascii():
                return found
            return [w.encode().decode("latin-1").translate(self._symbols) for w in found]
        normal = self.tokenizer.normalizer.normalize_str(chunk)
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]


class ChunkCache(dict):
    """What a function gives for each chunk, worked out when first asked for.

    Emptied when it holds ``MAX_CACHED_CHUNKS`` entries, so its memory is bounded.
    """

    def __init__(self, work_out: Callable[[str], object]):
        super().__init__()
        self._work_out = work_out

    def __missing__(self, chunk: str):
        value = self._work_out(chunk)
        if len(chunk) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED_CHUNKS:
                self.clear()
            self[chunk] = value
        return value


class WordValues:
    """What a function gives for the BPE words of each chunk, as a list added up by ``joined``.

    An ASCII word is also a chunk of its own, so one entry serves both; only
    words in other byte symbols, which could be taken for text, are kept apart.
    """

    def __init__(self, splitter: WordSplitter, of_word: Callable[[str], object], joined: Callable[[Iterator], object]):
        self._splitter, self._of_word, self._joined = splitter, of_word, joined
        self.by_chunk = ChunkCache(self._of_chunk)
        self.by_symbols = ChunkCache(of_word)

    def _of_chunk(self, chunk: str):
        words = self._splitter.words(chunk)
        if words == [chunk] and chunk.isascii():
            return self._of_word(chunk)
        return self._joined((self.by_chunk if w.isascii() else self.by_symbols)[w] for w in words)


def texts_of(batches: Iterator) -> Iterator[tuple]:
    """Batches with their texts, NULL read as the empty text."""
    for batch in batches:
        yield batch, ["" if t is None else t for t in batch["text"]]
