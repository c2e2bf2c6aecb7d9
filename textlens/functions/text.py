"""Column expressions for text: labels, tokenising, stop words, n-grams, line format.

All of them are built-in Spark SQL expressions, so they run inside the JVM on
the executors and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters a review is split at: space, tab,
# line feed, carriage return, form feed and vertical tab (Java regex syntax).
SEPARATOR = "[ \\t\\n\\r\\f\\x0B]"
NOT_SEPARATOR_RUN = "[^ \\t\\n\\r\\f\\x0B]+"

# Word characters of any script: letters, digits and the underscore.
WORD_CHAR = "[\\p{L}\\p{N}_]"

# Clitics that are split off the end of a word by the line-file tokenizer.
CLITIC = "(?:n't|'(?:s|re|ve|ll|d|m))"

LABEL_PREFIX = "__label__"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_label(label_text: Column | str) -> Column:
    """Label text trimmed of white space, as 0 or 1; anything else is NULL."""
    trimmed = F.regexp_replace(_col(label_text), f"^{SEPARATOR}+|{SEPARATOR}+$", "")
    return F.when(trimmed.isin("0", "1"), trimmed.cast("int"))


def tokenize(text: Column | str) -> Column:
    """Lower-case and split at single white-space characters, dropping empty pieces.

    Punctuation stays attached to its word, no Unicode normalisation is done
    and no-break spaces do not split. NULL gives an empty array.
    """
    lowered = F.lower(_col(text))
    pieces = F.regexp_extract_all(lowered, F.lit(NOT_SEPARATOR_RUN), 0)
    return F.coalesce(pieces, F.array().cast("array<string>"))


def tokenize_keep_empty(text: Column | str) -> Column:
    """Like :func:`tokenize`, but keep leading and interior empty pieces.

    Trailing empty pieces are dropped, so ``'A  b\\tC\\n'`` gives
    ``[a, '', b, c]``, ``''`` gives ``['']`` and ``'  '`` gives ``[]``.
    """
    lowered = F.lower(_col(text))
    stripped = F.regexp_replace(lowered, f"{SEPARATOR}+$", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(lowered.isNull(), empty)
        .when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", empty)
        .otherwise(F.split(stripped, SEPARATOR))
    )


def lowered_words(words: Iterable[str]) -> list[str]:
    return sorted({w.lower() for w in words if w is not None})


def remove_stop_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Drop tokens equal to a listed word, both lower-cased; order and repeats kept."""
    listed = lowered_words(words)
    if not listed:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(listed))


def word_tokenize(text: Column | str) -> Column:
    """Lower-case and split into words, punctuation marks and clitics.

    A clitic (n't, 's, 're, 've, 'll, 'd, 'm) that ends a word becomes its own
    token; a word is a run of word characters, possibly joined to further runs
    by single hyphens or periods; every other non-space character is a token
    on its own. ``"Don't go, it's well-made."`` gives
    ``do, n't, go, ',', it, 's, well-made, '.'``.
    """
    lowered = F.lower(_col(text))
    spaced = F.regexp_replace(lowered, f"({CLITIC})(?=[^\\p{{L}}\\p{{N}}_]|$)", " $1 ")
    pattern = (
        f"{CLITIC} |{WORD_CHAR}+(?:[-.]{WORD_CHAR}+)*|[^ \\t\\n\\r\\f\\x0B\\p{{Z}}]"
    )
    pieces = F.regexp_extract_all(spaced, F.lit(pattern), 0)
    return F.coalesce(F.transform(pieces, lambda t: F.rtrim(t)), F.array().cast("array<string>"))


def labeled_line(label: Column | str, tokens: Column | str) -> Column:
    """``__label__<label>`` followed by each token after one space."""
    toks = _col(tokens)
    body = F.when(F.size(toks) > 0, F.concat(F.lit(" "), F.array_join(toks, " "))).otherwise(F.lit(""))
    return F.concat(F.lit(LABEL_PREFIX), _col(label).cast("string"), body)


def adjacent_runs(tokens: Column | str, length: int) -> Column:
    """Every run of ``length`` adjacent tokens joined by one space, in text order."""
    toks = _col(tokens)
    if length == 2:
        runs = F.zip_with(
            F.slice(toks, 1, F.size(toks) - 1),
            F.slice(toks, 2, F.size(toks) - 1),
            lambda a, b: F.concat(a, F.lit(" "), b),
        )
    else:
        starts = F.sequence(F.lit(1), F.size(toks) - length + 1)
        runs = F.transform(starts, lambda i: F.array_join(F.slice(toks, i, length), " "))
    return F.when(F.size(toks) >= length, runs).otherwise(F.array().cast("array<string>"))


def word_ngrams(tokens: Column | str, n: int = 2) -> Column:
    """The tokens, then all runs of 2 up to ``n`` adjacent tokens, shorter runs first."""
    toks = _col(tokens)
    parts = [toks] + [adjacent_runs(toks, r) for r in range(2, n + 1)]
    return F.concat(*parts) if len(parts) > 1 else toks


def strip_start_marker(text: Column | str) -> Column:
    """Remove every ``'<START> '`` (the marker and one following space)."""
    return F.regexp_replace(_col(text), "<START> ", "")


def cloud_words(token: Column | str) -> Column:
    """Words inside one token as the word cloud sees them.

    Maximal runs of a word character followed by one or more word characters
    or apostrophes; a trailing ``'s`` is removed and digit-only words dropped.
    """
    found = F.regexp_extract_all(_col(token), F.lit("[\\p{L}\\p{N}_][\\p{L}\\p{N}_']+"), 0)
    stripped = F.transform(found, lambda w: F.regexp_replace(w, "'s$", ""))
    return F.filter(stripped, lambda w: (w != "") & ~w.rlike("^\\p{N}+$"))
