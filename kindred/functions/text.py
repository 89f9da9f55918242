"""Text normalisation as built-in Column expressions (JVM side, codegen friendly).

The order is part of the meaning: lower-case, delete punctuation, split on
white space, drop short tokens, drop stop words, lemmatise.  Punctuation is
deleted, not replaced, so ``node.js`` becomes ``nodejs`` and ``don't`` becomes
``dont``; a contraction therefore survives a stop list without apostrophes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split()/str.strip() see it: tab through carriage
# return, U+001C-U+001F, space, U+0085 and every Unicode separator (Z).
WHITESPACE_CLASS = "\\t-\\r\\x{1c}-\\x{20}\\x{85}\\p{Z}"
# A word character: any Unicode letter or number, or the underscore.
WORD_CLASS = "\\p{L}\\p{N}_"

NON_WORD_RE = "[^" + WORD_CLASS + WHITESPACE_CLASS + "]"
WHITESPACE_RUN_RE = "[" + WHITESPACE_CLASS + "]+"
EDGE_WHITESPACE_RE = "^[" + WHITESPACE_CLASS + "]+|[" + WHITESPACE_CLASS + "]+$"

MIN_TOKEN_LENGTH = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(text: Column | str) -> Column:
    """Unicode lower-casing."""
    return F.lower(_col(text))


def strip_punctuation(text: Column | str) -> Column:
    """Delete every character that is neither a word character nor white space."""
    return F.regexp_replace(_col(text), NON_WORD_RE, "")


def trim_whitespace(text: Column | str) -> Column:
    """Strip Unicode white space (not only ASCII spaces) from both ends."""
    return F.regexp_replace(_col(text), EDGE_WHITESPACE_RE, "")


def tokenize(text: Column | str) -> Column:
    """Split on runs of white space; no empty tokens."""
    return F.filter(F.split(_col(text), WHITESPACE_RUN_RE), lambda t: t != F.lit(""))


def drop_short_tokens(tokens: Column | str, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Keep tokens of at least ``min_length`` code points, order and repeats kept."""
    return F.filter(_col(tokens), lambda t: F.length(t) >= F.lit(min_length))


def normalized_tokens(text: Column | str, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """lowercase -> strip_punctuation -> tokenize -> drop_short_tokens, null read as ''."""
    base = F.coalesce(_col(text), F.lit(""))
    return drop_short_tokens(tokenize(strip_punctuation(lowercase(base))), min_length)


def drop_listed_tokens(tokens: Column | str, words: list[str]) -> Column:
    """Remove tokens equal to any of ``words``; order and repeats of the rest kept.

    ``words`` is a small, size-checked list (see operators.lexicon); large lists
    go through a join instead.
    """
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(list(words)))
