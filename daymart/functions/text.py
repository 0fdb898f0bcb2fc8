"""Tokenising review text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: runs of ASCII space, tab, carriage return and line feed. Everything else,
# including non-ASCII spaces, punctuation, emoji and CJK, belongs to the words.
SEPARATOR_PATTERN = "[ \\t\\r\\n]+"
_SEPARATOR = re.compile(SEPARATOR_PATTERN)


def split_words(text: str | None) -> list[str]:
    """Python form of the tokeniser, for user map and reduce steps."""
    if not text:
        return []
    return [w for w in _SEPARATOR.split(text) if w]


def words(text: Column) -> Column:
    """Array of the words of ``text``, empty pieces dropped (built-in, JVM side)."""
    return F.filter(F.split(text, SEPARATOR_PATTERN), lambda w: w != "")
