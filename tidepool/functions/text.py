"""Tokenizers for text lines, as array-valued column expressions.

Three ways to cut a line into tokens:

* space tokens: drop trailing U+0020 only, then split at every single space, so empty tokens
  between or before spaces are kept; an empty line is one empty token and a line of only
  spaces has none. Tabs are not separators.
* word tokens: split at runs of characters other than ASCII letters, ASCII digits and `_`,
  dropping empty tokens, so `café` gives `caf`.
* lower word tokens: word tokens of the Unicode lower-cased line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_WORD = "[^A-Za-z0-9_]+"


def space_tokens(line: Column) -> Column:
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_tokens(line: Column) -> Column:
    return F.filter(F.split(line, NON_WORD, -1), lambda t: t != "")


def lower_word_tokens(line: Column) -> Column:
    return word_tokens(F.lower(line))


TOKENIZERS = {"space": space_tokens, "words": word_tokens, "lower": lower_word_tokens}
