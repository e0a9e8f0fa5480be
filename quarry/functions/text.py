"""Column functions for words and white space.

A *word character* is a Unicode letter, a Unicode digit (any number
category, including superscripts) or the underscore. Tokens are maximal runs
of word characters, lowercased after they are cut out. Text is never
normalised, so a decomposed accent (a combining mark) ends a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import ColumnOrName, to_col

# Java regex class for one word character: Unicode letters, numbers and "_".
WORD_CHAR = r"[\p{L}\p{N}_]"
# Java regex class for one character with the Unicode White_Space property.
WHITE_SPACE = r"\p{IsWhite_Space}"


def tokenize(col: ColumnOrName) -> Column:
    """Array of the lowercased word tokens of a string, in order of appearance."""
    runs = F.regexp_extract_all(to_col(col), F.lit(WORD_CHAR + "+"), 0)
    return F.transform(runs, F.lower)


def escape_literal(text: str) -> str:
    """Escape `text` so that a Java regex matches it literally.

    Every ASCII character that is not a letter or a digit gets a backslash;
    Java treats a backslash before such a character as the character itself.
    Letters, digits and non-ASCII characters are literal already.
    """
    return "".join("\\" + ch if ch.isascii() and not ch.isalnum() else ch for ch in text)


def whole_word_pattern(word: str, regex: bool = False) -> str:
    """Java regex finding `word` between non-word characters, ignoring case.

    `(?iu)` folds case character by character with Unicode simple case
    folding. Look-arounds are used instead of `\\b`, whose notion of a word
    character is ASCII-only in Java.
    """
    if not word:
        raise ValueError("the search word must not be empty")
    body = word if regex else escape_literal(word)
    return f"(?iu)(?<!{WORD_CHAR})(?:{body})(?!{WORD_CHAR})"


def matches_word(col: ColumnOrName, word: str, regex: bool = False) -> Column:
    """True where the string holds `word` as a whole word, ignoring case."""
    return to_col(col).rlike(whole_word_pattern(word, regex))


def has_token(col: ColumnOrName, word: str) -> Column:
    """True where one of the lowercased tokens equals `word` lowercased."""
    if not word:
        raise ValueError("the search word must not be empty")
    return F.array_contains(tokenize(col), F.lower(F.lit(word)))


def strip_white_space(col: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode White_Space (tabs and CR included)."""
    return F.regexp_replace(to_col(col), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def collapse_white_space(col: ColumnOrName) -> Column:
    """Replace every inner run of Unicode White_Space by one space."""
    return F.regexp_replace(to_col(col), f"{WHITE_SPACE}+", " ")


def is_blank(col: ColumnOrName) -> Column:
    """True for NULL, empty or white-space-only strings."""
    c = to_col(col)
    return c.isNull() | (strip_white_space(c) == "")


def drop_trailing_cr(col: ColumnOrName) -> Column:
    """Remove one trailing carriage return, as left by CRLF line endings."""
    c = to_col(col)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
