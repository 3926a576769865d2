"""Column expressions for text: byte-order marks, case, tokenizer patterns.

Patterns are Java regular expressions run by Spark.  Word characters are
spelled out as Unicode letters, digits and underscore, and white space as
the Unicode White_Space property, so results do not depend on a regex flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"
SPACE = r"\p{IsWhite_Space}"
NOT_WORD_OR_SPACE = r"[^\p{L}\p{N}_\p{IsWhite_Space}]"

# Word tokens: a word before the clitic n't, the clitic n't, the clitics
# 's 'm 'd 'll 're 've, any other word, or one character that is neither a
# word character nor white space.  "don't" gives do, n't; "Sam's" gives Sam, 's.
WORD_TOKEN_PATTERN = (
    rf"{WORD}+(?=n't(?!{WORD}))"
    rf"|n't(?!{WORD})"
    rf"|'(?:s|m|d|ll|re|ve)(?!{WORD})"
    rf"|{WORD}+"
    rf"|{NOT_WORD_OR_SPACE}"
)

# Hashtags, mentions and runs of exclamation marks.
SOCIAL_TOKEN_PATTERN = rf"#{WORD}+|@{WORD}+|!+"

# Runs of ASCII white space: space, tab, LF, CR, vertical tab, form feed.
ASCII_SPACE = "[ \\t\\n\\r\\x0B\\f]"

# Sentence breaks: after a run of . ! ? that is followed by white space or the
# end of the text, and at every line feed.
SENTENCE_BREAK = rf"(?<=[.!?])(?=[{SPACE}]|$)|\n"

_BOM = "\ufeff"  # the byte-order mark, U+FEFF


def strip_bom(col: Column | str) -> Column:
    """Remove one leading U+FEFF byte-order mark."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "^" + _BOM, "")


def trim_space(col: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(col, rf"^[{SPACE}]+|[{SPACE}]+$", "")


def is_blank(col: Column) -> Column:
    return col.rlike(rf"^[{SPACE}]*$")


def regex_tokens(col: Column, pattern: str) -> Column:
    """All successive, non-overlapping matches of ``pattern``, left to right."""
    return F.regexp_extract_all(col, F.lit(pattern), 0)


def word_tokens(col: Column) -> Column:
    """Word tokens separating punctuation and English clitics; case kept."""
    return regex_tokens(col, WORD_TOKEN_PATTERN)


def whitespace_tokens(col: Column, ascii_lower: bool = False) -> Column:
    """Lower-case, then split on runs of ASCII white space (no empty tokens).

    ``ascii_lower`` lower-cases A-Z only, leaving other letters as they are.
    """
    lowered = (F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
               if ascii_lower else F.lower(col))
    return regex_tokens(lowered, f"[^{ASCII_SPACE[1:-1]}]+")


def matches_at_start(col: Column, pattern: str) -> Column:
    """True when ``pattern`` matches beginning at the first character.

    The match need not reach the end, and ``.`` stops only at a line feed.
    """
    return col.rlike(rf"(?d)\A(?:{pattern})")


def sentences(col: Column) -> Column:
    """Sentence pieces, trimmed, without empty pieces."""
    pieces = F.split(col, SENTENCE_BREAK, -1)
    return F.filter(F.transform(pieces, trim_space), lambda s: F.length(s) > 0)
