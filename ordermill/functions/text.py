"""Normalisation of free-text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    " \t\n\v\f\r\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Punctuation that marks a word boundary for title casing.
WORD_DELIMITERS = '[](){}/|\\<>!?@"^#$&~_,.:;*%+-'

_WORD_DELIMITER_PATTERN = (
    "[" + "".join(f"\\{char}" for char in WORD_DELIMITERS) + r"\p{IsWhite_Space}]"
)
_ASCII_TITLE_CASE_PATTERN = r"\A(?:[A-Z0-9][a-z0-9']*+(?:[ &(),./-]++|\z))*+\z"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's built-in ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column | str) -> Column:
    """Capitalise each word, so that ``USB-C chef's`` becomes ``Usb-C Chef's``.

    ``initcap`` treats only spaces as word boundaries, so a space is temporarily inserted after each delimiter.
    ASCII text that is already in title case (the common case) takes a fast path and is returned unchanged.
    """
    is_title_case = F.rlike(text, F.lit(_ASCII_TITLE_CASE_PATTERN))
    padded = F.initcap(F.regexp_replace(text, _WORD_DELIMITER_PATTERN, "$0 "))
    return F.when(is_title_case, text).otherwise(
        F.regexp_replace(padded, f"({_WORD_DELIMITER_PATTERN}) ", "$1")
    )


def fold_spelling(text: Column | str) -> Column:
    """Normalise text for comparison: trim, collapse whitespace and lowercase. Null becomes ``''``."""
    collapsed = F.regexp_replace(trim(text), r"\p{IsWhite_Space}+", " ")
    return F.coalesce(F.lower(collapsed), F.lit(""))
