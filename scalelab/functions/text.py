"""Column expressions for assembling, cleaning and tokenising text.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage generated code; nothing calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word-count separators: space, tab, line feed, carriage return and form feed.
# Vertical tab and no-break space are deliberately not separators.
WORD_SEPARATORS = r"[ \t\n\r\f]+"

# Characters the sequence tokenizer turns into spaces: ASCII punctuation except
# the apostrophe, plus tab and line feed.
SEQUENCE_FILTERS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n"

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, the en quad to hair space range, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Whitespace for embedding words: runs of ASCII whitespace.
EMBED_SEPARATORS = r"\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_text(cols: Sequence[str | Column], sep: str = " ") -> Column:
    """Join columns with ``sep``; any null part makes the whole result null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def trim_spaces(c: str | Column) -> Column:
    """Remove space characters (U+0020 only) from both ends; tabs and breaks stay."""
    return F.trim(_col(c))


def strip_whitespace(c: str | Column, side: str = "both") -> Column:
    """Remove any Unicode white space from the left, right or both ends.

    A character-set trim, linear in the length of the text (a regular
    expression anchored at the end backtracks over every inner run of
    spaces).
    """
    chars = F.lit(UNICODE_WHITESPACE)
    trim = {"left": F.ltrim, "right": F.rtrim, "both": F.btrim}[side]
    return trim(_col(c), chars)


def lowercase(c: str | Column) -> Column:
    """Lowercase with full Unicode case mapping."""
    return F.lower(_col(c))


def fill_tag(c: str | Column, value: str = " ") -> Column:
    """Replace a null tag by ``value`` (one space by default)."""
    return F.coalesce(_col(c), F.lit(value))


def merge_tags(tag_cols: Sequence[str | Column]) -> Column:
    """Fill null tags with a space, join with spaces, lowercase and strip both ends.

    Inner runs of spaces stay; five null tags give the empty string.
    """
    return strip_whitespace(lowercase(concat_text([fill_tag(c) for c in tag_cols])))


def split_words(c: str | Column) -> Column:
    """Tokens for word counting: maximal runs of non-separator characters, case kept."""
    return F.array_remove(F.split(_col(c), WORD_SEPARATORS), "")


def split_whitespace(c: str | Column) -> Column:
    """Words for embeddings: the text split at runs of white space, case kept."""
    return F.array_remove(F.split(_col(c), EMBED_SEPARATORS), "")


def sequence_tokens(c: str | Column) -> Column:
    """Tokens for the sequence encoder.

    Lowercase, turn tab, line feed and ASCII punctuation (apostrophe excepted)
    into spaces, then split on spaces and drop empty pieces.
    """
    cleaned = F.translate(lowercase(c), SEQUENCE_FILTERS, " " * len(SEQUENCE_FILTERS))
    return F.array_remove(F.split(cleaned, " "), "")


def wrap_array(c: str | Column) -> Column:
    """A one-element array holding the value (a null value gives ``[null]``)."""
    return F.array(_col(c))
