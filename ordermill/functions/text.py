"""Text expressions: missing-value tokens and Unicode whitespace stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 cell texts that mean "missing" in a raw export, the empty field included.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Code points treated as whitespace when stripping text: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0D + 1)) + list(range(0x1C, 0x20 + 1)) + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200A + 1)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(cp) for cp in WHITESPACE_CODE_POINTS)

# Regex character class of the same set, for rlike tests.
_WS_CLASS = "[" + "".join(f"\\x{{{cp:04X}}}" for cp in WHITESPACE_CODE_POINTS) + "]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    """The value, or null when it is null or one of the missing-value tokens."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def is_missing_token(c: str | Column, tokens=MISSING_TOKENS) -> Column:
    return col_of(c).isin(*tokens)


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace; a blank value becomes ''."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True when the value is empty or only whitespace (null stays null)."""
    return strip(c) == F.lit("")


def is_padded(c: str | Column) -> Column:
    """True when a non-blank value starts or ends with whitespace."""
    c = col_of(c)
    return (strip(c) != c) & (strip(c) != F.lit(""))


def whitespace_class() -> str:
    return _WS_CLASS
