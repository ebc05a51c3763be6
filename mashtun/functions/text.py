"""Text cleaning and parsing expressions used by the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid recipe name or style: an ASCII letter, then letters, digits,
# blanks, underscores or hyphens.
VALID_LABEL_PATTERN = "^[a-zA-Z][a-zA-Z 0-9_-]*$"
VALID_LABEL_MIN_LENGTH = 3

# A decimal number after trimming: optional sign, digits with an optional
# fraction, or a bare fraction. Exponents, thousands separators and words
# such as NaN are not numbers here.
DECIMAL_PATTERN = "^[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)$"


def anchored(pattern: str) -> str:
    """The pattern with its final `$` anchored at the true end of the text."""
    # Java's `$` also matches just before a final line break; `\z` anchors at
    # the true end so a trailing newline never passes.
    return pattern[:-1] + "\\z" if pattern.endswith("$") else pattern


def squeeze_blanks(c: Column) -> Column:
    """Trim leading and trailing blanks and reduce inner runs of blanks to one."""
    return F.regexp_replace(F.trim(c), " {2,}", " ")


def is_valid_label(c: Column, min_length: int = VALID_LABEL_MIN_LENGTH) -> Column:
    """True when the text is non-null, long enough and matches the label pattern.

    Never null: a null input gives False, so the result can drive a filter
    and its negation alike.
    """
    # One test, length included: a filter works out the text anew for each use.
    pattern = anchored(VALID_LABEL_PATTERN).replace("*", f"{{{max(min_length - 1, 0)},}}+")
    return F.coalesce(c.rlike(pattern), F.lit(False))


def is_decimal(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number; False for null."""
    return F.coalesce(F.trim(c).rlike(anchored(DECIMAL_PATTERN)), F.lit(False))


def parse_decimal(c: Column) -> Column:
    """The trimmed text as a double, or null when it is not a decimal number."""
    return F.when(is_decimal(c), F.trim(c).cast("double"))
