"""Text expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, as a character set and as a regex. Spark's trim and \s cover only a subset.
_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
WORD_START = f"(?<!{_WORD_CHARACTER})"
WORD_END = f"(?!{_WORD_CHARACTER})"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def squeeze(text: Column) -> Column:
    """Trim ``text`` and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the literal ``substrings``. Return false if none are given."""
    return reduce(
        operator.or_,
        (text.contains(substring) for substring in substrings),
        F.lit(False),
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are kept."""
    return F.nullif(text, F.lit(""))
