"""String expressions for parsing numbers with units, recoding values and matching prefixes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    replace,
    trim,
    try_element_at,
    when,
)

# Stricter than a cast, which would also accept "NaN", "1e3", ".5" and a trailing newline.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"

_PUSHDOWN_PREFIX_LENGTH = 3
# Only the first two Unicode planes contain cased letters.
_CASED_CODE_POINTS = range(0x20000)


def strip_unit(text: Column, unit: str) -> Column:
    """Remove every occurrence of ``unit`` (case-sensitive) and trim surrounding spaces."""
    return trim(replace(text, lit(unit), lit("")))


def extract_numeric_string(text: Column, unit: str, whole: bool = False) -> Column:
    """Return the number in a value such as ``-3.5 °c`` as a string, or null if not numeric."""
    stripped = strip_unit(text, unit)
    return when(
        stripped.rlike(_INTEGER_PATTERN if whole else _DECIMAL_PATTERN), stripped
    )


def recode(text: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values using ``mapping``, leaving unmapped values unchanged."""
    replacements = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(replacements, text), text)


def starts_with_ignore_case(text: Column, prefix: str) -> Column:
    """Check whether the text starts with ``prefix``, ignoring case; ``%`` and ``_`` are literal.

    The leading characters are matched against each of their case variants. Unlike a filter on
    lowercased text, this is pushed down to the Parquet reader, which can then skip most of a table
    sorted by that column.
    """
    case_variants = product(*map(_get_case_variants, prefix[:_PUSHDOWN_PREFIX_LENGTH]))
    pushdown_filter = reduce(
        or_, (text.startswith("".join(chars)) for chars in case_variants)
    )
    if len(prefix) <= _PUSHDOWN_PREFIX_LENGTH:
        return pushdown_filter
    return pushdown_filter & lower(text).startswith(lower(lit(prefix)))


@cache
def _get_case_variants(letter: str) -> tuple[str, ...]:
    folded = letter.casefold()
    variants = (
        char for char in map(chr, _CASED_CODE_POINTS) if char.casefold() == folded
    )
    return tuple(sorted({letter, *variants}))
