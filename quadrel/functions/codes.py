"""Recoding of flags, labels and range-coded values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from quadrel.functions.sql_text import Scalar, literal, quoted

YES_NO = {"Yes": 1, "No": 0}

_NUMERIC_CODE_PATTERN = literal(r"\A *[0-9]+(\.[0-9]+)? *\z")


def binarize_label(column: str, negative_label: str = "No") -> Column:
    """Return 0 for an exact match with ``negative_label`` and 1 for anything else, including null."""
    return expr(f"int({quoted(column)} IS DISTINCT FROM {literal(negative_label)})")


def recode_values(column: str, mapping: Mapping[Scalar, Scalar]) -> Column:
    """Recode values using a small mapping. Unmapped values become null."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return expr(f"CASE {quoted(column)} {cases} END")


def parse_numeric_code(column: str) -> Column:
    """Parse ASCII digits with an optional decimal part and surrounding spaces as a double; otherwise return null."""
    code = quoted(column)
    return expr(
        f"CASE WHEN {code} RLIKE {_NUMERIC_CODE_PATTERN} THEN double({code}) END"
    )


def categorize_code(
    code: str, number: str, ranges: Sequence[tuple[int, int]], prefixes: Sequence[str]
) -> Column:
    """Map a code to a category id, numbered from 1 over ``ranges`` and then ``prefixes``, or 0 if none matches.

    ``number`` names the column produced by :func:`parse_numeric_code`. Ranges are inclusive and must be
    ascending. A fractional value between two ranges matches neither.
    """
    prefix_cases = [
        f"WHEN startswith({quoted(code)}, {literal(prefix)}) THEN {category}"
        for category, prefix in enumerate(prefixes, len(ranges) + 1)
    ]
    value, max_code = quoted(number), ranges[-1][1]
    range_case = f"WHEN {value} <= {max_code} THEN {_build_range_lookup(ranges)}[int(floor({value}) + ceil({value}))]"
    return expr(f"CASE {' '.join(prefix_cases)} {range_case} ELSE 0 END")


def _build_range_lookup(ranges: Sequence[tuple[int, int]]) -> str:
    """Build SQL for a constant array of category ids: index 2n for integer n, 2n + 1 for values between n and n + 1."""
    segments, length = [], 0
    for category, (low, high) in enumerate(ranges, 1):
        segments += [
            f"array_repeat(0, {2 * low - length})",
            f"array_repeat({category}, {2 * (high - low) + 1})",
        ]
        length = 2 * high + 1
    return f"concat({', '.join(segments)})"
