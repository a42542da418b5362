"""Text predicates and templates."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, concat, expr, lit

from quadrel.functions.sql_text import format_per_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches any character except ASCII letters, ASCII digits and Unicode whitespace.
SPECIAL_CHARACTER = r"[^a-zA-Z0-9\p{IsWhite_Space}]"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_special_character(column: str) -> Column:
    """Return whether the text contains a :data:`SPECIAL_CHARACTER`. Null input returns null."""
    return col(column).rlike(SPECIAL_CHARACTER)


def matching_column_names(condition: str, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of columns matching ``condition``, a SQL predicate on ``{column}``."""
    cases = format_per_column(f"CASE WHEN {condition} THEN {{name}} END", columns)
    return expr(f"concat_ws(',', {cases})")


def fill_template(template: str, **fields: str) -> Column:
    """Replace each ``{field}`` placeholder with the value of its mapped column. Values are inserted verbatim."""
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if field is not None:
            parts.append(col(fields[field]))
    return concat(*parts)
