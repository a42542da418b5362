"""Helpers for building safely escaped SQL fragments.

Expressions over dozens of columns are built as SQL strings, which take a single JVM call, whereas
the Column API needs several per operator.
"""

import re
from collections.abc import Iterable
from datetime import datetime

Scalar = str | int | float | bool | datetime | None

# Characters that would terminate a string literal, start an escape sequence or trigger ${...} substitution.
_UNSAFE_IN_STRINGS = re.compile(r"['\\$\x00-\x1f]")


def quoted(name: str) -> str:
    """Quote an identifier with backticks so it can contain dots, spaces or keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a value as a SQL literal. Floats keep full precision, and datetimes become ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _UNSAFE_IN_STRINGS.sub(lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` per column: ``{column}`` is the quoted identifier, ``{name}`` the name as a SQL literal."""
    return separator.join(
        template.format(column=quoted(name), name=literal(name)) for name in columns
    )


def struct_sql(columns: Iterable[str]) -> str:
    """Build a SQL ``struct(...)`` expression from the given columns."""
    return f"struct({format_per_column('{column}', columns)})"
