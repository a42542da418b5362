"""Hash-based keys, fingerprints and train/test splits that are deterministic across reruns and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, md5, regexp_replace, sha2, to_json, unhex

from quadrel.functions.sql_text import format_per_column, quoted, struct_sql

MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def surrogate_key(keys: Sequence[str]) -> Column:
    """Return the MD5 of the non-null key values joined by underscores, formatted as a UUID."""
    return _md5_uuid(expr(f"concat_ws('_', {format_per_column('{column}', keys)})"))


def version_key(keys: Sequence[str]) -> Column:
    """Return a UUID-formatted key that, unlike :func:`surrogate_key`, distinguishes ``(a_b, c)`` from ``(a, b_c)``."""
    return _md5_uuid(_serialise_columns(keys))


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash the columns with SHA-256, so comparing wide rows shuffles only 32 bytes each. Nulls compare equal."""
    return unhex(sha2(_serialise_columns(columns), 256))


def is_held_out(key: str, test_fraction: float, seed: int = 42) -> Column:
    """Return whether a row belongs to the test set of an unstratified split.

    The assignment depends only on the seed and the row's key, so it is stable as the table grows.
    """
    key_hash = expr(
        f"bigint(conv(left(md5(concat('{seed:d}_', {quoted(key)})), 8), 16, 10))"
    )
    return key_hash / 2**32 < test_fraction


def _serialise_columns(columns: Sequence[str]) -> Column:
    json_options = {
        "timestampNTZFormat": MICROSECOND_FORMAT,
        "timestampFormat": f"{MICROSECOND_FORMAT}XXX",
    }
    return to_json(expr(struct_sql(columns)), json_options)


def _md5_uuid(text: Column) -> Column:
    return regexp_replace(md5(text), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
