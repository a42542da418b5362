"""Skewed key detection and salted joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from quadrel.functions.sql_text import format_per_column, literals, quoted

SKEW_THRESHOLD_ROWS = 20_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_SKEWED_KEYS = 1_000
MAX_SALTS = 1_024
_SAMPLE_ROWS_AT_THRESHOLD = 100


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> dict[int, int]:
    """Map the hash of each key with more than about ``crowded_rows`` rows to its number of salt buckets.

    Row counts are estimated from a sample of the key columns. They only affect partitioning:
    missing a key or misestimating its size does not change any result.
    """
    sampled = df.select(xxhash64(*keys).alias("key_hash")).sample(
        min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / crowded_rows), 0
    )
    sample_threshold = min(_SAMPLE_ROWS_AT_THRESHOLD, crowded_rows)
    key_counts = (
        sampled.groupBy("key_hash").count().filter(f"count > {sample_threshold}")
    )
    top_keys = key_counts.orderBy(desc("count")).limit(MAX_SKEWED_KEYS).collect()
    return {
        key_hash: min(MAX_SALTS, 2 * count // sample_threshold)
        for key_hash, count in top_keys
    }


def salted_left_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    row_id_col: str,
    salt_counts: dict[int, int],
) -> DataFrame:
    """Left join ``facts`` to ``dimension``, salting the keys reported by :func:`find_skewed_keys`.

    Fact rows with a skewed key are salted by ``row_id_col``, and their dimension rows are replicated per salt.
    """
    if not salt_counts:
        return facts.join(dimension, list(join_keys), "left")
    salt_count_map = f"map_from_arrays(array({literals(salt_counts)}), array({literals(salt_counts.values())}))"
    key_hash = f"xxhash64({format_per_column('{column}', join_keys)})"
    n_salts = (
        f"if({key_hash} IN ({literals(salt_counts)}), {salt_count_map}[{key_hash}], 1)"
    )
    salted_facts = facts.withColumn(
        "_salt", expr(f"int(pmod(xxhash64({quoted(row_id_col)}), {n_salts}))")
    )
    replicated_dimension = dimension.withColumn(
        "_salt", expr(f"explode(sequence(0, {n_salts} - 1))")
    )
    return salted_facts.join(replicated_dimension, [*join_keys, "_salt"], "left").drop(
        "_salt"
    )
