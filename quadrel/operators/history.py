"""Slowly changing dimensions (SCD): build, merge, query and audit versioned rows.

A version is valid from ``effective_from`` (inclusive) to ``effective_to`` (exclusive). Attributes are
always compared using exact, null-safe equality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    equal_null,
    expr,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from quadrel.functions.dates import moment
from quadrel.functions.keys import fingerprint, surrogate_key, version_key
from quadrel.functions.sql_text import format_per_column, literal, struct_sql
from quadrel.functions.text import matching_column_names
from quadrel.operators.ordering import top_n_per_group, with_next, with_previous
from quadrel.operators.skew import find_skewed_keys, salted_left_join

OPEN_END = datetime(9999, 12, 31)
IS_OPEN = f"effective_to = {literal(OPEN_END)}"


@dataclass(frozen=True)
class Dimension:
    """Column names of an SCD table: business key, tracked attributes and per-version surrogate key."""

    keys: Sequence[str]
    attributes: Sequence[str]
    version_key: str


def build_initial_versions(
    df: DataFrame, dimension: Dimension, load_time: datetime
) -> DataFrame:
    """Create one open version per row, for an SCD Type 1 load or an initial Type 2 load."""
    return df.withColumns(
        {
            dimension.version_key: surrogate_key(dimension.keys),
            "update_timestamp": moment(load_time),
            "effective_from": moment(load_time),
            "effective_to": moment(OPEN_END),
        }
    )


def compute_new_periods(
    loads_df: DataFrame, open_versions_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the key and validity period of each version that merging the loads in order would insert.

    ``loads_df`` must have one row per key and ``effective_from``, all later than the stored history. A key
    is unchanged while its rows match one of its open versions. From the first mismatch onward, each row
    that differs from the previous one starts a new version. Only keys and fingerprints are shuffled, and
    each key's window is bounded by the number of loads. Rows with a null key or a duplicate key and
    timestamp are also returned, flagged ``is_broken``, so the same pass validates the input.
    """
    row_hash = fingerprint(dimension.attributes).alias("content")
    open_hashes_df = open_versions_df.select(
        *dimension.keys, row_hash, lit(True).alias("is_known")
    ).distinct()
    key_window = Window.partitionBy(*dimension.keys).orderBy("effective_from")
    has_diverged = bool_or(isnull("is_known")).over(key_window)
    matches_previous = equal_null(lag("content").over(key_window), "content")
    effective_to = coalesce(lead("effective_from").over(key_window), moment(OPEN_END))
    has_null_key = expr(
        format_per_column(
            "{column} IS NULL", [*dimension.keys, "effective_from"], " OR "
        )
    )
    is_invalid = has_null_key | equal_null(
        lag("effective_from").over(key_window), "effective_from"
    )
    return (
        loads_df.select(*dimension.keys, "effective_from", row_hash)
        .join(open_hashes_df, [*dimension.keys, "content"], "left")
        .withColumns(
            {
                "starts_version": has_diverged & ~matches_previous,
                "is_broken": is_invalid,
            }
        )
        .filter("starts_version OR is_broken")
        .select(
            *dimension.keys,
            "effective_from",
            effective_to.alias("effective_to"),
            "is_broken",
        )
    )


def build_new_versions(
    loads_df: DataFrame, periods_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build full version rows from the output of :func:`compute_new_periods`.

    Version keys hash the business key and ``effective_from``, so they are deterministic across reruns.
    """
    join_keys = [*dimension.keys, "effective_from"]
    metadata_columns = {
        dimension.version_key: version_key(join_keys),
        "update_timestamp": col("effective_from"),
    }
    return loads_df.join(periods_df, join_keys).withColumns(metadata_columns)


def close_versions(
    open_versions_df: DataFrame,
    periods_df: DataFrame,
    dimension: Dimension,
    skewed_keys: dict[int, int],
) -> DataFrame:
    """Close each open version at the start of its key's earliest new period, or leave it open if there is none.

    ``periods_df`` comes from :func:`compute_new_periods`. ``skewed_keys`` is the result of :func:`find_skewed_keys`
    on the open versions, since a corrupt history can have many open versions per key.
    """
    end_times_df = periods_df.groupBy(*dimension.keys).agg(
        F.min("effective_from").alias("_ends_at")
    )
    joined_df = salted_left_join(
        open_versions_df,
        end_times_df,
        dimension.keys,
        dimension.version_key,
        skewed_keys,
    )
    return joined_df.withColumn(
        "effective_to", coalesce("_ends_at", "effective_to")
    ).drop("_ends_at")


def detect_changes(
    staged_df: DataFrame, history_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Preview a merge: return each key's ``status`` and any ``changed_columns`` relative to its latest version.

    Uses two aggregations instead of a full outer join, which cannot split a skewed key. The first
    collapses identical rows, so only rows that differ carry their attributes into the second.
    """
    keys = dimension.keys
    attributes_sql = f"{struct_sql(dimension.attributes)} AS content"
    combined_df = staged_df.selectExpr(
        *keys, attributes_sql, "true AS is_staged", "NULL AS opened_at"
    ).union(
        history_df.filter(IS_OPEN).selectExpr(
            *keys, attributes_sql, "false", "effective_from"
        )
    )
    deduplicated_df = combined_df.groupBy(*keys, "content").agg(
        expr("bool_or(is_staged) AS is_staged"), expr("max(opened_at) AS opened_at")
    )
    per_key_df = deduplicated_df.groupBy(*keys).agg(
        expr("bool_or(is_staged AND opened_at IS NOT NULL) AS is_equal"),
        expr("max(content) FILTER (WHERE opened_at IS NULL) AS incoming"),
        expr("max_by(content, opened_at) FILTER (WHERE NOT is_staged) AS latest"),
    )
    status_sql = """CASE WHEN is_equal THEN 'unchanged' WHEN incoming IS NULL THEN 'absent'
        WHEN latest IS NULL THEN 'new' ELSE 'changed' END"""
    changed_cols = matching_column_names(
        "incoming.{column} IS DISTINCT FROM latest.{column}", dimension.attributes
    )
    status_df = per_key_df.withColumn("status", expr(status_sql))
    return status_df.select(
        *keys,
        "status",
        when(expr("status = 'changed'"), changed_cols).alias("changed_columns"),
    )


def as_of(history_df: DataFrame, keys: Sequence[str], timestamp: datetime) -> DataFrame:
    """Return the version of each key valid at ``timestamp``. If several overlap, use the latest ``effective_from``."""
    valid_df = history_df.filter(
        f"effective_from <= {literal(timestamp)} AND effective_to > {literal(timestamp)}"
    )
    return top_n_per_group(
        valid_df, keys, [desc("effective_from")], 1, "_recency"
    ).drop("_recency")


def audit_history(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that have gaps, overlaps or empty periods, or do not have exactly one open version."""
    periods_df = history_df.select(*keys, "effective_from", "effective_to")
    counts_df = (
        with_previous(
            periods_df,
            keys,
            "effective_from",
            ["effective_to"],
            bool(find_skewed_keys(history_df, keys)),
        )
        .groupBy(*keys)
        .agg(
            expr("count(*) AS n_versions"),
            expr(f"count_if({IS_OPEN}) AS n_open"),
            expr("count_if(previous.effective_to < effective_from) AS n_gaps"),
            expr("count_if(previous.effective_to > effective_from) AS n_overlaps"),
            expr("count_if(effective_to <= effective_from) AS n_empty"),
        )
    )
    return counts_df.filter("n_open != 1 OR n_gaps + n_overlaps + n_empty > 0")


def count_attribute_changes(
    history_df: DataFrame, dimension: Dimension, by: Sequence[str]
) -> DataFrame:
    """Count the values changed, filled or cleared between consecutive versions, per ``by`` group and attribute."""
    versions_df = history_df.selectExpr(
        *dimension.keys, "effective_from", *dimension.attributes
    )
    is_skewed = bool(find_skewed_keys(history_df, dimension.keys))
    lagged_df = with_previous(
        versions_df, dimension.keys, "effective_from", dimension.attributes, is_skewed
    )
    comparisons_sql = format_per_column(
        """struct({name} AS column_name, previous.{column} IS DISTINCT FROM {column} AS differs,
        previous.{column} IS NULL AS was_null, {column} IS NULL AS is_null)""",
        dimension.attributes,
    )
    return (
        lagged_df.filter("previous IS NOT NULL")
        .selectExpr(*by, f"inline(array({comparisons_sql}))")
        .filter("differs")
        .groupBy(*by, "column_name")
        .agg(
            expr("count(*) AS n_changed"),
            expr("count_if(was_null) AS n_filled"),
            expr("count_if(is_null) AS n_cleared"),
        )
    )


def versions_from_observations(
    observations_df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Build versions from unordered observations, ignoring those that conflict for the same key and timestamp."""
    attributes_sql = struct_sql(attributes)
    consistent_df = (
        observations_df.groupBy(*keys, col(timestamp_col).alias("effective_from"))
        .agg(
            expr(f"min({attributes_sql}) AS content"),
            expr(f"max({attributes_sql}) AS other_content"),
        )
        .filter("content <=> other_content")
        .drop("other_content")
    )
    is_skewed = bool(find_skewed_keys(observations_df, keys))
    lagged_df = with_previous(
        consistent_df, keys, "effective_from", ["content"], is_skewed
    )
    changes_df = lagged_df.filter("previous.content IS DISTINCT FROM content").drop(
        "previous"
    )
    effective_to = coalesce("next.effective_from", moment(OPEN_END)).alias(
        "effective_to"
    )
    versions_df = with_next(
        changes_df, keys, "effective_from", ["effective_from"], is_skewed
    )
    return versions_df.select(*keys, "content.*", "effective_from", effective_to)
